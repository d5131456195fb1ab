"""Token ids of whole texts, by a public tokenizer file."""

from __future__ import annotations

import functools
import os
import struct

from tokenizers import Tokenizer, pre_tokenizers

REMEMBERED_WORDS = 340_000


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` of ``folder`` (default: $TOKENIZER_DIR), as
    text that tasks can receive, so that only this process needs the file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    The ids of a text are those of its space-separated parts in a row, as the
    tokenizer drops white space, so parts are encoded once and remembered.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = _Parts(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        for space in "\n\t\r":
            text = text.replace(space, " ")
        return b"".join(map(self.known.__getitem__, text.split(" ")))


class _Parts(dict):
    """Ids of text parts.  When it is full, the words of before stay aside, and
    those that occur again are taken over."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.tokenize = tokenizer.model.tokenize
        self.packed = [struct.pack("<I", i) for i in range(tokenizer.get_vocab_size())]
        self.before: dict[str, bytes] = {}
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {}
        for code in range(128, 0x180):      # Latin letters as the model spells their bytes
            self.letters[code] = to_bytes.pre_tokenize_str(chr(code))[0][0]

    def __missing__(self, part: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.before = self.copy()
            self.clear()
        ids = self[part] = self.before.get(part) or self._encode(part)
        return ids

    def _encode(self, part: str) -> bytes:
        if part.isalpha():                  # a word needs only the model
            if part.isascii():
                return b"".join([self.packed[token.id] for token in self.tokenize(part.lower())])
            if max(part) < "ƀ" and "İ" not in part:
                word = part.lower().translate(self.letters)
                return b"".join([self.packed[token.id] for token in self.tokenize(word)])
        elif part[-1:] in (".", ",") and part[-2:-1].isalpha():
            return self[part[:-1]] + self[part[-1]]
        return b"".join([self.packed[i] for i in self.tokenizer.encode(part, add_special_tokens=False).ids])


@functools.lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per worker process, which keeps its words between tasks."""
    return TextEncoder(definition)
