"""Word-piece counts in linear time, without building the pieces.

The greedy rule takes the longest piece of the vocabulary that the rest of a
word starts with.  Here a word is read once, along a trie of all pieces.  Where
the trie ends, a failure link leads to the node of what is left after the pieces
that are certain by then, and the number of these pieces is stored with the link.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from ledgerlens.llm.storage import in_parts

WORD_START = "▁"
REMEMBERED_WORDS = 300_000


def vocabulary(path: str | None = None) -> list[str]:
    """Pieces of a sentencepiece model (default: ``piece_bpe_32k.model`` in the
    folder $TOKENIZER_DIR).  Those that start a word begin with ``WORD_START``."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class PieceCounter:
    """Automaton that counts the greedy pieces of words.

    A character that is no piece by itself counts as its UTF-8 bytes.
    """

    def __init__(self, pieces: Iterable[str]):
        pieces = {p for p in pieces if p}
        self.children: list[dict[str, int]] = [{}]
        counts = [0]        # tokens that a node's text is, where it is one piece or one character
        for piece in sorted(pieces | {c for p in pieces for c in p}):
            node = 0
            for character in piece:
                if character not in self.children[node]:
                    self.children[node][character] = len(self.children)
                    self.children.append({})
                    counts.append(0)
                node = self.children[node][character]
            counts[node] = 1 if piece in pieces else len(piece.encode())
        #: Per node, where to go on when no child fits, and the tokens passed by then.
        self.failure, self.passed = [0] * len(counts), counts
        waiting = deque([0])
        while waiting:      # shorter texts first
            node = waiting.popleft()
            for character, child in self.children[node].items():
                waiting.append(child)
                if not self.passed[child]:
                    back, passed = self.failure[node], self.passed[node]
                    while character not in self.children[back]:
                        back, passed = self.failure[back], passed + self.passed[back]
                    self.failure[child], self.passed[child] = self.children[back][character], passed

    def count(self, word: str) -> int:
        """Number of greedy pieces of a word."""
        children, failure, passed = self.children, self.failure, self.passed
        node = tokens = 0
        for character in word:
            while (child := children[node].get(character)) is None and node:
                tokens += passed[node]
                node = failure[node]
            if child is None:
                tokens += len(character.encode())
            else:
                node = child
        while node:
            tokens += passed[node]
            node = failure[node]
        return tokens


class _WordCounts(dict):
    def __init__(self, counter: PieceCounter):
        self.counter = counter

    def __missing__(self, word: str) -> int:
        count = self.counter.count(WORD_START + word)
        if len(word) < 40:
            if len(self) > REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count


def count_tokens(docs: DataFrame, pieces: Iterable[str] | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row of ``docs``
    (``doc_id``, ``text``), from the whole text.

    Words end at white space.  ``pieces`` is the vocabulary (default:
    ``vocabulary()``).  A missing or empty text has neither words nor tokens.
    """
    counter = PieceCounter(vocabulary() if pieces is None else pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _WordCounts(counter)
        for batch in in_parts(batches):
            words = [text.split() if text else [] for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, words), pa.int64()),
                 pa.array([sum(map(counts.__getitem__, w)) for w in words], pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
