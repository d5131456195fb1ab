"""Packed pieces put together again, against the tokenizer itself."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.packing import pack_documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def check(spark, tokenizer, docs, window):
    """Every id lies in one piece and sequences have no gaps; returns the share of padding."""
    rows = spark.createDataFrame([(t, i, 1) for i, t in docs], "text string, doc_id long, start int").repartition(3)
    pieces = pack_documents(rows, window=window, open_windows=4, least_piece=4).collect()
    ids = defaultdict(list)
    for i, text in docs:
        ids[i].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        found[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert set(found) == set(ids)
    for i, parts in found.items():
        assert sum(p.length for p in parts) == sum(map(len, ids[i]))
        if len(ids[i]) == 1:
            at = 0
            for p in sorted(parts, key=lambda p: p.start):
                assert (p.start, p.doc_tokens) == (at, len(ids[i][0])) and p.length > 0
                part = np.array(ids[i][0][at:at + p.length], "<u4").tobytes()
                assert p.ids_crc32 == zlib.crc32(part)
                at += p.length
    padding = 0
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= window
        padding += 0 if at & (at - 1) == 0 else window - at
    return padding / max(1, sum(p.length for p in pieces))


def test_round_trip(spark, tokenizer):
    rng = random.Random(5)
    letters = "abcdeéßñ.,'!0A "
    docs = [(i, "".join(rng.choice(letters) for _ in range(rng.choice([0, 3, 30, 200, 2000])))) for i in range(150)]
    assert check(spark, tokenizer, docs, 64) < 0.05


def test_odd_rows(spark, tokenizer):
    docs = [(1, None), (2, ""), (None, "no id"), (3, "same"), (3, "same"), (4, "word " * 50000),
            (5, "á\xa0b\x1cc <|endoftext|>x İ ΣΑΣ don't it's... 12 中文 Ö.")]
    assert check(spark, tokenizer, docs, 4096) < 0.1


def test_empty_table(spark, tokenizer):
    assert check(spark, tokenizer, [], 64) == 0
