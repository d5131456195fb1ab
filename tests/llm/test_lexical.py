"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import lexical
from ledgerlens.llm.lexical import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
DOCS, ITEMS = "doc_id long, text string, rank string, score string", "item_id long, text string, rank string"


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranks(docs, items, k):
    counts = [(i, Counter(terms(text))) for i, text in docs if i is not None]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    wanted, out = {}, []
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    for item, words in wanted.items():
        scores = []
        for i, c in counts:
            m = 100 - 90 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in words if c[w])
            scores += [(-score, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def ranks(spark, docs, items, **settings):
    docs = spark.createDataFrame([(*d, "extra", "extra") for d in docs], DOCS)
    items = spark.createDataFrame([(*i, "extra") for i in items], ITEMS)
    return sorted((tuple(r) for r in rank_documents(docs, items, **settings).collect()), key=str)


@pytest.mark.parametrize("items_at_once", [10_000, 7])
def test_agrees_with_plain_scores(spark, items_at_once):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.randint(1, 60)))) for i in range(3000)]
    docs += [(i, docs[5][1]) for i in range(3000, 3030)]                          # ties
    docs += [(4000, None), (4001, ""), (4002, "... !"), (None, "w1 w2"), (4003, "É w7 W7 w1 " * 20_000), docs[7]]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(20)]
    items += [(30, None), (31, "unheard of"), (32, docs[5][1]), (33, "w0 w0 W1"), (33, "w250"), (None, "w3")]
    assert ranks(spark, docs, items, items_at_once=items_at_once) == plain_ranks(docs, items, 10)


def test_short_and_long_lists_give_the_same_best():
    draw = np.random.default_rng(3)
    for _ in range(200):
        lists = []
        for size in draw.integers(1, 400, 8):
            docs = np.sort(draw.choice(400, size, replace=False))
            lists.append((docs, draw.integers(1, 50 if size > 100 else 900, size)))
        want, ids = np.zeros(400, int), np.arange(400) * 3
        for docs, entries in lists:
            want[docs] += entries
        for short in (0, 60, 500):
            best = lexical._Best(10)
            best.add(np.array([1, 2]), np.array([2500, 900]))
            lexical._search(list(lists), short, best, ids)
            every = sorted([(-2500, 1), (-900, 2)] + [(-s, i) for s, i in zip(want.tolist(), ids.tolist()) if s])
            assert list(zip((-best.scores).tolist(), best.ids.tolist())) == every[:10]


def test_nothing_to_search(spark):
    assert ranks(spark, [], [(1, "a")]) == []
    assert ranks(spark, [(1, "a")], []) == []
