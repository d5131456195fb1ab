"""Spelling variants against all words that one edit can make."""

import random
import re
from collections import Counter

from ledgerlens.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, word string, n string"
LETTERS = "abcdé"
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_variants(texts, least_length, least_count, times):
    runs = Counter(run.translate(LOWER) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {w: c for w, c in runs.items() if len(w) >= least_length and c >= least_count}
    letters = {letter for w in n for letter in w}
    form, near = {}, {}
    for w in n:
        edits = {w[:i] + x + w[j:] for i in range(len(w) + 1) for j in (i, i + 1) for x in [*letters, ""] if j <= len(w)}
        near[w] = [e for e in edits - {w} if e in n]
        best = min(near[w], key=lambda e: (-n[e], e), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return out


def variants(spark, texts, *settings):
    docs = spark.createDataFrame([(i, text, "extra", "extra") for i, text in enumerate(texts)], SCHEMA)
    rows = [tuple(r) for r in spelling_variants(docs, *settings).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_agrees_with_all_edits(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices(LETTERS, k=draw.randint(2, 6))) for _ in range(600)]
    texts = [" ".join(draw.choices(words, [2.0 ** -(i % 12) for i in range(600)], k=500)) for _ in range(40)]
    texts += [None, "", "12 34", texts[0], "AbcdÉ abcdé 😀abcd", "abcdé-" * 3000]
    want = plain_variants(texts, 3, 2, 3)
    assert len({root for _, form, root, *_ in want if form and root != form}) > 0      # chains of forms
    assert variants(spark, texts, 3, 2, 3) == want


def test_usual_limits_and_no_words(spark):
    texts = ["separate " * 50 + "seperate " * 9 + "seprate " * 5 + "separat " * 4 + "short " * 90]
    assert variants(spark, texts) == plain_variants(texts, 6, 5, 5)
    assert variants(spark, []) == variants(spark, [None]) == set()
