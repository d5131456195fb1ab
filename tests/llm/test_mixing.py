"""Mixes of small invented sources against the rules they must keep."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.llm.mixing import mix_sources, plain_quality, take_mix


def expected_targets(sizes, weights=(3, 1, 2), share=1.5):
    """Shares by weight, again and again, until no source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, total = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        unit = (total - sum(full.values())) / max(1, sum(weight[s] for s in rest))
        over = [s for s in rest if unit * weight[s] > 2 * sizes[s]]
        if not over:
            return {**full, **{s: unit * weight[s] for s in rest}}
        full.update({s: 2.0 * sizes[s] for s in over})


def frame(spark, docs):
    return spark.createDataFrame([(t, s, i, 9) for i, s, t in docs],
                                 "text string, source string, doc_id long, slot int")


def test_targets_and_epochs(spark):
    rng = random.Random(6)
    docs = [(i, rng.choice(["a", "a", "a", "a", "B", "é", "z", None]), "w " * rng.randint(0, 90) + "end")
            for i in range(800)]
    rows = mix_sources(frame(spark, docs)).collect()
    size = {i: len(t.split()) for i, _, t in docs}
    source = {i: s for i, s, _ in docs}
    totals, taken = Counter(), Counter()
    for i in size:
        totals[source[i]] += size[i]
    targets = expected_targets(totals)
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        assert (r.size, r.source_size) == (size[r.doc_id], totals[source[r.doc_id]])
        assert abs(r.target - targets[source[r.doc_id]]) < 1e-6 and r.taken <= 2 * r.size
        if r.target >= r.source_size:
            assert r.taken >= r.size        # a whole pass comes before any part
    assert len(rows) == len(docs)
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    again = {(r.doc_id, r.taken) for r in mix_sources(frame(spark, docs).repartition(5)).collect()}
    assert again == {(r.doc_id, r.taken) for r in rows}


def test_better_documents_are_likelier(spark):
    docs = [(i, "x" if i % 3 else "y", "one two") for i in range(3000)]
    mix = mix_sources(frame(spark, docs), quality=F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.1), share=0.5)
    taken = {r.good: r.n for r in mix.where("taken > 0").groupBy((F.col("doc_id") % 2 == 0).alias("good"))
             .agg(F.count("*").alias("n")).collect()}
    assert taken[True] > 1.5 * taken[False]


def quality_by_hand(text):
    words = re.findall(r"\S+\s*", text)
    fresh = [w for w, after in zip(words, [*words[1:], ""], strict=True) if w.strip() != after.strip()]
    return max(0.05, sum(c.isalpha() or c.isspace() for c in "".join(fresh)) / len(text))


def test_quality_without_labels(spark):
    texts = ["A plain sentence", "spam spam spam spam", "w0rd$ $$$ 12 of", "go gone go", "x" * 300000, "the the\nend"]
    rows = spark.createDataFrame([(t,) for t in [*texts, "", None]], "text string") \
        .select("text", plain_quality(F.col("text")).alias("quality")).collect()
    assert all(math.isclose(r.quality, quality_by_hand(r.text) if r.text else 0.05) for r in rows)
    assert rows[1].quality < 0.3 < 0.9 < rows[0].quality


def test_the_smallest_keys_win(spark):
    rng = random.Random(8)
    words = ["pear", "plum", "fig", "$$$", "fig fig fig"]
    docs = frame(spark, [(i, rng.choice("aab"), " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(600)])
    draws = docs.withColumns({"row_key": F.xxhash64("doc_id", "text"), "draw": F.xxhash64("doc_id", "text", F.lit(17))})
    left, expected = {}, {}
    mix = {r.doc_id: r for r in mix_sources(docs, share=0.7).collect()}

    def key(r):
        uniform = (((r.draw % 2 ** 64) >> 11) + 0.5) / 2 ** 53
        return -math.log(uniform) / quality_by_hand(r.text), r.row_key

    for r in sorted(draws.collect(), key=key):
        size, target = len(r.text.split()), mix[r.doc_id].target
        epochs, part = divmod(math.floor(target), mix[r.doc_id].source_size)
        taken = min(size, left.setdefault(r.source, part))
        left[r.source] -= taken
        expected[r.doc_id] = epochs * size + taken
    assert {i: r.taken for i, r in mix.items()} == expected


def test_documents_of_a_mix(spark):
    docs = frame(spark, [(1, "a", " one  two\nthree four"), (2, "a", "five"), (3, "b", "x y z"), (4, "c", None)])
    mix = mix_sources(docs)
    rows = take_mix(docs, mix).collect()
    assert take_mix(docs, mix).columns == docs.columns
    words, taken = Counter(), {r.doc_id: r.taken for r in mix.collect()}
    whole = {r.doc_id: r.text for r in docs.collect()}
    for r in rows:
        words[r.doc_id] += len(r.text.split())
        assert whole[r.doc_id].startswith(r.text)
    assert words == {i: n for i, n in taken.items() if n}


def test_odd_rows(spark):
    docs = [(1, None, None), (1, None, None), (None, "a", "p q r"), (2, "a", ""), (3, "a", "p q r"), (3, "a", "p q r"),
            (4, "", "long " * 40000)]
    rows = mix_sources(frame(spark, docs)).collect()
    assert len(rows) == len(docs)
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    assert mix_sources(frame(spark, [])).collect() == []
