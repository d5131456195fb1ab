"""The n-gram join against a comparison of all pairs of small invented texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import graph, ngram_join
from ledgerlens.llm.graph import connected_components, merge_components
from ledgerlens.llm.ngram_join import _to_largest, ngram_components, one_of_each
from ledgerlens.llm.storage import stored


def least_reachable(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute_force(docs):
    sets = {i: grams(t) for i, t in docs}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = least_reachable(sets, links)
    return {i: (len(s), root[i]) for i, s in sets.items()}


def joined(spark, docs):
    rows = spark.createDataFrame([(t, i, 0) for i, t in docs], "text string, doc_id long, component int")
    return [(r.doc_id, r.n_shingles, r.component_id) for r in ngram_components(rows).collect()]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_comparison_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    word = [f"w{i}" for i in range(300)]
    common = [rng.choice(word) for _ in range(12)]
    docs = []
    for _ in range(300):
        if docs and rng.random() < 0.7:     # edit an earlier text a little or a lot
            words = rng.choice(docs)[1].split(" ")
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                at = rng.randrange(len(words))
                words[at:at + rng.randint(0, 2)] = rng.choices(word, k=rng.randint(0, 2))
        else:
            words = [rng.choice(word) for _ in range(rng.choice([1, 3, 4, 5, 6, 9, 60, 120, 400]))]
            if rng.random() < 0.5:
                words += common
        docs.append((len(docs), " ".join(words) or "x"))
    got = {i: (n, c) for i, n, c in joined(spark, docs)}
    want = brute_force(docs)
    assert got == want
    assert len({c for _, c in want.values()}) < 250


def test_odd_rows(spark):
    text = "One two three\tfour five six seven"
    docs = [(5, text), (5, text), (3, text.upper()), (7, None), (8, ""), (9, " \n"), (None, None),
            (11, "É a"), (12, "é a"), (13, "x y z"), (2, "word " * 30000), (None, "word " * 20000)]
    got = joined(spark, docs)
    assert sorted(got, key=str) == sorted(
        [(5, 3, 3), (5, 3, 3), (3, 3, 3), (7, 0, 7), (8, 0, 8), (9, 0, 9), (None, 0, None),
         (11, 1, 11), (12, 1, 12), (13, 1, 13), (2, 1, 2), (None, 1, 2)], key=str)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = [(4, text), (4, text), (2, text + " more"), (9, "other"), (9, "other"), (None, text), (6, None), (7, "")]
    rows = spark.createDataFrame([(t, i, 0) for i, t in docs], "text string, doc_id long, row_key int")
    kept = one_of_each(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 6, 7, 9]


def test_sets_too_different_by_parities_are_not_compared(spark):
    apart = spark.createDataFrame([(1, 10, 100, 0, 10, 10), (1, 20, 100, 0, 20, 10), (1, 30, 100, 0, 30, 10)],
                                  "gram long, class long, n int, place int, component long, largest long")
    classes = spark.createDataFrame([(10, [0] * 8), (20, [0] * 8), (30, [-1] * 8)], "class long, parities array<long>")
    assert [(r.class_a, r.class_b) for r in _to_largest(apart, classes, 80).collect()] == [(10, 20)]


def test_empty_table(spark):
    assert joined(spark, []) == []


def test_components_of_long_chains(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(0, 90)] + [(200 + rng.randrange(40), 200 + rng.randrange(40)) for _ in range(30)]
    got = connected_components(spark.createDataFrame(links, "x long, y long"))
    want = least_reachable({i for link in links for i in link}, links)
    linked = {i for a, b in links if a != b for i in (a, b)}
    assert {r.node: r.component for r in got.collect()} == {i: want[i] for i in linked}
    assert got.groupBy("node").count().where(F.col("count") > 1).count() == 0


def test_components_that_are_stars_take_no_round(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(graph, "stored", lambda df: tables.append(df.columns) or stored(df))
    links = spark.createDataFrame([(1, 5), (7, 1), (2, 3)], "x long, y long")
    assert sorted(map(tuple, connected_components(links).collect())) == [(1, 1), (2, 2), (3, 2), (5, 1), (7, 1)]
    assert len(tables) == 1


def test_sets_are_not_stored(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(ngram_join, "stored", lambda df: tables.append(df.columns) or stored(df))
    text = " ".join(f"word{i}" for i in range(60))
    assert sorted(joined(spark, [(1, text), (2, text + " more"), (3, "another text")])) == [(1, 56, 1), (2, 57, 1), (3, 1, 3)]
    assert tables and not any("grams" in columns for columns in tables)


def test_merging_components(spark):
    components = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 6), (7, 7)], "node long, component long")
    links = spark.createDataFrame([(2, 4), (4, 5), (1, 2), (7, 6), (6, 7)], "x long, y long")
    got = merge_components(components, links)
    assert sorted(map(tuple, got.collect())) == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (6, 6), (7, 6)]
    assert sorted(map(tuple, merge_components(got, links.limit(0)).collect())) == sorted(map(tuple, got.collect()))


def test_few_stages(spark):
    """The driver keeps a record of each stage and its tasks, so a search must not run hundreds."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(80):         # near copies of four texts, each with a few words of its own
        own = words[i % 4:] + words[:i % 4] if i % 2 else words[::-1]
        texts.append(" ".join(w if rng.random() > 0.03 else f"x{rng.random()}" for w in own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    context, group = spark.sparkContext, f"near duplicates {rng.random()}"
    context.setJobGroup(group, "near duplicates")
    try:
        assert len({r.component_id for r in ngram_components(docs).collect()}) < 80
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
    ran = [s for s in stages if (info := tracker.getStageInfo(s)) and info.numCompletedTasks]
    assert len(ran) < 125
