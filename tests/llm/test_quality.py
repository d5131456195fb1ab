"""The quality classifier on texts made up here: plain sentences are good, runs
of symbols and capitals are bad."""

import random

import pytest

from ledgerlens.llm.quality import fit_quality_model, quality_score

WORDS = "the river moved slowly past old houses while people talked about weather work and a quiet evening".split()
JUNK = "BUY!!! $$$ click>> 000 www FREE### @@@ win-win 777".split()


def text(good, seed):
    choose = random.Random(seed)
    return " ".join(choose.choice(WORDS if good else JUNK) + choose.choice(["", "", "s", "ed" if good else "!!"])
                    for _ in range(choose.randint(20, 200)))


@pytest.fixture(scope="module")
def tables(spark):
    docs = [("x", text(i % 3 > 0, i), i) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    return spark.createDataFrame(docs, "score string, text string, doc_id long"), labels


def scores(docs, model):
    from pyspark.sql import functions as F
    return {r.doc_id: r.p for r in docs.select("doc_id", quality_score(F.col("text"), model).alias("p")).collect()}


def test_held_out_accuracy(tables):
    docs, labels = tables
    found = scores(docs.where("doc_id >= 300"), fit_quality_model(docs, labels))
    assert sum((p >= 0.5) == (i % 3 > 0) for i, p in found.items()) >= 95
    assert all(0 <= p <= 1 for p in found.values())


def test_odd_rows(spark, tables):
    docs, labels = tables
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " ".join(text(True, i) for i in range(2000))), (None, "a b"), (2, "")],
                                "doc_id long, text string")
    odd_labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None), (2, 0)], "doc_id long, quality int")
    model = fit_quality_model(docs.select("doc_id", "text").unionByName(odd), labels.unionByName(odd_labels))
    found = scores(odd, model)
    assert found[1] == found[2] and found[3] > 0.5 and all(0 <= p <= 1 for p in found.values())
    for nothing in (fit_quality_model(docs, labels.where("false")), fit_quality_model(docs.where("false"), labels),
                    fit_quality_model(docs, labels.where("quality = 1"))):
        assert set(scores(odd, nothing).values()) == {0.5}
    assert scores(odd, fit_quality_model(odd, odd_labels)).keys() == found.keys()
