"""All stages in a row over a small corpus made up here, with odd rows."""

import random
import tempfile

import pytest

import corpus_pipeline
from tests.llm.test_quality import text

COLUMNS = "text string, row_key string, source string, doc_id long, taken int, doc string, class int, band string, copy int"


def folder_of(spark, docs):
    folder = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    rows = [(t, "k", s, i, None, "d", 1, None, 7) for i, t, s in docs]      # names that the stages use themselves
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 3 > 0)) for i, _, _ in docs if i is not None]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def corpus():
    docs = [(i, text(i % 3 > 0, i), random.Random(i).choice("abc")) for i in range(240)]
    docs += [(i + 1000 - i % 3, docs[i][1], "a") for i in range(1, 60, 3)]      # exact copies
    return [*docs, (2000, None, "a"), (2001, "", None), (None, text(True, 7), None), docs[4], docs[4]]


def test_stages(spark, corpus):
    folder = folder_of(spark, corpus)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        if name != "packing":
            assert out.columns == docs.columns
        path = f"{folder}/{name}"
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    good = {i for i, _, _ in corpus[:240] if i % 3}
    assert len(good & {*kept["quality"]}) >= 0.97 * len(good) and len({*kept["quality"]} - good) < 40
    assert len(kept["near duplicates"]) == len({*kept["near duplicates"]})
    assert not {*kept["near duplicates"]} & {i for i, _, _ in corpus[240:260]}
    assert {*kept["packing"]} == {*kept["source mix"]} <= {*kept["near duplicates"]}


def test_nothing_in_nothing_out(spark):
    assert corpus_pipeline.run(spark, folder_of(spark, [])).count() == 0
