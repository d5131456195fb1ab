"""From raw documents to packed training windows, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)``
and returns a DataFrame that is written as Parquet and read again as the next
stage's documents; ``data_dir`` holds the other tables, such as labels.

Every stage takes rows with a missing id, text or source, repeated rows and
further columns, which it hands on.  Without documents each returns an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.lines import remove_repeated_runs
from ledgerlens.llm.mixing import mix_sources, take_mix
from ledgerlens.llm.ngram_join import one_of_each
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality import fit_quality_model, quality_score
from ledgerlens.llm.queries import GOOD_FROM, is_held_out
from ledgerlens.llm.storage import read_table, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier takes for bad.  A missing
    text is judged like an empty one, and equal texts stay or go together.
    Without labels of both kinds everything stays."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    model = fit_quality_model(docs, labels)
    return docs.where(quality_score(F.col("text"), model) >= GOOD_FROM)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has; documents that have
    no words left by it go.  Missing and empty texts have nothing to cut and stay."""
    cut = remove_repeated_runs(docs)
    return cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its word 5-grams, the
    one with the smallest id.  Texts without words are no copies of each other;
    of rows with the same id and text one stays."""
    return one_of_each(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take whole epochs and parts of the sources by their weights; a document
    taken twice has two rows.  Texts without words have nothing to take and go;
    a missing source is a source of its own."""
    return take_mix(docs, mix_sources(docs))


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in training windows.  A missing or empty text
    is its end token alone."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
