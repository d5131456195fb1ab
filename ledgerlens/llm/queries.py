"""Corpus operators applied to the tables of a folder.

Each function takes ``(spark, data_dir)`` and returns the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.credentials import KINDS, MENTION, find_secrets, spans_as_text
from ledgerlens.llm.html_text import extract_main_text
from ledgerlens.llm.lexical import rank_documents
from ledgerlens.llm.licenses import scan_licenses
from ledgerlens.llm.lines import remove_repeated_runs
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.near_dup import near_duplicate_vectors
from ledgerlens.llm.neighbours import nearest_neighbours
from ledgerlens.llm.ngram_join import ngram_components
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality import fit_quality_model, quality_score
from ledgerlens.llm.storage import read_table
from ledgerlens.llm.wordpiece import count_tokens

#: A document counts as good from this probability on.
GOOD_FROM = 0.3


def is_held_out(doc_id):
    """Every fifth document, by the checksum of its id, is kept from training."""
    checksum = F.crc32(doc_id.cast("string").cast("binary"))
    return F.coalesce(checksum % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality per document, learned from the labelled
    documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    model = fit_quality_model(docs, labels)
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                       quality_score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the runs of 50 words or more that an earlier place in
    the corpus already has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_runs(docs)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the group that links of at least 80% of equal word
    5-grams put them in."""
    return ngram_components(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document in a mix of one and a half times the corpus, with
    the sources weighted 3, 1, 2 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("row_key")


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training windows of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors with the group that links of a cosine of 0.95 or more put them in."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    return count_tokens(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents are, or that their lines name."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each kind, their places, a digest of
    the places that the patterns alone find, and how many look live."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    by_kind = [F.expr(f"CAST(size(filter(secrets, s -> s.kind = {i})) AS long)").alias(f"n_{kind}")
               for i, kind in enumerate(KINDS) if i != MENTION]
    return found.select(
        "doc_id", *by_kind, F.sha2(spans_as_text(f"filter(secrets, s -> s.kind <> {MENTION})"), 256).alias("base_sha256"),
        spans_as_text("secrets").alias("spans"), F.size("live").cast("long").alias("n_live"))
