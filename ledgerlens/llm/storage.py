"""Reading of corpus tables and durable intermediate results."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder that holds one Parquet table per name."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once into the shared folder and return the stored rows.

    Later steps then read the table instead of repeating the work, and an
    executor lost meanwhile costs nothing.  Each call writes a folder of its
    own, so results that still read an earlier one keep working; the shared
    folder's retention rule removes them, as it does checkpoints.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``rows`` rows, so that what a task derives from the
    texts of one batch stays small."""
    for batch in batches:
        for start in range(0, max(batch.num_rows, 1), rows):
            yield batch.slice(start, rows)


def probably_in(rows: DataFrame, wanted: DataFrame, key: str, buckets: int = 2048) -> DataFrame:
    """``rows`` without most of those whose ``key`` (a hash) isn't in ``wanted``.

    A join with few wanted keys then moves few of the large rows.  The keys set
    bits of a bitmap with 32,768 bits per bucket, which is 8 MB at most and is
    broadcast.  Every row with a wanted key stays.
    """
    bit = F.pmod(F.col(key), F.lit(buckets * 32_768)) + 1
    bitmaps = wanted.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(bit) == F.col("bucket")) \
        .where(F.getbit(byte, (place % 8).cast("int")) == 1).select(rows.columns)
