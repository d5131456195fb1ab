"""Jobs over tables that are read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path
from ..sources.schemas import BANK_SCHEMAS
from ..sources.stage import read_version
from ..streaming.overdrafts import watch_overdrafts


def overdraft_watch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the list of overdrawn spells up to date with all postings delivered so
    far.  A further run reads only what arrived since."""
    # A pattern may match a folder of files or a single file; a plain path only a folder.
    postings = spark.readStream.schema(BANK_SCHEMAS["trans"]).parquet(f"{data_dir}/{{trans}}.parquet")
    table = table_path(spark, "overdrafts", data_dir)
    watch_overdrafts(postings, table, table_path(spark, "overdrafts_progress", data_dir), availableNow=True).awaitTermination()
    return read_version(spark, table)
