"""Readers for the bank's export tables.

Parquet is the storage format of record; the bank's original ``;``-delimited
text export (one ``.asc`` file per table with a header row) is read with the
same declared schemas.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from .schemas import BANK_SCHEMAS, BANK_TABLES


#: Names of the bank's text files that differ from the table's.
TEXT_FILES = {"standing_order": "order"}


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column types."""


def _check_parquet_schema(spark: SparkSession, path: str, name: str) -> None:
    # Only the footers are read here; no data is scanned.
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in BANK_SCHEMAS[name].fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: column {field.name} is missing in {path}")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}.{field.name}: stored as {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def _with_seq(rows: DataFrame) -> DataFrame:
    """Add ``seq``.  A task reads the rows of a split in order, so a number that
    grows within the task orders them."""
    return rows.select("*", F.struct(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row")).alias("seq"))


def read_table(spark: SparkSession, directory: str, name: str, fmt: str = "parquet",
               check: bool = True, seq: bool = False) -> DataFrame:
    """Read one bank table with its declared schema.

    ``fmt='parquet'`` reads ``<directory>/<name>.parquet`` and, with ``check``,
    fails when a stored column type differs from the declared one.
    ``fmt='asc'`` reads the bank's ``;``-delimited text export
    ``<directory>/<name>.asc`` (``order.asc`` for standing orders) and fails on the first malformed row; an empty
    field, quoted or not, is read as NULL (surrounding spaces are kept, so a
    purpose of one space stays one space).

    With ``seq``, a column of that name orders the rows as the files hold them: by
    file name, start of the split in the file, and row.  Its values belong to one
    reading, so store the rows before comparing or counting them twice.
    """
    schema = BANK_SCHEMAS[name]
    if fmt == "parquet":
        path = os.path.join(directory, f"{name}.parquet")
        if check:
            _check_parquet_schema(spark, path, name)
        rows = spark.read.schema(schema).parquet(path)
        return _with_seq(rows) if seq else rows
    if fmt == "asc":
        path = os.path.join(directory, f"{TEXT_FILES.get(name, name)}.asc")
        rows = spark.read.csv(path, sep=";", header=True, schema=schema, mode="FAILFAST",
                              quote='"', escape='"', ignoreLeadingWhiteSpace=False,
                              ignoreTrailingWhiteSpace=False)
        return _with_seq(rows) if seq else rows
    raise ValueError(f"unknown format {fmt!r}")


def read_bank_tables(spark: SparkSession, directory: str, names=BANK_TABLES,
                     fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several bank tables; returns ``{name: DataFrame}``."""
    return {name: read_table(spark, directory, name, fmt) for name in names}


def line_numbers(rows: DataFrame, loaded: DataFrame) -> DataFrame:
    """Add ``line`` to ``rows``: the place of their ``seq`` among all rows of
    ``loaded``, from 1.  ``loaded`` is the stored table that ``rows`` come from."""
    splits = loaded.groupBy("seq.file", "seq.start").agg(F.count("*").alias("n"), F.min("seq.row").alias("first"))

    def rows_before(column: str, window) -> F.Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # One row per file; whoever reads the table has listed them all.
    files = splits.groupBy("file").agg(F.sum("n").alias("n")) \
        .select("file", rows_before("n", Window.orderBy("file")).alias("earlier"))
    places = splits.withColumn("offset", rows_before("n", Window.partitionBy("file").orderBy("start")) - F.col("first")) \
        .join(files, "file").select("file", "start", (F.col("offset") + F.col("earlier") + 1).alias("offset"))
    return rows.join(places, (F.col("seq.file") == F.col("file")) & (F.col("seq.start") == F.col("start"))) \
        .select(*rows.columns, (F.col("seq.row") + F.col("offset")).alias("line"))


def describe_columns(name: str, df: DataFrame) -> DataFrame:
    """Per column of a table: its text ``file``, ``type``, ``rows``, ``filled``
    rows and ``distinct_values``.  Equal values are counted together first, so
    one that fills a column is no hot key; each column is read by itself, so that
    a task holds the values of one."""
    def described(field: StructField) -> DataFrame:
        value = F.col(field.name)
        values = df.groupBy((value.cast("string") if field.dataType == DoubleType() else value).alias("value")) \
            .agg(F.count("*").alias("n"))
        filled = F.sum(F.when(F.col("value").isNotNull(), F.col("n")))
        return values.agg(
            F.lit(name).alias("table"), F.lit(field.name).alias("column"),
            F.lit(f"{TEXT_FILES.get(name, name)}.asc").alias("file"), F.lit(field.dataType.simpleString()).alias("type"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(filled, F.lit(0)).alias("filled"),
            F.count("value").alias("distinct_values"))

    return reduce(DataFrame.unionByName, map(described, df.schema))
