"""Result tables in versions.

Every write makes a version of its own and then publishes it as the current one:

* ``<path>/data/<id>``               -- the rows of a version
* ``<path>/published/<number>-<id>`` -- an empty file, made once the rows are complete

A reader takes the version with the highest number.  A run that stops halfway
publishes nothing, so the earlier version stays current, and results that still
read an earlier version keep working after a rerun.  Old versions are left to the
folder's own retention rule, as checkpoints are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_dir


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, path: str) -> list[str]:
    """The published versions of the table at ``path``, the current one last."""
    folder, files = _folder(spark, f"{path}/published")
    return sorted(entry.getPath().getName() for entry in files.listStatus(folder)) if files.exists(folder) else []


def version_path(spark: SparkSession, path: str, version: str | None = None) -> str:
    """Where the files of a version (default: the current one) lie."""
    published = versions(spark, path)
    if not published or version not in (None, *published):
        raise FileNotFoundError(f"{path} has no published version {version or ''}".rstrip())
    return f"{path}/data/{(version or published[-1]).partition('-')[2]}"


def read_version(spark: SparkSession, path: str, version: str | None = None) -> DataFrame:
    """The rows of a staged table as of ``version`` (default: the current one)."""
    return spark.read.parquet(version_path(spark, path, version))


def _publish(spark: SparkSession, path: str, version_id: str) -> None:
    number = int((versions(spark, path) or ["0-"])[-1].partition("-")[0]) + 1
    marker, files = _folder(spark, f"{path}/published/{number:09d}-{version_id}")
    files.create(marker, False).close()


def stage_table(df: DataFrame, path: str, cluster_by=(), sort_by=()) -> DataFrame:
    """Write ``df`` as the new current version of the Parquet table at ``path`` and
    return the rows as read back from that version.

    ``cluster_by`` hash-partitions the files by those keys and ``sort_by``
    orders rows inside each file, so readers that filter on the keys skip row
    groups by their statistics.
    """
    out = df
    if cluster_by:
        out = out.repartition(*cluster_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    version_id = uuid.uuid4().hex
    out.write.parquet(f"{path}/data/{version_id}")
    _publish(df.sparkSession, path, version_id)
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/data/{version_id}")


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept as Parquet in a fresh place in the shared
    folder, which takes far less room than a checkpoint."""
    path = f"{shared_dir(df.sparkSession)}/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new current version of a CSV export with a header row;
    NULL is an empty field.  Returns the rows read back with ``df``'s schema."""
    version_id = uuid.uuid4().hex
    df.write.option("header", True).option("nullValue", "").csv(f"{path}/data/{version_id}")
    _publish(df.sparkSession, path, version_id)
    return df.sparkSession.read.schema(df.schema).option("header", True).csv(f"{path}/data/{version_id}")
