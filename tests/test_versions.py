"""Staged tables keep their earlier versions, whatever a later run does."""

import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerlens.plans import jobs
from ledgerlens.session import table_path
from ledgerlens.sources.stage import export_csv, read_version, stage_table, versions

from .conftest import data_dir


def numbers(df):
    return sorted(row.id for row in df.collect())


def test_a_rerun_publishes_a_new_version(spark):
    path = f"{tempfile.mkdtemp(prefix='staged-', dir='/tmp')}/table"
    assert versions(spark, path) == []
    with pytest.raises(FileNotFoundError):
        read_version(spark, path)
    first = stage_table(spark.range(5), path)
    second = stage_table(spark.range(3), path)
    assert numbers(first) == [0, 1, 2, 3, 4] and numbers(second) == [0, 1, 2]
    old, new = versions(spark, path)
    assert numbers(read_version(spark, path, old)) == numbers(first)
    assert numbers(read_version(spark, path)) == numbers(read_version(spark, path, new)) == numbers(second)
    with pytest.raises(FileNotFoundError):
        read_version(spark, path, "000000001-unknown")
    for i in range(9):
        stage_table(spark.range(i), path)
    assert numbers(read_version(spark, path)) == list(range(8))      # the eleventh version comes after the second


def test_a_stopped_run_leaves_the_current_version(spark):
    path = f"{tempfile.mkdtemp(prefix='staged-', dir='/tmp')}/table"
    stage_table(spark.range(5), path)
    stops = spark.range(100).where(F.when(F.col("id") == 77, F.raise_error(F.lit("stopped"))).otherwise(True))
    for write in (stage_table, export_csv):
        with pytest.raises(PySparkException):
            write(stops, path)
    assert len(versions(spark, path)) == 1
    assert numbers(read_version(spark, path)) == [0, 1, 2, 3, 4]


def test_jobs_leave_earlier_results_readable(spark):
    folder = data_dir("sf0.001")
    for job in (jobs.monthly_panel_job, jobs.model_features_job):
        first = job(spark, folder)
        rows = first.count()
        again = job(spark, folder)
        assert first.count() == again.count() == rows > 0
        assert first.exceptAll(again).isEmpty()
    assert len(versions(spark, table_path(spark, "monthly_panel", folder))) >= 2
