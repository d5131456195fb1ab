"""Readers and writers: the bank's ';'-delimited text export reads back to the
same rows as Parquet, staged tables and exported CSV round-trip exactly, and a
stored column type that differs from the declared one is refused."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import end_of_day
from ledgerlens.plans import jobs
from ledgerlens.sources.bank import TEXT_FILES, SchemaMismatch, read_bank_tables, read_table
from ledgerlens.sources.schemas import BANK_TABLES
from ledgerlens.sources.stage import export_csv, stage_table

from .conftest import data_dir


def _same(a, b):
    assert a.schema == b.schema
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_text_export_reads_like_parquet(spark):
    src = data_dir("odd")
    out = tempfile.mkdtemp(prefix="asc-", dir="/tmp")
    parquet = read_bank_tables(spark, src)
    for name, df in parquet.items():
        (df.write.mode("overwrite").option("sep", ";").option("header", True)
         .option("nullValue", "").option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(os.path.join(out, f"{TEXT_FILES.get(name, name)}.asc")))
    text = read_bank_tables(spark, out, fmt="asc")
    assert set(text) == set(BANK_TABLES)
    for name in BANK_TABLES:
        # The text reader reads an empty field, quoted or not, as NULL.
        want = parquet[name].select(*[
            F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in parquet[name].schema.fields])
        assert text[name].exceptAll(want).count() == 0, name
        _same(text[name], want)


def test_staged_table_and_csv_round_trip(spark):
    df = read_table(spark, data_dir("sf0.01"), "loan")
    base = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    _same(stage_table(df, os.path.join(base, "loan"), cluster_by=("account_id",),
                      sort_by=("account_id",)), df)
    _same(export_csv(df, os.path.join(base, "loan_csv")), df)


def test_declared_types_are_enforced(spark):
    bad = tempfile.mkdtemp(prefix="bad-", dir="/tmp")
    loan = read_table(spark, data_dir("sf0.001"), "loan")
    loan.withColumn("duration", F.col("duration").cast("string")).write.parquet(
        os.path.join(bad, "loan.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, "loan")


@pytest.mark.parametrize("split_bytes", ["2000", "128m"])
def test_last_line_of_the_day_in_file_order(spark, split_bytes):
    folder = tempfile.mkdtemp(prefix="asc-", dir="/tmp")
    os.mkdir(os.path.join(folder, "trans.asc"))
    trans = read_table(spark, data_dir("sf0.001"), "trans").toPandas().sort_values(["date", "trans_id"], ascending=[True, False])
    trans = trans.head(900)
    for part, rows in enumerate((trans[:500], trans[500:501], trans[501:501], trans[501:])):
        rows.to_csv(os.path.join(folder, "trans.asc", f"part-{part}.csv"), sep=";", index=False)
    trans["line"] = range(1, 901)
    last = trans.groupby(["account_id", "date"]).tail(1)
    want = {(r.account_id, r.date): (r.line, r.trans_id, r.balance) for r in last.itertuples()}

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        by_file = jobs.file_order_balances(spark, folder)
        got = {(r.account_id, int(r.day.strftime("%y%m%d"))): (r.line, r.trans_id, r.closing_balance) for r in by_file.collect()}
        splits = read_table(spark, folder, "trans", fmt="asc", seq=True).select("seq.file", "seq.start").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == want
    assert splits > 10 if split_bytes == "2000" else splits == 3
    stored = read_table(spark, data_dir("sf0.001"), "trans", seq=True)
    assert end_of_day(stored, order="seq").count() == stored.select("account_id", "date").distinct().count()
