"""The list of overdrawn spells while postings arrive in parts, out of order and twice."""

import os
import tempfile

import duckdb

from ledgerlens.plans import expected_sql
from ledgerlens.sources.schemas import BANK_SCHEMAS
from ledgerlens.sources.stage import read_version, versions
from ledgerlens.streaming.overdrafts import watch_overdrafts

from .conftest import data_dir
from .helpers import assert_same, spark_rows


def test_current_after_every_delivery(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    arrived, table, progress = (os.path.join(base, name) for name in ("arrived", "table", "progress"))
    os.mkdir(arrived)
    con = duckdb.connect()
    con.execute(f"CREATE TABLE postings AS SELECT * FROM '{data_dir('sf0.001')}/trans.parquet'")
    # Made-up deliveries: parts by id in an odd order, the second one repeated within the last.
    for part, rows in enumerate(["trans_id % 3 = 2", "trans_id % 3 = 0", "trans_id % 3 <> 2"]):
        con.execute(f"COPY (SELECT * FROM postings WHERE {rows} ORDER BY hash(trans_id)) TO '{arrived}/{part}.parquet'")
        stream = spark.readStream.schema(BANK_SCHEMAS["trans"]).parquet(arrived)
        watch_overdrafts(stream, table, progress, availableNow=True).awaitTermination()
        con.execute(f"CREATE OR REPLACE VIEW trans AS SELECT * FROM '{arrived}/*.parquet'")
        want = con.execute(expected_sql("overdraft_watch_job")).df()
        assert len(want) > 0
        assert_same(spark_rows(read_version(spark, table)), want, key=["account_id", "first_day"])
    watch_overdrafts(stream, table, progress, availableNow=True).awaitTermination()      # nothing new
    assert len(versions(spark, table)) == 3
