from ledgerlens.operators.monthly import PANEL_COLUMNS
from ledgerlens.plans import expected_sql
from ledgerlens.plans import ledger as P

from .conftest import data_dir
from .helpers import assert_same, duck, spark_rows


def test_monthly_stats_matches_daily_oracle(spark):
    d = data_dir("sf0.01")
    got = spark_rows(P.monthly_stats_query(spark, d))
    want = duck(d, expected_sql("monthly_stats"))
    assert tuple(got.columns) == PANEL_COLUMNS
    assert_same(got, want, key=["account_id", "month_end"])


def test_monthly_stats_on_odd_rows(spark):
    d = data_dir("odd")
    got = spark_rows(P.monthly_stats_query(spark, d))
    want = duck(d, expected_sql("monthly_stats"))
    assert_same(got, want, key=["account_id", "month_end"])
