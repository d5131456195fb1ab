"""Plan shape of the ledger pipeline and properties of the monthly panel.

The ledger and panel queries must stay inside the JVM (no Python UDF), never
build a Cartesian product, never run a window without a partition key (which
would put every row in one task), and read only the columns they use."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.monthly import PANEL_COLUMNS
from ledgerlens.plans import features as FE
from ledgerlens.plans import ledger as LG
from ledgerlens.plans import recurring as RC
from ledgerlens.plans import reports as RP

from .conftest import data_dir

LEDGER_QUERIES = {
    "normalize_ledger": LG.normalize_ledger_query,
    "end_of_day": LG.end_of_day_query,
    "daily_balance": LG.daily_balance_query,
    "monthly_stats": LG.monthly_stats_query,
    "recurring_rows": RC.recurring_rows_query,
    "monthly_stats_extended": RC.monthly_stats_extended_query,
    "account_summary": RP.account_summary_query,
    "months_before": FE.months_before_query,
    "feature_table": FE.feature_table_query,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(LEDGER_QUERIES))
def test_plan_stays_in_the_jvm_and_partitioned(spark, name):
    plan = _plan(LEDGER_QUERIES[name](spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)
    single = [ln for ln in plan.splitlines() if "Exchange SinglePartition" in ln]
    assert not single, (name, single)


def test_panel_scan_reads_only_used_columns(spark):
    plan = _plan(LG.monthly_stats_query(spark, data_dir("sf0.01")))
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln]
    assert scans
    for ln in scans:
        schema = ln.split("ReadSchema: ", 1)[1]
        for unused in ("bank:", "account:", "k_symbol:", "operation:"):
            assert unused not in schema, ln


@pytest.fixture(scope="module")
def panel(spark):
    return LG.monthly_stats_query(spark, data_dir("sf0.01")).toPandas()


def test_panel_months_are_contiguous(panel):
    assert tuple(panel.columns) == PANEL_COLUMNS
    for _, rows in panel.groupby("account_id"):
        ends = rows.month_end.sort_values().reset_index(drop=True)
        months = ends.map(lambda d: d.year * 12 + d.month)
        assert (months.diff().dropna() == 1).all()


def test_balance_band_is_ordered(panel):
    ok = panel.dropna(subset=["balance_min", "balance_avg", "balance_max"])
    assert len(ok) == len(panel)
    tol = 1e-6
    assert (ok.balance_min <= ok.balance_avg + tol).all()
    assert (ok.balance_avg <= ok.balance_max + tol).all()


def test_savings_sum_to_signed_amounts(spark, panel):
    ledger = LG.ledger_of(spark, data_dir("sf0.01"))
    want = ledger.groupBy("account_id").agg(F.sum("amount2").alias("s")).toPandas()
    got = panel.groupby("account_id").savings.sum()
    merged = want.set_index("account_id").join(got)
    assert len(merged) == panel.account_id.nunique()
    assert ((merged.s - merged.savings).abs() <= 1e-6 * (1 + merged.s.abs())).all()


def test_repartitioning_the_input_changes_nothing(spark):
    from ledgerlens.operators.ledger import normalize_ledger
    from ledgerlens.operators.monthly import monthly_stats
    trans = LG.trans_of(spark, data_dir("odd"))
    a = monthly_stats(normalize_ledger(trans)).toPandas()
    b = monthly_stats(normalize_ledger(trans.repartition(13, "trans_id"))).toPandas()
    key = ["account_id", "month_end"]
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)
    assert a.equals(b) or ((a.drop(columns=key) - b.drop(columns=key)).abs().max().max() < 1e-9)


def test_tuple_matches_are_a_subset_of_column_matches(spark):
    from ledgerlens.operators import recurring as R
    ledger = LG.ledger_of(spark, data_dir("sf0.01"))
    sig = R.recurring_adaptive(ledger)
    cols = R.recurring_rows(ledger, sig, "columns").select("trans_id")
    tup = R.recurring_rows(ledger, sig, "tuple").select("trans_id")
    assert tup.count() > 0
    assert tup.subtract(cols).count() == 0
