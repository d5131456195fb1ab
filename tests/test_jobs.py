"""Jobs and feature queries against values worked out from the SQL statements of
their inputs, with pandas."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerlens.operators.features import feature_names
from ledgerlens.operators.monthly import FLOW_METRICS, LAG_METRICS, MONTHLY_METRICS
from ledgerlens.plans import expected_sql, jobs, ledger, models, recurring, reports

from .conftest import data_dir
from .helpers import assert_same, duck, spark_rows

SCALES = ["sf0.01", "odd"]
BANK = ["trans", "account", "disp", "client", "district", "card", "loan"]


def stated(name, scale):
    return duck(data_dir(scale), expected_sql(name))


def expected_features(scale):
    profile = stated("client_profile_job", scale)
    rows = profile[(profile.has_loan == 1) & profile.status2.notna()].copy()
    days = pd.to_datetime(rows.loan_date) - pd.to_datetime(rows.birthdate)
    rows["age"], rows["permonth"], rows["class"] = days.dt.days / 365, rows.amount / rows.duration, rows.status2
    lags = stated("months_before", scale)
    for k in (1, 2, 3):
        month = lags[lags.k == k].set_index("loan_id")
        for metric in LAG_METRICS:
            values = month[metric].fillna(0) if metric in FLOW_METRICS else month[metric]
            rows[f"{metric}_{k}mb"] = rows.loan_id.map(values)
    return rows[["loan_id", *feature_names(), "class"]]


@pytest.mark.parametrize("scale", SCALES)
def test_reports_built_on_the_panel(spark, scale):
    summary = stated("account_summary", scale)
    wide = summary.pivot(index="account_id", columns="metric", values=["n", "mean", "std", "min", "p25", "p50", "p75", "max"])
    wide.columns = [f"{metric}_{stat}" for stat, metric in wide.columns]
    got = spark_rows(reports.flatten_summary_query(spark, data_dir(scale)))
    assert len(got.columns) == 1 + 8 * len(MONTHLY_METRICS)
    assert_same(got, wide.reset_index(), key=["account_id"])

    loan = duck(data_dir(scale), "SELECT account_id, upper(trim(status)) AS status FROM loan")
    panel = stated("monthly_stats", scale)
    cohort = stated("cohort_monthly", scale)
    want = panel[panel.account_id.isin(loan[loan.status == "B"].account_id)].copy()
    for metric in ("balance_avg", "savings"):
        want[f"cohort_{metric}"] = want.month_end.map(cohort[cohort.metric == metric].set_index("month_end")["mean"])
    columns = ["account_id", "month_end", "balance_min", "balance_max", "balance_avg", "pos_sum", "neg_sum", "savings",
               "pos_count", "neg_count", "cohort_balance_avg", "cohort_savings"]
    assert_same(spark_rows(reports.account_statement_query(spark, data_dir(scale))), want[columns],
                key=["account_id", "month_end"])

    balance = summary[summary.metric == "balance_avg"].set_index("account_id")
    got = spark_rows(reports.compare_distributions_query(spark, data_dir(scale))).set_index(["population", "stat", "bin"])
    for population, statuses in (("good", "AC"), ("bad", "BD")):
        accounts = loan[loan.status.isin(list(statuses))].account_id.unique()
        for stat in ("mean", "std"):
            values = balance.loc[balance.index.isin(accounts), stat].dropna().astype(float)
            counts, edges = np.histogram(values, bins=100)
            bins = got.sort_index().loc[(population, stat)]
            np.testing.assert_allclose(bins.lower, edges[:-1], rtol=1e-9, atol=1e-6)
            assert bins.accounts.tolist() == counts.tolist()


@pytest.mark.parametrize("scale", SCALES)
def test_arrears(spark, scale):
    loan = duck(data_dir(scale), "SELECT account_id, 1900*12 + date//10000*12 + date//100%100 - 1 AS start, duration, payments FROM loan")
    posted = duck(data_dir(scale), """
        SELECT account_id, month, sum(paid) AS paid FROM (
            SELECT DISTINCT ON (trans_id) account_id, 1900*12 + date//10000*12 + date//100%100 - 1 AS month,
                CASE WHEN upper(trim(k_symbol)) <> 'UVER' OR k_symbol IS NULL THEN 0
                     WHEN upper(trim(type)) = 'PRIJEM' THEN -amount ELSE amount END AS paid FROM trans)
        GROUP BY ALL""")
    paid = posted.set_index(["account_id", "month"]).paid.to_dict()
    want = []
    for account, loans in loan.groupby("account_id"):
        arrears = 0.0
        for month in range(loans.start.min() + 1, posted.month.max() + 1):
            due = loans.payments[(month > loans.start) & (month <= loans.start + loans.duration)].sum()
            arrears += due - paid.get((account, month), 0)
            end = pd.Timestamp(month // 12, month % 12 + 1, 1) + pd.offsets.MonthEnd(0)
            want.append((account, end.date(), round(due, 2), round(paid.get((account, month), 0), 2), round(arrears, 2)))
    want = pd.DataFrame(want, columns=["account_id", "month_end", "due", "paid", "arrears"])
    assert_same(spark_rows(jobs.loan_arrears_job(spark, data_dir(scale))), want, key=["account_id", "month_end"])


def changed_copy(spark, **changes):
    """The sample tables in a new folder, with columns of trans replaced."""
    folder = tempfile.mkdtemp(prefix="bank-", dir="/tmp")
    for name in BANK:
        df = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        (df.withColumns(changes) if name == "trans" else df).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("column", ["type", "operation", "k_symbol"])
def test_unknown_code_fails_the_panel_job(spark, column):
    made_up = F.when(F.col("trans_id") % 50 == 0, "NO SUCH CODE").otherwise(F.col(column))
    with pytest.raises(PySparkException):
        jobs.monthly_panel_job(spark, changed_copy(spark, **{column: made_up}))


def test_earlier_results_stay_readable(spark):
    rows = recurring.recurring_rows_query(spark, data_dir())
    panel = recurring.monthly_stats_extended_query(spark, data_dir())
    assert rows.count() > 0 and panel.count() > 0
    other = changed_copy(spark, amount=F.col("amount") * 2)
    first, second = (jobs.monthly_panel_job(spark, folder) for folder in (data_dir("sf0.001"), other))
    assert second.agg(F.sum("pos_sum")).first()[0] == pytest.approx(2 * first.agg(F.sum("pos_sum")).first()[0])


def test_postings_move_once_and_instalments_are_chosen_first(spark):
    def exchanges(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line], plan

    moved, _ = exchanges(ledger.monthly_stats_query(spark, data_dir()))
    assert len(moved) == 2 and "date" in moved[1] and "date" not in moved[0].replace("update", "")
    _, plan = exchanges(ledger.loan_payments_query(spark, data_dir()))
    below = plan[plan.index("Exchange hashpartitioning"):].splitlines()
    assert any("Filter" in line and "UVER" in line for line in below)
