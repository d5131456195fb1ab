"""What a task holds doesn't grow with the tables."""

import pytest

from ledgerlens.operators import spread
from ledgerlens.plans import features as FE
from ledgerlens.plans import jobs as JB
from ledgerlens.plans import ledger as LG
from ledgerlens.plans import recurring as RC
from ledgerlens.plans import reports as RP
from ledgerlens.sources.bank import describe_columns, read_table

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    LG.calendar_parts_query,
    LG.end_of_day_query,
    LG.daily_balance_query,
    LG.monthly_balance_query,
    RP.account_summary_query,
    RP.flatten_summary_query,
    FE.panel_of,
    LG.monthly_stats_query,
    RP.validate_bank_tables_query,
], ids=lambda query: query.__name__)
def test_more_postings_get_more_tasks(spark, monkeypatch, query):
    size = spread.input_bytes(read_table(spark, data_dir("sf0.01"), "trans"))
    monkeypatch.setattr(spread, "TASK_BYTES", size // 23)
    parts = -(-size // (size // 23))
    assert f", {parts})" in _plan(query(spark, data_dir("sf0.01")))


@pytest.mark.parametrize("job", [
    JB.panel_revisions_job,
    JB.monthly_panel_job,
], ids=lambda job: job.__name__)
def test_jobs_deal_postings_by_volume(spark, monkeypatch, job):
    size = spread.input_bytes(read_table(spark, data_dir("sf0.01"), "trans"))
    monkeypatch.setattr(spread, "TASK_BYTES", size // 23)
    monkeypatch.setattr(JB, "stage_table", lambda df, *_, **__: df)
    assert f", {-(-size // (size // 23))})" in _plan(job(spark, data_dir("sf0.01")))


def test_columns_are_described_without_a_row_per_value(spark):
    table = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    described = describe_columns("loan", table)
    assert "Expand" not in _plan(described)
    assert [tuple(row)[4:] for row in described.orderBy("column").collect()] == [(2, 2, 2), (2, 1, 1)]


def test_recurring_panel_is_worked_out_once(spark):
    plan = _plan(RC.monthly_stats_extended_query(spark, data_dir("sf0.01")))
    assert plan.count("Window") <= 1
