"""Reports: table health, account descriptions, cohorts and histograms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .monthly import MONTHLY_METRICS
from .spread import spread

# Child table -> [(reference column, parent table, parent key)].
REFERENCES = {
    "trans": [("account_id", "account", "account_id")],
    "loan": [("account_id", "account", "account_id")],
    "standing_order": [("account_id", "account", "account_id")],
    "disp": [("client_id", "client", "client_id"), ("account_id", "account", "account_id")],
    "card": [("disp_id", "disp", "disp_id")],
    "account": [("district_id", "district", "A1")],
    "client": [("district_id", "district", "A1")],
    "district": [],
}


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows stored per table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _orphans(name: str, df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    refs = REFERENCES.get(name, [])
    if not refs:
        return df.agg(F.lit(0).cast("long").alias("orphan_rows"))
    # One row per combination of references, so that a much used parent is no hot key.
    rows = df.groupBy(*[col for col, _, _ in refs]).agg(F.count("*").alias("_n"))
    missing = []
    for i, (col, parent, key) in enumerate(refs):
        flag = f"_p{i}"
        keys = (tables[parent].select(F.col(key).alias(f"_k{i}")).where(F.col(f"_k{i}").isNotNull())
                .distinct().withColumn(flag, F.lit(True)))
        rows = rows.join(keys, F.col(col) == F.col(f"_k{i}"), "left")
        missing.append(F.col(flag).isNull())
    orphans = F.sum(F.when(reduce(lambda a, b: a | b, missing), F.col("_n")))
    return rows.agg(F.coalesce(orphans, F.lit(0)).alias("orphan_rows"))


def validate_bank_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct keys (first column), repeated whole rows and
    rows whose reference finds no parent (a NULL reference finds none; a row
    with two missing parents counts once).  Nothing is changed or dropped."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        stats = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys"))
        distinct_rows = spread(df, *df.columns).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        orphans = _orphans(name, df, tables)
        one = (stats.withColumn("_j", F.lit(1))
               .join(distinct_rows.withColumn("_j", F.lit(1)), "_j")
               .join(orphans.withColumn("_j", F.lit(1)), "_j"))
        parts.append(one.select(F.lit(name).alias("table"), "rows", "distinct_keys",
                                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                                F.col("orphan_rows").cast("long").alias("orphan_rows")))
    return reduce(DataFrame.unionByName, parts)


def distinct_accounts(trans: DataFrame, loan: DataFrame) -> DataFrame:
    """Distinct accounts in the ledger, among borrowers and per loan status."""
    s = F.upper(F.trim("status"))
    ledger = trans.agg(F.count_distinct("account_id").alias("accounts")).select(
        F.lit("ledger").alias("group"), "accounts")
    borrowers = loan.agg(F.count_distinct("account_id").alias("accounts")).select(
        F.lit("borrowers").alias("group"), "accounts")
    per = reduce(DataFrame.unionByName, [
        loan.agg(F.count_distinct(F.when(s == st, F.col("account_id"))).alias("accounts"))
        .select(F.lit(st).alias("group"), "accounts") for st in ("A", "B", "C", "D")])
    return ledger.unionByName(borrowers).unionByName(per)


def long_panel(panel: DataFrame, metrics=MONTHLY_METRICS) -> DataFrame:
    """``(account_id, month_end, metric, value)``; counts become doubles."""
    cols = [F.col(m).cast("double").alias(m) for m in metrics]
    wide = panel.select("account_id", "month_end", *cols)
    return wide.unpivot(["account_id", "month_end"], list(metrics), "metric", "value")


def account_summary(panel: DataFrame, metrics=MONTHLY_METRICS) -> DataFrame:
    """Per account and metric over its months with a value: n, mean, sample std,
    min, exact quartiles (linear interpolation) and max."""
    v = F.col("value")
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = long_panel(panel, metrics).groupBy("account_id", "metric").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), q.alias("_q"), F.max(v).alias("max"))
    return agg.select("account_id", "metric", "n", "mean", "std", "min",
                      F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"), "max")


def flatten_summary(summary: DataFrame) -> DataFrame:
    """One row per account, a column ``{metric}_{stat}`` per metric and statistic."""
    stats = ["n", "mean", "std", "min", "p25", "p50", "p75", "max"]
    cells = [F.max(F.when(F.col("metric") == m, F.col(s))).alias(f"{m}_{s}")
             for m in MONTHLY_METRICS for s in stats]
    return summary.groupBy("account_id").agg(*cells)


def cohort_monthly(panel: DataFrame, accounts: DataFrame, skip: int = 6,
                   metrics=MONTHLY_METRICS) -> DataFrame:
    """Per calendar month and metric over a cohort of accounts, after dropping
    each account's first ``skip`` panel months.

    ``accounts`` is the number of cohort accounts with the month; ``mean`` is
    the sum of non-NULL values / accounts and ``std`` the root of the summed
    squared deviations of non-NULL values / accounts.  With n values of mean a
    and population variance v, the squared deviations from m add up to
    n·v + n·(a - m)², so one map-side-combined pass is enough."""
    cohort = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    rows = panel.join(cohort, "account_id", "left_semi")
    w = Window.partitionBy("account_id").orderBy("month_end")
    rows = rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") > skip).drop("_n")
    groups = long_panel(rows, metrics).groupBy("month_end", "metric").agg(
        F.count("*").alias("accounts"), F.count("value").alias("_n"), F.avg("value").alias("_a"),
        F.var_pop("value").alias("_v"))
    mean = F.coalesce(F.col("_n") * F.col("_a") / F.col("accounts"), F.lit(0.0))
    apart = F.col("_a") - F.col("mean")
    squares = F.coalesce(F.col("_n") * (F.col("_v") + apart * apart), F.lit(0.0))
    return groups.withColumn("mean", mean).select(
        "month_end", "metric", "accounts", "mean", F.sqrt(squares / F.col("accounts")).alias("std"))


def account_statement(panel: DataFrame, accounts: DataFrame, cohort: DataFrame) -> DataFrame:
    """Chosen accounts' monthly band, flows and counts beside the cohort means
    of ``balance_avg`` and ``savings`` for the same month."""
    chosen = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    c = cohort.where(F.col("metric").isin("balance_avg", "savings")).groupBy("month_end").agg(
        F.max(F.when(F.col("metric") == "balance_avg", F.col("mean"))).alias("cohort_balance_avg"),
        F.max(F.when(F.col("metric") == "savings", F.col("mean"))).alias("cohort_savings"))
    rows = panel.join(chosen, "account_id", "left_semi")
    return (rows.join(c, "month_end", "left")
            .select("account_id", "month_end", "balance_min", "balance_max", "balance_avg",
                    "pos_sum", "neg_sum", "savings", "pos_count", "neg_count",
                    "cohort_balance_avg", "cohort_savings"))


def fixed_histogram(spark: SparkSession, values: DataFrame, column: str, lower: float,
                    width: float, bins: int) -> DataFrame:
    """Counts in ``bins`` equal bins starting at ``lower``; bin b covers
    ``[lower + (b-1)·width, lower + b·width)``, the last one also its upper
    edge; values outside are dropped; empty bins are emitted."""
    upper = lower + bins * width
    v = F.col(column)
    b = F.least(F.floor((v - F.lit(lower)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counted = (values.where(v.isNotNull() & (v >= lower) & (v <= upper))
               .groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counted, "bin", "left")
    return out.select("bin",
                      (F.lit(lower) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                      (F.lit(lower) + F.col("bin") * F.lit(width)).alias("upper"),
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def range_histogram(spark: SparkSession, values: DataFrame, column: str, bins: int,
                    group_cols=()) -> DataFrame:
    """Counts in ``bins`` equal bins over each group's own minimum..maximum
    (widened by 0.5 each side when they are equal); the last bin includes the
    maximum; NULL values are ignored; groups without values give no rows.

    The groups must be few, such as the populations and statistics of a report: their
    ranges are sent to every task, so that no group's rows have to meet."""
    v = F.col(column)
    vals = values.where(v.isNotNull())
    g = list(group_cols)
    ranges = vals.groupBy(*g).agg(F.min(v).alias("_lo"), F.max(v).alias("_hi")) if g else \
        vals.agg(F.min(v).alias("_lo"), F.max(v).alias("_hi")).where(F.col("_lo").isNotNull())
    same = F.col("_lo") == F.col("_hi")
    ranges = ranges.select(*g, F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
                           F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"))
    ranges = ranges.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    keyed = vals.withColumn("_j", F.lit(1))
    b = F.least(F.floor((v - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins))
    counted = (keyed.join(F.broadcast(ranges.withColumn("_j", F.lit(1))), [*g, "_j"])
               .groupBy(*g, b.alias("bin")).agg(F.count(F.lit(1)).alias("rows")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"),
                                           F.lit(1).alias("_j"))
    shells = ranges.withColumn("_j", F.lit(1)).join(F.broadcast(grid), "_j").drop("_j")
    out = shells.join(counted, [*g, "bin"], "left")
    return out.select(*g, "bin",
                      (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
                      F.when(F.col("bin") == bins, F.col("_hi"))
                       .otherwise(F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
