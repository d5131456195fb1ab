"""Distributed row positions within a few large groups.

``row_number()`` over a window partitioned by a handful of groups (a class
label, a fold) would put each group in a single task.  Instead the sort key is
cut into value ranges at approximate quantiles, rows are counted per
``(group, range)``, the small table of counts becomes running offsets, and
rows are numbered inside their range only.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_position(df: DataFrame, order_col: str, tiebreak_col: str, group_cols=(),
                 ranges: int = 64, out: str = "pos") -> DataFrame:
    """Add ``out``: 0-based position of each row within its group, ordered by
    ``(order_col, tiebreak_col)`` (the pair must be unique within a group)."""
    g = list(group_cols)
    cuts = df.approxQuantile(order_col, [i / ranges for i in range(1, ranges)], 0.001)
    cuts = sorted({float(c) for c in cuts if c is not None}) or [0.0]
    splits = [float("-inf")] + cuts + [float("inf")]
    keyed = df.withColumn("_okey", F.col(order_col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_okey", outputCol="_range",
                          handleInvalid="keep").transform(keyed)
    counts = bucketed.groupBy(*g, "_range").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*g, "_range",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    joined = bucketed.join(offsets, [*g, "_range"])
    inner = Window.partitionBy(*g, "_range").orderBy(order_col, tiebreak_col)
    return (joined.withColumn(out, F.col("_offset") + F.row_number().over(inner) - 1)
            .drop("_okey", "_range", "_offset"))


def running_sums(df: DataFrame, order_col: str, sum_cols, group_cols=(),
                 ranges: int = 64) -> DataFrame:
    """Add ``cum_<c>`` for each of ``sum_cols``: the sum of ``c`` over rows of
    the group whose ``order_col`` is at most this row's (``order_col`` must be
    unique within a group, e.g. after aggregating ties).  Same range-cut
    scheme as ``row_position``."""
    g = list(group_cols)
    cuts = df.approxQuantile(order_col, [i / ranges for i in range(1, ranges)], 0.001)
    cuts = sorted({float(c) for c in cuts if c is not None}) or [0.0]
    splits = [float("-inf")] + cuts + [float("inf")]
    keyed = df.withColumn("_okey", F.col(order_col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_okey", outputCol="_range",
                          handleInvalid="keep").transform(keyed)
    totals = bucketed.groupBy(*g, "_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*g, "_range", *[
        F.coalesce(F.sum(f"_t_{c}").over(w), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    joined = bucketed.join(offsets, [*g, "_range"])
    inner = (Window.partitionBy(*g, "_range").orderBy(order_col)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for c in sum_cols:
        joined = joined.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.sum(c).over(inner))
    return joined.drop("_okey", "_range", *[f"_o_{c}" for c in sum_cols])
