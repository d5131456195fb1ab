"""Cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordinal import row_position


def kfold(df: DataFrame, k: int = 4, repeats: int = 1, seed: int = 0,
          id_col: str = "loan_id") -> DataFrame:
    """Shuffled folds, redrawn for each repeat.

    Rows are ordered by a seeded hash of ``(seed, repeat, id)`` and dealt out
    in turn, so fold sizes differ by at most one and the same seed gives the
    same folds.  Returns ``df`` with ``repeat`` and ``fold`` (one copy per
    repeat).
    """
    rows = df.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    rows = rows.withColumn("_h", F.xxhash64(F.lit(seed), F.col("repeat"), F.col(id_col)))
    pos = row_position(rows, "_h", id_col, group_cols=("repeat",), out="_pos")
    return pos.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_h", "_pos")


def stratified_kfold(df: DataFrame, k: int = 10, label_col: str = "class",
                     id_col: str = "loan_id") -> DataFrame:
    """Unshuffled folds that keep the class ratio.

    Within each class, rows in ``id_col`` order are cut into ``k`` contiguous
    runs whose sizes differ by at most one (the first ``n mod k`` runs take one
    extra row).  Adds ``fold``.
    """
    pos = row_position(df, id_col, id_col, group_cols=(label_col,), out="_pos")
    sizes = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("_cn"))
    p, n = F.col("_pos"), F.col("_cn")
    base = F.floor(n / k)
    extra = n % k
    big = extra * (base + 1)
    fold = F.when(p < big, F.floor(p / (base + 1))).otherwise(
        extra + F.floor((p - big) / F.greatest(base, F.lit(1))))
    return (pos.join(F.broadcast(sizes), label_col)
            .withColumn("fold", fold.cast("int")).drop("_pos", "_cn"))
