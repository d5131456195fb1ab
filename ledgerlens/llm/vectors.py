"""Tables of vectors: which rows can be compared, and blocks of rows for numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_comparable(vector: Column) -> Column:
    """Whether a vector is there, isn't zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def length(vector: Column) -> Column:
    """Euclidean length, in double precision."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of doubles; shorter vectors are filled up with zeros."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(flat) == len(vectors) * width:
        return flat.reshape(-1, width)
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def sampled(rows: DataFrame, id_column: str, n_rows: int, sample_rows: int) -> pa.Table:
    """About ``sample_rows`` of ``n_rows`` rows by a hash of the id, at most
    twice as many, one per id and in the order of the ids."""
    share = F.pmod(F.xxhash64(id_column), F.lit(max(n_rows, 1))) < sample_rows
    table = rows.where(share).limit(2 * sample_rows).toArrow()
    _, first = np.unique(table[id_column].to_numpy(), return_index=True)
    return table.take(first).combine_chunks()


def in_blocks(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str) -> DataFrame:
    """One row per combination of ``keys``, with its rows' ``columns`` as a list
    of structs.  The keys must split the rows into blocks of bounded size."""
    return rows.groupBy(*keys).agg(F.collect_list(F.struct(*columns)).alias(name))
