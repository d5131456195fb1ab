"""Near-duplicate embeddings, through rotated binary codes.

1. Equal vectors are one class.
2. Iterative quantisation learns, on a bounded sample, the rotation after which
   the signs of the components lose least: one bit per component.
3. Hamming tables: each table reads some of the bits, and classes that agree on
   them share a bucket.  Keys get longer as the classes grow in number, so a
   bucket holds a handful of unrelated classes.  There are as many tables as it
   takes to find ``recall`` of the pairs that are just near enough; where
   ``TABLES`` don't suffice, keys get shorter and buckets larger until they do.
4. Within a bucket the original vectors decide.  A pair counts in the first
   table that it shares.

Links of a bucket leave it as counts and as one path between linked classes,
never as a list of all pairs.  Large buckets are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.graph import connected_components
from ledgerlens.llm.storage import stored
from ledgerlens.llm.vectors import in_blocks, is_comparable, matrix, sampled

BLOCK_ROWS = 1024
TABLES = 256


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Codes:
    """Centre and rotation of the codes, and the bits that each table reads."""

    centre: np.ndarray
    rotation: np.ndarray
    tables: np.ndarray

    def keys(self, unit_rows: np.ndarray) -> np.ndarray:
        """The key of each row in each table."""
        bits = (unit_rows - self.centre) @ self.rotation > 0
        places = 1 << np.arange(self.tables.shape[1], dtype=np.int64)
        return np.stack([bits[:, table] @ places for table in self.tables], axis=1)


def fit_codes(sample: np.ndarray, n_rows: int, min_cosine: float, recall: float, steps: int = 50,
              seed: int = 5) -> Codes:
    """Codes and tables for ``n_rows`` rows like the unit vectors of ``sample``."""
    random = np.random.default_rng(seed)
    width = sample.shape[1]
    sample, others = sample[::2], sample[1::2]      # codes fit their own rows better than others
    bits = min(64, width)
    centre = sample.mean(axis=0)
    _, _, axes = np.linalg.svd((sample - centre).T @ (sample - centre))
    spread = (sample - centre) @ axes[:bits].T
    rotation = np.linalg.qr(random.normal(size=(bits, bits)))[0]
    for _ in range(steps):      # codes for the rotation, then the best rotation for the codes
        u, _, v = np.linalg.svd(spread.T @ np.sign(spread @ rotation))
        rotation = u @ v
    rotation = axes[:bits].T @ rotation
    key_bits = min(bits, int(np.ceil(np.log2(max(n_rows, 2)))) + 2)
    # Pairs that are just near enough: other rows, moved in a random direction.
    aside = random.normal(size=others.shape)
    aside -= (aside * others).sum(axis=1, keepdims=True) * others
    if width == 1 or not len(others):
        return Codes(centre, rotation, np.arange(key_bits)[None])
    moved = min_cosine * others + np.sqrt(1 - min_cosine ** 2) * _unit(aside)
    for length in range(key_bits, 0, -1):
        per_order = bits // length      # tables that share no bit
        tables = np.concatenate([random.permutation(bits)[:per_order * length].reshape(per_order, length)
                                 for _ in range(-(-TABLES // per_order))])[:TABLES]
        codes = Codes(centre, rotation, tables)
        found = np.logical_or.accumulate(codes.keys(others) == codes.keys(moved), axis=1).mean(axis=0)
        if found[-1] >= recall:
            return Codes(centre, rotation, tables[:np.searchsorted(found, recall) + 1])
    return Codes(centre, rotation, np.empty((1, 0), np.int64))      # one bucket: all pairs are compared


def _assign_keys(codes: Codes, width: int):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = codes.keys(_unit(matrix(batch["embedding"], width)))
            yield batch.append_column("keys", pa.array(list(keys), pa.list_(pa.int64())))

    return assign


def _paths(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The first of the nodes that are linked with each of ``n`` nodes, directly
    or through others."""
    first = np.arange(n)
    while True:
        least = np.minimum(first[i], first[j])
        now = first.copy()
        np.minimum.at(now, i, least)
        np.minimum.at(now, j, least)
        now = now[now]
        if (now == first).all():
            return first
        first = now


def _link(codes: Codes, width: int, min_cosine: float):
    def block(rows: pa.Array):
        unit = _unit(matrix(rows.field("embedding"), width))
        return unit, *(rows.field(c).to_numpy() for c in ("id", "hash", "copies"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of each class inside a bucket, and another class on a path."""
        for batch in batches:
            out: list[tuple] = []
            for table, left, right in zip(batch["table"].to_pylist(), batch["left"], batch["right"], strict=True):
                x, ids, hashes, copies = block(left.values)
                y, start = x, 0
                if right.is_valid:
                    y, *more = block(right.values)
                    start = len(x)
                    ids, hashes, copies = map(np.concatenate, zip((ids, hashes, copies), more, strict=True))
                near = x @ y.T >= min_cosine
                i, j = np.nonzero(near if right.is_valid else np.triu(near, 1))
                if not len(i):
                    continue
                keys_x, keys_y = codes.keys(x), codes.keys(y)
                new = ids[i] != ids[j + start]
                for earlier in range(table):
                    new &= keys_x[i, earlier] != keys_y[j, earlier]
                j = j + start
                links = np.bincount(i, new * copies[j], len(ids)) + np.bincount(j, new * copies[i], len(ids))
                others = ids[_paths(len(ids), i, j)]
                told = (links > 0) | (others != ids)
                out.append((ids[told], hashes[told], links[told].astype(np.int64), others[told]))
            columns = map(np.concatenate, zip(*out, strict=True)) if out else [np.empty(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "hash", "links", "other"])

    return link


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.95, recall: float = 0.98,
                           sample_rows: int = 16_384) -> DataFrame:
    """Groups of the rows of ``vectors`` (``vec_id``, ``embedding``) whose cosine
    is at least ``min_cosine``.

    Returns for every row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id that links lead to, its own
    included) and ``kept`` (whether that is its own).  Rows without an id, and
    vectors that are missing, zero or not finite, link with nothing and are
    kept.  A row that repeats both id and vector is no other vector; rows that
    repeat an id with other vectors are in one component where they link.
    ``sample_rows`` bounds what the codes are fitted on (at most twice as many).
    """
    kind = vectors.schema["embedding"].dataType.simpleString()
    rows = vectors.select("vec_id", "embedding")
    classes = stored(rows.where(F.col("vec_id").isNotNull() & is_comparable(F.col("embedding")))
                     .groupBy("embedding").agg(F.min("vec_id").alias("id"), F.countDistinct("vec_id").alias("copies"))
                     .withColumn("hash", F.xxhash64("embedding")))
    facts = classes.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    if not facts.n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    sample = sampled(classes.select("hash", "embedding"), "hash", facts.n, sample_rows)
    codes = fit_codes(_unit(matrix(sample["embedding"].combine_chunks(), facts.width)), facts.n, min_cosine, recall)

    columns = ["id", "hash", "copies", "embedding"]
    keyed = classes.select(columns).mapInArrow(
        _assign_keys(codes, facts.width), f"id long, hash long, copies long, embedding {kind}, keys array<long>") \
        .select("id", "hash", F.posexplode("keys").alias("table", "key"))
    keyed = stored(keyed)
    crowded = keyed.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1") \
        .select("table", "key", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"))
    # Vectors travel only to buckets in which they meet others.
    members = keyed.join(crowded, ["table", "key"]).join(classes, ["id", "hash"]) \
        .withColumn("block", F.pmod("hash", "blocks"))
    buckets = stored(in_blocks(members, ["table", "key", "blocks", "block"], columns, "left"))
    alone = buckets.select("table", "left", F.lit(None).cast(buckets.schema["left"].dataType).alias("right"))
    large = buckets.where("blocks > 1")
    others = large.select("table", "key", F.col("block").alias("other_block"), F.col("left").alias("right"))
    across = large.join(others, ["table", "key"]).where("block < other_block").select("table", "left", "right")
    found = stored(alone.unionByName(across).mapInArrow(
        _link(codes, facts.width, min_cosine), "id long, hash long, links long, other long"))

    links = found.groupBy("id", "hash").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("id <> other").select("id", "other"))
    summary = classes.join(links, ["id", "hash"], "left").join(components, F.col("id") == F.col("node"), "left").select(
        F.col("embedding").alias("vector"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return rows.join(summary, F.col("embedding") == F.col("vector"), "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
