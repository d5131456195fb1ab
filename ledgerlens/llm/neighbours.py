"""Nearest neighbours by inner product, through a forest of projection trees.

Each tree halves the space again and again, at the median of a random
projection.  The forest is fitted on a sample of bounded size; every row is then
put into one leaf of each tree.  A query takes leaves from a priority queue that
all trees share, nearest first, and is compared exactly with the rows in them.

How many leaves a query visits follows from the data: enough to find
``recall`` of the true neighbours within the sample.  Vectors with clusters need
few, vectors without any structure need about half of all leaves.

Rows and queries of a leaf meet as blocks of bounded size, so a leaf that holds
a large share of all rows is work for many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import in_parts, stored
from ledgerlens.llm.vectors import in_blocks, is_comparable, length, matrix, sampled

BLOCK_ROWS = 1024


@dataclass(frozen=True)
class Forest:
    """Per tree the projections of its levels and the cuts of its inner nodes.

    Node ``i`` has the children ``2i + 1`` and ``2i + 2``.  Vectors are given one
    more component that makes them all as long as the longest: then the nearest
    vector is the one with the largest inner product.
    """

    longest: float
    depth: int
    projections: list[np.ndarray]
    cuts: list[np.ndarray]

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        missing = np.maximum(self.longest ** 2 - (rows ** 2).sum(axis=1), 0)
        return np.column_stack([rows, np.sqrt(missing)])

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """Number of each row's leaf in each tree, counted through the forest."""
        found = []
        for tree, (projection, cuts) in enumerate(zip(self.projections, self.cuts, strict=True)):
            sides = self.lifted(rows) @ projection
            node = np.zeros(len(rows), np.int64)
            for level in range(self.depth):
                node = 2 * node + 1 + (sides[:, level] >= cuts[node])
            found.append(node - len(cuts) + (tree << self.depth))
        return np.stack(found, axis=1)

    def nearest_leaves(self, query: np.ndarray, visits: int) -> list[int]:
        """The ``visits`` leaves nearest to a query, from a queue shared by all trees."""
        query = np.append(query * (self.longest / np.sqrt(query @ query)), 0.0)
        sides = [(query @ p).tolist() for p in self.projections]
        queue = [(0.0, tree, 0) for tree in range(len(self.cuts))]
        found: list[int] = []
        while queue and len(found) < visits:
            distance, tree, node = heappop(queue)
            cuts = self.cuts[tree]
            if node >= len(cuts):
                found.append(node - len(cuts) + (tree << self.depth))
                continue
            margin = sides[tree][(node + 1).bit_length() - 1] - float(cuts[node])
            near = 2 * node + 1 + (margin >= 0)
            heappush(queue, (distance, tree, near))
            heappush(queue, (distance + margin * margin, tree, 4 * node + 3 - near))
        return found


def fit_forest(sample: np.ndarray, longest: float, trees: int, depth: int, seed: int = 11) -> Forest:
    """Cut every node at the median of the sampled rows in it."""
    random = np.random.default_rng(seed)
    width = sample.shape[1] + 1
    forest = Forest(longest, depth, [], [])
    lifted = forest.lifted(sample)
    for _ in range(trees):
        projection = np.linalg.qr(random.normal(size=(max(width, depth), depth)))[0][:width]
        sides, cuts = lifted @ projection, np.zeros((1 << depth) - 1)
        node = np.zeros(len(sample), np.int64)
        for level in range(depth):
            for number in range((1 << level) - 1, (2 << level) - 1):
                inside = sides[node == number, level]
                cuts[number] = np.median(inside) if len(inside) else 0.0
            node = 2 * node + 1 + (sides[:, level] >= cuts[node])
        forest.projections.append(projection)
        forest.cuts.append(cuts)
    return forest


def visits_for(forest: Forest, sample: np.ndarray, k: int, recall: float, queries: int = 256) -> int:
    """Leaves to visit so that ``recall`` of the ``k`` nearest rows of the sample
    are found, measured on rows spread over the sample."""
    asked = np.linspace(0, len(sample) - 1, min(queries, len(sample))).astype(int)
    leaves, needed = forest.leaves(sample), []
    for i in asked:
        scores = sample @ sample[i]
        scores[i] = -np.inf
        near = np.argsort(-scores)[:min(k, len(sample) - 1)]
        place = np.zeros(len(forest.cuts) << forest.depth, np.int64)
        place[forest.nearest_leaves(sample[i], len(place))] = np.arange(1, len(place) + 1)
        needed.extend(place[leaves[near]].min(axis=1))
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _assign(forest: Forest, width: int):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.leaves(matrix(batch["embedding"], width)).astype(np.int32)
            yield batch.append_column("leaves", pa.array(list(leaves), pa.list_(pa.int32())))

    return assign


def _route(forest: Forest, visits: int, k: int, sample_ids: np.ndarray, sample: np.ndarray):
    """Leaves to visit per query, and a score that its k-th row found reaches:
    the k-th best of the sampled rows in these leaves."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample_leaves = forest.leaves(sample)
        for part in in_parts(batches, BLOCK_ROWS):
            queries, query_ids = matrix(part["embedding"], sample.shape[1]), part["vec_id"].to_numpy()
            leaves, least = [], np.full(len(queries), -np.inf)
            for i, (query, scores) in enumerate(zip(queries, queries @ sample.T, strict=True)):
                leaves.append(forest.nearest_leaves(query, visits))
                visited = np.zeros(len(forest.cuts) << forest.depth, bool)
                visited[leaves[-1]] = True
                scores = scores[visited[sample_leaves].any(axis=1) & (sample_ids != query_ids[i])]
                if len(scores) >= k:
                    least[i] = np.partition(scores, len(scores) - k)[len(scores) - k]
            yield part.append_column("least", pa.array(least)).append_column(
                "leaves", pa.array(leaves, pa.list_(pa.int32())))

    return route


def _compare(width: int, k: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k best pairs per query of every pair of blocks."""
        for batch in batches:
            for queries, rows in zip(batch["queries"], batch["rows"], strict=True):
                queries, rows = queries.values, rows.values
                query_ids, ids = queries.field("vec_id").to_numpy(), rows.field("vec_id").to_numpy()
                x, y = matrix(queries.field("embedding"), width), matrix(rows.field("embedding"), width)
                # Equal vectors must tie, whatever the order in which a product was summed.
                scores = np.round(x @ y.T, 12)
                good = scores >= queries.field("least").to_numpy()[:, None] - 1e-11
                q, r = np.nonzero(good & (query_ids[:, None] != ids))
                order = np.lexsort((ids[r], -scores[q, r], q))
                q, r = q[order], r[order]
                kept = np.arange(len(q)) - np.searchsorted(q, q) < k
                q, r = q[kept], r[kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[q]), pa.array(ids[r]), pa.array((x[q] * y[r]).sum(axis=1))],
                    ["query_id", "vec_id", "score"])

    return compare


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96,
                       trees: int = 2, sample_rows: int = 16_384) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product per query.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.  Where
    fewer rows than ``k`` can be compared, all are returned.  Rows with the
    query's own id are not its neighbours, and rows that repeat an id count
    once, with the best score.  A missing id, and a vector that is missing, zero
    or not finite, take no part.  ``sample_rows`` bounds what the forest is
    fitted on (at most twice that number).
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & is_comparable(F.col("embedding")))

    rows, asked = usable(vectors), usable(queries)
    columns = f"vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}"
    facts = rows.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width"),
                     F.max(length(F.col("embedding"))).alias("longest")).first()
    width = max(facts.width or 1, asked.agg(F.max(F.size("embedding"))).first()[0] or 1)
    sample = sampled(rows, "vec_id", facts.n, sample_rows)
    points = matrix(sample["embedding"].combine_chunks(), width) if facts.n else np.zeros((0, width))
    # As many leaves as blocks of rows, if at least 16 sampled rows fall into each.
    depth = max(0, round(np.log2(max(1, min(facts.n / BLOCK_ROWS, len(points) / 16)))))
    forest = fit_forest(points, facts.longest or 1.0, trees, depth)
    visits = visits_for(forest, points, k, recall)

    assigned = stored(rows.mapInArrow(_assign(forest, width), f"{columns}, leaves array<int>")
                      .withColumn("leaf", F.explode("leaves")).drop("leaves"))
    # The forest's parameters bound the number of leaves.
    blocks = assigned.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    rows = in_blocks(assigned.join(F.broadcast(blocks), "leaf")
                     .withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), "blocks")),
                     ["leaf", "block"], ["vec_id", "embedding"], "rows").drop("block")
    routed = stored(asked.mapInArrow(
        _route(forest, visits, k, sample["vec_id"].to_numpy(), points),
        f"{columns}, least double, leaves array<int>"))
    parts = -(-routed.count() // BLOCK_ROWS)
    asked = in_blocks(routed.withColumn("leaf", F.explode("leaves"))
                      .withColumn("part", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(max(parts, 1)))),
                      ["leaf", "part"], ["vec_id", "embedding", "least"], "queries").drop("part")
    found = asked.join(rows, "leaf").select("queries", "rows") \
        .mapInArrow(_compare(width, k), "query_id long, vec_id long, score double") \
        .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
