"""Similarity join of documents on their sets of word 5-grams.

Two documents link when the Jaccard similarity of their sets is at least
``percent`` / 100.  The join is exact and works along one global order of all
n-grams, rare before common:

* In the order, two similar sets must share one of their first
  ``n - ceil(percent / 100 * n) + 1`` n-grams, so only those are matched.
* Sets whose parities differ too much are not compared at all.
* The order is cut into fragments.  Each fragment of a candidate pair is
  compared apart from the others, and the partial overlaps are summed per pair.

Documents with the same set are one class.  In a group of near copies each
class is first compared with the leader that shares most n-grams with it, which
connects nearly all of them.  Then only classes that are still apart are compared, the
most promising pair of two components first.  A group's pairs are therefore never all listed, and no link
between two components is missed.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.graph import merge_components
from ledgerlens.llm.storage import in_parts, probably_in, stored

GRAM_WORDS = 5
FRAGMENT_BITS = 2                  # the order is cut into 4 fragments
COUNTERS = 1 << 22                 # n-grams are counted by their hash in so many counters
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


#: A word's hash is the sum of its bytes' values times the powers of an odd number.
_BASE = 0xC6BC279692B5CC83
_VALUES = np.random.default_rng(23).integers(1 << 64, size=256, dtype=np.uint64)
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PIECE_BYTES = 1 << 18


@functools.cache
def _scales() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, PIECE_BYTES), _powers(pow(_BASE, -1, 1 << 64), PIECE_BYTES)


def _word_hashes(data: bytes) -> np.ndarray:
    """Hashes of the words between ASCII white space, of a piece of text."""
    powers, inverses = _scales()
    if len(data) > PIECE_BYTES:         # it has a very long word or unusual white space
        return np.concatenate([np.empty(0, np.uint64), *(
            _word_hashes(w) if len(w) <= PIECE_BYTES else np.array([xxhash.xxh3_64_intdigest(w)], np.uint64)
            for w in data.split())])
    letters = np.frombuffer(data, np.uint8)
    blank = np.ones(len(letters) + 2, bool)
    blank[1:-1] = _BLANK[letters]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_VALUES[letters] * powers[:len(letters)], out=sums[1:])
    return _mix((sums[edges[1::2]] - sums[edges[::2]]) * inverses[edges[::2]])


def _pieces(data: bytes) -> Iterator[bytes]:
    """A text in pieces of bounded size that end between words."""
    while len(data) > PIECE_BYTES:
        end = max(data.rfind(c, 0, PIECE_BYTES) for c in (b" ", b"\n", b"\t")) + 1
        if not end:
            end = min((e for e in (data.find(c, PIECE_BYTES) for c in (b" ", b"\n", b"\t")) if e > 0),
                      default=len(data))
        yield data[:end]
        data = data[end:]
    yield data


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def gram_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word 5-grams of a whole text.  A-Z
    are lower-cased and words end at ASCII white space.  A text of fewer words
    has one gram of them all, and one without words has none."""
    h = np.concatenate([_word_hashes(piece) for piece in _pieces((text or "").encode().lower())])
    if not len(h):
        return h
    size = min(GRAM_WORDS, len(h))
    total = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * _FACTOR + h[i:i + len(total)]
    total = _mix(total)
    total.sort()
    return total[np.append(True, total[1:] != total[:-1])]


def _parities(grams: np.ndarray) -> np.ndarray:
    """512 bits: whether an odd number of n-grams falls on each."""
    odd = np.bincount((grams >> np.uint64(20)).astype(np.int64) & 511, minlength=512).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def _class_of(grams: np.ndarray) -> int:
    """One id for all documents with this set."""
    return int(xxhash.xxh3_64_intdigest(grams.tobytes())) - (1 << 63)


def _signed(grams: np.ndarray) -> pa.Array:
    return pa.array(grams.view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), _signed(flat))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its class, number of n-grams and their parities.  A last row
    has only ``counters``: how many documents of the task have an n-gram of each, up to 255."""
    counters = np.zeros(COUNTERS, np.int64)

    def rows(batch: pa.RecordBatch, sets: list[np.ndarray], counters: list[bytes | None]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row_key"], pa.array([len(s) for s in sets], pa.int64()),
             pa.array([_class_of(s) for s in sets], pa.int64()),
             pa.array([_parities(s) for s in sets], pa.list_(pa.int64())), pa.array(counters, pa.binary())],
            ["doc_id", "row_key", "n_shingles", "class", "parities", "counters"])

    for batch in in_parts(batches, 3000):
        sets = [gram_set(t) for t in batch["text"].to_pylist()]
        if sets:
            counters += np.bincount(_counter(np.concatenate(sets)), minlength=COUNTERS)
        yield rows(batch, sets, [None] * len(sets))
    nothing = pa.RecordBatch.from_pydict({"doc_id": pa.nulls(1, pa.int64()), "row_key": pa.nulls(1, pa.int64())})
    yield rows(nothing, [np.empty(0, np.uint64)], [np.minimum(counters, 255).astype(np.uint8).tobytes()])


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(40)).astype(np.int64) & (COUNTERS - 1)


def _frequencies(counters: DataFrame) -> np.ndarray:
    """For each counter, how common its n-grams are in the whole corpus, in steps of
    a twelfth of a doubling.  The tasks' counters are added up in two rounds, each
    task reading one after the other."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for counters in batch.column(0):
                counters = np.frombuffer(counters.as_buffer(), np.uint8 if len(counters.as_buffer()) == COUNTERS else np.int64)
                total += counters
        yield pa.RecordBatch.from_pydict({"counters": pa.array([total.tobytes()], pa.binary())})

    def in_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in add_up(batches):
            steps = 12 * np.log2(np.frombuffer(batch.column(0)[0].as_buffer(), np.int64) + 1)
            yield pa.RecordBatch.from_pydict({"steps": pa.array([np.minimum(steps, 255).astype(np.uint8).tobytes()], pa.binary())})

    tasks = max(1, math.isqrt(counters.count()))
    steps = counters.repartition(tasks).mapInArrow(add_up, "counters binary") \
        .repartition(1).mapInArrow(in_steps, "steps binary").first()[0]
    return np.frombuffer(steps, np.uint8)


def _first_grams(percent: int, frequencies: Broadcast):
    """Per class the n-grams that a similar set may share first, with their
    places in the global order."""

    def first_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in in_parts(batches):
            keys, classes, sizes = [np.empty(0, np.uint64)], [], []
            for text in batch["text"].to_pylist():
                grams = gram_set(text)
                if not len(grams) or (own := _class_of(grams)) in seen:
                    continue
                seen.add(own)
                grams = grams[np.argsort(frequencies.value[_counter(grams)], kind="stable")]
                n = len(grams)
                keys.append(grams[:n - -(-percent * n // 100) + 1])
                classes.append(own)
                sizes.append(n)
            lengths = [len(k) for k in keys[1:]]
            yield pa.RecordBatch.from_arrays(
                [_signed(np.concatenate(keys)),
                 pa.array(np.repeat(np.array(classes, np.int64), lengths)),
                 pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                 pa.array(np.concatenate([np.empty(0, np.int32), *(np.arange(k, dtype=np.int32) for k in lengths)]))],
                ["gram", "class", "n", "place"])

    return first_grams


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of documents, cut into the fragments of the global order."""
    seen = set()
    edges = np.arange(1, 1 << FRAGMENT_BITS, dtype=np.uint64) << np.uint64(64 - FRAGMENT_BITS)
    for batch in in_parts(batches):
        keys, numbers, parts = [], [], []
        for key, text in zip(batch["row_key"].to_pylist(), batch["text"].to_pylist(), strict=True):
            if key in seen:
                continue
            seen.add(key)
            grams = gram_set(text)
            for number, part in enumerate(np.split(grams, np.searchsorted(grams, edges))):
                if len(part):
                    keys.append(key)
                    numbers.append(number)
                    parts.append(part)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(numbers, pa.int32()), _lists(parts)],
            ["row_key", "fragment", "grams"])


def _may_link(percent: int):
    """Whether two sets that meet first at these places of the order can still
    be similar enough, by their sizes."""
    rest = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    return (100 + percent) * rest >= percent * (F.col("n_a") + F.col("n_b"))


def _apart_by_parities():
    """The number of bits in which the parities of two sets differ.  Each stands for
    an n-gram that only one set has."""
    apart = F.lit(0)
    for i in range(8):
        apart = apart + F.bit_count(F.col("parities_a")[i].bitwiseXOR(F.col("parities_b")[i]))
    return apart


def _may_overlap(percent: int):
    """Whether two sets can be similar enough by their parities."""
    return (100 + percent) * _apart_by_parities() <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def _side(df: DataFrame, end: str, *keys: str) -> DataFrame:
    return df.select(*keys, *[F.col(c).alias(f"{c}_{end}") for c in df.columns if c not in keys])


_PAIR = ["class_a", "class_b", "n_a", "n_b", "row_key_a", "row_key_b"]


def _possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs of classes that can be similar enough by their parities, with the
    ``row_key`` of a text on either side."""
    return pairs.join(_side(classes, "a").hint("merge"), "class_a").join(_side(classes, "b").hint("merge"), "class_b") \
        .where(_may_overlap(percent)).drop("parities_a", "parities_b")


def _linked(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs of classes (``class_a``, ``class_b``, ``n_a``, ``n_b``, ``row_key_a``,
    ``row_key_b``) that are similar enough, by the sum of the overlaps of all fragments."""
    pairs = stored(pairs.distinct())
    sides = F.array(*(F.struct(F.col(f"row_key_{end}").alias("row_key"), F.lit(end == "a").alias("left")) for end in "ab"))
    ends = pairs.select("class_a", "class_b", "n_a", "n_b", F.inline(sides))
    # Sets are larger than all other tables together, so they are taken from the texts anew.
    sets = probably_in(docs, ends, "row_key").select("row_key", "text") \
        .mapInArrow(_fragments, "row_key long, fragment int, grams array<long>")

    def grams(left: bool) -> Column:
        """One side's part of the set, which is there several times if its row is."""
        return F.first(F.when(F.col("left") == left, F.col("grams")), ignorenulls=True)

    pair = ["class_a", "class_b", "n_a", "n_b"]
    overlap = ends.join(sets, "row_key").repartition("class_a", "class_b") \
        .groupBy(*pair, "fragment").agg(F.size(F.array_intersect(grams(True), grams(False))).alias("shared")) \
        .where("shared > 0").groupBy(pair).agg(F.sum("shared").alias("shared"))
    return overlap.where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))) \
        .select("class_a", "class_b")


def _apart(shared: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of ``shared`` with their ``component`` and the ``largest`` component
    of those with the same n-gram, for n-grams that several components have."""
    members = shared.select("gram", "class", "n", "place").join(
        components.withColumnRenamed("node", "class").hint("merge"), "class")
    sizes = members.groupBy("gram", "component").count()
    largest = sizes.groupBy("gram").agg(F.max(F.struct("count", "component"))["component"].alias("largest"),
                                        F.min("component").alias("x"), F.max("component").alias("y")) \
        .where("x < y").select("gram", "largest")
    # An n-gram that one component has can't bring another pair.
    return members.join(largest.hint("merge"), "gram")


def _to_largest(apart: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """For each class outside the largest component of its n-grams, the one pair with
    a member of such a component that shares most n-grams, if it can be similar enough."""
    any_member = F.min(F.struct(F.xxhash64("class").alias("draw"), "class", "n", "place")).alias("a")
    chosen = apart.where("component = largest").groupBy("gram").agg(any_member)
    pairs = apart.where("component <> largest").join(chosen.hint("merge"), "gram").select(
        F.col("a.class").alias("class_a"), F.col("class").alias("class_b"), F.col("a.n").alias("n_a"),
        F.col("n").alias("n_b"), F.col("a.place").alias("place_a"), F.col("place").alias("place_b"))
    closest = pairs.where(_may_link(percent)).groupBy("class_b", "n_b", "class_a", "n_a").count() \
        .groupBy("class_b", "n_b").agg(F.max(F.struct("count", "class_a", "n_a")).alias("closest")) \
        .select("closest.class_a", "class_b", "closest.n_a", "n_b")
    return _possible(closest, classes, percent)


def _between_components(apart: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """All pairs of classes that share an n-gram, may be similar enough and aren't
    connected yet.  Most classes with an n-gram are in one component; pairs
    within it are not looked at."""
    members = stored(apart.join(classes.hint("merge"), "class"))
    outside = members.where("component <> largest").drop("largest")
    new = (F.col("component_b") == F.col("largest_b")) | (F.col("component_a") < F.col("component_b"))
    return _side(outside, "a", "gram").join(_side(members, "b", "gram").hint("merge"), "gram").where(
        (F.col("component_a") != F.col("component_b")) & new & _may_link(percent) & _may_overlap(percent)) \
        .select(*_PAIR, F.least("component_a", "component_b").alias("low"),
                F.greatest("component_a", "component_b").alias("high"), _apart_by_parities().alias("apart"))


def ngram_components(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``row_key`` and ``first`` of
    every row of ``docs``.

    ``n_shingles`` is the size of the document's set and ``component_id`` the
    smallest ``doc_id`` that links lead to, its own included.  ``row_key`` is a
    hash of id and text, and ``first`` marks one key of each component.  A
    missing or empty text has an empty set and no link.  Rows with equal texts link like
    any others, also when they repeat an id; a missing id never names a
    component that has another id.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    profiles = stored(docs.mapInArrow(
        _profiles, "doc_id long, row_key long, n_shingles long, class long, parities array<long>, counters binary"))
    frequencies = _frequencies(profiles.where("counters is not null").select("counters"))
    profiles = profiles.where("counters is null").drop("counters")

    firsts = docs.select("text").mapInArrow(
        _first_grams(percent, docs.sparkSession.sparkContext.broadcast(frequencies)),
        "gram long, class long, n int, place int")
    same = Window.partitionBy("gram")
    shared = stored(firsts.withColumns({"low": F.min("class").over(same), "high": F.max("class").over(same)})
                    .where("low < high").drop("low", "high").distinct())

    # One leader per n-gram and band of sizes, as similar sets have similar sizes.
    # Each class is compared with the one leader that shares most n-grams with it.
    classes = stored(profiles.groupBy("class").agg(F.min("row_key").alias("row_key"), F.first("parities").alias("parities")))
    banded = shared.withColumn("band", F.floor(F.log(100 / min(percent, 99), F.col("n"))))
    leaders = banded.groupBy("gram", "band").agg(F.min(F.struct("class", "n", "place")).alias("leader"))
    led = banded.join(leaders.hint("merge"), ["gram", "band"]).where("class <> leader.class").select(
        F.col("leader.class").alias("class_a"), F.col("class").alias("class_b"), F.col("leader.n").alias("n_a"),
        F.col("n").alias("n_b"), F.col("leader.place").alias("place_a"), F.col("place").alias("place_b"))
    led = _possible(led.where(_may_link(percent)).groupBy("class_a", "class_b", "n_a", "n_b").count(), classes, percent) \
        .groupBy("class_b", "n_b") \
        .agg(F.max(F.struct("count", "class_a", "n_a", "row_key_a", "row_key_b")).alias("closest")) \
        .select("class_b", "n_b", "closest.*")
    # What leaders left apart: each class with the largest component near it, then one
    # pair of each two components, the closest by their parities, then all that remain.
    alone = classes.select(F.col("class").alias("node"), F.col("class").alias("component"))
    components = merge_components(alone, _linked(docs, led.select(_PAIR), percent))
    shared = stored(_apart(shared, components))
    components = merge_components(components, _linked(
        docs, _to_largest(shared, classes, percent).select(_PAIR), percent))
    pairs = stored(_between_components(_apart(shared, components), classes, percent))
    closest = pairs.groupBy("low", "high").agg(F.min(F.struct("apart", *_PAIR)).alias("pair")).select("pair.*")
    # Often nothing is left to compare.
    if not pairs.isEmpty():
        components = merge_components(components, _linked(docs, closest.select(_PAIR), percent))
        for end in ("low", "high"):      # a component is named after one of its classes
            now = components.select(F.col("node").alias(end), F.col("component").alias(f"{end}_now"))
            pairs = pairs.join(now.hint("merge"), end)
        rest = stored(pairs.where("low_now <> high_now").select(_PAIR))
        if not rest.isEmpty():
            components = merge_components(components, _linked(docs, rest, percent))
    placed = profiles.join(components.withColumnRenamed("node", "class").hint("merge"), "class").select(
        "doc_id", "row_key", "n_shingles", "component")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    least = placed.groupBy("component").agg(F.min(place).alias("least"))
    no_words = F.col("n_shingles") == 0
    return placed.join(least.hint("merge"), "component").select(
        "doc_id", "n_shingles", F.when(no_words, F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        "row_key", (no_words | (F.col("row_key") == F.col("least.row_key"))).alias("first"))


def one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest
    id.  Of repeated rows one stays."""
    kept = ngram_components(docs, percent).where("first").select(F.col("row_key").alias("kept_key"))
    once = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row_key")) \
        .join(kept, F.col("row_key") == F.col("kept_key"), "left_semi") \
        .groupBy("row_key").agg(F.first("doc").alias("doc"))
    return once.select("doc.*")
