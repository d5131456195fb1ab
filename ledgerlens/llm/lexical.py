"""Ranked search for words, with integer BM25-like scores.

An item is a text whose words are looked for.  Documents are indexed once, by the
words that items have.  Each task then ranks its part of the documents against
statistics of the whole corpus, part after part:

1. Term at a time: the short lists of an item's words are added up at once, which
   leaves one list of documents with sums.
2. Document at a time: this list and the long ones are read side by side.  No list
   contributes more than its largest entry, so the lists whose largest entries can't
   lift a document among the best are never read through; they are only looked up
   for documents that other lists name, while these still have a chance.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import in_parts, stored

#: UTF-8 without ASCII signs and spaces; A-Z become lower case.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(_TERM_BYTES).split()


def _index(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """One row per document with a term: ``doc_id``, its number of terms ``size``,
    and the ``terms`` that ``places`` numbers with their ``counts``."""
    places = docs.sparkSession.sparkContext.broadcast(places)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            ids, sizes, starts, terms, counts = [], [], [0], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = Counter(terms_of(text))
                if found:
                    known = [term for term in found if term in places.value]
                    ids.append(doc_id)
                    sizes.append(found.total())
                    terms += [places.value[term] for term in known]
                    counts += [found[term] for term in known]
                    starts.append(len(terms))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()), "size": pa.array(sizes, pa.int64()),
                "terms": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(terms, pa.int32())),
                "counts": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(counts, pa.int64()))})

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(index, "doc_id long, size long, terms array<int>, counts array<long>")


class _Best:
    """The ``k`` best documents of an item so far; of equal scores, the smaller id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """A document below this score has no place."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]


def _summed(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The documents of all lists in order, with the sum of their entries."""
    docs, place = np.unique(np.concatenate([docs for docs, _ in lists]), return_inverse=True)
    sums = np.zeros(len(docs), np.int64)
    np.add.at(sums, place, np.concatenate([entries for _, entries in lists]))
    return docs, sums


def _search(lists: list[tuple[np.ndarray, np.ndarray]], short: int, best: _Best, ids: np.ndarray) -> None:
    """Add the documents that the lists of an item's terms lift among its best.
    Lists of at most ``short`` documents are summed first."""
    few = [entry for entry in lists if len(entry[0]) <= short]
    lists = [entry for entry in lists if len(entry[0]) > short] + ([_summed(few)] if few else [])
    lists.sort(key=lambda entry: entry[1].max())
    reach = np.cumsum([entries.max() for _, entries in lists])       # of a list and those before it
    leading = int(np.searchsorted(reach, best.least()))
    if leading == len(lists):
        return
    docs, scores = _summed(lists[leading:])
    for i in reversed(range(leading)):
        has_chance = scores + reach[i] >= best.least()
        docs, scores = docs[has_chance], scores[has_chance]
        listed, entries = lists[i]
        at = np.minimum(np.searchsorted(listed, docs), len(listed) - 1)
        scores = scores + np.where(listed[at] == docs, entries[at], 0)
    good = scores >= best.least()
    best.add(ids[docs[good]], scores[good])


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, items_at_once: int = 10_000) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``; equal scores by ascending ``doc_id``.

    With N documents that have a term, L terms in them and df documents with the
    term, a term weighs ``floor(1000 ln((2N+2) / (2df+1)))``.  A document of n terms
    that has it tf times adds this weight times
    ``10^9 tf div (1000 tf + 8 (10 + 90 n N div L))``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns aren't read.  A document without text has no terms, one without id is left
    out.  Equal rows of documents count each; items with the same id are one, with the
    terms of all.  Items are searched for in blocks of about ``items_at_once``, so that
    no worker holds more of them.
    """
    spark = docs.sparkSession
    blocks = max(1, math.ceil(items.count() / items_at_once))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = None
    for i in range(blocks):
        rows = items.where(block == i).select("item_id", F.col("text").cast("binary").alias("text")).toArrow()
        ranked = _rank_block(docs, rows, k, items.schema["item_id"].dataType.simpleString())
        found = ranked if found is None else found.unionByName(ranked)
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k) \
        .select("item_id", "rank", "doc_id", "score")


def _rank_block(docs: DataFrame, items: pa.Table, k: int, id_type: str) -> DataFrame:
    """The ``k`` best documents of every part of the corpus for each of ``items``."""
    terms_by_id: dict = {}
    for item_id, text in zip(items["item_id"].to_pylist(), items["text"].to_pylist()):
        terms_by_id.setdefault(item_id, set()).update(terms_of(text))
    places = {term: i for i, term in enumerate(sorted(set().union(*terms_by_id.values())))}
    index = stored(_index(docs, places))
    n_docs, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.zeros(len(places), np.int64)
    for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    item_ids = pa.array(terms_by_id, items["item_id"].type)
    wanted = docs.sparkSession.sparkContext.broadcast(
        (weights, [np.array(sorted(places[term] for term in terms), int) for terms in terms_by_id.values()]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, items = wanted.value
        best = [_Best(k) for _ in items]
        for batch in batches:
            ids, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            terms, counts = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
            doc = np.repeat(np.arange(len(ids)), np.diff(batch.column(2).offsets.to_numpy()))
            order = np.argsort(terms, kind="stable")
            terms, counts, doc = terms[order], counts[order], doc[order]
            length = 10 + 90 * sizes * n_docs // n_terms
            entries = weights[terms] * (10**9 * counts // (1000 * counts + 8 * length[doc]))
            bounds = np.searchsorted(terms, np.arange(len(weights) + 1))
            for item, of_item in enumerate(items):
                lists = [(doc[a:b], entries[a:b]) for a, b in zip(bounds[of_item], bounds[of_item + 1]) if a < b]
                if lists:
                    _search(lists, len(ids) // 50, best[item], ids)
        sizes = [len(b.ids) for b in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [item_ids.take(pa.array(np.repeat(np.arange(len(best)), sizes))),
                 pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
                ["item_id", "doc_id", "score"])

    return index.mapInArrow(search, f"item_id {id_type}, doc_id long, score long")
