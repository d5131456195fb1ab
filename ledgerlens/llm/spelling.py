"""Grouping of spelling variants through pairs of trie nodes.

Two words are near if one letter inserted, deleted or replaced turns one into the
other.  The beginnings of all words are the nodes of a trie, their endings those of
a trie of the reversed words.  Each place of a word gives two pairs of nodes: what
stands before and after the place, and what stands before and after the letter
there, which is skipped.  Then

* words that share a pair by skipping a letter differ in that letter alone;
* a word that shares a pair without skipping lacks the letter that the other skips.

A pair belongs to one word that skips nothing and to at most one per letter that is
skipped.  So every group is small, however common its words are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import in_parts, stored

#: Latin-1 without what isn't a letter; A-Z become lower case.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def count_words(docs: DataFrame, least_length: int = 1) -> DataFrame:
    """``word`` and its number ``n`` in the whole ``text`` of all documents.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower
    case, of at least ``least_length`` letters.  A missing text has none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            counts: Counter[bytes] = Counter()
            for text in batch.column(0).to_pylist():
                counts.update((text or "").encode("latin-1", "replace").translate(_LETTERS).split())
            words = [word for word in counts if len(word) >= least_length]
            yield pa.RecordBatch.from_pydict({
                "word": pa.array([word.decode("latin-1") for word in words], pa.string()),
                "n": pa.array([counts[word] for word in words], pa.int64())})

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _node_pairs(word: Column) -> Column:
    """The pairs of a word.  ``skips`` is 0 where no letter is skipped, and 2 where
    the letter before is the same, as skipping that one gives the same word."""
    def node(start: Column | int, length: Column) -> Column:
        # A node's number is a hash of the way to it, so no task needs the trie.
        return F.xxhash64(F.substring(word, F.lit(start), length))

    def pair(at: Column, skips: int) -> Column:
        again = (at > 0) & (F.substring(word, at, F.lit(1)) == F.substring(word, at + 1, F.lit(1)))
        return F.struct(node(1, at).alias("head"), node(at + 1 + skips, F.length(word)).alias("tail"),
                        F.when(again, 2 * skips).otherwise(skips).alias("skips"))

    return F.concat(F.transform(F.sequence(F.lit(0), F.length(word)), lambda at: pair(at, 0)),
                    F.transform(F.sequence(F.lit(0), F.length(word) - 1), lambda at: pair(at, 1)))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, the number ``n_near`` of words near it, and ``nearest``, the one of
    them with the largest ``n`` (of equal ones, the first in code-point order), for
    the words that have any.  ``words`` has distinct ``word`` and their ``n``."""
    def others(members: Column) -> Column:
        def near(a: Column, b: Column) -> Column:
            return (a["word"] != b["word"]) & (((a["skips"] > 0) & (b["skips"] > 0)) | (a["skips"] + b["skips"] == 1))

        # Members are in order, so the first that is near is the most frequent.
        return F.transform(members, lambda a: F.struct(
            a["word"].alias("word"), F.filter(members, lambda b: near(a, b)).alias("near")))

    groups = words.select("word", "n", F.explode(_node_pairs(F.col("word"))).alias("pair")) \
        .groupBy("pair.head", "pair.tail") \
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("rank"), "word", "pair.skips"))).alias("members")) \
        .where(F.size("members") > 1)
    return groups.select(F.explode(others(F.col("members"))).alias("m")).where(F.size("m.near") > 0) \
        .select("m.word", F.size("m.near").alias("n_near"), F.col("m.near")[0].alias("best")) \
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("best.rank", "best.word")).alias("best")) \
        .select("word", "n_near", F.struct(F.col("best.word").alias("word"), (-F.col("best.rank")).alias("n")).alias("nearest"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` at the end of its chain of forms.  Each round
    doubles the steps taken; a form is several times as frequent as its variant,
    so chains are short and never closed."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left"))
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """The words of all texts with the more usual spelling of each.

    Words have at least ``least_length`` letters and occur ``least_count`` times; see
    ``count_words``.  ``form`` is the most frequent word near a word, if it is at
    least ``times`` times as frequent, else null; ``root`` is the last of the forms
    that follow from each other, or the word itself.  ``n``, ``n_near`` and
    ``form_n`` are the occurrences of the word, the words near it and the occurrences
    of its form.  Only ``text`` is read; equal rows count each, and no rows give none.
    """
    words = stored(count_words(docs, least_length).where(F.col("n") >= least_count))
    form = F.when(F.col("nearest.n") >= times * F.col("n"), F.col("nearest"))
    found = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        form["word"].alias("form"), form["n"].alias("form_n")))
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
