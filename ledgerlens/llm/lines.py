"""Removal of repeated passages, by winnowing over words.

A passage is a stretch of ``min_words`` consecutive words of one document; it
may start and end inside a line.  Where the same passage occurs several times,
in one document or in several, the first occurrence stays and the words of all
later ones go.  Shorter repetitions, such as a shared heading, stay.

1. Winnowing marks, in every passage, the place whose next words have the
   smallest hash.  Equal passages are marked at the same word, so no repetition
   can escape.  The first words from the mark on are its fingerprint.
2. Marks with a fingerprint found elsewhere are compared with all the words
   that passages around them can reach.  Where these are equal too, everything
   around the later mark is a repetition.
3. Where they differ, a repetition may start or end nearby.  It reaches far
   enough to one side of the mark to share half of the words there.  Only on
   such sides are passages compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import free_name, probably_in, stored

#: The lower bits of a mark hold its position, the upper ones its hash.
_POSITION = (1 << 31) - 1


def _word_hashes(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(r"(\S+)"), F.lit(1)), lambda word: F.xxhash64(word))


def _core(min_words: int) -> int:
    """Words of a fingerprint.  Shorter ones make fewer marks but more of them
    equal by chance."""
    return max(1, min_words * 2 // 5)


def _marks(docs: DataFrame, min_words: int) -> DataFrame:
    """The marks of each document: ``place``, ``fingerprint``, and the hash
    ``around`` of all words that passages with the fingerprint reach; ``before``
    and ``after`` are hashes of the nearer half of those on either side.
    ``size`` is the document's number of words."""
    core = _core(min_words)
    room = min_words - core
    near = (room + 1) // 2
    marks = docs.select("doc_id", "doc_key", _word_hashes(F.col("text")).alias("words")) \
        .where(F.size("words") >= min_words) \
        .withColumn("least", F.transform("words", lambda word, i: F.xxhash64(
            word, *(F.get("words", i + k) for k in range(1, min(3, core)))).bitwiseAND(~_POSITION).bitwiseOR(i)))
    reach = 1
    while reach <= room:       # the least of 2, 4, 8 ... places
        step = min(reach, room + 1 - reach)
        marks = marks.withColumn("least", F.zip_with(
            "least", F.slice("least", step + 1, F.size("least")), lambda a, b: F.least(a, b)))
        reach += step

    def mark(least: Column) -> Column:
        at = least.bitwiseAND(_POSITION).cast("int")

        def words(start: int, end: int) -> Column:
            """Hash of the words from ``start`` up to ``end``, counted from the mark."""
            first = F.greatest(at + start, F.lit(0))
            return F.xxhash64(F.slice("words", first + 1, F.greatest(at + end - first, F.lit(0))))

        return F.struct(at.alias("at"), words(0, core).alias("fingerprint"), words(-near, 0).alias("before"),
                        words(core, core + near).alias("after"), words(-room, -near).alias("far_before"),
                        words(core + near, min_words).alias("far_after"))

    found = F.transform(F.array_distinct(F.slice("least", 1, F.size("words") - min_words + 1)), mark)
    return marks.select("doc_id", "doc_key", F.size("words").alias("size"), F.explode(found).alias("mark")).select(
        F.struct("doc_id", "doc_key", "mark.at").alias("place"), "size", "mark.fingerprint",
        F.xxhash64("mark.far_before", "mark.before", "mark.after", "mark.far_after", F.least("mark.at", F.lit(room)),
                   F.least(F.col("size") - F.col("mark.at"), F.lit(min_words))).alias("around"),
        F.hash("mark.before").alias("before"), F.hash("mark.after").alias("after"))


def _open_sides(marks: DataFrame, min_words: int) -> DataFrame:
    """Where passages may be repeated though not all words around their mark
    are: ``doc_key`` and the first and last position, ``low`` and ``high``, at
    which they start."""
    room = min_words - _core(min_words)
    near = (room + 1) // 2
    several = marks.groupBy("fingerprint").agg(F.min("around").alias("a"), F.max("around").alias("b")) \
        .where("a < b").select("fingerprint")
    at = F.col("place.at")

    def side(left: bool, words: str, low: Column, high: Column) -> Column:
        return F.struct(F.lit(left).alias("left"), F.col(words).alias("words"), low.alias("low"), high.alias("high"))

    both = F.array(side(True, "before", at - room, at - near), side(False, "after", at - (room - near), at))
    sides = stored(marks.groupBy("fingerprint", "around").agg(
        F.min(F.struct("place", "size", "before", "after")).alias("first"))
        .join(several, "fingerprint", "left_semi").select("fingerprint", "around", "first.*")
        .select("fingerprint", "around", "place.doc_key", "size", F.inline(both))
        .withColumns({"low": F.greatest("low", F.lit(0)), "high": F.least("high", F.col("size") - min_words)})
        .where("low <= high").drop("size"))
    key = ["fingerprint", "left", "words"]
    shared = sides.groupBy(key).agg(F.min("around").alias("a"), F.max("around").alias("b")).where("a < b").select(key)
    return stored(sides.join(shared, key, "left_semi").select("doc_key", "low", "high"))


def _passages(docs: DataFrame, sides: DataFrame, min_words: int) -> DataFrame:
    """All passages that start in one of ``sides``: two hashes of the words, so
    that none of billions is taken for another, and ``place``."""
    starts = sides.groupBy("doc_key").agg(F.array_distinct(F.flatten(F.collect_list(
        F.sequence("low", "high")))).alias("starts"))
    texts = probably_in(docs, starts, "doc_key").dropDuplicates(["doc_key"]).join(starts, "doc_key") \
        .select("doc_id", "doc_key", "starts", _word_hashes(F.col("text")).alias("words"))

    def passage(start: Column) -> Column:
        words = F.slice("words", start + 1, min_words)
        return F.struct(start.alias("at"), F.xxhash64(words).alias("hash"), F.hash(words).alias("hash_2"))

    return texts.select("doc_id", "doc_key", F.explode(F.transform("starts", passage)).alias("passage")).select(
        F.struct("doc_id", "doc_key", "passage.at").alias("place"), "passage.hash", "passage.hash_2")


def _later(rows: DataFrame, content: list[str]) -> DataFrame:
    """The rows whose ``content`` an earlier place has."""
    first = rows.groupBy(content).agg(F.min("place").alias("first"), F.max("place").alias("final")) \
        .where("first < final").drop("final")
    return rows.join(first, content).where("place > first")


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Stretches of words that occur earlier in the corpus: ``doc_key`` and the
    positions ``start`` and ``end`` (exclusive) of words; they don't touch each
    other.  ``docs`` has ``doc_id``, ``doc_key`` and ``text``."""
    marks = stored(_marks(docs, min_words))
    place = F.xxhash64("place")
    shared = marks.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b")) \
        .where("a < b").select("fingerprint")
    marks = stored(marks.join(shared, "fingerprint", "left_semi"))
    at = F.col("place.at")
    whole = _later(marks, ["fingerprint", "around"]).select(
        "place.doc_key", F.greatest(at + _core(min_words) - min_words, F.lit(0)).alias("start"),
        F.least(at + min_words, "size").alias("end"))

    partly = _later(stored(_passages(docs, _open_sides(marks, min_words), min_words)), ["hash", "hash_2"]).select(
        "place.doc_key", at.alias("start"), (at + min_words).alias("end"))

    found = whole.where(F.col("end") - F.col("start") >= min_words).unionByName(partly) \
        .groupBy("doc_key", "start").agg(F.max("end").alias("end"))
    in_order = Window.partitionBy("doc_key").orderBy("start")
    so_far = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return found.withColumn("apart", F.coalesce(F.col("start") > so_far, F.lit(True)).cast("int")) \
        .withColumn("stretch", F.sum("apart").over(in_order)) \
        .groupBy("doc_key", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("stretch")


def _without(text: Column, cuts: Column) -> Column:
    """``text`` without the stretches of words in ``cuts`` (``start``, ``end``,
    in order), and the number of lines that lost words.

    Lines that lose all their words go, with blank lines between them; what is
    left of a line stays a line of its own.
    """
    # Each word has the white space before it; a line break at either end makes
    # the first and the last line like all others.
    words = F.regexp_extract_all(F.concat(F.lit("\n"), text, F.lit("\n")), F.lit(r"(\s*\S+|\s+\z)"), F.lit(1))

    def cut_from(words: Column) -> Column:
        def kept(start: Column, i: Column) -> Column:
            """The words from ``start`` up to the ``i``-th cut, or to the end."""
            end = F.coalesce(F.get(cuts, i)["start"], F.size(words))
            return F.array_join(F.slice(words, start + 1, end - start), "")

        def after(cut: Column, i: Column) -> Column:
            before = F.regexp_extract(F.get(words, cut["start"]), r"\A\s*", 0)
            rest = kept(cut["end"], i + 1)
            return F.when(~before.contains("\n"), rest) \
                .when(rest.rlike(r"\A\s*\n"), F.concat(F.regexp_replace(before, r"\n[^\n]*\z", ""), rest)) \
                .otherwise(F.concat(before, F.regexp_replace(rest, r"\A\s+", "")))

        def lines(cut: Column, i: Column) -> Column:
            """Lines that lose words by this cut and by none before it."""
            def breaks(start, end):
                return F.length(F.regexp_replace(F.array_join(F.slice(words, start + 1, end - start), ""), r"[^\n]+", ""))

            last = F.when(i > 0, F.get(cuts, i - 1)["end"]).otherwise(0)
            new = breaks(last, cut["start"] + 1) > 0
            return breaks(cut["start"] + 1, cut["end"]) + new.cast("int")

        left = F.concat(kept(F.lit(0), F.lit(0)), F.array_join(F.transform(cuts, after), ""))
        return F.struct(F.substring(left, F.lit(2), F.length(left) - 2).alias("text"),
                        F.aggregate(F.transform(cuts, lines), F.lit(0), lambda a, b: a + b).alias("lines"))

    # The one-element array makes the text be split once, not once a cut.
    return F.transform(F.array(words), cut_from)[0]


def remove_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with later repetitions of ``min_words`` words or more cut from
    ``text``.

    Adds ``removed_lines``, the number of lines cut wholly or in part, in place
    of a column of that name.  Only words count for a repetition, not the white
    space between them.  Documents are in the order of ``doc_id``, a missing id
    first; rows that repeat both id and text are one document and are cut alike.
    A missing text stays missing; a document that is all repetition is left with
    an empty text.  All other columns pass through.
    """
    key = F.xxhash64("doc_id", "text")
    cut_key, cuts, left = (free_name(docs, name) for name in ("cut_key", "cut_words", "cut_text"))
    found = repeated_passages(docs.select("doc_id", "text", key.alias("doc_key")), min_words) \
        .groupBy("doc_key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias(cuts)) \
        .withColumnRenamed("doc_key", cut_key)
    return docs.join(found, key == F.col(cut_key), "left") \
        .withColumn(left, F.when(F.col(cuts).isNotNull(), _without(F.col("text"), F.col(cuts)))) \
        .withColumns({"text": F.when(F.col(cuts).isNull(), F.col("text")).otherwise(F.col(left)["text"]),
                      "removed_lines": F.coalesce(F.col(left)["lines"], F.lit(0))}).drop(cut_key, cuts, left)
