"""Mixing of sources to target weights, by weighted sampling without replacement.

Every source gets a target number of words.  Whole passes over a source
("epochs") come first.  What is left of the target is filled with documents in
the order of Efraimidis and Spirakis: each draws an exponential key divided by
its quality, and the smallest keys win, so better documents are likelier.

A source may hold most of the corpus, so its documents are never sorted in one
place: keys are cut into slots, words are summed per slot, and only the slot in
which the budget ends is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

SLOTS = 1024


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


#: What says nothing in a text: words that are repeated at once, and signs and digits.
_EMPTY_PARTS = r"(?<!\S)(\S++)\s++(?=\1(?!\S))|[^\p{L}\p{M}\s]+"


def plain_quality(text: Column) -> Column:
    """Share of a text that is left without signs, digits and words repeated at
    once, from 0.05 to 1.  It needs no model and no labels, and holds for any
    language; a missing or empty text has 0.05."""
    left = F.try_divide(F.length(F.regexp_replace(text, _EMPTY_PARTS, "")), F.length(text))
    return F.greatest(F.coalesce(left, F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights=(3, 1, 2), share: float = 1.5, most_epochs: int = 2) -> DataFrame:
    """``target`` words of each source, from its ``source`` and ``source_size``.

    Sources in code-point order, a missing one last, have the ``weights`` in
    turn.  Together they get ``share`` times all words.  None gets more than
    ``most_epochs`` times its own; what it cannot take goes to the others by
    weight.  The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))[(F.row_number().over(by_name) - 1) % len(weights)]
    limited = sizes.withColumn("weight", turn.cast("double")) \
        .withColumn("most", F.lit(float(most_epochs)) * F.col("source_size"))
    # Sources fill up in the order of words per weight.  When all before one are
    # full, ``level`` is what each unit of weight gets of the rest.  It is right
    # for the first source that stays open, and falls after that one.
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("most").over(filling), F.lit(0.0))
    passed = F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    level = (share * F.sum("source_size").over(everything) - full) / (F.sum("weight").over(everything) - passed)
    levels = limited.withColumn("level", level)
    open_level = F.max(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.least("most", F.coalesce(open_level * F.col("weight"), F.col("most")))) \
        .select("source", "source_size", "target")


def mix_sources(docs: DataFrame, quality: Column | None = None, weights=(3, 1, 2), share: float = 1.5,
                most_epochs: int = 2, seed: int = 17) -> DataFrame:
    """How many words of each document of ``docs`` (``doc_id``, ``text``,
    ``source``) the mix takes.

    Returns for every row ``doc_id``, ``row_key`` (a hash of id and text),
    ``size`` in words, ``source_size``, ``target`` of the source and ``taken``
    words, repeats counted.  The words taken of a source add up to its target,
    rounded down: of the document in which the budget ends only the first
    words are taken.  ``quality`` (default: ``plain_quality``) is a positive
    weight.  Draws depend on id and text alone, so a rerun gives the same mix.
    Documents without words have nothing to take.
    """
    row_key = F.xxhash64("doc_id", "text")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / F.lit(2.0 ** 53)
    weight = plain_quality(F.col("text")) if quality is None else quality
    drawn = stored(docs.select("doc_id", "source", row_key.alias("row_key"), word_count(F.col("text")).alias("size"),
                               (-F.log(uniform) / weight).alias("key"))
                   .withColumn("slot", F.floor((1 - F.exp(-F.col("key"))) * SLOTS).cast("int")))
    slots = drawn.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    targets = source_targets(slots.groupBy("source").agg(F.sum("slot_size").alias("source_size")),
                             weights, share, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    by_slot = Window.partitionBy("source").orderBy("slot")
    budgets = slots.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of") \
        .withColumn("epochs", epochs) \
        .withColumn("room", F.floor("target") - F.col("epochs") * F.col("source_size")
                    - F.sum("slot_size").over(by_slot) + F.col("slot_size")) \
        .select(F.col("source").alias("of"), F.col("slot").alias("at"), "slot_size", "source_size", "target",
                "epochs", "room")
    placed = drawn.join(budgets, F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("at")))
    ends_here = (F.col("room") > 0) & (F.col("room") < F.col("slot_size"))
    in_order = Window.partitionBy("source", "slot").orderBy("key", "row_key").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(in_order), F.lit(0))
    part = F.greatest(F.least(F.col("room") - before, "size"), F.lit(0))
    columns = ["doc_id", "row_key", "size", "source_size", "target"]
    whole = F.when(F.col("room") > 0, F.col("size")).otherwise(0)
    return placed.where(~ends_here).select(
        *columns, (F.col("epochs") * F.col("size") + whole).cast("long").alias("taken")).unionByName(
        placed.where(ends_here).select(
            *columns, (F.col("epochs") * F.col("size") + part).cast("long").alias("taken")))


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a ``mix`` of ``docs``, with the columns of ``docs``: a
    row per epoch, and one more with the first words where a part is taken.
    Documents of which nothing is taken are left out."""
    taken = mix.where("taken > 0").groupBy("row_key").agg(
        F.sum("taken").alias("taken"), F.first("size").alias("size")).select(F.struct("*").alias("mix"))
    once = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row_key")) \
        .groupBy("row_key").agg(F.first("doc").alias("doc"))
    rows = once.join(taken, F.col("row_key") == F.col("mix.row_key"))
    copies = F.expr("sequence(1, cast(ceil(mix.taken / mix.size) as int))")
    words = F.least(F.col("mix.taken") - (F.col("copy") - 1) * F.col("mix.size"), F.col("mix.size"))
    text = F.col("doc.text")
    pieces = F.split(text, r"(?<=\s)(?=\S)")       # words with the white space after them
    blank_start = F.when(text.rlike(r"^\s"), 1).otherwise(0)
    head = F.array_join(F.slice(pieces, F.lit(1), (words + blank_start).cast("int")), "")
    cut = F.when(words == F.col("mix.size"), text).otherwise(head)
    return rows.withColumn("copy", F.explode(copies)).select(
        *[cut.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
