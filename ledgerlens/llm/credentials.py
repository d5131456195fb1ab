"""Scan for credentials, judged by how widely each one is copied.

1. Patterns find passwords and tokens that are assigned to a name, access keys
   and long hexadecimal strings.  These are secrets wherever they stand.
2. The hashes of their values, and of all other strings that could be one, are
   counted over the whole corpus by repository and owner.  A value that several
   owners have is an example from some manual; one that a single owner has in
   few repositories looks live.
3. A live value is then also found where nothing around it gives it away, such
   as in a log or a command line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import probably_in, stored

#: Pattern of each kind, and the group that holds the value.
PATTERNS = {
    "assign": (r"(?=[PpSsTtAa])(?i:(password|passwd|secret|token|api_?key))"
               r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    "access": (r"AKIA[A-Z0-9]{14,}", 0),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}", 0),
    # A string that may be a value of the other kinds, standing alone.
    "mention": (r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{12,}", 0),
}
KINDS = list(PATTERNS)
MENTION = KINDS.index("mention")

#: The matches of a pattern that may be secrets, as spans of code points.  Their places
#: follow from the lengths of what lies between them, added up in blocks, which keeps the
#: work low for a text with very many.
SPANS = r"""
transform(array(regexp_extract_all(text, {pattern}, 0)), found -> if({may_be}, transform(array(zip_with(
    slice(split(text, {pattern}, -1), 1, size(found)), found, (gap, match) -> struct(
        length(gap) AS gap, length(match) AS size, regexp_extract(match, {pattern}, {group}) AS value))),
  steps -> filter(flatten(transform(sequence(0, size(steps) - 1, 1000), first -> transform(
      array(aggregate(slice(steps, 1, first), 0, (sum, s) -> sum + s.gap + s.size)), before -> transform(
        slice(steps, first + 1, 1000), (step, i) -> struct(
          before + step.gap + aggregate(slice(steps, first + 1, i), 0, (sum, s) -> sum + s.gap + s.size) AS start,
          step.size AS size, step.value AS value)))[0])), match -> length(match.value) >= 12))[0], array()))[0]
"""

#: Adds where the value ends (``stop``), and a hash of it without the signs around it
#: that may belong to the sentence.
PLACED = r"""
transform({spans}, match -> struct(match.start AS start, {kind} AS kind, match.start + match.size AS end,
    match.start + match.size - length(regexp_extract(match.value, '([.=-]*)$', 1)) AS stop,
    xxhash64(regexp_replace(match.value, '^[.=-]+|[.=-]+$', '')) AS value))
"""


def _spans(kind: str) -> Column:
    """The kind's leftmost matches that don't overlap."""
    def quoted(pattern: str) -> str:
        return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"

    pattern, group = PATTERNS[kind]
    if kind != "mention":
        spans = SPANS.format(pattern=quoted(pattern), group=group, may_be="size(found) > 0")
    else:
        # Words have no digits; what holds a secret of another kind is found already.
        known = quoted("|".join(PATTERNS[other][0] for other in ("access", "hex")))
        new = "match -> {0} RLIKE '[0-9]' AND NOT {0} RLIKE " + known.replace("{", "{{").replace("}", "}}")
        spans = SPANS.format(pattern=quoted(pattern), group=group, may_be=f"exists(found, {new.format('match')})")
        spans = f"filter({spans}, {new.format('match.value')})"
    return F.expr(PLACED.format(spans=spans, kind=KINDS.index(kind)))


def _live_values(found: DataFrame, max_owners: int, max_repositories: int) -> DataFrame:
    """Values found as secrets that few owners and repositories have."""
    # Step by step, so that a value found everywhere is no single task's work.
    by_owner = found.groupBy("value", "owner", "repository").agg(F.min("kind").alias("kind")) \
        .groupBy("value", "owner").agg(F.count("*").alias("repositories"), F.min("kind").alias("kind"))
    return by_owner.groupBy("value").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), F.min("kind").alias("kind")) \
        .where((F.col("kind") < MENTION) & (F.col("owners") <= max_owners)
               & (F.col("repositories") <= max_repositories)).drop("kind")


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", max_owners: int = 1,
                 max_repositories: int = 20) -> DataFrame:
    """Secrets in the ``text`` of each row of ``docs``: ``doc_id``, ``secrets``
    and ``live``.

    ``secrets`` lists spans (``start``, ``kind``, ``end``) in code points, the end
    exclusive, in the order of their starts; ``kind`` is a place in ``KINDS``.  Spans
    of different kinds may overlap.  ``live`` lists those whose value at most
    ``max_owners`` owners and ``max_repositories`` repositories have, with these
    numbers, once for each place.

    A missing text has no secrets, a missing owner or repository counts as one,
    and equal rows are searched like any others.  Other columns aren't read.
    """
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64(repository).alias("repository"),
        F.xxhash64(owner).alias("owner"), F.coalesce("text", F.lit("")).alias("text"))
        .select("row", "doc_id", "repository", "owner", F.concat(*[_spans(kind) for kind in KINDS]).alias("spans")))
    found = rows.select("row", "repository", "owner", F.inline("spans")) \
        .withColumn("end", F.when(F.col("kind") == MENTION, F.col("stop")).otherwise(F.col("end")))
    values = stored(_live_values(found, max_owners, max_repositories))
    # A place that a secret covers isn't a mention as well.
    places = probably_in(found.drop("repository", "owner"), values, "value").join(values, "value") \
        .groupBy("row", "stop").agg(F.min(F.struct("kind", "start", "end", "owners", "repositories")).alias("span"))
    live = places.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "span.start", "span.kind", "span.end", "span.owners", "span.repositories"))).alias("live"))
    secrets = f"""sort_array(transform(concat(
        filter(spans, s -> s.kind < {MENTION}),
        transform(filter(live, s -> s.kind = {MENTION}), s -> struct(s.start, s.kind, s.end, s.end AS stop, 0L AS value))),
        s -> struct(s.start AS start, s.kind AS kind, s.end AS end)))"""
    return rows.join(live, "row", "left").withColumn("live", F.coalesce("live", F.array())) \
        .select("doc_id", F.expr(secrets).alias("secrets"), "live")


def spans_as_text(spans: str) -> Column:
    """``kind:start:end`` of each span of a column or SQL expression, joined by commas."""
    names = ", ".join(f"'{kind}'" for kind in KINDS)
    return F.expr(f"""array_join(transform({spans},
        s -> concat(get(array({names}), s.kind), ':', s.start, ':', s.end)), ',')""")
