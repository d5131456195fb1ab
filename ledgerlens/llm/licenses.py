"""Recognition of known licence texts, by the digest of a canonical form.

Two texts that differ only in case, punctuation, line breaks, copyright lines or
equivalent spellings have the same canonical form.  Its digest is looked up in a
table of known licences: whole texts are compared with whole licences, and
single lines with notices such as "Licensed under the MIT License".
"""

from __future__ import annotations

import re
from itertools import product
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How short notices name the licences.
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License", "Apache-2.0"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License", "BSD-3-Clause"),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2", "GPL-2.0"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3", "GPL-3.0"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPLv3", "LGPL-3.0"),
    "MIT": ("the MIT License", "MIT License", "MIT"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "MPL-2.0"),
}
NOTICES = ("Licensed under", "Released under", "Distributed under", "Available under",
           "This work is licensed under", "This software is licensed under", "This project is licensed under")

#: The Free Software Foundation's address in its licences, and what other copies have there.
_ADDRESS = r"51 Franklin St(reet)?, Fifth Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA"
_ADDRESSES = ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
              "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
              "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA")

#: Words that follow "copyright" in the terms of licences, where it names no owner.
_TERMS = """a an and are claims disclaimer doctrines for holders? if in infringement interest is laws? licen[cs]es? notices? of
    on or owners? ownership permission protection resulting statement the to treaty under""".split()
_COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n]*((copyright|\(c\)|©)[\s,:]*(\(c\)|©|[0-9]|by\b|<|\[)"
                   rf"|copyright[ \t]+(?!({'|'.join(_TERMS)})\b)\p{{L}}).*$|\ball rights reserved\b")
#: What differs between equivalent spellings: licence and license, -ise and -ize,
#: -our and -or, -lled and -led, non-commercial and noncommercial, copyright owner
#: and holder, whilst and while, acknowledgement and acknowledgment, http and https.
_SPELLING = (r"(?<=licen)[cs]|(?<=[a-z]{2}i)[sz](?=(e[drs]?|ing|ations?)\b)|(?<=[a-z]o)u(?=r)|(?<=l)l(?=ed\b|ing\b)"
             r"|(?<=\bnon|\bsub|\bper) |(?<=\bcopyright )(owner|holder)|(?<=\bwhil)(e|st)\b|(?<=dg)e(?=ment)"
             r"|(?<=\bhttp)s")


# The functions below take texts in lower case, so that these are made once.

def _without_copyright(text: Column) -> Column:
    has_one = F.lit(False)
    for sign in ("copyright", "(c)", "©", "all rights reserved"):
        has_one = has_one | text.contains(sign)
    return F.when(has_one, F.regexp_replace(text, _COPYRIGHT_LINE, " ")).otherwise(text)


def canonical(text: Column) -> Column:
    """A whole text without punctuation, copyright lines and differences
    in spelling."""
    words = F.regexp_replace(_without_copyright(text), r"[^\p{L}\p{N}]+", " ")
    return F.trim(F.regexp_replace(words, _SPELLING, ""))


def _digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def _letters(text: Column) -> Column:
    """A hash of the letters that no rule above touches: texts of one canonical
    form agree on it, and it costs far less."""
    return F.xxhash64(F.regexp_replace(_without_copyright(text), "[^bgkmpvy0-9]+", ""))


def _copies(text: str) -> set[str]:
    """A licence as it is passed on: with and without its title, with and without
    the advice on its use after the terms, and with older addresses."""
    text = text.strip()
    terms = re.match(r"(?s).*\bEND OF TERMS AND CONDITIONS\b", text)
    ends = {text, terms[0]} if terms else {text}
    whole = ends | {re.sub(_ADDRESS, address, x) for x in ends for address in _ADDRESSES}
    return whole | {re.split(r"\n\s*\n", x, maxsplit=1)[1] for x in whole}


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` (SPDX identifier), ``is_notice`` and ``text`` of the licences
    and notices that come with the library.  A licence has a row for each form in
    which it is passed on."""
    rows = []
    for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt")):
        rows += [(path.stem, False, text) for text in sorted(_copies(path.read_text(encoding="utf-8")))]
    rows += [(license, True, f"{notice} {name}.")
             for license, names in NAMES.items() for notice, name in product(NOTICES, names)]
    return spark.createDataFrame(rows, "license string, is_notice boolean, text string")


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Licences of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``license`` (the known licence that the entire text is,
    or null) and ``notices`` (sorted licences that single lines name).
    ``known`` has the columns of ``known_licenses``, which is the default; it is
    a list of some hundred texts and is broadcast.  Missing and empty texts have
    no licence.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    known = known.withColumn("text", F.lower("text")).where(F.length(canonical(F.col("text"))) > 0).groupBy(
        _letters(F.col("text")).alias("letters"), _digest(F.col("text")).alias("digest"), "is_notice") \
        .agg(F.min("license").alias("license"))
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.lower("text").alias("text"))
    lines = texts.select("row_key", F.explode(F.split("text", r"\n")).alias("text"), F.lit(True).alias("is_notice"))
    # Were the digests compared in a filter, it would join the keys, for every line.
    found = texts.withColumn("is_notice", F.lit(False)).unionByName(lines) \
        .where(F.length("text") > 0).withColumn("letters", _letters(F.col("text"))) \
        .join(F.broadcast(known), ["letters", "is_notice"]) \
        .withColumn("license", F.when(_digest(F.col("text")) == F.col("digest"), F.col("license"))) \
        .groupBy("row_key").agg(F.min(F.when(~F.col("is_notice"), F.col("license"))).alias("license"),
                                F.array_sort(F.collect_set(F.when(F.col("is_notice"), F.col("license")))).alias("notices"))
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key")).join(found, "row_key", "left").select(
        "doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
