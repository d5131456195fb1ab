"""Quality classifier by compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
text.  A text that resembles the good sample compresses better with the good
dictionary, so the difference of its two compressed sizes, divided by its own
size, tells how good it is; a rising curve fitted on labelled texts that no
dictionary has seen turns the difference into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = 1024           # bytes compressed at a time: bad passages in long texts stand out
SHORT = 100            # bytes added to each text's size
LEVEL = 3
DICTIONARY_BYTES = 112 << 10


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and points of the rising curve from
    the normalised size difference to the probability of good text."""

    good: bytes
    bad: bytes
    differences_at: tuple[float, ...]
    probabilities_at: tuple[float, ...]

    def differences(self, texts) -> np.ndarray:
        """(size with the bad dictionary - size with the good one) / size, of
        each whole text.  ``SHORT`` is added to the size, as a few words say
        little; an empty or missing text has 0."""
        good, bad = _compressor(self.good), _compressor(self.bad)
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            data = text.encode() if text else b""
            saved = 0
            for start in range(0, len(data), BLOCK):
                block = data[start:start + BLOCK]
                saved += len(bad.compress(block)) - len(good.compress(block))
            out[i] = saved / (len(data) + SHORT)
        return out

    def probabilities(self, texts) -> np.ndarray:
        return np.interp(self.differences(texts), self.differences_at, self.probabilities_at)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False)


def _dictionary(texts: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few texts to train on: they are the dictionary
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


def _rising_curve(x: np.ndarray, good: np.ndarray) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Isotonic regression of ``good`` on ``x``: points of the rising curve that
    fits best when both classes weigh the same, pulled slightly towards 0.5."""
    share = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1))
    blocks: list[np.ndarray] = []          # sums of x, of good weight and of weight
    for i in np.argsort(x, kind="stable"):
        blocks.append(np.array([x[i], good[i], 1.0]) * share[i])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = blocks[-1] + last
    sums, pull = np.array(blocks), 1 / len(x)
    return (tuple(sums[:, 0] / sums[:, 2]),
            tuple((sums[:, 1] + pull) / (sums[:, 2] + 2 * pull)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000) -> QualityModel:
    """Learn from at most ``sample_rows`` labelled documents of each class.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad; others are passed over).  The sample is the
    same at every run: it is taken in the order of a hash of the id.  The driver
    learns from the whole texts of these rows, so choose fewer where texts are books.
    Two thirds of the rows make the dictionaries
    and the rest fit the curve, where both classes weigh the same however rare
    one is.  Without rows of both classes every text scores 0.5.
    """
    order = F.xxhash64(F.col("doc_id"))
    known = labels.select(F.col("doc_id"), F.col("quality").cast("int").alias("quality")) \
        .where("doc_id is not null")
    sample = known.where("quality = 1").orderBy(order, "doc_id").limit(sample_rows).unionByName(
        known.where("quality = 0").orderBy(order, "doc_id").limit(sample_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id") \
        .select("doc_id", "quality", F.coalesce("text", F.lit("")).alias("text")).dropDuplicates() \
        .orderBy(order, "doc_id", "text", "quality").limit(2 * sample_rows).toPandas()
    texts, quality = rows["text"].tolist(), rows["quality"].to_numpy(dtype=float)
    if len(set(quality)) < 2:
        return QualityModel(b"", b"", (0.0,), (0.5,))
    for_curve = np.zeros(len(texts), dtype=bool)
    for value in (0, 1):  # of each class in turn, so that neither part lacks one
        for_curve[np.flatnonzero(quality == value)[2::3]] = True
    # In blocks, as they are compressed, so that passages late in a long text count too.
    chosen = [[t.encode()[i:i + BLOCK] for t, q, c in zip(texts, quality, for_curve, strict=True)
               if q == value and not c for i in range(0, len(t.encode()), BLOCK)] for value in (1, 0)]
    draft = QualityModel(_dictionary(chosen[0]), _dictionary(chosen[1]), (0.0,), (0.5,))
    if not for_curve.any():
        for_curve[:] = True
    x = draft.differences([t for t, c in zip(texts, for_curve, strict=True) if c])
    return replace(draft, **dict(zip(("differences_at", "probabilities_at"),
                                     _rising_curve(x, quality[for_curve] == 1), strict=True)))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good, from the whole text.  A missing text
    counts as empty, and an empty one scores where the curve crosses zero
    difference."""

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.probabilities(texts.tolist()))

    return score(text)
