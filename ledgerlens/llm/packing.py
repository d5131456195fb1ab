"""Packing of tokenised documents into windows of fixed length.

Each task keeps a bounded number of open windows.  A piece goes to the window
that it fills best.  Where none has room, the fullest window is topped up with
the piece's head and emitted, and the rest of the piece is placed anew.  What is
open at the end of the tasks is merged: the left-over windows of 64 tasks at a
time are joined and cut at the window length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import in_parts, stored
from ledgerlens.llm.tokens import text_encoder, tokenizer_json

TASKS_MERGED = 64

_FIELDS = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
_OPEN_FIELDS = _FIELDS.append(pa.field("left_over", pa.binary()))
_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class _Writer:
    """Rows of emitted windows; the ids of left-over ones are kept."""

    def __init__(self, first_sequence: int):
        self.sequence, self.rows = first_sequence, []

    def emit(self, pieces: list[tuple], left_over: bool = False) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // 4
            self.rows.append((doc_id, start, length, zlib.crc32(ids), total, self.sequence, offset,
                              ids if left_over else None))
            offset += length
        self.sequence += 1

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [()] * len(_OPEN_FIELDS)
        self.rows = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, schema, strict=False)], schema=schema)


def _pack(definition: str, end_id: int, window: int, open_windows: int, least_piece: int):
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        writer = _Writer(TaskContext.get().partitionId() << 32)
        room: list[int] = []                # free places of the open windows, ascending
        held: list[list[tuple]] = []        # their pieces, in the same order

        def place(doc_id, start: int, ids: bytes, total: int) -> None:
            while ids:
                length = len(ids) // 4
                if length >= window:
                    writer.emit([(doc_id, start, ids[:4 * window], total)])
                    start, ids = start + window, ids[4 * window:]
                    continue
                best = bisect_left(room, length)
                if best == len(room) and len(room) < open_windows:
                    free, pieces, taken = window, [], length
                elif best == len(room):     # none has room: the fullest one goes
                    free, pieces = room.pop(0), held.pop(0)
                    taken = free if free >= least_piece else 0
                else:
                    free, pieces, taken = room.pop(best), held.pop(best), length
                if taken:
                    pieces.append((doc_id, start, ids[:4 * taken], total))
                start, ids = start + taken, ids[4 * taken:]
                if free == taken or not taken:
                    writer.emit(pieces)
                else:
                    at = bisect_left(room, free - taken)
                    room.insert(at, free - taken)
                    held.insert(at, pieces)

        for batch in in_parts(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = encoder.encode(text) + end
                place(doc_id, 0, ids, len(ids) // 4)
            yield writer.take(_OPEN_FIELDS)
        for pieces in held:
            writer.emit(pieces, left_over=True)
        yield writer.take(_OPEN_FIELDS)

    return pack


def _merge(window: int):
    def merge(table: pa.Table) -> pa.Table:
        """Join left-over windows and cut them at ``window``.  The last cut is
        made at powers of two, which need no padding."""
        rows = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist()
        left = sum(r["length"] for r in rows)
        writer = _Writer(rows[0]["sequence_id"])
        pieces, free = [], 0
        for r in rows:
            start, ids = r["start"], r["left_over"]
            while ids:
                if not free:
                    free = window if left >= window else 1 << (left.bit_length() - 1)
                    left -= free
                taken = min(free, len(ids) // 4)
                pieces.append((r["doc_id"], start, ids[:4 * taken], r["doc_tokens"]))
                start, ids, free = start + taken, ids[4 * taken:], free - taken
                if not free:
                    writer.emit(pieces)
                    pieces = []
        return pa.Table.from_batches([writer.take(_FIELDS)])

    return merge


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, window: int = 4096,
                   open_windows: int = 64, least_piece: int = 64) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``) into sequences of at
    most ``window`` token ids.

    ``tokenizer`` is the definition of a tokenizer (default: the file
    ``word_bpe_49k.json``); each document ends with ``end_id``, and a missing or
    empty text is that id alone.  Returns one row per piece of a document:
    ``doc_id``, ``start`` in the document, ``length``, ``ids_crc32`` of the ids,
    ``doc_tokens`` of the whole document, ``sequence_id`` and the ``offset``
    there.  Pieces fill a sequence without gaps, and an emitted sequence is at
    most ``least_piece`` - 1 ids short.  Repeated rows are packed each time.
    """
    definition = tokenizer or tokenizer_json("word_bpe_49k.json")
    packed = stored(docs.select("doc_id", "text").mapInArrow(
        _pack(definition, end_id, window, open_windows, least_piece), f"{_SCHEMA}, left_over binary"))
    # A new sequence takes the number of a left-over one of the same group, of
    # which there are as many at least, but for the cuts at powers of two.
    group = F.shiftright("sequence_id", 32) / TASKS_MERGED
    left_over = packed.where("left_over is not null").withColumn("tasks", F.floor(group)) \
        .groupBy("tasks").applyInArrow(_merge(window), _SCHEMA)
    return packed.where("left_over is null").drop("left_over").unionByName(left_over)
