"""Packing tokenised documents into training sequences of one length."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table, stored, use_small_batches
from cohortkit.llm.tokens import tokenizer_file, word_tokenizer

LENGTH = 4096
OPEN_WINDOWS = 64
END_ID = 2
#: Tasks whose last, partly filled windows are merged in one task.
MERGED_TASKS = 256
#: Pieces returned at once, with 16 KB of ids each at most.
BATCH_PIECES = 256
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def size(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at :])


class Window:
    """A sequence being filled."""

    def __init__(self) -> None:
        self.pieces: list[Piece] = []
        self.used = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += piece.size


def pack_pieces(pieces: Iterator[Piece], length: int, most_open: int) -> Iterator[Window]:
    """Windows of exactly ``length`` ids, and at the end at most one shorter one.

    A piece goes to the open window it fills best. If it fits in none and no
    more windows may open, the fullest is topped up with the piece's head and
    leaves. At the end the emptiest windows are dealt into the others.
    """
    windows: list[Window] = []

    def place(piece: Piece, most: int) -> Iterator[Window]:
        while size := piece.size:
            if size >= length:
                whole = Window()
                head, piece = piece.cut(length)
                whole.add(head)
                yield whole
                continue
            best = max((w for w in windows if w.used + size <= length), key=lambda w: w.used, default=None)
            if best is None and len(windows) < most:
                windows.append(best := Window())
            if best is None:
                best = max(windows, key=lambda w: w.used)
                head, piece = piece.cut(length - best.used)
            else:
                head, piece = piece, piece.cut(size)[1]
            best.add(head)
            if best.used == length:
                windows.remove(best)
                yield best

    for piece in pieces:
        yield from place(piece, most_open)
    while len(windows) > 1:
        emptiest = min(windows, key=lambda w: w.used)
        windows.remove(emptiest)
        for piece in emptiest.pieces:
            yield from place(piece, max(1, len(windows)))
    yield from windows


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = LENGTH,
    most_open: int = OPEN_WINDOWS,
    end_id: int = END_ID,
    keep_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document in a sequence of ``length`` tokens.

    A document is its tokens and then ``end_id``; a null text is empty and has
    the end alone. ``start`` and ``length`` place the piece in its document of
    ``doc_tokens`` tokens, ``sequence_id`` and ``offset`` in its sequence;
    ``ids`` holds the tokens as little-endian 32-bit numbers unless ``keep_ids``
    is false, and ``ids_crc32`` their checksum.

    Every task packs its documents with a fixed number of open windows, so its
    memory does not grow with the corpus. The one window it cannot fill goes to
    a second step, which merges those of many tasks. What is left there is cut
    into sequences whose lengths are powers of two, so nothing is padded.
    Repeated rows are packed each time; an empty table gives no sequences.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_tokenizer(tokenizer).encode, end_id.to_bytes(4, "little")

        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                    ids = encode(text.as_py() or "") + end
                    yield Piece(doc.as_py(), 0, len(ids) // 4, ids)

        yield from _rows(pack_pieces(pieces(), length, most_open), 0, length, keep_ids)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (Piece(r["doc_id"], r["start"], r["doc_tokens"], r["ids"]) for b in batches for r in b.to_pylist())
        windows = (part for w in pack_pieces(pieces, length, most_open) for part in _powers_of_two(w, length))
        yield from _rows(windows, 1, 0, keep_ids)

    use_small_batches(docs.sparkSession)
    packed = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(first, PIECE + ", partial boolean"))
    partial = packed.where("partial").drop("partial")
    tasks = 1 + packed.sparkSession.sparkContext.defaultParallelism // MERGED_TASKS
    tasks = max(tasks, partial.select("sequence_id").distinct().count() // MERGED_TASKS)
    merged = partial.repartition(tasks, "sequence_id").sortWithinPartitions("sequence_id", "offset").mapInArrow(merge, PIECE + ", partial boolean")
    return packed.where("not partial").union(merged).select(*COLUMNS, *["ids"] * keep_ids)


def _powers_of_two(window: Window, length: int) -> Iterator[Window]:
    """The window itself if it is full, else its tokens in windows of falling powers of two."""
    if window.used == length:
        yield window
        return
    rest, left = list(window.pieces), window.used
    while left:
        part, size = Window(), 1 << (left.bit_length() - 1)
        while part.used < size:
            head, tail = rest.pop(0).cut(size - part.used)
            part.add(head)
            if tail.ids:
                rest.insert(0, tail)
        left -= size
        yield part


def _rows(windows: Iterator[Window], step: int, full: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    """Rows of the windows' pieces; those of windows shorter than ``full`` are marked and keep their ids."""
    task = TaskContext.get().partitionId()
    rows: list[tuple] = []
    names = [*COLUMNS, "ids", "partial"]
    types = [*[pa.int64()] * len(COLUMNS), pa.binary(), pa.bool_()]

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    for number, window in enumerate(windows):
        sequence, offset, partial = (task << 32 | number) << 1 | step, 0, window.used < full
        for p in window.pieces:
            size = p.size
            rows.append((p.doc_id, p.start, size, crc32(p.ids), p.doc_tokens, sequence, offset, p.ids if keep_ids or partial else None, partial))
            offset += size
        if len(rows) >= BATCH_PIECES:
            yield batch()
            rows.clear()
    if rows:
        yield batch()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file(), keep_ids=False)
