"""Packing documents into fixed training windows by the sum-of-squares rule.

A level array counts the open windows at each fill. A piece goes to the fill that
keeps the sum of the squared counts smallest, which keeps the fills varied, so
that later pieces find an exact fit.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import batches
from ledgerlens.llm.words import read_spec, word_tokenizer

_PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
           "sequence_id long, offset long")
_MOST_OPEN = 2048


class SumOfSquaresPacker:
    """Packs pieces (doc_id, start, ids, doc_tokens) into windows of ``size`` tokens."""

    def __init__(self, size: int, first_id: int = 0):
        self.size, self._next = size, first_id
        self._count = np.zeros(size + 1, np.int64)
        self._open: list[list[list]] = [[] for _ in range(size)]
        self._n_open = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Takes a document; gives the pieces of the windows that it completes."""
        n, size = len(ids) // 4, self.size
        whole = n - n % size
        for at in range(0, whole, size):
            yield from self._close([(doc_id, at, ids[4 * at:4 * (at + size)], n)])
        if whole < n:
            yield from self._place((doc_id, whole, ids[4 * whole:], n), n - whole)
        if self._n_open > _MOST_OPEN:
            yield from self._merge()

    def finish(self) -> Iterator[tuple]:
        """Fills the open windows up with one another; the rest is cut at powers of two."""
        yield from self._merge()
        for fill, windows in enumerate(self._open):
            for window in windows:
                while fill:
                    part = 1 << (fill.bit_length() - 1)
                    head, window = _cut(window, part)
                    fill -= part
                    yield from self._close(head)
        self._open, self._n_open = [[] for _ in range(self.size)], 0
        self._count[:] = 0

    def _place(self, piece: tuple, n: int) -> Iterator[tuple]:
        count, size = self._count, self.size
        # What the sum of squares grows by when a window of each fill takes the piece. A
        # new window leaves no level, and a full one enters none.
        growth = 2 * (count[n:] - count[:size - n + 1] + 1)
        growth[count[:size - n + 1] == 0] = np.iinfo(np.int64).max
        growth[-1] -= 1
        growth[0] = 2 * count[n] + 1
        fill = size - n - int(np.argmin(growth[::-1]))  # of equals, the fullest
        window = self._open[fill].pop() if fill else []
        window.append(piece)
        if fill:
            count[fill] -= 1
            self._n_open -= 1
        if fill + n == size:
            yield from self._close(window)
        else:
            self._keep(window, fill + n)

    def _keep(self, window: list, fill: int) -> None:
        self._open[fill].append(window)
        self._count[fill] += 1
        self._n_open += 1

    def _merge(self) -> Iterator[tuple]:
        """Joins all open windows end to end, fullest first, and cuts them into full ones."""
        windows = [w for level in reversed(self._open) for w in level]
        self._open, self._n_open = [[] for _ in range(self.size)], 0
        self._count[:] = 0
        held, fill = [], 0
        for window in windows:
            held = held + window
            fill += sum(len(p[2]) for p in window) // 4
            if fill >= self.size:
                full, held = _cut(held, self.size)
                fill -= self.size
                yield from self._close(full)
        if fill:
            self._keep(held, fill)

    def _close(self, window: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, n in window:
            yield doc_id, start, len(ids) // 4, ids, n, self._next, offset
            offset += len(ids) // 4
        self._next += 1


def _cut(window: list[tuple], n: int) -> tuple[list[tuple], list[tuple]]:
    """The first n tokens of a window's pieces, and the rest."""
    head, tail = [], []
    for doc_id, start, ids, total in window:
        take = min(n, len(ids) // 4)
        n -= take
        if take:
            head.append((doc_id, start, ids[:4 * take], total))
        if 4 * take < len(ids):
            tail.append((doc_id, start + take, ids[4 * take:], total))
    return head, tail


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """Packs doc_id and text into sequences of ``size`` tokens; one row for each piece.

    Each document is encoded with the tokenizers JSON file at ``tokenizer`` and ends
    with ``end_id``. Columns: doc_id, start (the document's tokens before the piece),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset (the
    piece's place in its sequence). Every partition is packed where it lies, without a
    shuffle; its last sequences are shorter, with a power of two as length, so no
    sequence needs padding when size is a power of two. A null text counts as empty (its end id is still
    packed), a null doc_id stays null, repeated rows are separate documents, an empty
    table gives no rows, and other columns are ignored.
    """
    spec, end = read_spec(tokenizer), struct.pack("<I", end_id)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(spec).encode
        packer = SumOfSquaresPacker(size, TaskContext.get().partitionId() << 40)

        def pieces():
            for part in parts:
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    yield from packer.add(doc_id, encode(text.as_py() or "") + end)
            yield from packer.finish()

        yield from batches(pieces(), schema, lambda row: 64 + len(row[3]))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, _PIECES)
