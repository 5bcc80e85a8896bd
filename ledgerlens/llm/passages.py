"""Passages that documents share, by a sparse suffix array.

Of all suffixes of a text, only those at minimiser positions are kept: the word
whose next eight words have the smallest hash in a stretch of ``STRETCH``. The
choice depends on the words alone, so every copy of a passage keeps the same
suffixes. Suffixes are sorted by the hash of their leading words, where equal
neighbours are matches. Around each match, all starts of a full-length passage
to the left, and with the next suffix to the right, are sorted and compared the
same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import work_path

STRETCH, _GRAM = 25, 8
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_BYTES_AT_ONCE = 2_000_000
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(n, base, np.uint64))])


class Words:
    """The words of some texts, one text after the other, with hashes of any run of them.

    Equal runs have equal hashes in any text. ``firsts`` and ``ends`` are where each
    text's words begin and end; a run must not cross them.
    """

    def __init__(self, texts: list[bytes]):
        self._data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        space = _IS_SPACE[self._data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        self._starts, self._stops = edges[::2], edges[1::2]
        self._texts = 1 + np.cumsum([0, *(len(t) + 1 for t in texts)])  # where each text starts, and the end
        bounds = np.searchsorted(self._starts, self._texts)
        self.firsts, self.ends = bounds[:-1], bounds[1:]

        offsets = np.concatenate([np.zeros(1, np.int64), np.cumsum(self._stops - self._starts)])
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self), [
            None, pa.py_buffer(offsets), pa.py_buffer(self._data[~space])]).dictionary_encode()
        spelt = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, spelt)), ">u8").astype(np.uint64)
        with np.errstate(over="ignore"):
            hashes = hashes[words.indices.to_numpy()] * _powers(_BASE, len(self))[:-1]
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
            self._scale = _powers(_UNBASE, len(self))

    def __len__(self) -> int:
        return len(self._starts)

    def text_of(self, places: np.ndarray) -> np.ndarray:
        """The number of the text that each place is in."""
        return np.searchsorted(self.ends, places, "right")

    def runs(self, starts: np.ndarray, n: int) -> np.ndarray:
        """The hashes of the n words from each start on."""
        with np.errstate(over="ignore"):
            code = (self._sums[starts + n] - self._sums[starts]) * self._scale[starts]
            code ^= code >> np.uint64(29)
            code *= np.uint64(0xBF58476D1CE4E5B9)
            return code ^ (code >> np.uint64(32))

    def minimisers(self) -> np.ndarray:
        """The positions kept: in every stretch, the smallest hash, the first of equals."""
        if len(self) < STRETCH + _GRAM - 1:
            return np.zeros(0, np.int64)
        least = self.runs(np.arange(len(self) - _GRAM + 1), _GRAM)
        places, width = np.arange(len(least)), 1
        while width < STRETCH:  # the least of two stretches that overlap or touch is that of both
            step = min(width, STRETCH - width)
            places = np.where(least[step:] < least[:-step], places[step:], places[:-step])
            least = np.minimum(least[step:], least[:-step])
            width += step
        lengths = self.ends - self.firsts
        left = np.repeat(self.ends, lengths)[:len(places)] - np.arange(len(places))
        return np.unique(places[left >= STRETCH + _GRAM - 1])

    def chars(self, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The characters of their text at which the n words from each start on begin and end."""
        before = np.concatenate([np.zeros(1, np.int64), np.cumsum((self._data & 0xC0) != 0x80)])
        text = before[self._texts[self.text_of(starts)]]
        return before[self._starts[starts]] - text, before[self._stops[starts + n - 1]] - text


def _read_words(parts: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Rows of doc_id, text and more, some at a time, with the words of their texts."""
    for part in parts:
        texts, first, size = [], 0, 0
        for i, text in enumerate(part.column(1).cast(pa.binary())):
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= _BYTES_AT_ONCE or i == part.num_rows - 1:
                yield part.slice(first, len(texts)), Words(texts)
                texts, first, size = [], i + 1, 0


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = work_path(rows.sparkSession, name, fresh=True)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _compare_neighbours(parts: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows whose code the next or the last document in the order has too.

    ``parts`` are the rows of one partition, sorted by code and doc_id, their first two
    columns. Gives rows, whether each has a match, the matching doc_id, and whether the
    row is at an edge of the partition, where rows without a match are given as well.
    A document's rows with the same code are held until the next row is known.
    """
    held, before = None, None
    for part in chain(parts, [None]):
        rows = held if part is None else part if held is None else np.concatenate([held, part])
        if rows is None or not len(rows):
            continue
        firsts = np.flatnonzero(np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
        runs, lengths = rows[firsts, :2], np.diff(np.append(firsts, len(rows)))
        left = np.vstack([~runs[:1] if before is None else before, runs[:-1]])  # ~ gives a code unlike any neighbour's
        right = np.vstack([runs[1:], ~runs[-1:]])
        like_left, like_right = left[:, 0] == runs[:, 0], right[:, 0] == runs[:, 0]
        edge = np.zeros(len(runs), bool)
        edge[0], edge[-1] = before is None, part is None or (before is None and len(runs) == 1)
        given = like_left | like_right | edge
        if part is not None:
            held, given[-1] = rows[firsts[-1]:], False
            before = runs[-2:-1] if len(runs) > 1 else before
        spread = lambda values: np.repeat(values, lengths)[np.repeat(given, lengths)]
        yield (rows[np.repeat(given, lengths)], spread(like_left | like_right),
               spread(np.where(like_left, left[:, 1], right[:, 1])), spread(edge))


def _shared(rows: DataFrame, name: str) -> DataFrame:
    """The rows whose code is found in two documents or more, with another of them as other_id.

    All rows are sorted by code and doc_id, so a code that very many documents have is
    spread over partitions, and each row is compared with its neighbours. Neighbours in
    different partitions meet afterwards: two documents for each partition.
    """
    columns = ["code", "doc_id", *[c for c in rows.columns if c not in ("code", "doc_id")]]

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (np.stack([c.to_numpy() for c in part.columns], axis=1) for part in parts if part.num_rows)
        for found, matched, other, edge in _compare_neighbours(arrays):
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, found.T), pa.array(other, mask=~matched), pa.array(edge)], [*columns, "other_id", "edge"])

    ordered = rows.select(*columns).repartitionByRange("code", "doc_id").sortWithinPartitions("code", "doc_id")
    found = _stored(ordered.mapInArrow(compare, ", ".join(f"{c} long" for c in columns) + ", other_id long, edge boolean"), name)
    edges = (found.filter("edge").groupBy(F.col("code").alias("edge_code"))
             .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high"))
    across = F.when(F.col("low") == F.col("doc_id"), F.col("high")).otherwise(F.col("low"))
    return (found.join(F.broadcast(edges), F.col("code") == F.col("edge_code"), "left")
            .withColumn("other_id", F.coalesce("other_id", across)).dropna(subset=["other_id"])
            .drop("code", "edge", "edge_code", "low", "high"))


def shared_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """doc_id, first_char, end_char, n_words and other_id, for each passage shared by documents.

    A passage is a longest stretch of words in which every run of ``min_words`` (33 or
    more) is also found in another document, word for word; white space may differ.
    ``text[first_char:end_char]`` is the passage, ``other_id`` a document with its first
    run. Repeats within one document do not count. Null and short texts have no
    passages, rows without a doc_id take no part, rows with the same doc_id are one
    document, and other columns are ignored.
    """
    if min_words < STRETCH + _GRAM:
        raise ValueError(f"min_words must be at least {STRETCH + _GRAM}")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna()
    lead = min_words - STRETCH + 1  # what a passage still has after its first kept suffix starts

    def suffixes(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _read_words(parts):
            kept = words.minimisers()
            text = words.text_of(kept)
            inside = kept + lead <= words.ends[text]
            kept, text = kept[inside], text[inside]
            yield pa.RecordBatch.from_pydict({"doc_id": part.column(0).take(pa.array(text)), "place": kept - words.firsts[text],
                                              "code": words.runs(kept, lead).view(np.int64)})

    def starts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _read_words(parts):
            lengths = part.column(2).value_lengths().to_numpy()
            first, end = np.repeat(words.firsts, lengths), np.repeat(words.ends, lengths)
            kept, near = first + part.column(2).flatten().to_numpy(), np.zeros(len(words), bool)
            for back in range(STRETCH):
                near[(kept - back)[(kept - back >= first) & (kept - back + min_words <= end)]] = True
            near = np.flatnonzero(near)
            text, (first_char, end_char) = words.text_of(near), words.chars(near, min_words)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column(0).take(pa.array(text)), "place": near - words.firsts[text],
                "first_char": first_char, "end_char": end_char, "code": words.runs(near, min_words).view(np.int64)})

    kept = _stored(docs.mapInArrow(suffixes, "doc_id long, place long, code long"), "suffixes")
    kept = _shared(kept, "shared-suffixes").groupBy("doc_id").agg(F.collect_list("place").alias("kept"))  # at most the text's own words
    runs = docs.join(kept, "doc_id").mapInArrow(
        starts, "doc_id long, place long, first_char long, end_char long, code long")
    runs = _shared(_stored(runs, "passage-starts"), "shared-starts")

    order = Window.partitionBy("doc_id").orderBy("place")
    apart = F.coalesce(F.col("place") - F.lag("place").over(order) > 1, F.lit(True))
    return (runs.withColumn("apart", apart.cast("long")).withColumn("passage", F.sum("apart").over(order))
            .groupBy("doc_id", "passage")
            .agg(F.min("first_char").alias("first_char"), F.max("end_char").alias("end_char"),
                 (F.max("place") - F.min("place") + min_words).alias("n_words"),
                 F.min_by("other_id", "place").alias("other_id"))
            .drop("passage"))
