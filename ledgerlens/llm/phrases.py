"""Phrases whose words stand together more often than each would alone, per language.

Only one window starts at each word: the word with the next ones as further columns,
null after the end of its piece of text. Equal windows are summed first. A Spark ROLLUP
over those columns then sums the window counts to the counts of all shorter phrases, so
no phrase length needs a pass or an explosion of its own.

No phrase is more frequent than a part of it. Two passes count hashes, of words and
pairs first, then of longer phrases whose pairs are frequent. A bitmap of the frequent
ones, of fixed size, ends each window before it becomes rare, so rare windows are never
exchanged as text. A full or colliding bitmap only leaves longer windows, never wrong
counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.bitmaps import BITS, has_bit, make_bitmap
from ledgerlens.session import work_path

_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_ENDS))
_BITS = BITS  # of the frequent phrases
_CODE_BITS = 40  # short codes compress better; equal ones only add to each other's count
_MOST_WORDS = 9  # in a phrase
_BYTES_AT_ONCE = 4_000_000  # of text; its words take several times that memory in each worker
_SALTS = 256


class _Words:
    """The words of some texts: their numbers in text order, with 0 where a piece ends."""

    def __init__(self, lang: str, texts: list[bytes]):
        found = pc.split_pattern(pa.array([b"\n".join(texts).replace(b"\n", b" \n "), b" \n " * _MOST_WORDS], pa.binary()), " ").flatten()
        found = found.filter(pc.not_equal(found, pa.scalar(b"", pa.binary()))).dictionary_encode()
        numbers, end = found.indices.to_numpy(), found.dictionary.index(pa.scalar(b"\n", pa.binary())).as_py()
        self.lang, self.spelt = lang, found.dictionary
        self.numbers = np.where(numbers == end, 0, numbers + 1)

        self._hashes = np.array([0, *map(xxhash.xxh64_intdigest, self.spelt.to_pylist())], np.uint64)[self.numbers]

    def codes(self, size: int) -> np.ndarray:
        """A hash for the words from each place on that are ``size`` in number."""
        with np.errstate(over="ignore"):
            code, n = np.full(1, xxhash.xxh64_intdigest(self.lang), np.uint64), len(self.numbers) - size + 1
            for i in range(size):
                code = (code ^ self._hashes[i:i + n]) * np.uint64(0xBF58476D1CE4E5B9)
                code = code ^ (code >> np.uint64(31))
            return code >> np.uint64(64 - _CODE_BITS)

    def whole(self, size: int) -> np.ndarray:
        """Whether so many words follow each other from a place on."""
        found = self.numbers > 0
        for i in range(1, size):
            found = found[:-1] & (self.numbers[i:] > 0)
        return found


def _slices(text: bytes) -> Iterator[bytes]:
    """A text in slices that end where a piece does."""
    start = 0
    while start < len(text):
        end = text.find(b"\n", start + _BYTES_AT_ONCE)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def _read_words(parts: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    """The words of all rows of lang and text, many texts of a language at a time."""
    held, size = {}, 0
    for part in parts:
        for lang, text in zip(part.column(0).to_pylist(), part.column(1)):
            for piece in _slices((text.as_py() or b"").translate(_PLAIN)):
                held.setdefault(lang, []).append(piece)
                size += len(piece)
                if size > _BYTES_AT_ONCE:
                    yield from (_Words(*item) for item in held.items())
                    held, size = {}, 0
    yield from (_Words(*item) for item in held.items())


def _frequent(texts: DataFrame, sizes: range, min_count: int, pairs: Broadcast | None = None) -> np.ndarray:
    """A bitmap with the bits of all phrases of some sizes found ``min_count`` times or more.

    Where the bits of frequent ``pairs`` are known, phrases with other pairs are not counted.
    """
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _read_words(parts):
            near, found = has_bit(pairs.value, words.codes(2)) if pairs else None, []
            for size in sizes:
                counts = words.whole(size)
                for i in range(size - 1 if pairs else 0):
                    counts &= near[i:i + len(counts)]
                found.append(words.codes(size)[counts])
            codes, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], ["code", "n"])

    found = texts.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    return make_bitmap(found.filter(F.col("n") >= min_count), _BITS)


def _count_windows(texts: DataFrame, longest: int, min_count: int) -> DataFrame:
    """lang, w1 to w<longest> and n: windows as long as they may be frequent.

    Rare words have a window without any word, for the number of words.
    """
    share = texts.sparkSession.sparkContext.broadcast
    bits = _frequent(texts, range(1, 3), min_count)
    if longest > 2:
        bits |= _frequent(texts, range(3, longest + 1), min_count, share(bits))
    bitmap, names = share(bits), [f"w{i + 1}" for i in range(longest)]

    def windows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _read_words(parts):
            numbers, columns = words.numbers, []
            goes_on = np.ones(len(numbers), bool)
            for i in range(longest):  # the word i places on leads the window's column i + 1
                goes_on = goes_on[:len(numbers) - i] & words.whole(i + 1) & has_bit(bitmap.value, words.codes(i + 1))
                columns.append(np.append(np.where(goes_on, numbers[i:], 0), np.zeros(i, numbers.dtype)))
            table = pa.table([pa.array(c[numbers > 0]) for c in columns], names)
            table = table.group_by(names).aggregate([([], "count_all")])
            table = table.sort_by([(name, "ascending") for name in names]).combine_chunks()  # like rows compress better
            for batch in table.to_batches(max_chunksize=100_000):
                chosen = [batch.column(name).to_numpy() for name in names]
                spelt = [words.spelt.take(pa.array(c - 1, mask=c == 0)).cast(pa.string()) for c in chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([words.lang] * batch.num_rows, pa.string()), *spelt, batch.column("count_all")],
                    ["lang", *names, "n"])

    return texts.mapInArrow(windows, f"lang string, {', '.join(f'{n} string' for n in names)}, n long")


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(20,0)")


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def count_phrases(docs: DataFrame, longest: int = 4, min_count: int = 30) -> tuple[DataFrame, DataFrame]:
    """Phrases with their counts, and languages with their numbers of words.

    The first has lang, words (one to ``longest``) and n, for phrases found ``min_count``
    times or more; the second lang and n, for languages with a word.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary"))
    names = [f"w{i + 1}" for i in range(longest)]
    path = work_path(spark, "phrase-counts", fresh=True)
    # Summed before the ROLLUP, so tasks exchange their windows alone, without all shorter phrases of each.
    windows = _count_windows(texts, longest, min_count).groupBy("lang", *names).agg(F.sum("n").alias("n"))
    summed = windows.rollup("lang", *names).agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
    # A window shorter than its level is counted at its own level.
    size = longest - F.bit_count("level")
    words = F.array_compact(F.array(*names))
    (summed.filter("lang IS NOT NULL").select("lang", words.alias("words"), size.alias("size"), "n")
     .filter((F.size("words") == F.col("size")) & ((F.col("n") >= min_count) | (F.col("size") == 0)))
     .write.parquet(path))
    found = spark.read.parquet(path)
    return found.filter("size > 0").select("lang", "words", "n"), found.filter("size = 0").select("lang", "n")


def mine_phrases(docs: DataFrame, longest: int = 4, min_count: int = 30, top: int = 2000,
                 within_percent: int = 80) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: each language's strongest phrases.

    Words are runs without space or tab, A-Z lower-cased; a phrase never crosses one of
    ``. , ; : ! ?`` or a line's end. A phrase of two to ``longest`` words, found ``a``
    times (``min_count`` or more), is cut in two where that leaves the lowest score
    2,000,000 a / (l + r), rounded down; l and r count its parts, and the first of equal
    cuts counts. A million means that the parts never stand apart. A phrase goes if a
    longer one around it has ``within_percent`` of its count. Ties go to the larger
    ``a``, then by the phrase's bytes. ``n`` is the language's number of words.

    Null texts count as empty, a null language is ``und``, repeated rows count each time,
    an empty table gives no rows, and other columns are ignored.
    """
    if not 2 <= longest <= _MOST_WORDS:
        raise ValueError(f"longest must be between 2 and {_MOST_WORDS}")
    counted, totals = count_phrases(docs, longest, min_count)
    part = counted.select("lang", _joined(F.col("words")).alias("phrase"), "n")
    phrases = counted.filter(F.size("words") > 1).withColumn("phrase", _joined(F.col("words"))).withColumnRenamed("n", "a")

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    cuts = phrases.select("lang", "phrase", "words", "a", cut).select(
        "lang", "phrase", "a", "cut", _joined(F.slice("words", F.lit(1), F.col("cut"))).alias("first"),
        _joined(F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut"))).alias("rest"))
    first, rest = (part.withColumnsRenamed({"phrase": name, "n": count}) for name, count in (("first", "l"), ("rest", "r")))
    score = F.expr("2000000BD * CAST(a AS DECIMAL(20,0)) DIV (CAST(l AS DECIMAL(20,0)) + r)").cast("long")
    scored = (cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least")))

    inside = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: _joined(F.slice("words", start, size)))))
    around = (phrases.filter(F.size("words") > 2).select("lang", F.explode(inside).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    free = F.col("longer").isNull() | (100 * _exact("longer") < within_percent * _exact("a"))
    kept = (scored.join(around, ["lang", "phrase"], "left").filter(free)
            .select("lang", "phrase", "a", "least.l", "least.r", "least.score"))

    # The best of each salt first, so that no task sorts all phrases of a language.
    order = F.desc("score"), F.desc("a"), "phrase"
    salt = F.pmod(F.xxhash64("phrase"), F.lit(_SALTS))
    rank = F.row_number()
    best = kept.withColumn("rank", rank.over(Window.partitionBy("lang", salt).orderBy(*order))).filter(F.col("rank") <= top)
    best = best.withColumn("rank", rank.over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
