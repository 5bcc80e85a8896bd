"""Near-duplicate texts by SimHash, linked through the anchors of a covering code.

Two fingerprints at most k bits apart are at most k // 2 apart in one of their
halves. In each half, the codewords of a Hamming code (with one free bit) serve as
anchors: every half is within 1 bit of exactly one. A fingerprint is at home at its
own anchor and visits every anchor within 1 + k // 2 bits, so any pair that close
meets at an anchor, where all 64 bits are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.bitmaps import part_by_ids
from ledgerlens.llm.components import connected_components
from ledgerlens.session import work_path

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_SEED = 42
_AT_ONCE = 50_000
_HALF = (1 << 32) - 1


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text, from 0 to 2**64 - 1.

    A-Z are lower-cased; a shingle is ``shingle`` words joined by spaces (a shorter text
    is one shingle), repeats count, and a bit is set when over half the shingles' XXH64
    have it. A text without words gives 0.
    """
    words = _WORD.findall(text.encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    set_bits, digest = np.zeros(64, np.int64), xxhash.xxh64_digest
    for first in range(0, n, _AT_ONCE):
        part = words[first:min(first + _AT_ONCE, n) + shingle - 1]
        shingles = map(b" ".join, zip(*[part[i:] for i in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
        bits = np.frombuffer(b"".join([digest(s, _SEED) for s in shingles]), np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(bits, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and its text's fingerprint as a signed long; a null text counts as empty."""
    def each(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = np.array([fingerprint(t.as_py() or "", shingle) for t in part.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
               .mapInArrow(each, "doc_id long, fingerprint long")


def _syndromes(bits: int) -> list[list[int]]:
    """For each Hamming syndrome, the patterns of at most ``bits`` flipped bits that have it."""
    patterns: list[list[int]] = [[] for _ in range(32)]
    for n in range(bits + 1):
        for places in combinations(range(32), n):  # place 0 is the free bit; place i has syndrome i
            patterns[reduce(int.__xor__, places, 0)].append(sum(1 << p for p in places))
    return patterns


def _anchors(half: Column, bits: int) -> Column:
    """The codewords within ``bits`` bits of a 32-bit half."""
    syndrome = F.lit(0)
    for i in range(5):
        mask = sum(1 << p for p in range(32) if p >> i & 1)
        parity = F.bit_count(half.bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(1))
        syndrome = syndrome + parity * F.lit(1 << i)
    table = F.array(*[F.array(*[F.lit(p).cast("long") for p in row]) for row in _syndromes(bits)])
    return F.transform(F.get(table, syndrome), lambda flipped: half.bitwiseXOR(flipped))


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs a < b of the distinct values in fingerprint that differ in at most max_bits bits.

    A value has a bounded number of others that close (2,080 for two bits), so the pairs
    grow with the distinct fingerprints, however large the groups of copies are.
    """
    halves = F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(F.lit(_HALF))

    def at(bits: int, name: str) -> DataFrame:
        upper, lower = (_anchors(half, bits) for half in halves)
        upper = F.transform(upper, lambda a: a + F.lit(1 << 32))  # keeps the two halves' anchors apart
        return prints.select(F.explode(F.concat(upper, lower)).alias("anchor"), F.col("fingerprint").alias(name))

    # Spark's size estimate leaves out that each value has dozens of anchors, so it would broadcast them all.
    met = at(1, "a").join(at(1 + max_bits // 2, "b").hint("merge"), "anchor")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return met.filter((F.col("a") < F.col("b")) & near).select("a", "b")


def _components(docs: DataFrame, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Each row's doc_id and fingerprint, and each fingerprint's root and component_id."""
    spark = docs.sparkSession
    path = work_path(spark, "fingerprints", fresh=True)
    fingerprints(docs, shingle).write.parquet(path)
    prints = spark.read.parquet(path)

    path = work_path(spark, "fingerprint-classes", fresh=True)
    prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).write.parquet(path)
    classes = spark.read.parquet(path)
    roots = connected_components(link_fingerprints(classes, max_bits))
    rooted = (classes.join(roots, classes["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints, rooted.join(least, "root").select("fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, for each row of doc_id and text.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id that links lead to, the row's own included.
    Null, empty and blank texts have the fingerprint zero and are linked like any other.
    Equal fingerprints are joined up first, so copies cost no pairs. Rows without a
    doc_id get the component of their fingerprint, null if it has no other rows.
    """
    prints, merged = _components(docs, shingle, max_bits)
    return (prints.join(merged, "fingerprint", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def keep_first_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each near-duplicate group, that with its smallest doc_id, with its own columns.

    Of a group without any doc_id, and of rows that share the smallest one, one row stays.
    Only documents that may have to go are joined with the ids to remove; the texts of the
    others stay where they are.
    """
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name, fresh=True)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    prints, merged = _components(docs, shingle, max_bits)
    merged = stored(merged, "components")
    first = F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("first")
    counted = prints.join(merged, "fingerprint").groupBy("doc_id").agg(first, F.count("*").alias("n"))
    gone = stored(counted.filter("doc_id IS NULL OR NOT first OR n > 1"), "near-duplicates")
    some, others = part_by_ids(docs, gone)
    kept = others.unionByName(some.filter("doc_id IS NOT NULL").join(gone.select("doc_id"), "doc_id", "left_anti").select(*docs.columns))
    unclear = gone.filter("doc_id IS NULL OR (first AND n > 1)")
    if unclear.isEmpty():
        return kept

    @F.pandas_udf("long")
    def code(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t or "", shingle) for t in text], np.uint64).view(np.int64))

    rows = some.filter("doc_id IS NULL").unionByName(some.join(unclear.select("doc_id"), "doc_id", "left_semi").select(*docs.columns))
    rows = rows.select(F.struct(*docs.columns).alias("row"), code("text").alias("fingerprint")).join(merged, "fingerprint")
    only = F.row_number().over(Window.partitionBy("root").orderBy("fingerprint"))
    return kept.unionByName(rows.filter(F.col("row.doc_id").eqNullSafe(F.col("component_id")))
                            .withColumn("only", only).filter("only = 1").select("row.*"))
