"""Bitmaps of fixed size that say which keys may belong to a set, to spare large rows an exchange."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27  # 16 MB, whatever the input


def make_bitmap(codes: DataFrame, bits: int = BITS) -> np.ndarray:
    """The bits of all codes (long, in a column ``code``); different codes may share one."""
    place = F.pmod("code", F.lit(bits)) + 1
    found = (codes.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
             .repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bitmap = np.zeros((bits >> 15, 4096), np.uint8)
    for row in found.toLocalIterator():  # 4,096 rows of 4 KB at most
        bitmap[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return bitmap.reshape(-1)


def has_bit(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    places = codes & np.uint64(8 * len(bitmap) - 1)
    return bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 > 0


def part_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of docs whose doc_id may be among ids, and those whose doc_id is not.

    Only the first need a join with anything that is keyed by these ids; the others, with
    their texts, stay where they are.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(make_bitmap(ids.select(F.xxhash64("doc_id").alias("code"))))

    @F.pandas_udf("boolean")
    def among(code: pd.Series) -> pd.Series:
        return pd.Series(has_bit(bitmap.value, code.to_numpy().view(np.uint64)))

    found = among(F.xxhash64(docs["doc_id"]))
    return docs.filter(found), docs.filter(~found)
