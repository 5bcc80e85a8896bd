"""Exact top-k inner products by MaxScore, shard by shard.

The terms of a vector are its components. In each shard, what a term can add to a
query's score lies between two bounds. The terms whose ranges together cannot lift
a row over the k-th best score so far are non-essential: only rows in the postings
of the other, essential terms are candidates. The non-essential terms are then
probed, widest range first, for candidates that can still compete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 2048
_STEP = 2048


class Shard:
    """Rows of integer vectors with a posting list and bounds for each term."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], np.ascontiguousarray(vectors[order].T)
        self.low, self.high = self.vectors.min(axis=1), self.vectors.max(axis=1)

    def search(self, query: np.ndarray, own: int, k: int, floor: float = -math.inf) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of rows that may be among the k best; all that score ``floor`` or more are."""
        n = min(len(query), len(self.vectors))  # missing components are zero
        query = query[:n]
        ends = np.sort(np.stack([query * self.low[:n], query * self.high[:n]]), axis=0)
        base, width = int(ends[0].sum()), ends[1] - ends[0]
        terms = np.argsort(-width, kind="stable")
        # room[i]: what the terms from the i-th on can add to the least possible score
        room = np.concatenate([np.cumsum(width[terms][::-1])[::-1], [0]])
        essential = int(np.count_nonzero(base + room[:-1] >= floor)) if math.isfinite(floor) else n
        rows, scores = None, np.full(len(self.ids), base, np.int64)
        touched = np.zeros(len(self.ids), bool) if essential < n else None
        for t in terms[:essential]:
            gain = query[t] * self.vectors[t] - ends[0][t]
            scores += gain
            if touched is not None:
                touched |= gain > 0
        if touched is not None:
            rows = np.flatnonzero(touched & (scores + room[essential] >= floor))
            scores = scores[rows]
            for i in range(essential, n):
                if not len(rows):
                    break
                t = terms[i]
                scores = scores + query[t] * self.vectors[t][rows] - ends[0][t]
                able = scores + room[i + 1] >= floor
                if not able.all():
                    rows, scores = rows[able], scores[able]
        ids = self.ids if rows is None else self.ids[rows]
        other = ids != own
        return best(scores[other], ids[other], k)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to the smaller id."""
    if len(scores) > k:
        enough = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[enough], ids[enough]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _pack(rows: DataFrame, block: str, n: int) -> DataFrame:
    """One row for each block of vectors: its ids and its matrix as 64-bit integers."""
    def pack(group: pa.Table) -> pa.Table:
        vectors = group.column("vector").to_pylist()
        width = max(map(len, vectors))
        matrix = np.zeros((len(vectors), width), np.int64)
        for row, vector in zip(matrix, vectors):
            row[:len(vector)] = vector
        return pa.table({block: group.column(block)[:1], "ids": [group.column("id").to_numpy().astype("<i8").tobytes()],
                         "matrix": [matrix.tobytes()], "width": pa.array([width], pa.int32())})

    rows = rows.withColumn(block, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
    return rows.groupBy(block).applyInArrow(pack, f"{block} int, ids binary, matrix binary, width int")


def top_k(queries: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), id and score: each query's k highest inner products.

    Both inputs have id and vector (array of long). A query's own id is not among its
    results; ties go to the smaller id; with fewer than k others, all are returned.
    Rows with a null id, a null or empty vector or a null component take no part. Shorter vectors
    count as filled up with zeros. Scores must fit 64 bits. Repeated items are
    returned as often as they occur; of queries that share an id, the smallest vector
    counts. Other columns are ignored.

    Vectors go to shards of about 8,192 rows and queries to blocks of about 2,048, both
    by a hash of the id; every block of queries meets every shard once.
    """
    full = (F.col("id").isNotNull() & (F.size("vector") > 0)
            & F.forall("vector", lambda x: x.isNotNull()))
    queries, items = (d.select("id", "vector").filter(full) for d in (queries, items))
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    shards, groups = (max(1, math.ceil(d.count() / n)) for d, n in ((items, SHARD_ROWS), (queries, QUERY_ROWS)))
    spread = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    left = _pack(items, "shard", shards).select("*", spread("query_block", groups))
    right = _pack(queries, "query_block", groups).select(
        "query_block", F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"),
        F.col("width").alias("query_width"), spread("shard", shards))
    schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(part.num_rows):
                row = {name: part.column(name)[i].as_py() for name in part.schema.names}
                ids, asked = (np.frombuffer(row[c], "<i8") for c in ("ids", "query_ids"))
                matrix = np.frombuffer(row["matrix"], np.int64).reshape(-1, row["width"])
                wanted = np.frombuffer(row["query_matrix"], np.int64).reshape(-1, row["query_width"])
                pieces = [Shard(ids[at:at + _STEP], matrix[at:at + _STEP]) for at in range(0, len(ids), _STEP)]
                found = []
                for own, query in zip(asked.tolist(), wanted):
                    scores = best_ids = np.zeros(0, np.int64)
                    for piece in pieces:
                        floor = int(scores[-1]) if len(scores) == k else -math.inf
                        new = piece.search(query, own, k, floor)
                        scores, best_ids = best(np.concatenate([scores, new[0]]), np.concatenate([best_ids, new[1]]), k)
                    found.append((np.full(len(scores), own, np.int64), best_ids, scores))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], schema=schema)

    found = left.join(right, ["shard", "query_block"]).mapInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
