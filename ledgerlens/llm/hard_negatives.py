"""Hard negatives for contrastive training, found through a spanning tree of anchors.

An inner product changes by no more than distance times norm when an anchor is
exchanged for another. Anchors are therefore visited along a spanning tree of short
edges: the scores at the parent, plus or minus the edge's length times each row's norm,
bound the scores at the child. Only rows whose bounds overlap the wanted window of
scores are scored there; the others pass their widened bounds on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import work_path

SHARD_ROWS, ANCHOR_ROWS = 8192, 1024
_STEP = 2048  # rows compared at once: their bounds for all anchors of a block take 32 MB
_EXACT = 1 << 53  # whole numbers up to here are exact in floating point
_TYPES = (np.int8, np.int16, np.int32, np.int64)
_BLOCK = "ids binary, labels binary, matrix binary, bytes int"


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A minimum spanning tree: anchors in an order that has parents first, and their parents (-1: none)."""
    vectors = vectors.astype(np.float64)
    squares, n = (vectors ** 2).sum(axis=1), len(vectors)
    order, parents = np.zeros(n, np.int64), np.full(n, -1)
    nearest, reach, at = np.full(n, -1), np.full(n, np.inf), 0
    for i in range(n):
        order[i], parents[i], reach[at] = at, nearest[at], np.nan
        away = squares + squares[at] - 2 * (vectors @ vectors[at])
        closer = away < reach  # never true for the nan of those already in the tree
        reach[closer], nearest[closer] = away[closer], at
        if i + 1 < n:
            at = int(np.nanargmin(reach))
    return order, parents


def scan_windows(anchors: np.ndarray, tree: tuple[np.ndarray, np.ndarray], rows: np.ndarray,
                 window: Callable[[int], tuple[float, float]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor its number, the rows that may lie in its window, and their exact scores."""
    most = max(1, int(np.abs(anchors).max(initial=0))) * max(1, int(np.abs(rows).max(initial=0))) * anchors.shape[1]
    if most < _EXACT:
        anchors, rows = anchors.astype(np.float64), rows.astype(np.float64)
    norms = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))
    low, high = (np.empty((len(anchors), len(rows))) for _ in range(2))
    for at, parent in zip(*tree):
        anchor, (least, greatest) = anchors[at], window(int(at))
        if parent < 0:
            low[at], high[at] = -np.inf, np.inf
        else:
            edge = np.linalg.norm((anchor - anchors[parent]).astype(np.float64))
            # The second term covers rounding, which matters where an edge is short.
            apart = (edge + 1e-9 * np.linalg.norm(anchor.astype(np.float64))) * norms + 1
            np.subtract(low[parent], apart, out=low[at])
            np.add(high[parent], apart, out=high[at])
        found = np.flatnonzero((low[at] <= greatest) & (high[at] >= least))
        scores = (rows @ anchor)[found] if 4 * len(found) > len(rows) else rows[found] @ anchor
        low[at, found] = high[at, found] = scores
        yield int(at), found, scores.astype(np.int64)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to the smaller id."""
    if len(scores) > k:
        enough = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[enough], ids[enough]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _blocks(rows: DataFrame, name: str, n: int) -> DataFrame:
    """Rows of id, label and vector in n blocks, one row each, in the narrowest whole numbers."""
    def pack(group: pa.Table) -> pa.Table:
        vectors = group.column("vector").combine_chunks()
        lengths = np.diff(vectors.offsets.to_numpy())
        matrix = np.zeros((len(lengths), lengths.max()), np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
        kind = next(t for t in _TYPES if np.iinfo(t).min <= matrix.min() and matrix.max() <= np.iinfo(t).max)
        ids, labels = (group.column(c).to_numpy().astype(np.int64).tobytes() for c in ("id", "label"))
        return pa.table({name: group.column(name)[:1], "ids": [ids], "labels": [labels],
                         "matrix": [matrix.astype(kind).tobytes()], "bytes": pa.array([kind().itemsize], pa.int32())})

    rows = rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
    return rows.groupBy(name).applyInArrow(pack, f"{name} int, {_BLOCK}")


def _unpack(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = (np.frombuffer(block[c], np.int64) for c in ("ids", "labels"))
    matrix = np.frombuffer(block["matrix"], f"i{block['bytes']}").astype(np.int64).reshape(len(ids), -1)
    return ids, labels, matrix


def _one_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Missing components are zero, so the shorter rows' length is enough."""
    n = min(a.shape[1], b.shape[1])
    return np.ascontiguousarray(a[:, :n]), np.ascontiguousarray(b[:, :n])


def _distinct(rows: DataFrame) -> DataFrame:
    """One row for each id: of several, the smallest by label and vector."""
    full = (F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
            & F.forall("vector", lambda x: x.isNotNull()))
    return (rows.filter(full).groupBy(F.col("id").cast("long").alias("id"))
            .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row")).select("id", "row.*"))


def mine_hard_negatives(anchors: DataFrame, items: DataFrame, positives: int = 5, negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    An anchor's positives are the ``positives`` other items of its label with the highest
    inner products. For each, the ``negatives`` highest items of other labels are returned
    whose score lies between ``low_percent`` and ``high_percent`` of the positive's, both
    included: close enough to be hard, far enough not to be unlabelled positives. Ties go
    to the smaller id; with fewer, all are returned.

    Both inputs have id, label (whole numbers) and vector (array of long). Rows with a
    null among these, or an empty vector, take no part; of rows that share an id, the
    smallest by label and vector counts; shorter vectors are filled up with zeros; other
    columns are ignored. Scores must fit 64 bits.

    Anchors go to blocks of about 1,024 and items to shards of about 8,192, by a hash of
    the id, so frequent labels are spread evenly. Every block meets every shard twice:
    for the positives, whose scores give the windows, and for the negatives.
    """
    spark = items.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name, fresh=True)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    anchors, items = stored(_distinct(anchors), "anchors"), stored(_distinct(items), "anchor-items")
    shards, groups = (max(1, math.ceil(d.count() / n)) for d, n in ((items, SHARD_ROWS), (anchors, ANCHOR_ROWS)))
    each = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    item = F.struct("ids", "labels", "matrix", "bytes")
    shard = stored(_blocks(items, "shard", shards), "anchor-shards").select("shard", item.alias("items"), each("block", groups))
    block = stored(_blocks(anchors, "block", groups), "anchor-blocks").select("block", item.alias("anchors"), each("shard", shards))

    def nearest(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in _pairs(parts):
            (own, own_label, asked), (ids, labels, rows) = _unpack(pair["anchors"]), _unpack(pair["items"])
            asked, rows = _one_width(asked, rows)
            tree, best = spanning_tree(asked), [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(own)
            floor = lambda i: (best[i][0][-1] if len(best[i][0]) == positives else -np.inf, np.inf)
            for at in range(0, len(ids), _STEP):
                for i, found, scores in scan_windows(asked, tree, rows[at:at + _STEP], floor):
                    fits = (labels[at + found] == own_label[i]) & (ids[at + found] != own[i])
                    best[i] = _first(np.concatenate([best[i][0], scores[fits]]),
                                     np.concatenate([best[i][1], ids[at + found[fits]]]), positives)
            yield pa.RecordBatch.from_pydict({
                "anchor_id": np.repeat(own, [len(b[0]) for b in best]),
                "positive_id": np.concatenate([b[1] for b in best]), "positive_score": np.concatenate([b[0] for b in best])})

    rank = lambda keys, score, id: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), id))
    found = (block.join(shard, ["block", "shard"]).select("anchors", "items")
             .mapInArrow(nearest, "anchor_id long, positive_id long, positive_score long"))
    found = found.withColumn("rank", rank(["anchor_id"], "positive_score", "positive_id")).filter(F.col("rank") <= positives)
    at_block = F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int")
    windows = stored(found.groupBy(at_block.alias("block"))  # at most 5 for each anchor of a block
                     .agg(F.collect_list(F.struct("anchor_id", "positive_id", "positive_score")).alias("positives")), "positives")

    def hardest(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in _pairs(parts):
            (own, own_label, asked), (ids, labels, rows) = _unpack(pair["anchors"]), _unpack(pair["items"])
            asked, rows = _one_width(asked, rows)
            wanted, place = [[] for _ in own], {a: i for i, a in enumerate(own.tolist())}
            for p in pair["positives"]:
                score = p["positive_score"]
                limits = -(-low_percent * score // 100), high_percent * score // 100
                if limits[0] <= limits[1]:
                    wanted[place[p["anchor_id"]]].append((p["positive_id"], score, *limits))
            span = [(min(w[2] for w in ws), max(w[3] for w in ws)) if ws else (np.inf, -np.inf) for ws in wanted]
            tree, out = spanning_tree(asked), []
            for at in range(0, len(ids), _STEP):
                for i, found, scores in scan_windows(asked, tree, rows[at:at + _STEP], span.__getitem__):
                    other = (labels[at + found] != own_label[i]) & (ids[at + found] != own[i])
                    scores, others = scores[other], ids[at + found[other]]
                    for positive, score, least, greatest in wanted[i]:
                        fits = (scores >= least) & (scores <= greatest)
                        top = _first(scores[fits], others[fits], negatives)
                        out += [(int(own[i]), positive, score, n, s) for s, n in zip(*(x.tolist() for x in top))]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*out)],
                    ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = (block.join(windows, "block").join(shard, ["block", "shard"]).select("anchors", "items", "positives")
             .mapInArrow(hardest, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"))
    return (found.withColumn("rank", rank(["anchor_id", "positive_id"], "negative_score", "negative_id"))
            .filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _pairs(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for part in parts:
        for i in range(part.num_rows):
            yield {name: part.column(name)[i].as_py() for name in part.schema.names}
