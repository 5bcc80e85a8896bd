"""Comparing served model versions with a stated uncertainty, and repairing their probabilities."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.service import evaluate_model_versions, scored_responses

_AT_ONCE = 2_000_000  # weights held in one step
_POISSON = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 20)]))  # of mean 1


def labelled_scores(log: DataFrame, requests: DataFrame, labels: DataFrame) -> DataFrame:
    """model_version, customer_id, probability and label, for each served score with a valid label."""
    valid = labels.filter(F.col("defaulted_within_90d").isin(0, 1)).select(
        "customer_id", F.col("defaulted_within_90d").alias("label"))
    return (scored_responses(log).select("request_id", "model_version", "probability")
            .join(requests.select("request_id", "customer_id"), "request_id").join(valid, "customer_id")
            .select("model_version", "customer_id", "probability", "label"))


def _weights(customers: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """How often each customer is drawn in each draw: the same for all rows of a customer, anywhere."""
    with np.errstate(over="ignore"):
        steps = (np.arange(draws, dtype=np.uint64) + np.uint64(seed * 1_000_003 + 1)) * np.uint64(0x9E3779B97F4A7C15)
        x = customers.view(np.uint64)[:, None] ^ steps
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return np.searchsorted(_POISSON, (x ^ (x >> np.uint64(31))) / 2.0 ** 64).astype(np.float64)


def _areas(scores: np.ndarray, customers: np.ndarray, labels: np.ndarray, times: np.ndarray, draws: int,
           seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per draw the positives, the negatives, and the pairs in which the positive scores higher, ties half.

    Scores are sorted. Only some rows' weights are held at a time; a score that goes on in
    the next rows is carried over to them.
    """
    pairs, below, positives = np.zeros(draws), np.zeros(draws), np.zeros(draws)
    tie, tied = None, np.zeros((2, draws))
    step = max(1, _AT_ONCE // draws)
    for at in range(0, len(scores), step):
        part = slice(at, at + step)
        weights = _weights(customers[part], draws, seed) * times[part, None]
        for score, first, n in zip(*np.unique(scores[part], return_index=True, return_counts=True)):
            if score != tie:
                pairs += tied[1] * (below + tied[0] / 2)
                below, positives, tie, tied = below + tied[0], positives + tied[1], score, np.zeros((2, draws))
            rows, is_bad = weights[first:first + n], labels[part][first:first + n] == 1
            tied[0] += rows[~is_bad].sum(axis=0)
            tied[1] += rows[is_bad].sum(axis=0)
    pairs += tied[1] * (below + tied[0] / 2)
    return positives + tied[1], below + tied[0], pairs


def bootstrap_auc(scores: DataFrame, draws: int = 1000, seed: int = 0) -> dict[str, np.ndarray]:
    """For each model_version, the ROC area in each draw of customers; nan without both labels.

    Customers are drawn with Poisson weights, which every task derives from the customer
    and the seed alone. Rows are sorted by score over all partitions; each partition gives
    three numbers a draw for each version, which the driver adds up in score order.
    """
    def areas(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [p for p in parts if p.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).to_pandas()
        for version, rows in table.groupby("model_version", sort=False):
            found = _areas(*(rows[c].to_numpy() for c in ("probability", "customer", "label", "n")), draws, seed)
            yield pa.RecordBatch.from_pydict({"model_version": [version], "least": [rows["probability"].min()],
                                              **{name: [x] for name, x in zip(("bad", "good", "pairs"), found)}})

    order = "model_version", "probability"
    rows = (scores.groupBy(*order, F.xxhash64("customer_id").alias("customer"), "label").agg(F.count("*").alias("n"))
            .repartitionByRange(*order).sortWithinPartitions(*order))
    found = rows.mapInArrow(areas, "model_version string, least double, bad array<double>, good array<double>, pairs array<double>")
    sums: dict[str, list[np.ndarray]] = {}
    for row in found.orderBy("model_version", "least").toLocalIterator():  # a row for each partition and version
        bad, good, pairs = (np.array(row[c]) for c in ("bad", "good", "pairs"))
        total = sums.setdefault(row.model_version, [np.zeros(draws) for _ in range(3)])
        total[2] += pairs + bad * total[1]
        total[0] += bad
        total[1] += good
    with np.errstate(invalid="ignore", divide="ignore"):
        return {version: pairs / (bad * good) for version, (bad, good, pairs) in sums.items()}


def compare_model_versions(log: DataFrame, requests: DataFrame, labels: DataFrame, draws: int = 1000,
                           seed: int = 0) -> DataFrame:
    """One row for each pair of versions: both ROC areas, their difference, and its middle 95 %.

    ``better`` names the version that tells defaulters apart better, and is null where
    zero lies within the interval: the difference may then be chance. A customer's rows
    of both versions are drawn together, since they are not independent.
    """
    auc = {r.model_version: r.auc for r in evaluate_model_versions(log, requests, labels).collect() if r.auc is not None}
    drawn = bootstrap_auc(labelled_scores(log, requests, labels).dropna(subset=["model_version"]), draws, seed)
    rows = []
    for a, b in combinations(sorted(auc), 2):
        apart = drawn[b] - drawn[a]
        apart = apart[np.isfinite(apart)]
        low, high = map(float, np.quantile(apart, [0.025, 0.975])) if len(apart) else (None, None)
        better = None if low is None or low <= 0 <= high else b if low > 0 else a
        rows.append((a, b, auc[a], auc[b], auc[b] - auc[a], low, high, better))
    return log.sparkSession.createDataFrame(
        rows, "version_a string, version_b string, auc_a double, auc_b double, difference double, low double, "
              "high double, better string")


def fit_corrections(scores: DataFrame) -> DataFrame:
    """model_version, probabilities and values: for each version, the points of its correction.

    The correction is the non-decreasing function of the probability nearest to the labels
    by squares. It is fitted on one row for each distinct probability, by partitions first,
    and described by the ends of its level stretches.
    """
    spark = scores.sparkSession
    counted = (scores.groupBy("model_version", "probability")
               .agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))).cache()
    try:
        rows = []
        for version in [r.model_version for r in counted.select("model_version").distinct().collect()]:  # a few
            model = IsotonicRegression(featuresCol="probability", weightCol="weight").fit(
                counted.filter(F.col("model_version").eqNullSafe(F.lit(version))))
            rows.append((version, model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()))
    finally:
        counted.unpersist()
    return spark.createDataFrame(rows, "model_version string, probabilities array<double>, values array<double>")


def apply_corrections(served: DataFrame, corrections: DataFrame) -> DataFrame:
    """``served`` with ``calibrated``: straight lines between a correction's points, level outside.

    Null for versions without a correction. The points are sent to all tasks: they are the
    ends of level stretches, far fewer than the scores behind them.
    """
    points = {r.model_version: (np.array(r.probabilities), np.array(r["values"])) for r in corrections.collect()}

    @F.pandas_udf("double")
    def corrected(version: pd.Series, probability: pd.Series) -> pd.Series:
        out = pd.Series(np.nan, index=version.index)
        for name, point in points.items():
            at = version.isna() if name is None else version == name
            out[at] = np.interp(probability[at], *point)
        return out

    return served.withColumn("calibrated", corrected("model_version", "probability"))


def served_probabilities(log: DataFrame) -> DataFrame:
    """Every correct response with a probability from 0 to 1, repeats included."""
    return scored_responses(log).filter(F.col("probability").between(0, 1)).select(
        "request_id", "started_at", "model_version", "probability")


def calibration_gaps(scores: DataFrame, held_out_percent: int = 20, seed: int = 0) -> DataFrame:
    """Per version, how far probabilities are from outcomes before and after, on customers not learned from.

    The gap is that of each tenth of the probabilities, averaged over the rows.
    """
    part = F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(100))
    test = apply_corrections(scores.filter(part < held_out_percent), fit_corrections(scores.filter(part >= held_out_percent)))
    band = lambda p: F.least(F.floor(F.col(p) * 10), F.lit(9)).alias("band")

    def gap(column: str) -> DataFrame:
        bands = test.dropna(subset=["calibrated"]).groupBy("model_version", band(column)).agg(
            F.count("*").alias("n"), F.abs(F.avg(column) - F.avg("label")).alias("gap"))
        return bands.groupBy(F.coalesce("model_version", F.lit("")).alias("version")).agg(
            F.sum("n").alias("n_test"), (F.sum(F.col("gap") * F.col("n")) / F.sum("n")).alias(column))

    before, after = gap("probability").withColumnRenamed("probability", "gap_before"), gap("calibrated")
    return before.join(after.select("version", F.col("calibrated").alias("gap_after")), "version") \
        .select(F.nullif("version", F.lit("")).alias("model_version"), "n_test", "gap_before", "gap_after")
