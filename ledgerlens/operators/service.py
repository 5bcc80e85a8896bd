"""Analytics over the scoring service's request log.

Each log line is one request; repeated lines count. A request succeeds under
the strict rule when the status is 200 and the body is a JSON object whose
``prediction`` is the number 0 or 1; the lenient rule asks for status 200 only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import payload as PL
from ledgerlens.functions.timefn import epoch_micros
from ledgerlens.operators.quantiles import approx_percentiles, exact_percentiles, prefix_sums
from ledgerlens.session import work_path

SHARE_FLOOR = 1e-4


def classified(log: DataFrame) -> DataFrame:
    """The log with ``reason`` (first failing strict check, null when ok), ``ok``,
    ``ok_lenient`` and the body's numeric ``probability`` and ``prediction``.
    The body is parsed once per row."""
    parsed = log.withColumn("_json", PL.parse_object(F.col("body")))
    reason = PL.response_reason(F.col("status"), F.col("body"), F.col("_json"))
    return (parsed
            .withColumn("reason", reason)
            .withColumn("ok", F.col("reason").isNull())
            .withColumn("ok_lenient", F.coalesce(F.col("status") == 200, F.lit(False)))
            .withColumn("probability", PL.response_probability(F.col("body"), F.col("_json")))
            .withColumn("prediction", PL.response_prediction(F.col("body"), F.col("_json")))
            .drop("_json"))


def classify_responses(log: DataFrame) -> DataFrame:
    return classified(log).select("request_id", "started_at", "ok", "reason", "ok_lenient")


def _counts_and_duration(c: DataFrame) -> DataFrame:
    start = epoch_micros(F.col("started_at"))
    finish = start + F.coalesce(F.col("latency_ms"), F.lit(0.0)) * 1000.0
    return c.agg(F.count(F.lit(1)).alias("total"), F.count_if("ok").alias("successful"),
                 F.min(start).alias("_first"), F.max(finish).alias("_last"))


def _rates(df: DataFrame) -> DataFrame:
    duration = F.coalesce((F.col("_last") - F.col("_first")) / 1e6, F.lit(0.0))
    return (df.withColumn("failed", F.col("total") - F.col("successful"))
            .withColumn("success_pct", F.when(F.col("total") > 0,
                                              100.0 * F.col("successful") / F.col("total"))
                        .otherwise(0.0))
            .withColumn("duration_s", duration)
            .withColumn("requests_per_s", F.when(F.col("duration_s") > 0,
                                                 F.col("total") / F.col("duration_s"))
                        .otherwise(0.0))
            .withColumn("successful_per_s", F.when(F.col("duration_s") > 0,
                                                   F.col("successful") / F.col("duration_s"))
                        .otherwise(0.0)))


THROUGHPUT_COLUMNS = ["total", "successful", "failed", "success_pct", "duration_s",
                      "requests_per_s", "successful_per_s"]
LATENCY_COLUMNS = ["mean_ms", "min_ms", "max_ms", "median_ms", "std_ms"]


def throughput_stats(log: DataFrame) -> DataFrame:
    return _rates(_counts_and_duration(classified(log))).select(
        F.col("total").cast("bigint"), F.col("successful").cast("bigint"),
        F.col("failed").cast("bigint"), *THROUGHPUT_COLUMNS[3:])


def _latency(c: DataFrame) -> DataFrame:
    ok = c.filter(F.col("ok") & F.col("latency_ms").isNotNull())
    m = ok.agg(F.count(F.lit(1)).alias("n"), F.avg("latency_ms").alias("_mean"),
               F.min("latency_ms").alias("_min"), F.max("latency_ms").alias("_max"),
               F.stddev_samp("latency_ms").alias("_std"))
    med = exact_percentiles(ok, "latency_ms", {"_median": 0.5})
    zero = F.lit(0.0)
    return m.join(F.broadcast(med), how="left").select(
        F.col("n").cast("bigint").alias("n"),
        F.coalesce("_mean", zero).alias("mean_ms"), F.coalesce("_min", zero).alias("min_ms"),
        F.coalesce("_max", zero).alias("max_ms"), F.coalesce("_median", zero).alias("median_ms"),
        F.when(F.col("n") >= 2, F.col("_std")).alias("std_ms"))


def latency_stats(log: DataFrame) -> DataFrame:
    return _latency(classified(log)).select("n", *LATENCY_COLUMNS)


def load_test_report(log: DataFrame) -> DataFrame:
    c = classified(log)
    thr = _rates(_counts_and_duration(c))
    lat = _latency(c)
    return thr.crossJoin(F.broadcast(lat)).select(
        F.col("total").cast("bigint"), F.col("successful").cast("bigint"),
        F.col("failed").cast("bigint"), *THROUGHPUT_COLUMNS[3:], *LATENCY_COLUMNS)


def error_text(status: Column, transport_error: Column, reason: Column) -> Column:
    return (F.when(status.isNull(), transport_error)
            .when(status != 200, F.concat(F.lit("HTTP "), status.cast("string")))
            .otherwise(F.concat(F.lit("invalid response: "), reason)))


def error_summary(log: DataFrame) -> DataFrame:
    """Failures counted by the error text before its first colon, trimmed."""
    c = classified(log).filter(~F.col("ok"))
    text = error_text(F.col("status"), F.col("transport_error"), F.col("reason"))
    kind = F.trim(F.substring_index(text, ":", 1))
    return c.groupBy(kind.alias("error_kind")).agg(F.count(F.lit(1)).alias("n"))


def service_levels(log: DataFrame, period_seconds: int = 3600, latency_alert_ms: float = 100.0,
                   error_alert_rate: float = 0.01, exact: bool = True) -> DataFrame:
    """Per window of ``period_seconds`` aligned to midnight: volume, latency
    percentiles, error shares and alerts. ``exact=False`` uses sketches."""
    win = F.window(F.col("started_at"), f"{period_seconds} seconds").start.alias("window_start")
    rows = log.select(win, "latency_ms", "status")
    status = F.col("status")
    is4 = status.between(400, 499)
    is5 = status.between(500, 599)
    counts = rows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.coalesce(is4, F.lit(False))).alias("_n4"),
        F.count_if(F.coalesce(is5, F.lit(False))).alias("_n5"),
        F.count_if(status.isNull() | F.coalesce(is4 | is5, F.lit(False))).alias("_nf"))
    probs = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    pct = (exact_percentiles(rows, "latency_ms", probs, ["window_start"]) if exact
           else approx_percentiles(rows, "latency_ms", probs, ["window_start"]))
    out = counts.join(pct, "window_start", "left")
    n = F.col("requests")
    return out.select(
        "window_start", F.col("requests").cast("bigint"), "p50_ms", "p95_ms", "p99_ms",
        (n / F.lit(float(period_seconds))).alias("per_s"),
        (F.col("_n4") / n).alias("rate_4xx"), (F.col("_n5") / n).alias("rate_5xx"),
        (F.col("_nf") / n).alias("rate_failed"),
        F.coalesce(F.col("p95_ms") > latency_alert_ms, F.lit(False)).alias("alert_latency"),
        ((F.col("_nf") / n) > error_alert_rate).alias("alert_errors"))


def scored_responses(log: DataFrame) -> DataFrame:
    """Strictly correct responses whose body carries a numeric probability."""
    return classified(log).filter(F.col("ok") & F.col("probability").isNotNull())


def psi_expr(p: Column, q: Column, floor: float = SHARE_FLOOR) -> Column:
    """One bin's term of the population stability index, shares floored."""
    pf, qf = F.greatest(p, F.lit(floor)), F.greatest(q, F.lit(floor))
    return (qf - pf) * F.log(qf / pf)


def prediction_drift_psi(log: DataFrame, bins: int = 10) -> DataFrame:
    """Weekly PSI of served probabilities against the earliest week.

    Bins are equal-width on [0, 1], the last one closed. Work is one
    aggregate by (week, bin); the baseline's bins (``bins`` rows) are broadcast.
    """
    s = scored_responses(log).select(
        F.date_trunc("week", F.col("started_at")).cast("date").alias("week_start"),
        F.least(F.greatest(F.floor(F.col("probability") * bins), F.lit(0)),
                F.lit(bins - 1)).cast("int").alias("bin"))
    per_bin = s.groupBy("week_start", "bin").agg(F.count(F.lit(1)).alias("k"))
    weeks = per_bin.groupBy("week_start").agg(F.sum("k").alias("n"))
    first_week = weeks.agg(F.min("week_start").alias("week_start"))
    grid = weeks.select("week_start", "n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
                        .alias("bin"))
    shares = (grid.join(per_bin, ["week_start", "bin"], "left")
              .withColumn("share", F.coalesce(F.col("k"), F.lit(0)) / F.col("n")))
    base = (shares.join(F.broadcast(first_week), "week_start")
            .select("bin", F.col("share").alias("base_share")))
    return (shares.join(F.broadcast(base), "bin")
            .groupBy("week_start", "n")
            .agg(F.sum(psi_expr(F.col("base_share"), F.col("share"))).alias("psi"))
            .select("week_start", F.col("n").cast("bigint").alias("n"), "psi"))


def served_score_calibration(log: DataFrame, requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Served default probabilities against outcomes, by model version, month and tenth of [0, 1].

    ``gap`` is the share of defaults minus the mean probability: positive where the model
    is too optimistic. One aggregate, whose groups do not grow with the log.
    """
    p = F.col("probability")
    band = sum(((p >= i / 10).cast("int") for i in range(1, 10)), F.lit(1))
    scored = scored_responses(log).filter(p.between(0, 1)).select(
        "request_id", "model_version", F.date_trunc("month", "started_at").cast("date").alias("month"),
        band.alias("band"), "probability")
    lab = (labels.filter(F.col("defaulted_within_90d").isin(0, 1))
           .select("customer_id", F.col("defaulted_within_90d").alias("label")))
    return (scored.join(requests.select("request_id", "customer_id"), "request_id").join(lab, "customer_id")
            .groupBy("model_version", "month", "band")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("probability").alias("mean_probability"),
                 F.avg("label").alias("default_rate"))
            .withColumn("gap", F.col("default_rate") - F.col("mean_probability")))


def roc_auc(scored: DataFrame, by: list[str], score: str = "probability",
            label: str = "label", weight: str | None = None) -> DataFrame:
    """Exact area under the ROC curve per group, ties counting half.

    Positives and negatives are counted per distinct score, then a
    distributed prefix sum gives, for each score, the negatives below it:
    AUC = sum(pos * (neg_below + neg / 2)) / (P * N). Null when a group lacks
    either class. ``weight`` names a column with how many rows each row stands for.
    """
    n = F.col(weight) if weight else F.lit(1)
    counts = scored.groupBy(*by, score).agg(
        F.sum(F.when(F.col(label) == 1, n).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 0, n).otherwise(0)).cast("bigint").alias("neg"))
    ranked = prefix_sums(counts, by, score, ["pos", "neg"])
    g = "_qgroup"
    area = ranked.groupBy(g).agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("_a"),
        F.first("pos_total").alias("_p"), F.first("neg_total").alias("_n"))
    return area.select(*[F.col(f"{g}.{c}").alias(c) for c in by],
                       F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                              F.col("_a") / F.col("_p").cast("double") / F.col("_n")).alias("auc"))


def evaluate_model_versions(log: DataFrame, requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Confusion counts, precision, recall and ROC area per served model version."""
    scored = scored_responses(log).filter(F.col("model_version").isNotNull()).select(
        "request_id", "model_version", "probability", "prediction")
    who = requests.select("request_id", "customer_id")
    lab = (labels.filter(F.col("defaulted_within_90d").isin(0, 1))
           .select("customer_id", F.col("defaulted_within_90d").alias("label")))
    # Counted and stored once; both results below follow from the counts.
    path = work_path(log.sparkSession, "version-counts", fresh=True)
    (scored.join(who, "request_id").join(lab, "customer_id")
     .groupBy("model_version", "prediction", "probability", "label").agg(F.count(F.lit(1)).alias("k"))
     .write.parquet(path))
    counts = log.sparkSession.read.parquet(path)
    pred, y = F.col("prediction"), F.col("label")
    rows_where = lambda found: F.sum(F.when(found, F.col("k")).otherwise(0))
    conf = counts.groupBy("model_version").agg(
        F.sum("k").alias("n"),
        rows_where((pred == 1) & (y == 1)).alias("tp"),
        rows_where((pred == 1) & (y == 0)).alias("fp"),
        rows_where((pred == 0) & (y == 0)).alias("tn"),
        rows_where((pred == 0) & (y == 1)).alias("fn"))
    auc = roc_auc(counts, ["model_version"], weight="k")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return conf.join(auc, "model_version", "left").select(
        "model_version", *[F.col(c).cast("bigint") for c in ("n", "tp", "fp", "tn", "fn")],
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"), "auc")

