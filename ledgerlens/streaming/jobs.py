"""Streaming jobs over landed lines, scoring requests, the request log and transactions."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.timefn import minus_days
from ledgerlens.operators import features as feat
from ledgerlens.operators import merge as MG
from ledgerlens.operators import quality as Q
from ledgerlens.operators import scoring as SC
from ledgerlens.operators.scoring import LogisticModel
from ledgerlens.sources.schemas import (BANK_TXNS, FEATURE_COLUMNS, PARSED_LANDING,
                                        REQUEST_LOG, SCORE_REQUESTS, TXN_LANDING)
from ledgerlens.streaming.common import (batch_path, file_stream, read_batches, run_batches,
                                         write_batch)

def ingest_landing(spark: SparkSession, source: str, root: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Append good landed lines as typed rows exactly once; quarantine bad ones.

    Lines are read with the all-text schema, parsed by name, and split: good
    lines (id, customer, time and amount present, type credit or debit) go to
    ``root/good``, bad ones with a reason to ``root/quarantine``. Lines that
    repeat a transaction_id are all kept. Returns the good rows written so far.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = MG.split_lines(Q.parse_landed(batch))
        write_batch(good, f"{root}/good", batch_id)
        write_batch(bad.select("file_name", "line_no", "reason"), f"{root}/quarantine", batch_id)

    stream = file_stream(spark, TXN_LANDING, source, max_files_per_trigger)
    run_batches(stream, handle, f"{root}/_checkpoint")
    return read_batches(spark, f"{root}/good", PARSED_LANDING)


SCORED_REQUEST = T.StructType([T.StructField("request_id", T.LongType()),
                               T.StructField("valid", T.BooleanType()),
                               T.StructField("error", T.StringType()),
                               T.StructField("probability", T.DoubleType()),
                               T.StructField("prediction", T.IntegerType())])


def score_requests(spark: SparkSession, source: str, root: str, model: LogisticModel | None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate and score requests as they arrive; invalid ones go to an error sink.

    Stateless per request: each batch is validated, valid requests are scored
    with the supplied logistic model (class 1 at probability 0.5 and above),
    and both sinks are written per batch. Returns scores and errors together.
    """
    model = SC.require_model(model)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = SC.validate_payloads(batch).persist()
        scored = SC.score_valid(checked, model).select(
            "request_id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("error"),
            "probability", "prediction")
        errors = checked.filter(~F.col("valid")).select(
            "request_id", "valid", "error", F.lit(None).cast("double").alias("probability"),
            F.lit(None).cast("int").alias("prediction"))
        write_batch(scored, f"{root}/scores", batch_id)
        write_batch(errors, f"{root}/errors", batch_id)
        checked.unpersist()

    stream = file_stream(spark, SCORE_REQUESTS, source, max_files_per_trigger)
    run_batches(stream, handle, f"{root}/_checkpoint")
    return (read_batches(spark, f"{root}/scores", SCORED_REQUEST)
            .unionByName(read_batches(spark, f"{root}/errors", SCORED_REQUEST)))


LATENCY_WINDOWS = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                                T.StructField("requests", T.LongType()),
                                T.StructField("n_failed", T.LongType()),
                                T.StructField("p50_ms", T.DoubleType()),
                                T.StructField("p95_ms", T.DoubleType()),
                                T.StructField("p99_ms", T.DoubleType())])


def latency_windows(spark: SparkSession, source: str, root: str, minutes: int = 5,
                    accuracy: int = 1000, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running request counts, failures and latency percentiles per tumbling window.

    A streaming aggregation by event-time window keeps one sketch per window
    in the checkpointed state store, so late rows update their window whenever
    they arrive and no row is dropped. Each batch writes the complete, updated
    result; the latest committed batch is the answer.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/windows", batch_id)
        write_batch(spark.createDataFrame([(batch_id,)], "done bigint"), f"{root}/progress",
                    batch_id)

    log = file_stream(spark, REQUEST_LOG, source, max_files_per_trigger)
    failed = F.col("status").isNull() | (F.col("status") != 200)
    agg = (log.groupBy(F.window("started_at", f"{minutes} minutes").alias("w"))
           .agg(F.count(F.lit(1)).alias("requests"), F.count_if(failed).alias("n_failed"),
                F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("q"))
           .select(F.col("w.start").alias("window_start"), "requests", "n_failed",
                   F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                   F.col("q")[2].alias("p99_ms")))
    run_batches(agg, handle, f"{root}/_checkpoint", output_mode="complete")
    return latest_batch(spark, root, LATENCY_WINDOWS)


def latest_batch(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of the latest completed batch of a stream rooted at ``root``.

    Each batch records itself under ``progress`` after writing its output, so
    only that one output folder is read, however many batches ran.
    """
    try:
        done = spark.read.parquet(f"{root}/progress").agg(F.max("done").alias("d")).first().d
    except AnalysisException:
        done = None
    if done is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(f"{root}/windows", int(done)))


def incremental_features(spark: SparkSession, source: str, root: str, recent_days: int = 30,
                         max_files_per_trigger: int | None = None,
                         compact_every: int = 20) -> DataFrame:
    """Per-customer training features kept current as transaction files arrive.

    State, all written per batch id so retries replace rather than add:

    - ``partials``: mergeable (customer, month) partials of each batch;
    - ``bounds``: the earliest and latest time over all rows read so far,
      carried forward from the previous batch;
    - ``credits``: the credits that can still fall in the recent window. The
      reference time only moves forward, so credits older than it minus
      ``recent_days`` are dropped for good; each batch writes the surviving
      set, built from the previous batch's set and its own credits.

    Every ``compact_every`` batches the partials so far are merged into one
    compacted set (``compacted/batch_id=N``), so reads touch one compacted set
    plus the batches after it, however long the stream has run.

    The features are derived on read from the merged partials, the global
    bounds and the surviving credits, and equal the batch features over all
    rows read, however the rows were split into batches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = feat.feature_rows(batch)
        write_batch(feat.month_partials(rows, ["customer_id"]), f"{root}/partials", batch_id)
        running = (feat.time_bounds(batch).select("first_ts", "ref_ts")
                   .unionByName(_previous(spark, f"{root}/bounds", BOUNDS, batch_id))
                   .agg(F.min("first_ts").alias("first_ts"), F.max("ref_ts").alias("ref_ts")))
        write_batch(running, f"{root}/bounds", batch_id)
        ref = spark.read.schema(BOUNDS).parquet(batch_path(f"{root}/bounds", batch_id)).select(
            "ref_ts")
        mine = batch.filter(F.col("customer_id").isNotNull() & (F.col("amount") > 0)
                            & F.col("txn_timestamp").isNotNull()).select(
            "customer_id", "txn_timestamp", "amount")
        previous = _previous(spark, f"{root}/credits", CREDITS, batch_id)
        survivors = (previous.unionByName(mine).crossJoin(F.broadcast(ref))
                     .filter(F.col("txn_timestamp") >= minus_days(F.col("ref_ts"), recent_days))
                     .select("customer_id", "txn_timestamp", "amount"))
        write_batch(survivors, f"{root}/credits", batch_id)
        if (batch_id + 1) % compact_every == 0:
            merged = feat.merge_month_partials(
                _partials_upto(spark, root, batch_id, compact_every), ["customer_id"])
            write_batch(merged, f"{root}/compacted", batch_id)
        write_batch(spark.createDataFrame([(batch_id,)], "done bigint"), f"{root}/progress",
                    batch_id)
        batch.unpersist()

    stream = file_stream(spark, BANK_TXNS, source, max_files_per_trigger)
    run_batches(stream, handle, f"{root}/_checkpoint")
    return features_from_state(spark, root, recent_days, compact_every)


BOUNDS = T.StructType([T.StructField("first_ts", T.TimestampNTZType()),
                       T.StructField("ref_ts", T.TimestampNTZType())])
CREDITS = T.StructType([T.StructField("customer_id", T.StringType()),
                        T.StructField("txn_timestamp", T.TimestampNTZType()),
                        T.StructField("amount", T.DecimalType(18, 2))])


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


def _previous(spark: SparkSession, root: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The running state written by the latest batch before ``batch_id``.

    Batch ids run consecutively, so that is normally batch ``batch_id - 1``,
    read directly; only if its folder is missing are all earlier batches scanned.
    """
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(batch_path(root, batch_id - 1))
    except AnalysisException:
        every = read_batches(spark, root, _with_batch(schema))
        earlier = every.filter(F.col("batch_id") < batch_id)
        last = earlier.agg(F.max("batch_id").alias("batch_id"))
        return earlier.join(F.broadcast(last), "batch_id").select(*schema.fieldNames())


def _last_compaction(upto: int, compact_every: int) -> int:
    """The id of the latest batch at or before ``upto`` that wrote a compaction (-1 if none)."""
    return (upto + 1) // compact_every * compact_every - 1


def _partials_upto(spark: SparkSession, root: str, upto: int, compact_every: int) -> DataFrame:
    """All month partials through batch ``upto``: the latest compaction before it
    plus the batch partials after that compaction."""
    last = _last_compaction(upto - 1, compact_every) if (upto + 1) % compact_every == 0 \
        else _last_compaction(upto, compact_every)
    batches = spark.read.parquet(f"{root}/partials")
    recent = batches.filter((F.col("batch_id") > last) & (F.col("batch_id") <= upto))
    recent = recent.drop("batch_id")
    if last < 0:
        return recent
    compacted = spark.read.parquet(batch_path(f"{root}/compacted", last)).select(*recent.columns)
    return compacted.unionByName(recent)


def features_from_state(spark: SparkSession, root: str, recent_days: int = 30,
                        compact_every: int = 20) -> DataFrame:
    """The eleven features from the state the stream has committed."""
    done = int(spark.read.parquet(f"{root}/progress").agg(F.max("done").alias("d")).first().d)
    partials = _partials_upto(spark, root, done, compact_every)
    bounds = spark.read.schema(BOUNDS).parquet(batch_path(f"{root}/bounds", done))
    credits = spark.read.schema(CREDITS).parquet(batch_path(f"{root}/credits", done))
    return feat.features_of_partials(feat.merge_month_partials(partials, ["customer_id"]), bounds, credits, recent_days)


SERVICE_LEVELS = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                               T.StructField("requests", T.LongType()),
                               T.StructField("p50_ms", T.DoubleType()),
                               T.StructField("p95_ms", T.DoubleType()),
                               T.StructField("p99_ms", T.DoubleType()),
                               T.StructField("per_s", T.DoubleType()),
                               T.StructField("rate_4xx", T.DoubleType()),
                               T.StructField("rate_5xx", T.DoubleType()),
                               T.StructField("rate_failed", T.DoubleType()),
                               T.StructField("alert_latency", T.BooleanType()),
                               T.StructField("alert_errors", T.BooleanType())])


def service_levels_stream(spark: SparkSession, source: str, root: str,
                          period_seconds: int = 3600, accuracy: int = 1000,
                          latency_alert_ms: float = 100.0, error_alert_rate: float = 0.01,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Service levels per window kept current as log files arrive.

    The streaming counterpart of the batch service levels: counts and rates are
    exact, latency percentiles come from per-window sketches in the
    checkpointed state, and every batch writes the complete updated table.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/windows", batch_id)
        write_batch(spark.createDataFrame([(batch_id,)], "done bigint"), f"{root}/progress",
                    batch_id)

    log = file_stream(spark, REQUEST_LOG, source, max_files_per_trigger)
    status = F.col("status")
    is4 = F.coalesce(status.between(400, 499), F.lit(False))
    is5 = F.coalesce(status.between(500, 599), F.lit(False))
    agg = (log.groupBy(F.window("started_at", f"{period_seconds} seconds").alias("w"))
           .agg(F.count(F.lit(1)).alias("requests"), F.count_if(is4).alias("n4"),
                F.count_if(is5).alias("n5"),
                F.count_if(status.isNull() | is4 | is5).alias("nf"),
                F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("q")))
    n = F.col("requests")
    out = agg.select(
        F.col("w.start").alias("window_start"), "requests",
        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
        F.col("q")[2].alias("p99_ms"), (n / F.lit(float(period_seconds))).alias("per_s"),
        (F.col("n4") / n).alias("rate_4xx"), (F.col("n5") / n).alias("rate_5xx"),
        (F.col("nf") / n).alias("rate_failed"),
        F.coalesce(F.col("q")[1] > latency_alert_ms, F.lit(False)).alias("alert_latency"),
        ((F.col("nf") / n) > error_alert_rate).alias("alert_errors"))
    run_batches(out, handle, f"{root}/_checkpoint", output_mode="complete")
    return latest_batch(spark, root, SERVICE_LEVELS)
