"""Landing jobs: merge landed lines into the posted table; publish training-set versions."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import corrections as CO
from ledgerlens.operators import merge as MG
from ledgerlens.operators import quality as Q
from ledgerlens.operators import scoring as SC
from ledgerlens.operators.features import MONTH, feature_rows, features_of_partials, month_partials, time_bounds
from ledgerlens.operators.scoring import LogisticModel
from ledgerlens.plans.features import label_features, training_set
from ledgerlens.session import work_path
from ledgerlens.sources import tables
from ledgerlens.sources.schemas import (BANK_TXNS, CREDIT_LABELS, TRAINING_COLUMNS, TXN_LANDING,
                                        TXN_TEXT_COLUMNS)
from ledgerlens.sources.sinks import write_and_reload, write_table
from ledgerlens.streaming.jobs import ingest_landing


def upsert_to(spark: SparkSession, posted_path: str, landing_path: str, output_path: str,
              quarantine_path: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Parse landing lines (read as text), quarantine bad ones with a reason, and
    write the posted table merged with the good ones to ``output_path``.

    The posted table is read from ``posted_path`` and written to a new location,
    so a failed run leaves the input intact; running again on the output with
    the same lines gives the same rows.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    landing = tables.conform(spark.read.parquet(landing_path), TXN_LANDING)
    good, bad = MG.split_lines(Q.parse_landed(landing))
    write_table(bad.select("file_name", "line_no", "reason"), quarantine_path)
    posted = tables.conform(spark.read.parquet(posted_path), BANK_TXNS)
    write_table(MG.upsert(posted, good, loaded_at), output_path)
    return spark.read.parquet(output_path).select(*BANK_TXNS.fieldNames())


def upsert_landed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_path(spark, "upsert", fresh=True)
    return upsert_to(spark, tables.table_path(data_dir, "bank_txns"),
                     tables.table_path(data_dir, "txn_landing"), f"{root}/bank_txns",
                     f"{root}/quarantine")


class PostedMonths:
    """A posted table below a job's lasting folder, stored by month and corrected by landed lines.

    A run writes only the months that its lines touch, into a folder of its own. The
    manifest's last row says which run's folder holds each month. A run that stops before
    its row leaves files that nobody reads, and is done again.
    """

    def __init__(self, spark: SparkSession, root: str, posted_path: str):
        self._spark, self._root, self.folder = spark, root, None
        runs = _manifest(spark, root)
        last = runs.orderBy(F.desc("n_lines"), F.desc("finished_at")).first() if runs is not None else None
        self.n_lines, self.months = (last.n_lines, last.months) if last else (-1, {})
        if last:
            self.folder = last.folder
        else:
            posted = tables.conform(spark.read.parquet(posted_path), BANK_TXNS)
            self._write("bank_txns", posted, "txn_timestamp", f"run={uuid.uuid4().hex}")

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """The posted rows, of some months or of all."""
        paths = [f"{self._root}/bank_txns/{self.months[m]}/{PART}={m}" for m in (self.months if months is None else months)
                 if m in self.months]
        return self._spark.read.schema(BANK_TXNS).parquet(*paths) if paths else self._spark.createDataFrame([], BANK_TXNS)

    def _write(self, name: str, rows: DataFrame, time: str, folder: str) -> None:
        path = f"{self._root}/{name}/{folder}"
        order = PART, "transaction_id"  # a month's rows go to neighbouring tasks, so each writes few files
        (rows.withColumn(PART, CO.month_name(F.col(time))).repartitionByRange(*order)
         .write.partitionBy(PART).parquet(path))
        try:
            written = self._spark.read.parquet(path).select(F.col(PART).cast("string")).distinct().collect()
        except AnalysisException as e:
            if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # no rows, no files
                raise
            written = []
        self.months = self.months | {row[0]: folder for row in written}

    def correct(self, good: DataFrame, now: dt.datetime) -> DataFrame:
        """Merges lines by transaction_id; returns the customers' months that this changed, as stored."""
        self.folder = f"run={uuid.uuid4().hex}"
        before, stored = self.read(), lambda name, rows: write_and_reload(self._spark, rows, f"{self._root}/{name}/{self.folder}")
        changed = stored("changed_lines", CO.changed_lines(before, MG.latest_per_id(good)))
        cells = stored("touched_cells", CO.touched_cells(before, changed))
        touched = [r[0] for r in cells.select(MONTH).distinct().collect()]  # calendar months
        if touched:
            rows = MG.upsert(self.read(touched), changed, now)
            self.months = {m: folder for m, folder in self.months.items() if m not in touched}
            self._write("bank_txns", rows, "txn_timestamp", self.folder)
        return cells

    def finish(self, n_lines: int, now: dt.datetime) -> None:
        self._spark.createDataFrame([(n_lines, self.folder, now, self.months)],
                                    "n_lines bigint, folder string, finished_at timestamp_ntz, months map<string,string>") \
            .write.mode("append").parquet(f"{self._root}/manifest")


PART = "part"


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def refresh_to(spark: SparkSession, posted_path: str, landing_path: str, labels_path: str, root: str) -> DataFrame:
    """Take the landed files that no earlier run finished and bring the training set up to date.

    ``root`` is the job's lasting folder. ``lines`` below it holds every line taken so far
    and the quarantine. The greatest line of each transaction_id counts, so the order of
    arrival does not matter. Only the months that new lines touch are written again, and
    only the touched customers' features of those months are computed again; the other
    month partials are those of the run before. A run without new good lines returns the
    last training set.
    """
    good = ingest_landing(spark, landing_path, f"{root}/lines")
    n_lines = good.count()
    posted = PostedMonths(spark, root, posted_path)
    if posted.n_lines < n_lines:
        now, previous = _utc_now(), posted.folder
        partials = (spark.read.parquet(f"{root}/partials/{previous}") if previous
                    else month_partials(feature_rows(posted.read()), ["customer_id"]))
        cells = posted.correct(good, now)
        months = [r[0] for r in cells.select(MONTH).distinct().collect()]
        partials = write_and_reload(spark, CO.corrected_partials(partials, posted.read(months), cells),
                                    f"{root}/partials/{posted.folder}")
        bounds = write_and_reload(spark, time_bounds(posted.read()), f"{root}/bounds/{posted.folder}")
        latest = bounds.first().ref_ts
        recent = [m for m in posted.months if latest and m != CO.UNDATED and m >= f"{latest - dt.timedelta(31):%Y-%m-01}"]
        labels = tables.conform(spark.read.parquet(labels_path), CREDIT_LABELS)
        write_table(label_features(features_of_partials(partials, bounds, posted.read(recent)), labels),
                    f"{root}/training_set/{posted.folder}")
        posted.finish(n_lines, now)
    return spark.read.parquet(f"{root}/training_set/{posted.folder}").select(*TRAINING_COLUMNS)


def rescore_to(spark: SparkSession, posted_path: str, landing_path: str, root: str, model: LogisticModel | None) -> DataFrame:
    """Take new landed files and rescore the customers whose model inputs they changed.

    Returns those customers with their score before and after. The scores of all customers
    are kept below ``root`` and updated by these rows. Inputs are built, on both sides, only
    for customers with a replaced or added transaction: those of the others cannot change.
    """
    model = SC.require_model(model)
    good = ingest_landing(spark, landing_path, f"{root}/lines")
    n_lines = good.count()
    posted = PostedMonths(spark, root, posted_path)
    if posted.n_lines == n_lines:
        return spark.read.parquet(f"{root}/changes/{posted.folder}").limit(0)
    now, previous, before = _utc_now(), posted.folder, posted.read()
    scores = spark.read.parquet(f"{root}/scores/{previous}") if previous else SC.score_customers(before, model)
    customers = posted.correct(good, now).select("customer_id").distinct()
    inputs = [SC.model_input_features(tx.join(customers, "customer_id", "left_semi")) for tx in (before, posted.read())]
    changes = write_and_reload(spark, SC.score_changes(*inputs, model), f"{root}/changes/{posted.folder}")
    after = changes.filter("change <> 'gone'").select(
        "customer_id", F.col("probability_after").alias("probability"), F.col("prediction_after").alias("prediction"))
    write_table(scores.join(changes, "customer_id", "left_anti").unionByName(after), f"{root}/scores/{posted.folder}")
    posted.finish(n_lines, now)
    return changes


def refresh_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_to(spark, *[tables.table_path(data_dir, t) for t in ("bank_txns", "txn_landing", "credit_labels")],
                      work_path(spark, "refresh", fresh=True))


class VersionExistsError(RuntimeError):
    """Raised when a training-set version is published twice."""


def _manifest(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/manifest")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def posted_as_landing_text(tx: DataFrame) -> DataFrame:
    """Posted transactions in the landed-line text shape (ISO times, plain amounts)."""
    return tx.select(
        F.col("transaction_id"), F.col("customer_id"),
        F.date_format("txn_timestamp", "yyyy-MM-dd'T'HH:mm:ss").alias("txn_timestamp"),
        F.col("amount").cast("string").alias("amount"), F.col("txn_type"),
        F.col("description")).select(*TXN_TEXT_COLUMNS)


def publish_version(spark: SparkSession, data_dir: str, root: str, version: str) -> DataFrame:
    """Write the training set as an immutable version under ``root`` and append
    its manifest row (version, creation time, row count, schema, audit issues).

    Each run writes its data to a folder of its own, which the manifest row names.
    A run that stops before that row leaves data that nobody reads, and can be
    repeated. Publishing an existing version raises ``VersionExistsError`` and
    leaves everything unchanged.
    """
    manifest = _manifest(spark, root)
    if manifest is not None and manifest.filter(F.col("version") == version).limit(1).count():
        raise VersionExistsError(f"training set version {version} already exists")
    tx = tables.read_bank_txns(spark, data_dir)
    labels = tables.read_credit_labels(spark, data_dir)
    rows = training_set(tx, labels)
    labels_text = tables.as_text(labels, CREDIT_LABELS.fieldNames())
    n_issues = Q.quality_report(posted_as_landing_text(tx), labels_text).count()
    created = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    folder = f"run={uuid.uuid4().hex}"  # a partition of the data set
    rows.write.parquet(f"{root}/data/{folder}")
    written = spark.read.parquet(f"{root}/data/{folder}")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    entry = (written.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(version).alias("version"),
                     F.lit(created).cast("timestamp").alias("created_at"),
                     F.col("row_count").cast("bigint"),
                     F.lit(columns).alias("columns"),
                     F.lit(n_issues).cast("bigint").alias("n_issues"),
                     F.lit(folder).alias("folder")))
    entry.write.mode("append").parquet(f"{root}/manifest")
    return spark.read.parquet(f"{root}/manifest").filter(F.col("version") == version).drop("folder")


def read_version(spark: SparkSession, root: str, version: str) -> DataFrame:
    """The training rows of one published version, exactly as written."""
    entry = spark.read.parquet(f"{root}/manifest").filter(F.col("version") == version).first()
    if entry is None:
        raise LookupError(f"training set version {version} is not published")
    return spark.read.parquet(f"{root}/data/{entry.folder}")


def publish_training_set_version(spark: SparkSession, data_dir: str,
                                 version: str = "v1.0") -> DataFrame:
    return publish_version(spark, data_dir, work_path(spark, "training_versions", fresh=True),
                           version)
