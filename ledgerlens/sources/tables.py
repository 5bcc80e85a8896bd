"""Readers of the stored tables.

Every reader selects and casts columns by name, so a file whose columns are
stored in another order, or carry extra columns, still reads correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import parsing as P
from ledgerlens.sources import schemas as S


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` by name, every one cast to text."""
    return df.select([F.col(c).cast("string").alias(c) for c in columns])


def read_bank_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(data_dir, "bank_txns")), S.BANK_TXNS)


def read_credit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(data_dir, "credit_labels")), S.CREDIT_LABELS)


def read_labels_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels with every column as text, for audits that must see raw values."""
    return as_text(spark.read.parquet(table_path(data_dir, "credit_labels")),
                   S.CREDIT_LABELS.fieldNames())


def read_txn_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed transaction lines, all six data columns as text."""
    return conform(spark.read.parquet(table_path(data_dir, "txn_landing")), S.TXN_LANDING)


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(data_dir, "score_requests")), S.SCORE_REQUESTS)


def read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(data_dir, "request_log")), S.REQUEST_LOG)


def read_csv_text(spark: SparkSession, path: str, columns: list[str], one_line_rows: bool = False) -> DataFrame:
    """A headered, quoted CSV read with every column as text, picked by header name.

    Quoted text may hold line breaks, so one task reads each file. For files without such
    breaks, ``one_line_rows`` lets many tasks share a large one. Nothing is inferred, so a
    bad value is seen as the text it is before any cast turns it into a null.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", not one_line_rows)
           .option("inferSchema", False).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path))
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return as_text(raw, columns)


def read_transactions_csv(spark: SparkSession, path: str, one_line_rows: bool = False) -> DataFrame:
    """Transactions from a headered, quoted CSV: columns picked by header name,
    missing markers as null, the time parsed strictly (``yyyy-MM-ddTHH:mm:ss``,
    or with a space), the amount as decimal(18,2). Bad values become null."""
    text = read_csv_text(spark, path, S.TXN_TEXT_COLUMNS, one_line_rows)

    def clean(c: str):
        return P.null_if_missing(F.col(c))

    iso = F.regexp_replace(clean("txn_timestamp"), "^([0-9-]{10}) ", "$1T")
    return text.select(
        clean("transaction_id").alias("transaction_id"),
        clean("customer_id").alias("customer_id"),
        P.parse_timestamp(iso).alias("txn_timestamp"),
        P.parse_amount(clean("amount")).alias("amount"),
        clean("txn_type").alias("txn_type"),
        clean("description").alias("description"))


def read_labels_csv(spark: SparkSession, path: str, one_line_rows: bool = False) -> DataFrame:
    """Labels from a headered CSV, picked by header name; a label that is not a
    whole number becomes null."""
    text = read_csv_text(spark, path, S.CREDIT_LABELS.fieldNames(), one_line_rows)
    label = F.trim(F.col("defaulted_within_90d"))
    return text.select(
        F.col("customer_id"),
        F.when(label.rlike(r"^[+-]?[0-9]+\z"), label.try_cast("int")).alias("defaulted_within_90d"))
