"""Input quality checks for landed transaction lines and credit labels.

Each check returns the offending rows (or keys) and never removes data. The
audit report (``quality_report``) fuses every row-level check of a table into
a single aggregate - one scan per table - and adds the checks that need a
shuffle: whole-row duplicates, repeated keys and the two key-set differences.
All of them aggregate before they shuffle, so a hot key costs one partial row
per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import parsing as P
from ledgerlens.functions.timefn import ntz
from ledgerlens.sources.schemas import TXN_TEXT_COLUMNS

DEFAULT_AS_OF = dt.datetime(2025, 7, 8)
DEFAULT_LIMIT = 1_000_000
VALID_TYPES = ("credit", "debit")
VALID_LABELS = ("0", "1")
EPOCH_2000 = dt.datetime(2000, 1, 1)


def parse_landed(landing: DataFrame) -> DataFrame:
    """Typed transaction columns from landed text lines, selected by name.

    Missing markers become null. The time must be exactly
    ``yyyy-MM-ddTHH:mm:ss`` and real; the amount a plain decimal with at most
    two decimals that fits decimal(18,2). Anything else becomes null; ids,
    type and description stay text, unchanged.
    """
    def text(c: str) -> Column:
        return P.null_if_missing(F.col(c))

    return landing.select(
        "file_name", "line_no",
        text("transaction_id").alias("transaction_id"),
        text("customer_id").alias("customer_id"),
        P.parse_timestamp(text("txn_timestamp")).alias("txn_timestamp"),
        P.parse_amount(text("amount")).alias("amount"),
        text("txn_type").alias("txn_type"),
        text("description").alias("description"),
    )


def _present(c: str) -> Column:
    return ~P.is_missing(F.col(c))


def invalid_timestamp_cond() -> Column:
    return _present("txn_timestamp") & P.parse_timestamp(F.col("txn_timestamp")).isNull()


def non_numeric_cond() -> Column:
    return _present("amount") & ~P.is_number_text(F.col("amount"))


def invalid_type_cond() -> Column:
    t = P.null_if_missing(F.col("txn_type"))
    return t.isNull() | ~t.isin(*VALID_TYPES)


def invalid_label_cond() -> Column:
    c = F.col("defaulted_within_90d").cast("string")
    return c.isNull() | ~c.isin(*VALID_LABELS)


def _amount() -> Column:
    return P.parse_amount(P.null_if_missing(F.col("amount")))


def _timestamp() -> Column:
    return P.parse_timestamp(P.null_if_missing(F.col("txn_timestamp")))


def future_cond(as_of: dt.datetime) -> Column:
    return _timestamp() > ntz(as_of + dt.timedelta(days=365))


def before_2000_cond() -> Column:
    return _timestamp() < ntz(EPOCH_2000)


def invalid_timestamps(landing: DataFrame) -> DataFrame:
    return landing.filter(invalid_timestamp_cond()).select("file_name", "line_no", "txn_timestamp")


def non_numeric_amounts(landing: DataFrame) -> DataFrame:
    return landing.filter(non_numeric_cond()).select("file_name", "line_no", "amount")


def extreme_amounts(landing: DataFrame, limit: float = DEFAULT_LIMIT) -> DataFrame:
    return (landing.select("file_name", "line_no", _amount().alias("amount"))
            .filter(F.abs(F.col("amount")) > F.lit(limit)))


def zero_amounts(landing: DataFrame) -> DataFrame:
    return (landing.filter(_amount() == 0)
            .select("file_name", "line_no", F.col("amount").alias("amount_text")))


def out_of_range_dates(landing: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    ts = _timestamp()
    issue = (F.when(ts > ntz(as_of + dt.timedelta(days=365)), "future_date")
             .when(ts < ntz(EPOCH_2000), "date_before_2000"))
    return (landing.select("file_name", "line_no", ts.alias("txn_timestamp"), issue.alias("issue"))
            .filter(F.col("issue").isNotNull()))


def sign_mismatches(landing: DataFrame) -> DataFrame:
    t, amt = F.col("txn_type"), _amount()
    issue = (F.when((t == "credit") & (amt < 0), "credit_negative")
             .when((t == "debit") & (amt > 0), "debit_positive"))
    return (landing.select("file_name", "line_no", "txn_type", amt.alias("amount"),
                           issue.alias("issue"))
            .filter(F.col("issue").isNotNull()))


def invalid_categories(landing: DataFrame, labels: DataFrame) -> DataFrame:
    """Invalid values with their counts: labels outside {0, 1}, types outside
    {credit, debit} (exact text; markers count as null). Null is invalid."""
    lab = (labels.filter(invalid_label_cond())
           .groupBy(F.col("defaulted_within_90d").cast("string").alias("value")).count()
           .select(F.lit("labels").alias("table_name"),
                   F.lit("defaulted_within_90d").alias("column_name"), "value",
                   F.col("count").alias("n")))
    typ = (landing.filter(invalid_type_cond())
           .groupBy(P.null_if_missing(F.col("txn_type")).alias("value")).count()
           .select(F.lit("transactions").alias("table_name"),
                   F.lit("txn_type").alias("column_name"), "value", F.col("count").alias("n")))
    return lab.unionByName(typ)


def null_counts(landing: DataFrame, labels: DataFrame) -> DataFrame:
    """Missing values per column: landed data columns (null or a marker) and
    label columns (null). Only columns with some are reported."""
    tx = landing.agg(*[F.count_if(P.is_missing(F.col(c))).alias(c) for c in TXN_TEXT_COLUMNS])
    lab_cols = labels.columns
    lb = labels.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in lab_cols])
    return (_long(tx, "transactions", TXN_TEXT_COLUMNS)
            .unionByName(_long(lb, "labels", lab_cols))
            .filter(F.col("n") > 0))


def _long(wide: DataFrame, table: str, columns: list[str]) -> DataFrame:
    return (wide.unpivot([], columns, "column_name", "n")
            .select(F.lit(table).alias("table_name"), "column_name",
                    F.col("n").cast("bigint").alias("n")))


def _surplus_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    return (df.groupBy(*columns).count()
            .agg(F.sum(F.col("count") - 1).alias("n")))


def duplicate_rows(landing: DataFrame, labels: DataFrame) -> DataFrame:
    """Surplus copies of whole rows per table (k - 1 per group of k equal rows,
    nulls equal to nulls, text compared exactly)."""
    tx = _surplus_rows(landing, TXN_TEXT_COLUMNS).select(
        F.lit("transactions").alias("table_name"), "n")
    lb = _surplus_rows(labels, ["customer_id", "defaulted_within_90d"]).select(
        F.lit("labels").alias("table_name"), "n")
    return (tx.unionByName(lb).filter(F.col("n") > 0)
            .select("table_name", F.col("n").cast("bigint").alias("n")))


def duplicate_keys(landing: DataFrame, labels: DataFrame) -> DataFrame:
    """Key values held by more than one row; null is a key value too.

    For labels, ``conflicting`` marks keys whose rows carry more than one
    distinct label (null counting as a value). Counting goes (key, label)
    first, so a hot key is pre-aggregated before it is shuffled.
    """
    lab = (labels.groupBy("customer_id", "defaulted_within_90d").count()
           .groupBy("customer_id")
           .agg(F.sum("count").alias("n_rows"), F.count(F.lit(1)).alias("n_values"))
           .filter(F.col("n_rows") > 1)
           .select(F.lit("labels").alias("table_name"), F.col("customer_id").alias("key_value"),
                   F.col("n_rows").cast("bigint").alias("n_rows"),
                   (F.col("n_values") > 1).alias("conflicting")))
    tx = (landing.groupBy("transaction_id").count()
          .filter(F.col("count") > 1)
          .select(F.lit("transactions").alias("table_name"),
                  F.col("transaction_id").alias("key_value"),
                  F.col("count").cast("bigint").alias("n_rows"),
                  F.lit(False).alias("conflicting")))
    return lab.unionByName(tx)


def unlabelled_customers(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct customer ids of ``tx`` absent from ``labels`` (exact text; null
    is one value). Set difference on distinct keys: both sides are
    de-duplicated before the null-safe anti join."""
    return tx.select("customer_id").distinct().subtract(labels.select("customer_id").distinct())


def inactive_customers(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct labelled customer ids with no transaction (same rule)."""
    return labels.select("customer_id").distinct().subtract(tx.select("customer_id").distinct())


def quality_report(landing: DataFrame, labels: DataFrame,
                   as_of: dt.datetime = DEFAULT_AS_OF,
                   limit: float = DEFAULT_LIMIT) -> DataFrame:
    """One row per failed check with its count; empty when the input is clean.

    ``landing`` holds the six transaction data columns as text (any load
    columns are ignored); ``labels`` holds customer_id and the label.
    """
    amt = _amount()
    t = F.col("txn_type")
    row_checks = [
        ("invalid_timestamp", "txn_timestamp", invalid_timestamp_cond()),
        ("invalid_value", "txn_type", invalid_type_cond()),
        ("non_numeric", "amount", non_numeric_cond()),
        ("extreme_amount", "amount", F.abs(amt) > F.lit(limit)),
        ("zero_amount", "amount", amt == 0),
        ("future_date", "txn_timestamp", future_cond(as_of)),
        ("date_before_2000", "txn_timestamp", before_2000_cond()),
        ("credit_negative", "amount", (t == "credit") & (amt < 0)),
        ("debit_positive", "amount", (t == "debit") & (amt > 0)),
    ]
    null_checks = [("null_values", c, P.is_missing(F.col(c))) for c in TXN_TEXT_COLUMNS]
    tx_checks = null_checks + row_checks
    tx_wide = landing.agg(*[F.count_if(cond).alias(f"c{i}")
                            for i, (_, _, cond) in enumerate(tx_checks)])
    lab_checks = [("null_values", "customer_id", F.col("customer_id").isNull()),
                  ("null_values", "defaulted_within_90d",
                   F.col("defaulted_within_90d").isNull()),
                  ("invalid_value", "defaulted_within_90d", invalid_label_cond())]
    lab_wide = labels.agg(*[F.count_if(cond).alias(f"c{i}")
                            for i, (_, _, cond) in enumerate(lab_checks)])

    def stacked(wide: DataFrame, table: str, checks) -> DataFrame:
        entries = F.array(*[
            F.struct(F.lit(issue).alias("issue"), F.lit(col).alias("column_name"),
                     F.col(f"c{i}").cast("bigint").alias("n"))
            for i, (issue, col, _) in enumerate(checks)])
        return (wide.select(F.inline(entries))
                .select(F.lit(table).alias("table_name"), "issue", "column_name", "n"))

    def single(df: DataFrame, table: str, issue: str, column: str | None) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(issue).alias("issue"),
                         F.lit(column).cast("string").alias("column_name"),
                         F.col("n").cast("bigint").alias("n"))

    dup_rows = duplicate_rows(landing, labels).select(
        "table_name", F.lit("duplicate_rows").alias("issue"),
        F.lit(None).cast("string").alias("column_name"), "n")
    dup_keys = (duplicate_keys(landing, labels)
                .groupBy("table_name").agg(F.sum(F.col("n_rows") - 1).alias("n"))
                .select("table_name", F.lit("duplicate_keys").alias("issue"),
                        F.when(F.col("table_name") == "labels", "customer_id")
                        .otherwise("transaction_id").alias("column_name"),
                        F.col("n").cast("bigint").alias("n")))
    tx_keys = landing.select(P.null_if_missing(F.col("customer_id")).alias("customer_id"))
    unlabelled = single(unlabelled_customers(tx_keys, labels).agg(F.count(F.lit(1)).alias("n")),
                        "transactions", "unlabelled_customer", "customer_id")
    inactive = single(inactive_customers(tx_keys, labels).agg(F.count(F.lit(1)).alias("n")),
                      "labels", "inactive_customer", "customer_id")
    report = (stacked(tx_wide, "transactions", tx_checks)
              .unionByName(stacked(lab_wide, "labels", lab_checks))
              .unionByName(dup_rows).unionByName(dup_keys)
              .unionByName(unlabelled).unionByName(inactive))
    return report.filter(F.col("n") > 0)


def schema_violations(landing: DataFrame, expected: dict[str, str] | None = None,
                      required: tuple[str, ...] = ("transaction_id", "customer_id",
                                                   "txn_timestamp", "amount"),
                      load_columns: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Landed lines against the expected transaction schema.

    Missing and extra columns come from the stored schema (n = 1 each);
    ``wrong_type`` counts present text that parsing turns into null;
    ``null_required`` counts null or missing markers in required columns.
    """
    expected = expected or {"transaction_id": "string", "customer_id": "string",
                            "txn_timestamp": "timestamp", "amount": "decimal",
                            "txn_type": "string", "description": "string"}
    spark = landing.sparkSession
    have = [c for c in landing.columns if c not in load_columns]
    meta = [(c, "missing_column", 1) for c in expected if c not in have]
    meta += [(c, "extra_column", 1) for c in have if c not in expected]
    parsers = {"timestamp": P.parse_timestamp, "decimal": P.parse_amount}
    checks = []
    for c, kind in expected.items():
        if c not in have:
            continue
        value = P.null_if_missing(F.col(c))
        if kind in parsers:
            checks.append((c, "wrong_type", value.isNotNull() & parsers[kind](value).isNull()))
        if c in required:
            checks.append((c, "null_required", value.isNull()))
    parts = []
    if checks:
        wide = landing.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(issue).alias("issue"),
                                     F.col(f"c{i}").cast("bigint").alias("n"))
                            for i, (c, issue, _) in enumerate(checks)])
        parts.append(wide.select(F.inline(entries)))
    if meta:
        parts.append(spark.createDataFrame(meta, "column_name string, issue string, n bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n") > 0)
