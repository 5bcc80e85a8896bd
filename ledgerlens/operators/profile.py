"""Profiles of the transaction and label tables and of the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.timefn import month_start, whole_days
from ledgerlens.operators.quantiles import approx_percentiles, exact_percentiles

WILSON_Z = 1.959964


def table_overview(named: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column): position, name, Spark type text, and the
    table's row and column counts. Row counts come from one aggregate per table."""
    parts = []
    for table, df in named.items():
        spark = df.sparkSession
        meta = spark.createDataFrame(
            [(table, i + 1, f.name, f.dataType.simpleString(), len(df.schema.fields))
             for i, f in enumerate(df.schema.fields)],
            "table_name string, position int, column_name string, data_type string, "
            "n_columns int")
        counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(meta.crossJoin(F.broadcast(counted)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "position", "column_name", "data_type",
                      F.col("n_rows").cast("bigint").alias("n_rows"), "n_columns")


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` (ascending, nulls first): a top-n, so
    each task keeps only its best ``n`` rows before they are merged."""
    order_by = order_by or ["loaded_at", "transaction_id"]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def describe_columns(df: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """Per column: count, mean, sample std, min, quartiles, max for numeric
    columns; count, distinct count, most frequent value (ties to the smallest)
    and its frequency for text columns."""
    spark = df.sparkSession
    rows = []
    for c in numeric:
        v = F.col(c)
        moments = df.agg(F.count(v).alias("count"),
                         F.try_divide(F.sum(v).cast("double"), F.count(v)).alias("mean"),
                         F.stddev_samp(v.cast("double")).alias("std"),
                         F.min(v).cast("double").alias("min"),
                         F.max(v).cast("double").alias("max"))
        qs = exact_percentiles(df, c, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
        rows.append(moments.join(F.broadcast(qs), how="left").select(
            F.lit(c).alias("column_name"), F.col("count").cast("bigint").alias("count"),
            "mean", "std", "min", "p25", "p50", "p75", "max",
            F.lit(None).cast("bigint").alias("n_unique"), F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("bigint").alias("freq")))
    if text:
        long = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in text])))
        freq = (long.filter(F.col("value").isNotNull())
                .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
        best = F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))
        stats = freq.groupBy("column_name").agg(
            F.sum("n").alias("count"), F.count(F.lit(1)).alias("n_unique"),
            F.min_by("value", best).alias("top"), F.max("n").alias("freq"))
        names = spark.createDataFrame([(c,) for c in text], "column_name string")
        none = F.lit(None).cast("double")
        rows.append(names.join(stats, "column_name", "left").select(
            "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            none.alias("mean"), none.alias("std"), none.alias("min"), none.alias("p25"),
            none.alias("p50"), none.alias("p75"), none.alias("max"),
            F.coalesce(F.col("n_unique"), F.lit(0)).cast("bigint").alias("n_unique"),
            "top", F.col("freq").cast("bigint").alias("freq")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def label_summary(labels: DataFrame, label: str = "defaulted_within_90d") -> DataFrame:
    v = F.col(label)
    return labels.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias("n_defaults"),
                      F.count_if(v == 0).alias("n_zeros"),
                      F.avg(v.cast("double")).alias("default_rate"))


def transaction_summary(tx: DataFrame) -> DataFrame:
    """Counts and sums by declared type (exact text), and the net of all amounts."""
    t, amt = F.col("txn_type"), F.col("amount")
    money = "decimal(38,2)"
    return tx.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(t == "credit").alias("n_credit"),
        F.coalesce(F.sum(F.when(t == "credit", amt)), F.lit(0)).cast(money).alias("sum_credit"),
        F.count_if(t == "debit").alias("n_debit"),
        F.coalesce(F.sum(F.when(t == "debit", amt)), F.lit(0)).cast(money).alias("sum_debit"),
        F.coalesce(F.sum(amt), F.lit(0)).cast(money).alias("net_amount"))


def date_range(tx: DataFrame) -> DataFrame:
    ts = F.col("txn_timestamp")
    return (tx.agg(F.min(ts).alias("earliest"), F.max(ts).alias("latest"))
            .select("earliest", "latest",
                    whole_days(F.col("earliest"), F.col("latest")).alias("span_days")))


def amount_stats(tx: DataFrame) -> DataFrame:
    v = F.col("amount")
    moments = tx.agg(F.min(v).cast("double").alias("min"), F.max(v).cast("double").alias("max"),
                     F.try_divide(F.sum(v).cast("double"), F.count(v)).alias("mean"),
                     F.stddev_samp(v.cast("double")).alias("std"))
    med = exact_percentiles(tx, "amount", {"median": 0.5})
    return (moments.join(F.broadcast(med), how="left")
            .select("min", "max", "mean", "median", "std"))


def transactions_per_customer(tx: DataFrame) -> DataFrame:
    """Distribution of rows per non-null customer (all rows count)."""
    sizes = (tx.filter(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.count(F.lit(1)).alias("size")))
    stats = sizes.agg(F.count(F.lit(1)).alias("n_customers"),
                      F.min("size").cast("bigint").alias("min"),
                      F.max("size").cast("bigint").alias("max"),
                      F.avg(F.col("size").cast("double")).alias("mean"))
    med = exact_percentiles(sizes, "size", {"median": 0.5})
    return (stats.join(F.broadcast(med), how="left")
            .select("n_customers", "min", "max", "mean", "median"))


def class_distribution(training: DataFrame, label: str = "defaulted_within_90d") -> DataFrame:
    return (training.filter(F.col(label).isNotNull())
            .groupBy(label).agg(F.count(F.lit(1)).alias("n")))


def credit_box_stats(training: DataFrame, value: str = "total_credit",
                     label: str = "defaulted_within_90d") -> DataFrame:
    """Box-plot figures per label class with exact, interpolated quartiles."""
    rows = training.filter(F.col(label).isNotNull())
    q = exact_percentiles(rows, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, [label],
                          count_as="n")
    box = _box(rows, q, value, label)
    outside = (F.col("_x") < F.col("lower_whisker")) | (F.col("_x") > F.col("upper_whisker"))
    counts = (rows.select(label, F.col(value).cast("double").alias("_x"))
              .join(F.broadcast(box.select(label, "lower_whisker", "upper_whisker")), label)
              .groupBy(label).agg(F.count_if(outside).alias("n_outliers")))
    return (box.join(counts, label)
            .select(label, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                    "n_outliers"))


def _box(rows: DataFrame, quartiles: DataFrame, value: str, label: str) -> DataFrame:
    x = F.col(value).cast("double")
    iqr = F.col("q3") - F.col("q1")
    joined = rows.select(label, x.alias("_x")).join(F.broadcast(quartiles), label)  # one row for each class
    return joined.groupBy(label).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("_x") >= F.col("q1") - 1.5 * iqr, F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= F.col("q3") + 1.5 * iqr, F.col("_x"))).alias("upper_whisker"))


def approx_credit_box_stats(training: DataFrame, value: str = "total_credit",
                            label: str = "defaulted_within_90d",
                            accuracy: int = 10_000) -> DataFrame:
    """Box-plot quartiles from sketches (rank error at most n / accuracy)."""
    rows = training.filter(F.col(label).isNotNull())
    q = approx_percentiles(rows, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, [label],
                           accuracy=accuracy, count_as="n")
    return _box(rows, q, value, label).select(
        label, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker")


def rate_by_class(training: DataFrame, flag: str = "flag_rent_mortgage",
                  label: str = "defaulted_within_90d", z: float = WILSON_Z) -> DataFrame:
    """Mean of a 0/1 flag per label class with a 95% Wilson score interval."""
    g = (training.filter(F.col(label).isNotNull())
         .groupBy(label).agg(F.count(F.lit(1)).alias("n"),
                             F.avg(F.col(flag).cast("double")).alias("rate")))
    n, p = F.col("n").cast("double"), F.col("rate")
    z2 = z * z
    denom = 1 + z2 / n
    centre = (p + z2 / (2 * n)) / denom
    half = z * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / denom
    return g.select(label, "n", "rate", (centre - half).alias("ci_low"),
                    (centre + half).alias("ci_high"))


def approx_amount_quantiles(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per calendar month (null for undated rows): exact count and sketch percentiles."""
    rows = tx.select(month_start(F.col("txn_timestamp")).alias("month"), "amount")
    return approx_percentiles(rows, "amount",
                              {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99},
                              ["month"], accuracy=accuracy, count_as="n").select(
        "month", "n", "p01", "p25", "p50", "p75", "p99")

