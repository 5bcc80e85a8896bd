"""Preparation of training features for models: bands, imputation, capping,
standardisation, correlation, and extra per-customer series.

Column statistics (medians, percentiles, means, deviations) are computed once
as one-row tables and broadcast back; that is the only shape these steps
need, whatever the number of customers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.timefn import month_start, whole_days
from ledgerlens.operators.quantiles import exact_percentiles
from ledgerlens.sources.schemas import CONTINUOUS_FEATURES, FEATURE_COLUMNS, LABEL

RATIO_FEATURES = ["debit_to_credit_ratio", "income_stability_ratio"]
CAPPED_FEATURES = ["days_since_last_credit", "income_stability_ratio"]


def _one_row(parts: list[DataFrame]) -> DataFrame:
    """Join one-row statistic tables side by side."""
    return reduce(lambda a, b: a.join(b, how="left"), parts)


def risk_bands(features: DataFrame, *more: Column) -> DataFrame:
    """Documented bands of the debit ratio and income stability, recent salary, and ``more`` columns."""
    r = F.col("debit_to_credit_ratio")
    s = F.col("income_stability_ratio")
    debit_band = F.when(r < 0.5, "low").when(r <= 1, "medium").when(r > 1, "high")
    stability_band = (F.when(s == 0, "none").when((s > 0) & (s < 1), "below")
                      .when(s == 1, "steady").when(s > 1, "above"))
    return features.select("customer_id", debit_band.alias("debit_band"),
                           stability_band.alias("stability_band"),
                           (F.col("days_since_last_credit") < 30).alias("has_recent_salary"), *more)


def column_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: the exact median of each column's non-null values (null if none)."""
    parts = [exact_percentiles(df, c, {f"_med_{c}": 0.5}) for c in columns]
    seed = df.sparkSession.range(1).select(F.lit(1).alias("_one"))
    return _one_row([seed, *[F.broadcast(p) for p in parts]]).drop("_one")


def impute_feature_nulls(training: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Nulls of ``columns`` become the column's median over all rows; ``<col>_missing``
    is 1 where a value was filled. All other columns are kept as they are."""
    columns = columns or RATIO_FEATURES
    med = column_medians(training, columns)
    out = training.join(F.broadcast(med), how="left")
    for c in columns:
        out = (out.withColumn(f"{c}_missing", F.col(c).isNull().cast("int"))
               .withColumn(c, F.coalesce(F.col(c), F.col(f"_med_{c}"))))
    return out.drop(*[f"_med_{c}" for c in columns])


def cap_feature_outliers(training: DataFrame, columns: list[str] | None = None,
                         low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Clip each column to its [low, high] percentiles (linear interpolation);
    ``log_<col>`` = ln(1 + clipped). Nulls stay null."""
    columns = columns or CAPPED_FEATURES
    parts = [exact_percentiles(training, c, {f"_lo_{c}": low, f"_hi_{c}": high})
             for c in columns]
    seed = training.sparkSession.range(1).select(F.lit(1).alias("_one"))
    bounds = _one_row([seed, *[F.broadcast(p) for p in parts]]).drop("_one")
    out = training.join(F.broadcast(bounds), how="left")
    cols = [F.col("customer_id")]
    for c in columns:
        v = F.col(c).cast("double")
        capped = F.when(v.isNotNull(), F.least(F.greatest(v, F.col(f"_lo_{c}")),
                                                 F.col(f"_hi_{c}")))
        cols.append(capped.alias(c))
    logs = [F.log1p(F.col(c)).alias(f"log_{c}") for c in columns]
    return out.select(*cols).select("*", *logs)


def standardize(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(x - mean) / sample sd per column over its non-null values; a column with
    sd 0 or undefined becomes 0 where non-null. Other columns are unchanged."""
    columns = columns or CONTINUOUS_FEATURES
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in columns],
                   *[F.stddev_samp(F.col(c).cast("double")).alias(f"_s_{c}") for c in columns])
    out = df.join(F.broadcast(stats), how="left")
    for c in columns:
        x, m, s = F.col(c).cast("double"), F.col(f"_m_{c}"), F.col(f"_s_{c}")
        z = F.when(x.isNull(), F.lit(None).cast("double")) \
            .when(s.isNull() | (s == 0), F.lit(0.0)).otherwise((x - m) / s)
        out = out.withColumn(c, z)
    return out.drop(*[f"_m_{c}" for c in columns], *[f"_s_{c}" for c in columns])


def feature_label_correlation(training: DataFrame, features: list[str] | None = None,
                              label: str = LABEL) -> DataFrame:
    """Pearson correlation of each feature with the label over complete pairs;
    null with fewer than two pairs or a constant side. One aggregate."""
    features = features or FEATURE_COLUMNS
    y = F.col(label).cast("double")
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xp, yp = F.when(both, x), F.when(both, y)
        aggs += [F.count_if(both).alias(f"n{i}"), F.covar_samp(xp, yp).alias(f"c{i}"),
                 F.stddev_samp(xp).alias(f"sx{i}"), F.stddev_samp(yp).alias(f"sy{i}")]
    wide = training.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"n{i}").cast("bigint").alias("n"),
                 F.when((F.col(f"n{i}") >= 2) & (F.col(f"sx{i}") > 0) & (F.col(f"sy{i}") > 0),
                        F.col(f"c{i}") / (F.col(f"sx{i}") * F.col(f"sy{i}"))).alias("pearson"))
        for i, c in enumerate(features)])
    return wide.select(F.inline(entries))


def amount_volatility(tx: DataFrame) -> DataFrame:
    """Per customer, sample standard deviation of all, debit and credit amounts."""
    a = F.col("amount").cast("double")
    return (tx.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.stddev_samp(a).alias("std_all"),
                 F.stddev_samp(F.when(a < 0, a)).alias("std_debit"),
                 F.stddev_samp(F.when(a > 0, a)).alias("std_credit")))


def monthly_transaction_counts(tx: DataFrame) -> DataFrame:
    """Per customer and dated month, rows with an id; and the customer's count
    per active month. A customer's totals are taken from its months, not its rows."""
    months = (tx.filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id", month_start(F.col("txn_timestamp")).alias("month"))
              .agg(F.count("transaction_id").alias("n_txns"), F.min("txn_timestamp").alias("_first"),
                   F.max("txn_timestamp").alias("_last")))
    customer = Window.partitionBy("customer_id")
    days = whole_days(F.min("_first").over(customer), F.max("_last").over(customer)) + 1
    rate = F.sum("n_txns").over(customer) / F.greatest(F.lit(1.0), days / F.lit(30.0))
    return (months.withColumn("txns_per_month", rate).filter(F.col("month").isNotNull())
            .select("customer_id", "month", "n_txns", "txns_per_month"))
