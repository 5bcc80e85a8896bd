"""Per-customer default-risk features from transactions.

All eleven training features come out of one plan:

1. the dataset's time bounds (one global aggregate, a single row that is
   broadcast back, so nothing else is shuffled for it);
2. one aggregate by (customer, calendar month) holding mergeable partials -
   counts, exact decimal sums, time extremes and keyword flags. Partial
   aggregation runs before the shuffle, so a customer holding a large share of
   all rows sends one row per month per map task, not its rows;
3. one aggregate by customer over those partials, then scalar derivations.

Credit means ``amount > 0`` and debit ``amount < 0``; the declared type is
not read. Customer ids are exact text. Rows with a null customer give no
feature row but still set the time bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import (HOUSING_KEYWORDS, RISKY_KEYWORDS, SALARY_KEYWORDS,
                                       SUBSCRIPTION_KEYWORDS, clean_text, keyword_match)
from ledgerlens.functions.timefn import minus_days, month_start, ntz, whole_days
from ledgerlens.sources.schemas import FEATURE_COLUMNS

MONTH = "month"


def time_bounds(tx: DataFrame) -> DataFrame:
    """One row: earliest (``first_ts``) and latest (``ref_ts``) time over all rows, and
    ``n_dated``, the rows with a time. Null customers and far dates count."""
    ts = F.col("txn_timestamp")
    return tx.agg(F.min(ts).alias("first_ts"), F.max(ts).alias("ref_ts"),
                  F.count(ts).alias("n_dated"))


def clean_descriptions(tx: DataFrame) -> DataFrame:
    """Each row with ``clean_desc``, the normalised text keyword matching reads."""
    return tx.select("transaction_id", "customer_id", "description",
                     clean_text("description").alias("clean_desc"))


def tag_keyword_sets(tx: DataFrame, salary=SALARY_KEYWORDS, risky=RISKY_KEYWORDS,
                     housing=HOUSING_KEYWORDS, subscription=SUBSCRIPTION_KEYWORDS,
                     keep: list[str] | None = None) -> DataFrame:
    """Each row with four keyword-set flags.

    Salary counts only on credits (``amount > 0``); the other sets ignore the
    amount. ``keep`` lists the input columns carried along (default: ids and
    amount).
    """
    keep = keep or ["transaction_id", "customer_id", "amount"]
    cleaned = tx.select(*keep, clean_text("description").alias("_clean"))
    amount_pos = F.coalesce(F.col("amount") > 0, F.lit(False))
    return cleaned.select(
        *keep,
        (keyword_match("_clean", salary) & amount_pos).alias("is_salary"),
        keyword_match("_clean", risky).alias("is_risky"),
        keyword_match("_clean", housing).alias("is_housing"),
        keyword_match("_clean", subscription).alias("is_subscription"),
    )


def feature_rows(tx: DataFrame) -> DataFrame:
    """Rows with a customer, reduced to the columns the features read."""
    rows = tx.filter(F.col("customer_id").isNotNull())
    return tag_keyword_sets(
        rows, keep=["customer_id", "transaction_id", "txn_timestamp", "amount"])


def month_partials(rows: DataFrame, keys: list[str], cutoff: Column | None = None) -> DataFrame:
    """Mergeable partials by ``keys`` and calendar month (null for undated rows).

    ``cutoff``, when given, adds ``recent_credit``: credits at or after it.
    """
    amt, ts = F.col("amount"), F.col("txn_timestamp")
    has_id = F.col("transaction_id").isNotNull()

    def any_flag(name: str) -> Column:
        return F.max(F.when(has_id & F.col(name), 1).otherwise(0))

    aggs = [
        F.count("transaction_id").alias("n_ids"),
        F.sum(F.when(amt < 0, amt)).alias("debit_sum"),
        F.sum(F.when(amt > 0, amt)).alias("credit_sum"),
        F.sum(amt).alias("amount_sum"),
        F.count(amt).alias("amount_n"),
        F.min(ts).alias("min_ts"),
        F.max(ts).alias("max_ts"),
        F.max(F.when(amt > 0, ts)).alias("last_credit_ts"),
        F.max(F.col("is_salary").cast("int")).alias("has_salary"),
        any_flag("is_risky").alias("risky"),
        any_flag("is_housing").alias("housing"),
        any_flag("is_subscription").alias("subscription"),
    ]
    if cutoff is not None:
        aggs.append(F.sum(F.when((amt > 0) & (ts >= cutoff), amt)).alias("recent_credit"))
    return rows.groupBy(*keys, month_start(ts).alias(MONTH)).agg(*aggs)


def merge_month_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Combine partial rows of the same keys and month (e.g. from several batches)."""
    return partials.groupBy(*keys, MONTH).agg(
        F.sum("n_ids").alias("n_ids"), F.sum("debit_sum").alias("debit_sum"),
        F.sum("credit_sum").alias("credit_sum"), F.sum("amount_sum").alias("amount_sum"),
        F.sum("amount_n").alias("amount_n"), F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"), F.max("last_credit_ts").alias("last_credit_ts"),
        F.max("has_salary").alias("has_salary"), F.max("risky").alias("risky"),
        F.max("housing").alias("housing"), F.max("subscription").alias("subscription"))


def customer_totals(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Roll month partials up to one row per ``keys``.

    A credit month is a dated month with a credit; it is a salary month when
    one of its credits matched the salary words.
    """
    credit_month = F.col(MONTH).isNotNull() & F.col("last_credit_ts").isNotNull()
    aggs = [
        F.sum("n_ids").alias("txn_count"),
        F.sum("debit_sum").alias("debit_sum"),
        F.sum("credit_sum").alias("credit_sum"),
        F.sum("amount_sum").alias("amount_sum"),
        F.sum("amount_n").alias("amount_n"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
        F.max("last_credit_ts").alias("last_credit_ts"),
        F.count_if(credit_month).alias("credit_months"),
        F.count_if(credit_month & (F.col("has_salary") == 1)).alias("salary_months"),
        F.max("risky").alias("flag_risky_spend"),
        F.max("housing").alias("flag_rent_mortgage"),
        F.max("subscription").alias("flag_subscription"),
    ]
    if "recent_credit" in partials.columns:
        aggs.append(F.sum("recent_credit").alias("recent_credit"))
    return partials.groupBy(*keys).agg(*aggs)


def derive_features(totals: DataFrame, ref: Column, first: Column,
                    min_salary_ratio: float = 0.9) -> DataFrame:
    """Scalar features from customer totals and the dataset's time bounds.

    Sums stay exact decimals until they are turned into doubles here.
    """
    debit = F.coalesce(F.col("debit_sum"), F.lit(0)).cast("double")
    credit = F.coalesce(F.col("credit_sum"), F.lit(0)).cast("double")
    days_active = whole_days(F.col("min_ts"), F.col("max_ts")) + 1
    months_active = F.when(days_active.isNotNull(),
                           F.greatest(F.lit(1.0), days_active / F.lit(30.0)))
    recent = F.coalesce(F.col("recent_credit"), F.lit(0)).cast("double")
    salary_ratio = F.when(F.col("credit_months") > 0,
                          F.col("salary_months") / F.col("credit_months"))
    out = (totals
           .withColumn("txn_count", F.coalesce(F.col("txn_count"), F.lit(0)).cast("bigint"))
           .withColumn("total_debit", debit)
           .withColumn("total_credit", credit)
           .withColumn("avg_amount", F.try_divide(F.col("amount_sum").cast("double"),
                                                  F.col("amount_n")))
           .withColumn("debit_to_credit_ratio",
                       F.when(F.col("total_credit") > 0,
                              F.abs(F.col("total_debit")) / F.col("total_credit")))
           .withColumn("days_since_last_credit",
                       F.coalesce(whole_days(F.col("last_credit_ts"), ref),
                                  whole_days(first, ref) + 1))
           .withColumn("days_active", days_active)
           .withColumn("months_active", months_active)
           .withColumn("avg_monthly_credit", F.col("total_credit") / F.col("months_active"))
           .withColumn("credit_last_30d", recent)
           .withColumn("income_stability_ratio",
                       F.when(F.col("avg_monthly_credit") > 0,
                              F.col("credit_last_30d") / F.col("avg_monthly_credit")))
           .withColumn("salary_ratio", salary_ratio)
           .withColumn("flag_consistent_salary",
                       F.when(F.col("salary_ratio") >= F.lit(min_salary_ratio), 1).otherwise(0))
           .withColumn("flag_risky_spend", F.coalesce("flag_risky_spend", F.lit(0)).cast("int"))
           .withColumn("flag_rent_mortgage",
                       F.coalesce("flag_rent_mortgage", F.lit(0)).cast("int"))
           .withColumn("flag_subscription",
                       F.coalesce("flag_subscription", F.lit(0)).cast("int")))
    return out


def customer_features(tx: DataFrame, recent_days: int = 30,
                      min_salary_ratio: float = 0.9) -> DataFrame:
    """Every per-customer feature and its intermediates, one row per customer.

    Columns: the eleven training features plus ``last_credit_ts``,
    ``days_active``, ``months_active``, ``avg_monthly_credit``,
    ``credit_last_30d``, ``credit_months``, ``salary_months``, ``salary_ratio``.
    Projecting a subset prunes the aggregates it does not need.
    """
    bounds = F.broadcast(time_bounds(tx).select("first_ts", "ref_ts"))
    rows = feature_rows(tx).crossJoin(bounds)
    cutoff = minus_days(F.col("ref_ts"), recent_days)
    partials = month_partials(rows, ["customer_id"], cutoff)
    totals = customer_totals(partials, ["customer_id"]).crossJoin(bounds)
    return derive_features(totals, F.col("ref_ts"), F.col("first_ts"), min_salary_ratio)


def features_of_partials(partials: DataFrame, bounds: DataFrame, credits: DataFrame, recent_days: int = 30) -> DataFrame:
    """``customer_id`` and the eleven training features from stored month partials.

    ``bounds`` is the row of the dataset's time bounds; ``credits`` holds at least the
    credits of the last ``recent_days`` before its latest time.
    """
    bounds = F.broadcast(bounds.select("first_ts", "ref_ts"))
    recent = (credits.filter(F.col("customer_id").isNotNull() & (F.col("amount") > 0)).crossJoin(bounds)
              .filter(F.col("txn_timestamp") >= minus_days(F.col("ref_ts"), recent_days))
              .groupBy("customer_id").agg(F.sum("amount").alias("recent_credit")))
    totals = customer_totals(partials, ["customer_id"]).join(recent, "customer_id", "left").crossJoin(bounds)
    return derive_features(totals, F.col("ref_ts"), F.col("first_ts")).select("customer_id", *FEATURE_COLUMNS)


def training_features(tx: DataFrame) -> DataFrame:
    """``customer_id`` and the eleven training features, in order."""
    return customer_features(tx).select("customer_id", *FEATURE_COLUMNS)


def monthly_salary_months(tx: DataFrame) -> DataFrame:
    """Per customer and calendar month with a dated credit: credit count and salary flag."""
    rows = tx.filter(F.col("customer_id").isNotNull() & (F.col("amount") > 0)
                     & F.col("txn_timestamp").isNotNull())
    tagged = tag_keyword_sets(rows, keep=["customer_id", "txn_timestamp", "amount"])
    return (tagged.groupBy("customer_id", month_start(F.col("txn_timestamp")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_credits"),
                 F.max(F.col("is_salary").cast("int")).alias("has_salary")))


def monthly_feature_snapshots(tx: DataFrame, first_month: dt.date, last_month: dt.date,
                              recent_days: int = 30, min_salary_ratio: float = 0.9,
                              only: list[dt.date] | None = None) -> DataFrame:
    """Point-in-time features at each month end from ``first_month`` to ``last_month``
    (or only at the months listed in ``only``).

    For snapshot month m, ``as_of`` is the first instant of the next month; only
    dated rows before it count and ``as_of`` is the reference time. Month
    partials are computed once and each is added to every snapshot at or after
    its month, so the work is one pass over the rows plus a small fan-out of
    (customer, month) partials, not one pass per snapshot. Credits of the last
    ``recent_days`` are fanned out only to the one or two snapshots they fall in.
    """
    end = dt.datetime.combine(_add_month(last_month), dt.time())
    ts = F.col("txn_timestamp")
    rows = feature_rows(tx).filter(ts.isNotNull() & (ts < ntz(end)))
    partials = month_partials(rows, ["customer_id"])
    first_lit, last_lit = F.lit(first_month), F.lit(last_month)
    one_month = F.expr("interval 1 month")

    wanted = F.array(*[F.lit(m) for m in sorted(only)]) if only else None

    def fan_out(df: DataFrame, start) -> DataFrame:
        months = (F.filter(wanted, lambda m: m >= start) if wanted is not None
                  else F.sequence(F.greatest(start, first_lit), last_lit, one_month))
        return df.withColumn("snapshot_month", F.explode(months)).filter(
            F.col("snapshot_month") >= start)

    snap = fan_out(partials.filter(F.col(MONTH) <= last_lit), F.col(MONTH))
    totals = customer_totals(snap, ["snapshot_month", "customer_id"])

    as_of = F.add_months(F.col("snapshot_month"), 1).cast("timestamp_ntz")
    credits = rows.filter(F.col("amount") > 0).select(
        "customer_id", "txn_timestamp", "amount", month_start(ts).alias("_m"))
    horizon = month_start(ts + F.make_dt_interval(F.lit(recent_days)))
    recent = (credits.withColumn("snapshot_month", F.explode(
                  F.sequence(F.col("_m"), F.least(horizon, last_lit), one_month)))
              .filter((F.col("snapshot_month") >= first_lit)
                      & (F.array_contains(wanted, F.col("snapshot_month"))
                         if wanted is not None else F.lit(True))
                      & (ts >= minus_days(as_of, recent_days)) & (ts < as_of))
              .groupBy("snapshot_month", "customer_id")
              .agg(F.sum("amount").alias("recent_credit")))

    # Rows without a customer count for the dataset's earliest time too.
    month_first = (tx.filter(ts.isNotNull() & (ts < ntz(end))).groupBy(month_start(ts).alias(MONTH))
                   .agg(F.min(ts).alias("_mf")))
    firsts = (fan_out(month_first.filter(F.col(MONTH) <= last_lit), F.col(MONTH))
              .groupBy("snapshot_month").agg(F.min("_mf").alias("first_ts")))

    joined = (totals.join(recent, ["snapshot_month", "customer_id"], "left")
              .join(F.broadcast(firsts), "snapshot_month"))
    out = derive_features(joined, as_of, F.col("first_ts"), min_salary_ratio)
    return out.select("snapshot_month", "customer_id", *FEATURE_COLUMNS)


def _add_month(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
