"""Recurring payments, found by their rhythm instead of by names of known services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import clean_text
from ledgerlens.operators.features import time_bounds
from ledgerlens.operators.quantiles import exact_percentiles

MONTH_WORDS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def payee(description: Column | str) -> Column:
    """The cleaned description without month names, so "RENT JAN" and "rent feb" are one payee."""
    words = F.filter(F.split(clean_text(description), " "), lambda w: ~w.isin(*MONTH_WORDS))
    return F.array_join(words, " ")


def _median(ordered: Column) -> Column:
    """The middle of a sorted array, or the mean of its middle two."""
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / F.lit(2.0)


def recurring_payments(tx: DataFrame, min_payments: int = 4, min_period: int = 5, regular_percent: int = 80) -> DataFrame:
    """One row per customer and payee that is paid in a steady rhythm.

    Payments are the distinct days with a debit; ``period_days`` is the median gap between
    them. A gap is regular within a fifth of the period, which allows for weekends, or
    within a fifth of it around two periods, which allows for one missed payment. At
    least ``regular_percent`` of the gaps must be. ``stopped`` says that over two periods
    have passed up to the table's latest day.

    Rows without a customer, time or payee take no part. A group's days are bounded by the
    calendar, however many rows a customer has, so they are aggregated as sets before and
    after one exchange; amounts can be many, so their median is computed over partitions,
    and only for the groups found.
    """
    day = F.to_date("txn_timestamp")
    spent = (tx.filter(F.col("customer_id").isNotNull() & day.isNotNull() & (F.col("amount") < 0))
             .select("customer_id", payee("description").alias("payee"), day.alias("day"), "amount")
             .filter("payee != ''"))
    days = (spent.groupBy("customer_id", "payee").agg(F.sort_array(F.collect_set("day")).alias("days"))
            .filter(F.size("days") >= min_payments))
    gaps = F.transform(F.slice("days", F.lit(2), F.size("days") - 1), lambda d, i: F.datediff(d, F.get("days", i)))
    paced = days.withColumn("gaps", F.sort_array(gaps)).withColumn("period_days", _median(F.col("gaps")))
    near = lambda gap, times: 5 * F.abs(gap - times * F.col("period_days")) <= F.col("period_days")
    regular = F.size(F.filter("gaps", lambda gap: near(gap, 1) | near(gap, 2)))
    last = F.element_at("days", -1)
    found = (paced.filter((F.col("period_days") >= min_period) & (100 * regular >= regular_percent * F.size("gaps")))
             .select("customer_id", "payee", F.size("days").cast("bigint").alias("n_payments"), "period_days",
                     F.get("days", F.lit(0)).alias("first_date"), last.alias("last_date")))

    amounts = spent.join(found.select("customer_id", "payee"), ["customer_id", "payee"])
    typical = exact_percentiles(amounts.withColumn("paid", -F.col("amount")), "paid", {"typical_amount": 0.5},
                                by=["customer_id", "payee"])
    latest = F.broadcast(time_bounds(tx).select(F.to_date("ref_ts").alias("latest")))  # one row
    return (found.join(typical, ["customer_id", "payee"]).crossJoin(latest)
            .select("customer_id", "payee", "n_payments", "period_days", "typical_amount", "first_date", "last_date",
                    F.date_add("last_date", F.floor("period_days").cast("int")).alias("next_date"),
                    (F.datediff("latest", "last_date") > 2 * F.col("period_days")).alias("stopped")))
