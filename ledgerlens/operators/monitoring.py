"""Monitoring of inputs and features over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import KEYWORD_SETS, clean_text, keyword_match
from ledgerlens.functions.timefn import epoch_micros, month_start
from ledgerlens.operators.quantiles import exact_percentiles
from ledgerlens.operators.service import psi_expr

CRITICAL_COLUMNS = ("transaction_id", "customer_id", "txn_timestamp", "amount")


def input_completeness(tx: DataFrame, critical: tuple[str, ...] = CRITICAL_COLUMNS,
                       missing_alert: float = 0.2, volume_alert: float = 0.5) -> DataFrame:
    """Per calendar day of ``loaded_at``, first to last, empty days included:
    rows, share missing a critical value, change against the previous day and alerts.

    Rows are reduced to one per day first; the calendar and the day-over-day
    window then run on that small table.
    """
    any_missing = F.lit(False)
    for c in critical:
        any_missing = any_missing | F.col(c).isNull()
    daily = tx.groupBy(F.col("loaded_at").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(any_missing).alias("_missing"))
    daily = daily.filter(F.col("day").isNotNull())
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day")))
                           .alias("day"))
    full = (calendar.join(daily, "day", "left")
            .select("day", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("_missing", F.lit(0)).alias("_missing")))
    prev = F.lag("rows").over(Window.orderBy("day"))
    rate = F.when(F.col("rows") > 0, F.col("_missing") / F.col("rows"))
    change = F.when(F.col("_prev") > 0, F.col("rows") / F.col("_prev") - 1)
    return (full.withColumn("_prev", prev)
            .select("day", "rows", rate.alias("missing_rate"),
                    F.coalesce(rate > missing_alert, F.lit(False)).alias("alert_missing"),
                    change.alias("volume_change"),
                    (F.coalesce(F.abs(change) > volume_alert, F.lit(False))
                     | ((F.col("rows") == 0) & F.coalesce(F.col("_prev") > 0, F.lit(False))))
                    .alias("alert_volume")))


def keyword_hit_rates(tx: DataFrame, keyword_sets: dict | None = None) -> DataFrame:
    """Per calendar month (null for undated rows) and keyword set: rows, hits, rate.
    Salary hits count only on credits."""
    keyword_sets = keyword_sets or KEYWORD_SETS
    rows = tx.select(month_start(F.col("txn_timestamp")).alias("month"),
                     clean_text("description").alias("_clean"), "amount")
    credit = F.coalesce(F.col("amount") > 0, F.lit(False))
    hits = []
    for name, words in keyword_sets.items():
        cond = keyword_match("_clean", words)
        if name == "salary":
            cond = cond & credit
        hits.append(F.count_if(cond).alias(f"h_{name}"))
    monthly = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"), *hits)
    entries = F.array(*[F.struct(F.lit(name).alias("keyword_set"),
                                 F.col(f"h_{name}").alias("hits"))
                        for name in keyword_sets])
    return (monthly.select("month", "n", F.inline(entries))
            .select("month", "keyword_set", F.col("n").cast("bigint"),
                    F.col("hits").cast("bigint"), (F.col("hits") / F.col("n")).alias("rate")))


def unmatched_frequent_words(tx: DataFrame, k: int = 50,
                             keyword_sets: dict | None = None) -> DataFrame:
    """The ``k`` most frequent words of cleaned descriptions that match no keyword
    set (the salary sign rule ignored), with the number of rows holding each.

    Words are counted with partial aggregation; only the top ``k`` leave the tasks.
    """
    keyword_sets = keyword_sets or KEYWORD_SETS
    rows = tx.select(clean_text("description").alias("_clean"))
    matched = F.lit(False)
    for words in keyword_sets.values():
        matched = matched | keyword_match("_clean", words)
    words = (rows.filter(~matched & (F.col("_clean") != ""))
             .select(F.split("_clean", " ").alias("_w")))
    # One linear pass per row: every word counts an occurrence, and each
    # distinct word of the row counts the row once.
    tagged = F.concat(
        F.transform("_w", lambda w: F.struct(w.alias("word"), F.lit(1).alias("occ"),
                                             F.lit(0).alias("row"))),
        F.transform(F.array_distinct("_w"), lambda w: F.struct(
            w.alias("word"), F.lit(0).alias("occ"), F.lit(1).alias("row"))))
    exploded = words.select(F.inline(tagged))
    counts = exploded.groupBy("word").agg(F.sum("occ").alias("n_occurrences"),
                                          F.sum("row").alias("n_rows"))
    return (counts.orderBy(F.col("n_occurrences").desc(), F.col("word").asc()).limit(k)
            .select("word", F.col("n_occurrences").cast("bigint"),
                    F.col("n_rows").cast("bigint")))


def feature_drift_psi(baseline: DataFrame, current: DataFrame, features: list[str],
                      n_bins: int = 10) -> DataFrame:
    """Population stability index per feature, bins cut at the baseline's quantiles.

    Cuts are the baseline's 1/n .. (n-1)/n quantiles (linear interpolation,
    duplicates merged); bins are open at both ends and a value equal to a cut
    falls in the lower bin; nulls form their own bin. Shares are floored at 1e-4.
    """
    def long(df: DataFrame, side: str) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(c).alias("feature"),
                                     F.col(c).cast("double").alias("value")) for c in features])
        return df.select(F.lit(side).alias("side"), F.inline(entries))

    both = long(baseline, "base").unionByName(long(current, "cur"))
    probs = {f"q{i}": i / n_bins for i in range(1, n_bins)}
    cuts = exact_percentiles(both.filter(F.col("side") == "base"), "value", probs, ["feature"])
    # A feature without any baseline value has no cuts: one bin, and one for nulls.
    names = baseline.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    cuts = names.join(cuts, "feature", "left").select("feature", F.coalesce(
        F.array_distinct(F.array_compact(F.array(*[F.col(k) for k in probs]))),
        F.array().cast("array<double>")).alias("cuts"))
    binned = both.join(F.broadcast(cuts), "feature", "left").withColumn(
        "bin", F.when(F.col("value").isNull(), F.lit(-1)).otherwise(
            F.coalesce(F.size(F.filter("cuts", lambda c: c < F.col("value"))), F.lit(0))))
    counts = binned.groupBy("feature", "side", "bin").agg(F.count(F.lit(1)).alias("k"))
    totals = counts.groupBy("feature", "side").agg(F.sum("k").alias("total"))
    has_null = counts.filter(F.col("bin") == -1).select("feature").distinct() \
        .withColumn("_null_bin", F.lit(1))
    grid = (F.broadcast(cuts).join(has_null, "feature", "left")
            .select("feature", F.explode(F.concat(
                F.when(F.col("_null_bin") == 1, F.array(F.lit(-1))).otherwise(
                    F.array().cast("array<int>")),
                F.sequence(F.lit(0), F.coalesce(F.size("cuts"), F.lit(0))))).alias("bin")))
    shares = {}
    for side in ("base", "cur"):
        c = counts.filter(F.col("side") == side).join(
            totals.filter(F.col("side") == side).drop("side"), "feature")
        shares[side] = c.select("feature", "bin", (F.col("k") / F.col("total")).alias(side))
    table = (grid.join(shares["base"], ["feature", "bin"], "left")
             .join(shares["cur"], ["feature", "bin"], "left")
             .fillna(0.0, subset=["base", "cur"]))
    return table.groupBy("feature").agg(
        F.count(F.lit(1)).cast("int").alias("n_bins"),
        F.sum(psi_expr(F.col("base"), F.col("cur"))).alias("psi"))


def redeliveries(tx: DataFrame) -> DataFrame:
    """Transactions delivered more than once: deliveries, distinct amounts and the
    correction between the first and the last delivery by ``loaded_at``."""
    per_id = (tx.filter(F.col("transaction_id").isNotNull())
              .groupBy("transaction_id", "amount")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("loaded_at").alias("_lo"),
                   F.max("loaded_at").alias("_hi")))
    return (per_id.groupBy("transaction_id")
            .agg(F.sum("_n").alias("n_deliveries"), F.count("amount").alias("n_amounts"),
                 F.min("_lo").alias("first_loaded_at"), F.max("_hi").alias("last_loaded_at"),
                 F.min_by("amount", F.col("_lo")).alias("first_amount"),
                 F.max_by("amount", F.col("_hi")).alias("last_amount"))
            .filter(F.col("n_deliveries") > 1)
            .select("transaction_id", F.col("n_deliveries").cast("bigint"),
                    F.col("n_amounts").cast("bigint"), "first_loaded_at", "last_loaded_at",
                    "first_amount", "last_amount",
                    (F.col("last_amount") - F.col("first_amount")).alias("amount_change")))


def landing_lag(tx: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per load day: rows with both times, exact median and 95th percentile of the
    hours from transaction to load, and the share that landed later than ``late_hours``."""
    lag = ((epoch_micros(F.col("loaded_at")) - epoch_micros(F.col("txn_timestamp")))
           / 3.6e9).alias("lag_hours")
    rows = (tx.filter(F.col("loaded_at").isNotNull() & F.col("txn_timestamp").isNotNull())
            .select(F.col("loaded_at").cast("date").alias("day"), lag))
    counts = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("lag_hours") > late_hours).cast("double")).alias("late_share"))
    pct = exact_percentiles(rows, "lag_hours", {"median_hours": 0.5, "p95_hours": 0.95},
                            ["day"])
    return counts.join(pct, "day").select("day", F.col("n").cast("bigint"), "median_hours",
                                          "p95_hours", "late_share")


def monthly_affordability(tx: DataFrame, keyword_sets: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Per customer and month, income, spending and the part of it that is committed.

    ``commitment_ratio`` is housing and subscription spending over income (null without
    income). ``income_change`` compares with the calendar month before, which counts as 0
    if the customer has no row in it; it is null in the customer's first month. Months are
    aggregated before the shuffle, so a very active customer sends one row a month.
    """
    sets = keyword_sets or KEYWORD_SETS
    out = -F.least(F.col("amount"), F.lit(0))
    hit = {name: keyword_match("_clean", sets[name]) for name in ("housing", "subscription", "risky")}
    part = lambda matched: F.sum(F.when(matched, out).otherwise(0)).cast("decimal(38,2)")
    months = (tx.select("customer_id", "amount", month_start(F.col("txn_timestamp")).alias("month"),
                        clean_text("description").alias("_clean")).dropna(subset=["customer_id", "amount", "month"])
              .groupBy("customer_id", "month")
              .agg(F.sum(F.greatest(F.col("amount"), F.lit(0))).cast("decimal(38,2)").alias("income"),
                   F.sum(out).cast("decimal(38,2)").alias("spending"),
                   *[part(found).alias(name) for name, found in hit.items()],
                   part(hit["housing"] | hit["subscription"]).alias("_committed")))
    order = Window.partitionBy("customer_id").orderBy("month")  # one row for each of a customer's months
    before = F.when(F.add_months(F.lag("month").over(order), 1) == F.col("month"), F.lag("income").over(order)) \
        .otherwise(0)
    change = F.when(F.lag("month").over(order).isNotNull(), F.col("income") - before)
    return months.select(
        "customer_id", "month", "income", "spending", "housing", "subscription", "risky",
        F.when(F.col("income") > 0, F.col("_committed").cast("double") / F.col("income").cast("double"))
        .alias("commitment_ratio"), change.cast("decimal(38,2)").alias("income_change"))
