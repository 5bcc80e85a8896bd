"""Repair of missing values in transactions before features are built.

None of these steps runs by default in the feature pipeline; each is a
separate, explicit choice. Row-level fills are plain projections. The two
time imputations need per-customer context; both keep a very active customer
from landing in a single task:

- the median fill computes medians with the distributed exact percentile and
  joins them only to the (few) rows that lack a time;
- the neighbour fill orders rows by (customer, id) with a range partitioning,
  which splits a large customer across many partitions, scans each partition
  locally, and stitches partition edges through a per-(customer, partition)
  summary that is no larger than partitions plus customers. The scanned rows
  are stored with their partition id, so the summary and the final pass read
  one stored scan, consistent even after a retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import CREDIT_TYPE_WORDS, DEBIT_TYPE_WORDS, clean_text, keyword_match
from ledgerlens.functions.timefn import epoch_micros, from_epoch_micros
from ledgerlens.operators.quantiles import exact_percentiles
from ledgerlens.session import work_path
from ledgerlens.sources.schemas import LABEL

REQUIRED_TXN = ("transaction_id", "customer_id", "amount")


def drop_incomplete(df: DataFrame, required: tuple[str, ...] | list[str]) -> DataFrame:
    """Rows with every ``required`` column present; nothing else changes."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def infer_type_from_sign(tx: DataFrame) -> DataFrame:
    """A null type becomes credit for a positive amount, debit for a negative one."""
    guess = F.when(F.col("amount") > 0, "credit").when(F.col("amount") < 0, "debit")
    filled = F.coalesce(F.col("txn_type"), guess)
    return tx.withColumn("imputed", F.col("txn_type").isNull() & guess.isNotNull()) \
             .withColumn("txn_type", filled)


def infer_type_from_text(tx: DataFrame, credit_words=CREDIT_TYPE_WORDS,
                         debit_words=DEBIT_TYPE_WORDS) -> DataFrame:
    """A null type from whole words of the cleaned description: only credit words
    give credit, only debit words give debit, both or neither leave it null."""
    cleaned = tx.withColumn("_clean", clean_text("description"))
    c = keyword_match("_clean", credit_words)
    d = keyword_match("_clean", debit_words)
    guess = F.when(c & ~d, "credit").when(d & ~c, "debit")
    return (cleaned.withColumn("imputed", F.col("txn_type").isNull() & guess.isNotNull())
            .withColumn("txn_type", F.coalesce(F.col("txn_type"), guess))
            .drop("_clean"))


def impute_descriptions(tx: DataFrame, mode: str = "fill") -> DataFrame:
    """Fill null descriptions with a placeholder by type (``fill``) or leave them
    (``flag``); ``was_missing`` marks the null ones in both modes."""
    if mode not in ("fill", "flag"):
        raise ValueError("mode is 'fill' or 'flag'")
    t = F.lower(F.trim(F.col("txn_type")))
    placeholder = (F.when(t == "credit", "CREDIT TRANSACTION")
                   .when(t == "debit", "DEBIT TRANSACTION").otherwise("UNKNOWN TRANSACTION"))
    out = tx.withColumn("was_missing", F.col("description").isNull())
    if mode == "fill":
        out = out.withColumn("description", F.coalesce(F.col("description"), placeholder))
    return out


def row_accounting(tx: DataFrame) -> DataFrame:
    """Rows read, dropped and imputed by: drop incomplete transactions, infer
    type from sign, fill descriptions. One aggregate over the input."""
    complete = F.col("transaction_id").isNotNull() & F.col("customer_id").isNotNull() \
        & F.col("amount").isNotNull()
    type_filled = complete & F.col("txn_type").isNull() & (F.col("amount") != 0)
    desc_filled = complete & F.col("description").isNull()
    a = tx.agg(F.count(F.lit(1)).alias("n"), F.count_if(complete).alias("kept"),
               F.count_if(type_filled).alias("typed"), F.count_if(desc_filled).alias("described"))
    steps = F.array(
        F.struct(F.lit(1).alias("o"), F.lit("drop_incomplete_rows").alias("step"),
                 F.col("n").alias("rows_in"), (F.col("n") - F.col("kept")).alias("rows_dropped"),
                 F.lit(0).cast("bigint").alias("rows_imputed")),
        F.struct(F.lit(2).alias("o"), F.lit("infer_type_from_sign").alias("step"),
                 F.col("kept").alias("rows_in"), F.lit(0).cast("bigint").alias("rows_dropped"),
                 F.col("typed").alias("rows_imputed")),
        F.struct(F.lit(3).alias("o"), F.lit("impute_descriptions").alias("step"),
                 F.col("kept").alias("rows_in"), F.lit(0).cast("bigint").alias("rows_dropped"),
                 F.col("described").alias("rows_imputed")))
    return (a.select(F.inline(steps))
            .select("o", "step", F.col("rows_in").cast("bigint"),
                    F.col("rows_dropped").cast("bigint"), F.col("rows_imputed").cast("bigint"),
                    (F.col("rows_in") - F.col("rows_dropped")).cast("bigint").alias("rows_out"))
            .orderBy("o").drop("o"))


def impute_time_from_median(tx: DataFrame) -> DataFrame:
    """Fill a null time with the customer's median known instant, else the
    dataset's; an even count takes the midpoint, rounded down to the microsecond.

    Medians are exact and distributed; only rows without a time are joined to
    them, so the join is as small as the gap it fills.
    """
    micros = epoch_micros(F.col("txn_timestamp")).alias("_us")
    known = tx.filter(F.col("txn_timestamp").isNotNull()).select("customer_id", micros)
    gaps = tx.filter(F.col("txn_timestamp").isNull())
    # One pass computes both medians: each known time counts for the whole dataset
    # (kind 0), and for its customer (kind 1) only where that customer has a gap.
    wanting = gaps.select("customer_id").dropna().distinct()
    both = known.select(F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("customer_id"), "_us").unionByName(
        known.join(wanting, "customer_id", "left_semi").select(F.lit(1).alias("_kind"), "customer_id", "_us"))
    medians = exact_percentiles(both, "_us", {"_med": 0.5}, ["_kind", "customer_id"])
    per_customer = medians.filter(F.col("_kind") == 1).select(
        "customer_id", F.col("_med").alias("_cust_med"))
    overall = medians.filter(F.col("_kind") == 0).select(F.col("_med").alias("_all_med"))
    have = tx.filter(F.col("txn_timestamp").isNotNull()).withColumn("imputed", F.lit(False))
    filled_us = F.floor(F.coalesce(F.col("_cust_med"), F.col("_all_med")))
    keyed = (gaps.filter(F.col("customer_id").isNotNull())
             .join(per_customer, "customer_id", "left"))
    unkeyed = (gaps.filter(F.col("customer_id").isNull())
               .withColumn("_cust_med", F.lit(None).cast("double")))
    filled = (keyed.unionByName(unkeyed)
              .join(F.broadcast(overall.select("_all_med")), how="left")
              .withColumn("txn_timestamp", from_epoch_micros(filled_us.cast("bigint")))
              .withColumn("imputed", F.col("txn_timestamp").isNotNull())
              .select(*tx.columns, "imputed"))
    return have.unionByName(filled)


def _order_cols() -> list[Column]:
    return [F.col("transaction_id"), F.col("txn_timestamp").asc_nulls_last(),
            F.col("loaded_at").asc_nulls_last(), F.col("amount").asc_nulls_last()]


def impute_time_from_neighbours(tx: DataFrame, partitions: int | None = None,
                                carry: list[str] | None = None, keep_unfilled: bool = False) -> DataFrame:
    """Fill null times from neighbouring transactions when a customer's ids follow time.

    Rows of a customer are ordered by transaction_id. The customer is
    sequential when its known times never decrease in that order; then a null
    time becomes the previous known time plus ``gap`` per step since it (or,
    before the first known time, the next known time minus ``gap`` per step),
    rounded down to whole seconds, where ``gap`` is (last - first known) /
    (known count - 1). Customers with no known time and null-time rows of
    non-sequential customers are dropped; rows without a customer or an id pass
    through unchanged. ``carry`` names the other columns to keep (default: all).
    With ``keep_unfilled``, rows that would be dropped stay, with their null time.
    """
    spark = tx.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = ["transaction_id", "customer_id", "txn_timestamp", "loaded_at", "amount"]
    out_cols = ["transaction_id", "customer_id", "txn_timestamp",
                *[c for c in (tx.columns if carry is None else carry)
                  if c not in ("transaction_id", "customer_id", "txn_timestamp")]]
    tx = tx.select(*dict.fromkeys([*keys, *out_cols]))
    passing = (tx.filter(F.col("customer_id").isNull() | F.col("transaction_id").isNull())
               .withColumn("imputed", F.lit(False)))
    rows = (tx.filter(F.col("customer_id").isNotNull() & F.col("transaction_id").isNotNull())
            .withColumn("_us", epoch_micros(F.col("txn_timestamp"))))
    ranged = (rows.repartitionByRange(n_parts, F.col("customer_id"), *_order_cols())
              .withColumn("_pid", F.spark_partition_id()))

    # Every frame runs from the partition start, so each window is one linear
    # pass; "next known" is "previous known" in the reversed order. That order
    # goes by row number, so rows that are copies keep their places.
    local = Window.partitionBy("_pid", "customer_id").orderBy(*_order_cols())
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    after = (Window.partitionBy("_pid", "customer_id").orderBy(F.col("_rn").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    known_rn = F.when(F.col("_us").isNotNull(), F.col("_rn"))
    scanned = (ranged.withColumn("_rn", F.row_number().over(local))
               .withColumn("_prev_us", F.last("_us", ignorenulls=True).over(before))
               .withColumn("_prev_rn", F.last(known_rn, ignorenulls=True).over(before))
               .withColumn("_next_us", F.last("_us", ignorenulls=True).over(after))
               .withColumn("_next_rn", F.last(known_rn, ignorenulls=True).over(after))
               .withColumn("_drop", F.coalesce(F.col("_us") < F.col("_prev_us"), F.lit(False))))
    path = work_path(spark, "time_fill", fresh=True)
    scanned.write.parquet(path)
    scanned = spark.read.parquet(path)

    summary = scanned.groupBy("customer_id", "_pid").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min_by("_us", known_rn).alias("_first_us"), F.min(known_rn).alias("_first_rn"),
        F.max_by("_us", known_rn).alias("_last_us"), F.max(known_rn).alias("_last_rn"),
        F.count("_us").alias("_known"), F.min("_us").alias("_min_us"),
        F.max("_us").alias("_max_us"), F.max("_drop").alias("_local_drop"))
    by_cust = Window.partitionBy("customer_id").orderBy("_pid")
    earlier = by_cust.rowsBetween(Window.unboundedPreceding, -1)
    later = (Window.partitionBy("customer_id").orderBy(F.col("_pid").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy("customer_id")
    edges = (summary
             .withColumn("_off", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
             .withColumn("_first_g", F.col("_off") + F.col("_first_rn"))
             .withColumn("_last_g", F.col("_off") + F.col("_last_rn"))
             .withColumn("_pp_us", F.last("_last_us", ignorenulls=True).over(earlier))
             .withColumn("_pp_g", F.last("_last_g", ignorenulls=True).over(earlier))
             .withColumn("_np_us", F.last("_first_us", ignorenulls=True).over(later))
             .withColumn("_np_g", F.last("_first_g", ignorenulls=True).over(later))
             .withColumn("_edge_drop", F.coalesce(F.col("_first_us") < F.col("_pp_us"),
                                                  F.lit(False)))
             .withColumn("_broken", F.max(F.col("_local_drop") | F.col("_edge_drop")).over(whole))
             .withColumn("_k", F.sum("_known").over(whole))
             .withColumn("_lo", F.min("_min_us").over(whole))
             .withColumn("_hi", F.max("_max_us").over(whole))
             .select("customer_id", "_pid", "_off", "_pp_us", "_pp_g", "_np_us", "_np_g",
                     "_broken", "_k", "_lo", "_hi"))

    j = scanned.join(edges, ["customer_id", "_pid"])
    pos = F.col("_off") + F.col("_rn")
    prev_us = F.coalesce(F.col("_prev_us"), F.col("_pp_us"))
    prev_g = F.coalesce(F.col("_off") + F.col("_prev_rn"), F.col("_pp_g"))
    next_us = F.coalesce(F.col("_next_us"), F.col("_np_us"))
    next_g = F.coalesce(F.col("_off") + F.col("_next_rn"), F.col("_np_g"))
    gap = F.when(F.col("_k") > 1, (F.col("_hi") - F.col("_lo")) / (F.col("_k") - 1)) \
        .otherwise(F.lit(0.0))
    guess = F.when(prev_us.isNotNull(), prev_us + gap * (pos - prev_g)) \
        .otherwise(next_us - gap * (next_g - pos))
    whole_seconds = (F.floor(guess / 1e6) * 1_000_000).cast("bigint")
    missing = F.col("_us").isNull()
    fillable = missing & (F.col("_k") > 0) & ~F.col("_broken")
    out = (j.filter(F.lit(True) if keep_unfilled else ~missing | fillable)
           .withColumn("imputed", fillable)
           .withColumn("txn_timestamp", F.when(fillable, from_epoch_micros(whole_seconds))
                       .otherwise(F.col("txn_timestamp")))
           .select(*out_cols, "imputed"))
    return out.unionByName(passing.select(*out_cols, "imputed"))


def clean_transactions(tx: DataFrame) -> DataFrame:
    """Every row of ``tx`` after all repairs, with the reason for removal of those that must go.

    In order: rows without an id, customer or amount are removed; null times are filled
    from neighbouring transactions, or their rows removed; null types follow the sign,
    then the description; null descriptions get a placeholder. ``time_imputed``,
    ``type_imputed`` and ``description_imputed`` mark filled values; known values never
    change. ``reason`` is null for rows to keep.
    """
    missing = F.lit(None).cast("string")
    for name in reversed(REQUIRED_TXN):
        missing = F.when(F.col(name).isNull(), f"missing {name}").otherwise(missing)
    tagged = tx.withColumn("reason", missing)
    flags = ("time_imputed", "type_imputed", "description_imputed")
    removed = tagged.filter("reason IS NOT NULL").select("*", *[F.lit(False).alias(c) for c in flags])

    rows = impute_time_from_neighbours(drop_incomplete(tx, REQUIRED_TXN), keep_unfilled=True)
    rows = infer_type_from_sign(rows.withColumnRenamed("imputed", "time_imputed"))
    rows = infer_type_from_text(rows.withColumnRenamed("imputed", "_by_sign"))
    rows = impute_descriptions(rows.withColumn("type_imputed", F.col("_by_sign") | F.col("imputed")))
    unknown = F.when(F.col("txn_timestamp").isNull(), "unknown txn_timestamp")
    rows = rows.withColumnRenamed("was_missing", "description_imputed").withColumn("reason", unknown)
    return rows.select(*removed.columns).unionByName(removed)


def cleaning_report(cleaned: DataFrame) -> DataFrame:
    """Rows read, removed and filled in each step of ``clean_transactions``, from its result."""
    kept = F.col("reason").isNull()
    untimed = F.col("reason") == "unknown txn_timestamp"
    a = cleaned.agg(F.count(F.lit(1)).alias("n"), F.count_if(kept).alias("kept"), F.count_if(untimed).alias("untimed"),
                    *[F.count_if(kept & F.col(f"{c}_imputed")).alias(c) for c in ("time", "type", "description")])
    none, complete = F.lit(0), F.col("kept") + F.col("untimed")
    steps = [("incomplete rows", F.col("n"), F.col("n") - complete, none),
             ("times", complete, F.col("untimed"), F.col("time")),
             ("types", F.col("kept"), none, F.col("type")),
             ("descriptions", F.col("kept"), none, F.col("description"))]
    return a.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("step"), rows.cast("bigint").alias("rows_read"),
                 removed.cast("bigint").alias("rows_removed"), filled.cast("bigint").alias("rows_filled"))
        for name, rows, removed, filled in steps])))


def latest_deliveries(tx: DataFrame) -> DataFrame:
    """Collapse re-deliveries: one row per transaction_id, the latest by ``loaded_at``.

    Exact copies and corrected re-sends of an id become its latest row; rows loaded at the
    same time are told apart by their other values, so the choice never depends on the
    order of reading. Rows without an id cannot be matched and are kept as they are. One
    aggregate by id, partially aggregated before the shuffle.
    """
    cols = tx.columns
    first = ["loaded_at", "amount", "txn_timestamp", "customer_id", "txn_type", "description"]
    latest = F.max(F.struct(*dict.fromkeys([*first, *cols])))
    keyed = (tx.filter(F.col("transaction_id").isNotNull())
             .groupBy("transaction_id").agg(latest.alias("_r")).select("_r.*"))
    return keyed.select(*cols).unionByName(tx.filter(F.col("transaction_id").isNull()).select(*cols))


def superseded_deliveries(tx: DataFrame, latest: DataFrame) -> DataFrame:
    """The rows of ``tx`` that ``latest_deliveries`` leaves out; ``n_rows`` counts equal ones.

    Only ids delivered more than once take part in the comparison of whole rows.
    """
    repeated = (tx.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
                .agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1"))
    delivered, kept = (rows.select(*tx.columns, F.lit(sign).alias("_sign")).join(repeated, "transaction_id", "left_semi")
                       for rows, sign in ((tx, 1), (latest, -1)))
    return (delivered.unionByName(kept).groupBy(*tx.columns).agg(F.sum("_sign").alias("n_rows"))
            .filter("n_rows > 0"))


def settled_labels(labels: DataFrame) -> DataFrame:
    """One row per customer whose valid labels (0 or 1) all agree."""
    return (labels.filter(F.col("customer_id").isNotNull() & F.col(LABEL).isin(0, 1))
            .groupBy("customer_id").agg(F.min(LABEL).alias(LABEL), F.max(LABEL).alias("_highest"))
            .filter(F.col(LABEL) == F.col("_highest")).drop("_highest"))


def rejected_labels(labels: DataFrame, settled: DataFrame) -> DataFrame:
    """The label rows that ``settled_labels`` does not use, with the reason."""
    known = F.coalesce(F.col(LABEL).isin(0, 1), F.lit(False))
    tagged = labels.withColumn("reason", F.when(F.col("customer_id").isNull(), "missing customer_id")
                               .when(~known, "label is not 0 or 1"))
    disputed = (tagged.filter("reason IS NULL").join(settled, "customer_id", "left_anti")
                .withColumn("reason", F.lit("labels disagree")))
    return tagged.filter("reason IS NOT NULL").unionByName(disputed)
