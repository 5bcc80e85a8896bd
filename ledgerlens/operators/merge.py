"""Merging newly landed transaction lines into the posted transactions table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.timefn import ntz
from ledgerlens.operators.quality import VALID_TYPES
from ledgerlens.sources.schemas import BANK_TXNS

_REQUIRED = ("transaction_id", "customer_id", "txn_timestamp", "amount")


def line_problem(parsed_cols: dict[str, Column] | None = None) -> Column:
    """First reason a parsed landing line is bad, or null when it is good.

    Good means id, customer, time and amount are present after parsing and the
    type is exactly credit or debit.
    """
    c = parsed_cols or {name: F.col(name) for name in (*_REQUIRED, "txn_type")}
    reason = F.when(c["transaction_id"].isNull(), F.lit("missing transaction_id"))
    reason = reason.when(c["customer_id"].isNull(), F.lit("missing customer_id"))
    reason = reason.when(c["txn_timestamp"].isNull(), F.lit("missing or invalid txn_timestamp"))
    reason = reason.when(c["amount"].isNull(), F.lit("missing or invalid amount"))
    return reason.when(~F.coalesce(c["txn_type"].isin(*VALID_TYPES), F.lit(False)),
                       F.lit("txn_type not credit or debit"))


def split_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good lines, bad lines with ``reason``) from parsed landing lines."""
    tagged = parsed.withColumn("reason", line_problem())
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def latest_per_id(good: DataFrame) -> DataFrame:
    """One line per transaction_id: the one with the greatest (file_name, line_no)."""
    latest = F.max_by(F.struct(*[F.col(c) for c in good.columns]),
                      F.struct(F.col("file_name"), F.col("line_no")))
    return good.groupBy("transaction_id").agg(latest.alias("_w")).select("_w.*")


def upsert(posted: DataFrame, good: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The posted table after merging ``good`` lines by transaction_id.

    Rows whose id has no incoming winner stay as they are (copies and null ids
    included); every row of a winning id is replaced by the single winner, and
    winners with new ids are added. ``loaded_at`` of merged rows is the run time.
    The only shuffle is an anti join of posted rows against the winners' ids.
    """
    winners = latest_per_id(good)
    # Rows without an id can never match; keeping them out of the anti join
    # stops them all hashing to one shuffle partition.
    no_id = posted.filter(F.col("transaction_id").isNull())
    kept = (posted.filter(F.col("transaction_id").isNotNull())
            .join(winners.select("transaction_id"), "transaction_id", "left_anti")
            .unionByName(no_id))
    merged = winners.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in BANK_TXNS.fields
          if f.name != "loaded_at"],
        ntz(loaded_at).alias("loaded_at"))
    return kept.select(*BANK_TXNS.fieldNames()).unionByName(merged)
