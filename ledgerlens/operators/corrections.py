"""What a batch of corrected transactions changes, so that nothing else has to be computed again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.timefn import month_start
from ledgerlens.operators.features import MONTH, feature_rows, month_partials
from ledgerlens.sources.schemas import BANK_TXNS

_COMPARED = [f for f in BANK_TXNS.fields if f.name not in ("transaction_id", "loaded_at")]
UNDATED = "undated"


def month_name(ts: Column) -> Column:
    """The month of a time as text, for use as a key and as a folder's name."""
    return F.coalesce(month_start(ts).cast("string"), F.lit(UNDATED))


def changed_lines(posted: DataFrame, winners: DataFrame) -> DataFrame:
    """The lines (one for each transaction_id) that the posted table does not hold yet, or not exactly once."""
    row = F.struct(*[F.col(f.name) for f in _COMPARED])
    line = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in _COMPARED])
    held = (posted.select("transaction_id", row.alias("row"))
            .join(winners.select("transaction_id", line.alias("line")), "transaction_id")
            .groupBy("transaction_id").agg(F.count("*").alias("n"), F.min(F.col("row").eqNullSafe(F.col("line"))).alias("same"))
            .filter("n = 1 AND same"))
    return winners.join(held, "transaction_id", "left_anti")


def touched_cells(posted: DataFrame, changed: DataFrame) -> DataFrame:
    """customer_id and month of all rows that the changed lines replace or add."""
    cell = F.col("customer_id"), month_name(F.col("txn_timestamp")).alias(MONTH)
    replaced = posted.join(changed.select("transaction_id"), "transaction_id", "left_semi")
    return replaced.select(*cell).unionByName(changed.select(*cell)).distinct()


def corrected_partials(partials: DataFrame, posted: DataFrame, cells: DataFrame) -> DataFrame:
    """Month partials after a correction: touched cells from the posted rows as they now stand, the others as they were.

    Counts and sums could be corrected by differences; the earliest and latest times and
    the flags cannot, which is why a touched cell is read again as a whole.
    """
    keys = cells.select(F.col("customer_id").alias("_c"), F.col(MONTH).alias("_m"))
    in_cell = lambda month: (F.col("customer_id") == F.col("_c")) & (month == F.col("_m"))
    kept = partials.join(keys, in_cell(F.coalesce(F.col(MONTH).cast("string"), F.lit(UNDATED))), "left_anti")
    again = posted.join(keys, in_cell(month_name(F.col("txn_timestamp"))), "left_semi")
    return kept.unionByName(month_partials(feature_rows(again), ["customer_id"]))
