"""Exact and approximate percentiles that stay distributed.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a global median over a very large table lands in one
task. ``exact_percentiles`` instead:

1. counts each distinct (group, value) - partial aggregation first, so a value
   repeated a billion times is one row per map task;
2. range-partitions those counts by (group, value), so each partition holds a
   contiguous slice of every group's sorted values;
3. sums counts per (group, partition) - a table no larger than the number of
   partitions plus groups - and turns them into rank offsets;
4. runs a running sum inside each (partition, group) and keeps only the
   values that cover a wanted rank, then interpolates.

Steps 2-4 are ``prefix_sums``, which also serves exact rank statistics such
as the area under the ROC curve.

No task ever holds more than one range partition of distinct values. The
distinct counts are written once to the checkpoint folder (see ``prefix_sums``).
Interpolation is linear between ranks: for ``n`` values and probability ``p``
the position is ``(n - 1) p``, as in numpy's default and Spark's ``percentile``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

_G = "_qgroup"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def prefix_sums(df: DataFrame, by: list[str], order: str, sums: list[str],
                partitions: int | None = None) -> DataFrame:
    """For rows unique per (group, ``order``): each row with ``<s>_before``, the sum
    of ``s`` over the group's rows with a smaller ``order``, and ``<s>_total``.

    Rows are range-partitioned by (group, order); per-partition totals (at most
    partitions + groups rows) give each partition its offset, and a running
    sum inside each (partition, group) finishes the job. Range bounds come from
    a sample, so the partitioned rows and their running sums are checkpointed
    (eagerly, to the session's checkpoint folder) with the partition id stored:
    the offsets and the final pass then read one stored result, the same on
    any retry. Group keys are compared null-safely; the group's key columns
    come back as fields of a struct column.
    """
    group = F.struct(*[F.col(c) for c in by]) if by else F.lit(0)
    ranged = (df.select(group.alias(_G), order, *sums)
              .repartitionByRange(_partitions(df, partitions), _G, order)
              .withColumn("_pid", F.spark_partition_id()))
    running = Window.partitionBy("_pid", _G).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    checkpoint_root(df.sparkSession)
    with_run = ranged.select(
        "*", *[F.coalesce(F.sum(s).over(running), F.lit(0)).alias(f"_run_{s}") for s in sums]
    ).checkpoint(eager=True)
    per_part = with_run.groupBy(_G, "_pid").agg(*[F.sum(s).alias(f"_p_{s}") for s in sums])
    earlier = Window.partitionBy(_G).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(_G)
    offsets = per_part.select(
        _G, "_pid",
        *[F.coalesce(F.sum(f"_p_{s}").over(earlier), F.lit(0)).alias(f"_off_{s}") for s in sums],
        *[F.sum(f"_p_{s}").over(whole).alias(f"{s}_total") for s in sums])
    joined = with_run.join(offsets, [_G, "_pid"])
    return joined.select(
        *[F.col(f"{_G}.{c}").alias(c) for c in by if c != order],
        *[F.col(c) for c in joined.columns if not c.startswith("_") or c == order], _G,
        *[(F.col(f"_off_{s}") + F.col(f"_run_{s}")).alias(f"{s}_before") for s in sums])


def exact_percentiles(df: DataFrame, value: str, probs: dict[str, float],
                      by: list[str] | None = None, partitions: int | None = None,
                      count_as: str | None = None) -> DataFrame:
    """One row per group of ``by`` with a double column per entry of ``probs``.

    Null values are ignored; a group whose values are all null is absent.
    ``count_as`` adds the number of non-null values under that name. Group
    keys may be null; they are compared null-safely.
    """
    by = by or []
    x = (df.select(*by, F.col(value).cast("double").alias("_v"))
         .filter(F.col("_v").isNotNull()))
    counts = x.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("c"))
    ranked = prefix_sums(counts, by, "_v", ["c"], partitions)
    first_rank = F.col("c_before")
    last_rank = F.col("c_before") + F.col("c") - 1
    n = F.col("c_total")

    wanted, picks = [], []
    for name, p in probs.items():
        h = (n - 1) * F.lit(float(p))
        lo = F.floor(h)
        hi = F.least(lo + 1, n - 1)
        cover_lo = (first_rank <= lo) & (lo <= last_rank)
        cover_hi = (first_rank <= hi) & (hi <= last_rank)
        wanted += [cover_lo, cover_hi]
        picks += [F.max(F.when(cover_lo, F.col("_v"))).alias(f"_lo_{name}"),
                  F.max(F.when(cover_hi, F.col("_v"))).alias(f"_hi_{name}"),
                  F.first(h - lo).alias(f"_fr_{name}")]
    keep = wanted[0]
    for w in wanted[1:]:
        keep = keep | w
    chosen = ranked.filter(keep).groupBy(_G).agg(F.first("c_total").alias("_n"), *picks)

    out_cols = [F.col(f"{_G}.{c}").alias(c) for c in by]
    for name in probs:
        lo_v, hi_v, fr = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_fr_{name}")
        out_cols.append((lo_v + fr * (hi_v - lo_v)).alias(name))
    if count_as:
        out_cols.append(F.col("_n").cast("bigint").alias(count_as))
    return chosen.select(*out_cols)


def approx_percentiles(df: DataFrame, value: str, probs: dict[str, float],
                       by: list[str] | None = None, accuracy: int = 10_000,
                       count_as: str | None = None) -> DataFrame:
    """Like ``exact_percentiles`` but from mergeable sketches in one aggregate.

    Each result is a value of the group whose rank is within ``n / accuracy``
    of the exact rank. Memory per group is bounded by ``accuracy``, not by ``n``.
    """
    by = by or []
    names = list(probs)
    v = F.col(value).cast("double")
    aggs = [F.percentile_approx(v, [float(probs[k]) for k in names], accuracy).alias("_q")]
    if count_as:
        aggs.append(F.count(v).alias(count_as))
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    grouped = grouped.filter(F.col("_q").isNotNull())
    cols = [F.col(c) for c in by] + [F.col("_q")[i].alias(k) for i, k in enumerate(names)]
    if count_as:
        cols.append(F.col(count_as).cast("bigint"))
    return grouped.select(*cols)

