"""Corrected transactions change exactly what they touch. Lines are dealt to made-up files for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import corrections as CO
from ledgerlens.operators import merge as MG
from ledgerlens.operators import scoring as SC
from ledgerlens.operators.features import feature_rows, month_partials
from ledgerlens.operators.scoring import LogisticModel
from ledgerlens.plans import features, landing
from ledgerlens.sources import tables
from ledgerlens.sources.schemas import BANK_TXNS
from tests.oracle import same_rows

MODEL = LogisticModel(intercept=-0.1, weights=(0.01, -0.0001, -0.0001, 0.001, 0.5, 0.2, -0.1, -0.4, -0.2))
NOW = dt.datetime(2025, 8, 1)


def made_up_rows(rng, n, first=0):
    return [(f"T{first + i}", rng.choice(["A", "B", "C", None]),
             rng.choice([None, dt.datetime(2024, rng.randrange(1, 13), 5), dt.datetime(2025, 1, rng.randrange(1, 29))]),
             Decimal(rng.randrange(-90, 90)), "credit", rng.choice(["rent", "payroll", "shop", None]), NOW) for i in range(n)]


@pytest.mark.parametrize("seed", range(3))
def test_corrected_partials_equal_a_rebuild(spark, seed):
    rng = random.Random(seed)
    rows = made_up_rows(rng, 200)
    posted = spark.createDataFrame(rows + rows[:9] + [(None, *rows[0][1:])], BANK_TXNS)
    lines = [("f", i, *row[:6]) for i, row in enumerate(made_up_rows(rng, 12, first=190) + rows[:3])]
    good = spark.createDataFrame([r for r in lines if r[3] and r[4]],
                                 "file_name string, line_no long, transaction_id string, customer_id string, "
                                 "txn_timestamp timestamp_ntz, amount decimal(18,2), txn_type string, description string")
    changed = CO.changed_lines(posted, MG.latest_per_id(good))
    after = MG.upsert(posted, good, NOW)
    before = month_partials(feature_rows(posted), ["customer_id"])
    cells = CO.touched_cells(posted, changed)
    same_rows(CO.corrected_partials(before, after, cells), month_partials(feature_rows(after), ["customer_id"]))
    # Untouched cells are carried over, not computed again: a mark made in them stays.
    marked = CO.corrected_partials(before.withColumn("n_ids", F.lit(-1).cast("long")), after, cells)
    assert marked.filter("n_ids = -1").count() == before.count() - before.join(
        cells.withColumnRenamed("month", "m"),
        (F.col("m") == F.coalesce(before["month"].cast("string"), F.lit("undated"))) & (before["customer_id"] == cells["customer_id"]),
        "left_semi").count() > 0
    same_rows(CO.changed_lines(after, MG.latest_per_id(good)), good.limit(0))


def test_only_touched_months_are_written_again(spark, scratch):
    rows = [(f"T{m}", "A", dt.datetime(2024, m, 3), Decimal(m), "credit", "x", NOW) for m in range(1, 13)]
    spark.createDataFrame(rows, BANK_TXNS).write.parquet(f"{scratch}/posted")
    spark.createDataFrame([("A", 1)], "customer_id string, defaulted_within_90d int").write.parquet(f"{scratch}/labels")
    line = lambda i, m, day: (f"f{i}", 2, f"T{m}", "A", f"2024-{day}T00:00:00", "5.00", "credit", "late")
    schema = "file_name string, line_no long, transaction_id string, customer_id string, txn_timestamp string, " \
             "amount string, txn_type string, description string"
    months = []
    for i, new in enumerate([line(0, 2, "02-09"), line(1, 5, "07-01")]):
        spark.createDataFrame([new], schema).write.mode("append").parquet(f"{scratch}/landed")
        got = landing.refresh_to(spark, f"{scratch}/posted", f"{scratch}/landed", f"{scratch}/labels", f"{scratch}/job").first()
        months.append(landing.PostedMonths(spark, f"{scratch}/job", f"{scratch}/posted").months)
    assert {m for m in months[0] if months[0][m] != months[1].get(m)} == {"2024-05-01", "2024-07-01"}
    assert "2024-05-01" not in months[1] and (got.txn_count, got.total_credit) == (12, 81.0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rescored_customers_bring_the_scores_up_to_date(spark, data_root, scratch, folder):
    d = str(data_root / folder)
    posted, lines = tables.table_path(d, "bank_txns"), spark.read.parquet(tables.table_path(d, "txn_landing"))
    whole = landing.upsert_landed_transactions(spark, d)
    inputs = [SC.model_input_features(t) for t in (tables.read_bank_txns(spark, d), whole)]
    for part in (1, 0):
        lines.filter(F.pmod(F.hash("file_name", "line_no"), F.lit(2)) == part).write.mode("append").parquet(f"{scratch}/landed")
        landing.rescore_to(spark, posted, f"{scratch}/landed", f"{scratch}/job", MODEL)
    state = landing.PostedMonths(spark, f"{scratch}/job", posted)
    same_rows(spark.read.parquet(f"{scratch}/job/scores/{state.folder}").dropna(subset=["customer_id"]), SC.score_customers(whole, MODEL))
    assert landing.rescore_to(spark, posted, f"{scratch}/landed", f"{scratch}/job", MODEL).count() == 0
    once = landing.rescore_to(spark, posted, tables.table_path(d, "txn_landing"), f"{scratch}/once", MODEL)
    same_rows(once, SC.score_changes(*inputs, MODEL))
    assert once.count() > 0
    with pytest.raises(ValueError):
        landing.rescore_to(spark, posted, f"{scratch}/landed", f"{scratch}/none", None)
