"""Cleaning, refreshing, reporting and model promotion, on small made-up rows and on the tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning as CL
from ledgerlens.operators import modeling as ML
from ledgerlens.operators.quantiles import approx_percentiles
from ledgerlens.operators.scoring import LogisticModel
from ledgerlens.plans import cleaning, features, landing, modeling, scoring, service
from ledgerlens.sources import tables
from ledgerlens.sources.schemas import BANK_TXNS
from tests.oracle import assert_same, same_rows

MODEL = LogisticModel(0.1, (0.01, 0, 0, 0, 0.5, 0, 0, -0.5, 0))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_calibration_matches_sql(spark, data_root, folder):
    d = str(data_root / folder)
    assert_same(service.served_score_calibration(spark, d), d, service.SERVED_SCORE_CALIBRATION_SQL)


def test_every_repair_of_transactions(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    # Made-up rows: id, customer, time, amount, type, description.
    rows = [("T1", "A", day(1), 5, "credit", "x"), ("T2", "A", None, -5, None, None), ("T3", "A", day(3), 0, None, "rent"),
            ("T4", "A", day(5), 0, None, None), (None, "A", day(1), 1, "credit", "x"), ("T5", None, day(1), 1, "credit", "x"),
            ("T6", "A", day(6), None, "credit", "x"), ("T1", "B", None, 1, "odd ", ""), ("T1", "C", day(2), 1, "odd ", ""),
            ("T2", "C", day(1), 1, "DR", None), ("T3", "C", None, 1, "credit", "x")]
    tx = spark.createDataFrame(
        [(*r[:3], None if r[3] is None else Decimal(r[3]), *r[4:], day(9)) for r in rows], BANK_TXNS)
    found = CL.clean_transactions(tx)
    got = {(r.transaction_id, r.customer_id): r for r in found.collect()}
    assert found.count() == len(rows)
    assert {k: r.reason for k, r in got.items() if r.reason} == {
        (None, "A"): "missing transaction_id", ("T5", None): "missing customer_id", ("T6", "A"): "missing amount",
        ("T1", "B"): "unknown txn_timestamp", ("T3", "C"): "unknown txn_timestamp"}
    a2, a3, a4, c2 = (got[k] for k in (("T2", "A"), ("T3", "A"), ("T4", "A"), ("T2", "C")))
    assert (a2.txn_timestamp, a2.txn_type, a2.description) == (day(3), "debit", "DEBIT TRANSACTION")
    assert a2.time_imputed and a2.type_imputed and a2.description_imputed
    assert (a3.txn_type, a3.type_imputed, a3.description_imputed) == ("debit", True, False)
    assert (a4.txn_type, a4.type_imputed, a4.description) == (None, False, "UNKNOWN TRANSACTION")
    assert (c2.txn_type, c2.description) == ("DR", "UNKNOWN TRANSACTION")
    assert [tuple(r) for r in CL.cleaning_report(found).collect()] == [
        ("incomplete rows", 11, 3, 0), ("times", 8, 2, 1), ("types", 6, 0, 2), ("descriptions", 6, 0, 3)]


def test_cleaned_transactions_need_no_more_cleaning(spark, sf_small, scratch):
    once = cleaning.clean_transactions_to(spark, sf_small, f"{scratch}/once")
    quarantined = spark.read.parquet(f"{scratch}/once/rows").filter("outcome = 'quarantined'")
    assert once.count() + quarantined.count() == tables.read_bank_txns(spark, sf_small).count()
    assert quarantined.filter("reason IS NULL").count() == 0 < quarantined.count()
    once.select(*BANK_TXNS.fieldNames()).write.parquet(f"{scratch}/again/bank_txns.parquet")
    twice = cleaning.clean_transactions_to(spark, f"{scratch}/again", f"{scratch}/twice")
    same_rows(once.select(*BANK_TXNS.fieldNames()), twice.select(*BANK_TXNS.fieldNames()))
    assert twice.filter("time_imputed OR type_imputed OR description_imputed").count() == 0


def test_refresh_over_several_runs_equals_one_merge(spark, sf_small, scratch, monkeypatch):
    paths = [tables.table_path(sf_small, t) for t in ("bank_txns", "credit_labels")]
    lines = spark.read.parquet(tables.table_path(sf_small, "txn_landing"))
    root, landed = f"{scratch}/refresh", f"{scratch}/landed"
    run = lambda: landing.refresh_to(spark, paths[0], landed, paths[1], root)
    for part in (2, 0, 1):  # later lines land first
        lines.filter(F.pmod(F.col("line_no"), F.lit(3)) == part).write.mode("append").parquet(landed)
        if part == 0:  # this run stops before its end; the next one takes its lines too
            with monkeypatch.context() as m:
                m.setattr(landing, "label_features", lambda *a: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    run()
        else:
            got = run()
    merged = landing.upsert_landed_transactions(spark, sf_small)
    same_rows(got, features.training_set(merged, tables.read_credit_labels(spark, sf_small)))
    assert run().inputFiles() == got.inputFiles()


def test_risk_report(spark, sf_small, scratch):
    report = scoring.customer_risk_report(spark, sf_small, f"{scratch}/report", MODEL)
    scores = scoring.score_customers_batch(spark, sf_small, f"{scratch}/scores", MODEL)
    same_rows(report.select("customer_id", "probability", "prediction"), scores)
    assert report.filter("debit_to_credit_ratio_missing <> int(debit_band IS NULL)").count() == 0
    assert report.filter("income_stability_ratio_missing <> int(stability_band IS NULL)").count() == 0
    with pytest.raises(ValueError):
        scoring.customer_risk_report(spark, sf_small, f"{scratch}/none")


def test_customer_scores_by_hand(spark, scratch):
    # One made-up customer: two transactions, rent among them: z = 0.1 + 0.01 * 2 + 0.5.
    rows = [("T1", "A", None, None, "credit", "Rent", None), ("T2", "A", None, Decimal(1), "credit", None, None)]
    tx = spark.createDataFrame(rows, BANK_TXNS)
    tx.write.parquet(f"{scratch}/bank_txns.parquet")
    row = scoring.score_customers_batch(spark, scratch, f"{scratch}/scores", MODEL).first()
    assert (row.customer_id, row.prediction) == ("A", 1) and row.probability == pytest.approx(0.6502185, abs=1e-6)


def test_approximate_percentiles_are_near_their_rank(spark):
    values = spark.range(10_001).select((F.col("id") * 7919 % 10_001).alias("v"))
    row = approx_percentiles(values, "v", {"low": 0.25, "high": 0.9}, accuracy=1000).first()
    assert abs(row.low - 2500) <= 11 and abs(row.high - 9000) <= 11


def test_better_models_are_promoted_and_rolled_back(spark, sf_small, scratch):
    with pytest.raises(LookupError):
        modeling.retrain_and_promote(spark, sf_small, scratch, "v2")
    training = features.build_training_set(spark, sf_small)
    ML.train(training, scratch, "v1")
    ML.activate(spark, scratch, "v1")
    found = {r.model: r for r in modeling.retrain_and_promote(spark, sf_small, scratch, "v2").collect()}
    assert found["candidate"].auc == found["current"].auc and found["current"].active and not found["candidate"].active
    assert found["candidate"].n_test == ML.read_metadata(spark, scratch, "v2")["test_rows"]
    ML.activate(spark, scratch, "v2")
    assert ML.active_version(spark, scratch) == "v2"
    ML.activate(spark, scratch, "v1")
    assert ML.active_version(spark, scratch) == "v1"


def test_models_without_held_out_customers_are_not_challenged(spark, monkeypatch):
    monkeypatch.setattr(ML, "active_version", lambda *a: "tuned")
    monkeypatch.setattr(ML, "read_metadata", lambda *a: {"version": "tuned", "features": []})
    with pytest.raises(ValueError, match="tuned held out no customers"):
        modeling.retrain_and_promote(spark, "unused", "unused", "v2")
