"""Clean training set, score reasons, alerts and joint drift, against SQL, plain Python and simulated rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens import cli
from ledgerlens.operators import cleaning as CL
from ledgerlens.operators.joint_drift import joint_drift, rank_features
from ledgerlens.operators.scoring import LogisticModel
from ledgerlens.plans import alerts, audit, cleaning, prep, scoring, service
from ledgerlens.plans.features import TRAINING_SET_SQL
from ledgerlens.sources import tables
from ledgerlens.sources.schemas import CREDIT_LABELS, MODEL_INPUTS
from tests.oracle import assert_same, same_rows

MODEL = LogisticModel(0.1, (0.01, 0, 0.0001, 0, 0.5, 0, 0, -0.5, 0))
DELIVERIES_SQL = """
SELECT * EXCLUDE rk FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC, amount DESC NULLS LAST,
    txn_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST, txn_type DESC NULLS LAST,
    description DESC NULLS LAST) AS rk FROM bank_txns)
WHERE rk = 1 OR transaction_id IS NULL
"""


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_clean_training_set_leaves_nothing_unaccounted(spark, data_root, scratch, folder):
    d = str(data_root / folder)
    tx, labels = tables.read_bank_txns(spark, d), tables.read_credit_labels(spark, d)
    assert_same(CL.latest_deliveries(tx), d, DELIVERIES_SQL)
    found = cleaning.clean_training_set_to(spark, d, f"{scratch}/out")
    kept = spark.read.parquet(f"{scratch}/out/transactions/rows")
    superseded = spark.read.parquet(f"{scratch}/out/superseded")
    assert kept.count() + (superseded.agg(F.sum("n_rows")).first()[0] or 0) == tx.count()

    # The plain training set over the cleaned rows and the settled labels is the same.
    kept.filter("outcome = 'cleaned'").select(*tx.columns).coalesce(1).write.parquet(f"{scratch}/in/tx")
    good = defaultdict(set)
    for r in labels.collect():
        if r.customer_id is not None and r.defaulted_within_90d in (0, 1):
            good[r.customer_id].add(r.defaulted_within_90d)
    sql = TRAINING_SET_SQL.replace("bank_txns", f"read_parquet('{scratch}/in/tx/*.parquet')")
    settled = pd.DataFrame([(c, v.pop()) for c, v in good.items() if len(v) == 1], columns=CREDIT_LABELS.fieldNames())
    settled.to_parquet(f"{scratch}/in/credit_labels.parquet")
    assert_same(found, f"{scratch}/in", f"SELECT * FROM ({sql}) WHERE defaulted_within_90d IS NOT NULL")

    rejected = spark.read.parquet(f"{scratch}/out/rejected_labels")
    used = labels.join(CL.settled_labels(labels), "customer_id", "left_semi").filter("defaulted_within_90d IN (0, 1)")
    assert rejected.count() + used.count() == labels.count() and rejected.filter("reason IS NULL").count() == 0


def test_repeated_input_rows_change_nothing(spark, data_root, scratch):
    d = str(data_root / "odd")
    tx, labels = tables.read_bank_txns(spark, d), tables.read_credit_labels(spark, d)
    tx.unionByName(tx.filter("transaction_id IS NOT NULL")).write.parquet(f"{scratch}/bank_txns.parquet")
    labels.unionByName(labels).write.parquet(f"{scratch}/credit_labels.parquet")
    same_rows(cleaning.build_clean_training_set(spark, d), cleaning.build_clean_training_set(spark, scratch))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_reasons_add_up_to_the_score(spark, data_root, folder):
    d = str(data_root / folder)
    inputs = {r.customer_id: [r[c] for c in MODEL_INPUTS] for r in scoring.model_input_features(spark, d).collect()}
    complete = [v for v in inputs.values() if None not in v]
    means = [math.fsum(v[i] for v in complete) / len(complete) for i in range(9)]
    found = defaultdict(list)
    for r in scoring.explain_customer_scores(spark, d, MODEL).collect():
        found[r.customer_id].append(r)
    assert found.keys() == inputs.keys()
    for customer, values in inputs.items():
        rows = {r.feature: r for r in found[customer]}
        assert [rows[c].value for c in MODEL_INPUTS] == values and len(found[customer]) == 9
        if None in values:
            assert all((r.contribution, r.reason_rank, r.probability) == (None,) * 3 for r in rows.values())
            continue
        for name, x, weight, mean in zip(MODEL_INPUTS, values, MODEL.weights, means):
            assert rows[name].contribution == pytest.approx(weight * (x - mean), rel=1e-9, abs=1e-6)
        order = sorted(rows.values(), key=lambda r: (-r.contribution, r.feature))
        assert [r.reason_rank for r in order] == list(range(1, 10))
    with pytest.raises(ValueError):
        scoring.explain_customer_scores(spark, d)


def expected_alerts(spark, d):
    found = set()
    for r in service.monitor_service_levels(spark, d).collect():
        found |= {("service", "latency_p95", None, r.window_start, r.p95_ms, 100.0)} if r.alert_latency else set()
        found |= {("service", "error_rate", None, r.window_start, r.rate_failed, 0.01)} if r.alert_errors else set()
    for r in prep.monitor_input_completeness(spark, d).collect():
        day = dt.datetime.combine(r.day, dt.time())
        found |= {("data", "missing_rate", None, day, r.missing_rate, 0.2)} if r.alert_missing else set()
        found |= {("data", "volume_change", None, day, r.volume_change, 0.5)} if r.alert_volume else set()
    for r in audit.schema_violations(spark, d).collect():
        found.add(("landing", r.issue, r.column_name, None, float(r.n), 0.0))
    for r in audit.out_of_range_dates(spark, d).groupBy("issue").count().collect():
        found.add(("landing", r.issue, "txn_timestamp", None, float(r["count"]), 0.0))
    return found


def test_alerts_are_raised_once_and_updated(spark, data_root, sf_small, scratch):
    cli.main(["alerts", "--data", sf_small, "--out", f"{scratch}/alerts"])
    first = spark.read.parquet(f"{scratch}/alerts").count()
    again = alerts.raise_alerts_to(spark, sf_small, f"{scratch}/alerts")
    assert {tuple(r) for r in again.collect()} == expected_alerts(spark, sf_small)
    assert spark.read.parquet(f"{scratch}/alerts").count() == first == again.count() > 0

    odd = str(data_root / "odd")
    state = {tuple(r)[:4]: tuple(r) for r in alerts.raise_alerts_to(spark, odd, f"{scratch}/alerts").collect()}
    assert all(state[a[:4]] == a for a in expected_alerts(spark, odd))


def feature_rows(spark, rho: float, seed: int, n: int = 5000):
    """Made-up customers with two related features, one unrelated, a flag and a constant."""
    rng = np.random.default_rng(seed)
    a, b, c = rng.standard_normal((3, n))
    frame = pd.DataFrame({"customer_id": [f"C{seed}-{i}" for i in range(n)], "a": a,
                          "b": np.exp(rho * a + math.sqrt(1 - rho * rho) * b), "c": c,
                          "flag": (rng.random(n) < 0.1).astype(int), "same": 1})
    return spark.createDataFrame(frame)


def test_joint_drift_sees_changed_relations_only(spark):
    features = ["a", "b", "c", "flag", "same"]
    plain = feature_rows(spark, 0.0, 1)
    shifted = feature_rows(spark, 0.0, 2).withColumn("a", F.col("a") * 3 + 10)
    same, related = joint_drift(plain, shifted, features).first(), joint_drift(plain, feature_rows(spark, 0.9, 3), features).first()
    assert (same.n_baseline, same.n_current) == (5000, 5000) and 4500 < same.n_test < 5500
    assert 0.45 <= same.auc <= 0.55 and related.auc >= 0.7
    assert joint_drift(plain, plain.limit(0), features).first().auc is None
    assert tuple(joint_drift(plain.limit(0), plain.limit(0), features).first()) == (0, 0, 0, None)


def test_ranks_are_even_with_nulls_first(spark):
    rows = spark.createDataFrame([(i, 0.0, f"C{i}", v) for i, v in enumerate([5.0, None, 1.0, 1.0])],
                                 "row bigint, current double, customer_id string, x double")
    found = {r.row: r.x for r in rank_features(rows, ["x"]).collect()}
    assert found[1] == -0.25 and found[0] == 0.5 and {found[2], found[3]} == {0.0, 0.25}
