"""Comparison and correction of served models. Scores and outcomes are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.operators import served_models as SM
from ledgerlens.plans import service
from ledgerlens.sources import tables

SCORES = "model_version string, customer_id string, probability double, label int"


def area(scores, labels):
    good, bad = scores[labels == 0], scores[labels == 1]
    return ((bad[:, None] > good) + (bad[:, None] == good) / 2).mean()


def made_up_scores(seed, customers=500, skill=1.0):
    rng = np.random.default_rng(seed)
    labels = rng.random(customers) < 0.4
    rows = [(version, f"C{c}", float(np.round(1 / (1 + np.exp(-rng.normal(labels[c] * s, 1))), 2)), int(labels[c]))
            for version, s in (("v1", 0.3), ("v2", 0.3 + skill)) for c in range(customers) for _ in range(rng.integers(1, 4))]
    return rows


def test_drawn_areas_match_plain_resampling(spark, monkeypatch):
    rows = made_up_scores(1)
    drawn = SM.bootstrap_auc(spark.createDataFrame(rows, SCORES).repartition(5), draws=1000)
    rng, by_customer = np.random.default_rng(0), {}
    for version, customer, p, y in rows:
        by_customer.setdefault(customer, []).append((version, p, y))
    names, want = list(by_customer), []
    for _ in range(1000):
        sample = [row for c in rng.choice(names, len(names)) for row in by_customer[c]]
        one = [area(*(np.array([r[i] for r in sample if r[0] == v]) for i in (1, 2))) for v in ("v1", "v2")]
        want.append(one[1] - one[0])
    got, (low, high) = drawn["v2"] - drawn["v1"], np.quantile(want, [0.025, 0.975])
    assert np.abs(np.quantile(got, [0.025, 0.975]) - [low, high]).max() < 0.1 * (high - low)
    again = SM.bootstrap_auc(spark.createDataFrame(rows[::-1], SCORES).repartition(2), draws=1000)
    assert np.allclose(drawn["v1"], again["v1"], atol=1e-12)


def test_areas_do_not_depend_on_how_many_rows_are_held(monkeypatch):
    rng = np.random.default_rng(3)
    rows = np.sort(rng.integers(0, 9, 400) / 9), rng.integers(0, 99, 400), rng.integers(0, 2, 400), rng.integers(1, 3, 400)
    whole = SM._areas(*rows, 20, 1)
    monkeypatch.setattr(SM, "_AT_ONCE", 140)
    assert all(np.allclose(a, b) for a, b in zip(whole, SM._areas(*rows, 20, 1)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_served_versions_are_compared(spark, data_root, folder):
    d = str(data_root / folder)
    auc = {r.model_version: r.auc for r in service.evaluate_model_versions(spark, d).collect() if r.auc is not None}
    for r in service.compare_served_models(spark, d).collect():
        assert (r.auc_a, r.auc_b) == (auc[r.version_a], auc[r.version_b]) and r.version_a < r.version_b
        assert r.low < r.difference < r.high
        assert r.better == (r.version_b if r.low > 0 else r.version_a if r.high < 0 else None)


def plain_isotonic(points):
    """Pools neighbours that fall until none does."""
    blocks = []
    for x, y, w in points:
        blocks.append([[x], y, w])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            xs, y1, w1 = blocks.pop()
            x0, y0, w0 = blocks.pop()
            blocks.append([x0 + xs, (y0 * w0 + y1 * w1) / (w0 + w1), w0 + w1])
    return {x: y for xs, y, _ in blocks for x in xs}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrections_match_pooling(spark, data_root, folder):
    d = str(data_root / folder)
    log = tables.read_request_log(spark, d)
    scores = SM.labelled_scores(log, tables.read_score_requests(spark, d), tables.read_credit_labels(spark, d)).toPandas()
    out = service.recalibrate_served_scores(spark, d).toPandas()
    assert len(out) == SM.served_probabilities(log).count()
    for version, rows in scores.groupby("model_version", dropna=False):
        by = rows.groupby("probability").label.agg(["mean", "count"]).reset_index()
        want = plain_isotonic(by.itertuples(index=False, name=None))
        same = out[out.model_version.isna() if version != version or version is None else out.model_version == version]
        expected = np.interp(same.probability.astype(float), list(want), list(want.values()))
        assert np.allclose(same.calibrated.astype(float), expected, atol=1e-9)


def test_correction_closes_the_gap_on_unseen_customers(spark):
    rng = np.random.default_rng(8)
    p = rng.random(6000)
    rows = [("v1", f"C{i}", float(x), int(rng.random() < x ** 3)) for i, x in enumerate(p)]  # served far too high
    report = SM.calibration_gaps(spark.createDataFrame(rows, SCORES)).first()
    assert 1000 < report.n_test < 1400 and report.gap_before > 0.15 and report.gap_after < 0.05
    served = spark.createDataFrame([("v1", 0.5), ("v9", 0.5)], "model_version string, probability double")
    out = SM.apply_corrections(served, SM.fit_corrections(spark.createDataFrame(rows, SCORES)))
    assert {r.model_version: r.calibrated is None for r in out.collect()} == {"v1": False, "v9": True}
