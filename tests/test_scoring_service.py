"""Payload validation, scoring and request-log analytics against brute-force Python."""

from __future__ import annotations

import json
import math
import re

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators import scoring as SC
from ledgerlens.operators import service as SV
from ledgerlens.plans import scoring, service
from ledgerlens.sources import tables
from ledgerlens.sources.schemas import MODEL_INPUTS, REQUEST_LOG, SCORE_REQUESTS
from tests.oracle import assert_same, duck

TEST_MODEL = SC.LogisticModel(intercept=-0.3, weights=(0.01, 0.0001, -0.0002, 0.001,
                                                       0.4, 0.2, -0.1, -0.5, 0.3))


def py_validate(text):
    """Straightforward reading of the payload rules, one payload at a time."""
    try:
        obj = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k in MODEL_INPUTS[:4]:
        v = obj.get(k)
        if v is None:
            return None
        if isinstance(v, bool):
            out[k] = float(v)
        elif isinstance(v, (int, float)):
            out[k] = float(v)
        elif isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+(\.[0-9]+)?\s*", v):
            out[k] = float(v.strip())
        else:
            return None
    for k in MODEL_INPUTS[4:]:
        if k not in obj:
            out[k] = 0
            continue
        v = obj[k]
        if v is None:
            return None
        if isinstance(v, bool):
            out[k] = int(v)
        elif isinstance(v, int):
            out[k] = v
        elif isinstance(v, float) and v.is_integer():
            out[k] = int(v)
        elif isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
            out[k] = int(v.strip())
        else:
            return None
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_validate_payloads_brute_force(spark, data_root, folder):
    d = str(data_root / folder)
    got = {r.request_id: r for r in scoring.validate_score_payloads(spark, d).collect()}
    raw = duck(d, "SELECT request_id, payload FROM score_requests")
    assert len(got) == len(raw)
    n_valid = 0
    for rid, text in zip(raw.request_id, raw.payload):
        exp = py_validate(None if text is None or (isinstance(text, float)) else text)
        r = got[int(rid)]
        assert r.valid == (exp is not None), (rid, text)
        if exp is not None:
            n_valid += 1
            for k in MODEL_INPUTS:
                assert math.isclose(r[k], exp[k], rel_tol=1e-12, abs_tol=1e-12), (rid, k)
        else:
            assert all(r[k] is None for k in MODEL_INPUTS)
    assert 0 < n_valid < len(raw)


def test_validation_odd_payloads(spark):
    # Payloads made up for the test, one per rule.
    cases = {
        1: ('{"txn_count": 10, "total_debit": 5000, "total_credit": 3000, "avg_amount": 500}', True),
        2: ('{"txn_count": "10", "total_debit": " 5.5 ", "total_credit": 1, "avg_amount": 2, '
            '"kw_rent": "1", "kw_bonus": true, "extra": [1]}', True),
        3: ('{"txn_count": 1, "total_debit": 1, "total_credit": 1, "avg_amount": 1, "kw_rent": 1.5}',
            False),
        4: ('{"txn_count": 1, "total_debit": 1, "total_credit": 1, "avg_amount": 1, "kw_rent": null}',
            False),
        5: ('{"txn_count": 1, "total_debit": 1, "total_credit": 1}', False),
        6: ('{"txn_count": "ten", "total_debit": 1, "total_credit": 1, "avg_amount": 1}', False),
        7: ('{"txn_count": 1, "total_debit": 1', False),
        8: ("", False),
        9: (None, False),
        10: ("[1, 2]", False),
        11: ('{"txn_count": 1, "total_debit": 1, "total_credit": 1, "avg_amount": 1, "kw_tesco": 2.0}',
             True),
    }
    df = spark.createDataFrame([(k, None, "C", v[0]) for k, v in cases.items()], SCORE_REQUESTS)
    got = {r.request_id: r for r in SC.validate_payloads(df).collect()}
    for k, (_, ok) in cases.items():
        assert got[k].valid == ok, (k, got[k])
        assert (got[k].error is None) == ok
    assert got[2].kw_bonus == 1 and got[2].kw_rent == 1 and got[2].total_debit == 5.5
    assert got[11].kw_tesco == 2 and got[1].kw_netflix == 0


def test_score_payloads(spark, data_root):
    d = str(data_root / "odd")
    got = {r.request_id: r for r in scoring.score_payloads(spark, d, TEST_MODEL).collect()}
    raw = duck(d, "SELECT request_id, payload FROM score_requests")
    for rid, text in zip(raw.request_id, raw.payload):
        exp = py_validate(text if isinstance(text, str) else None)
        if exp is None:
            assert int(rid) not in got
            continue
        z = TEST_MODEL.intercept + sum(w * exp[k] for w, k in zip(TEST_MODEL.weights, MODEL_INPUTS))
        p = 1 / (1 + math.exp(-z))
        assert math.isclose(got[int(rid)].probability, p, rel_tol=1e-9)
        assert got[int(rid)].prediction == (1 if p >= 0.5 else 0)
    with pytest.raises(ValueError):
        scoring.score_payloads(spark, d, None)


def test_threshold_tie_is_positive(spark):
    zero = SC.LogisticModel(intercept=0.0, weights=(0.0,) * 9)
    df = spark.createDataFrame(
        [(1, None, "C", '{"txn_count": 1, "total_debit": 1, "total_credit": 1, "avg_amount": 1}')],
        SCORE_REQUESTS)
    r = SC.score_valid(SC.validate_payloads(df), zero).first()
    assert r.probability == 0.5 and r.prediction == 1


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_model_inputs_match_sql(spark, data_root, folder):
    d = str(data_root / folder)
    assert_same(scoring.model_input_features(spark, d), d, scoring.MODEL_INPUT_FEATURES_SQL)


def test_payload_feature_skew(spark, data_root):
    d = str(data_root / "odd")
    got = scoring.payload_feature_skew(spark, d).toPandas().set_index("request_id")
    built = scoring.model_input_features(spark, d).toPandas().set_index("customer_id")
    req = duck(d, "SELECT request_id, customer_id, payload FROM score_requests")
    for rid, cust, text in zip(req.request_id, req.customer_id, req.payload):
        exp = py_validate(text if isinstance(text, str) else None)
        if exp is None:
            assert rid not in got.index
            continue
        row = got.loc[rid]
        if cust in built.index:
            b = built.loc[cust]
            assert row.has_features
            assert math.isclose(row.diff_total_credit, exp["total_credit"] - b.total_credit,
                                abs_tol=1e-6)
            assert row.kw_mismatches == sum(exp[k] != b[k] for k in MODEL_INPUTS[4:])
        else:
            assert not row.has_features and pd.isna(row.diff_txn_count)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", [
    ("classify_responses", service.CLASSIFY_RESPONSES_SQL),
    ("error_summary", service.ERROR_SUMMARY_SQL),
    ("monitor_service_levels", service.MONITOR_SERVICE_LEVELS_SQL),
])
def test_service_matches_sql(spark, data_root, folder, name, sql):
    d = str(data_root / folder)
    assert_same(getattr(service, name)(spark, d), d, sql)


def _log_frame(spark, d):
    log = SV.classified(tables.read_request_log(spark, d)).toPandas()
    return log


def test_load_test_report_brute_force(spark, data_root):
    d = str(data_root / "odd")
    log = _log_frame(spark, d)
    r = service.load_test_report(spark, d).first()
    total, ok = len(log), int(log.ok.sum())
    start = log.started_at.min()
    finish = (log.started_at + pd.to_timedelta(log.latency_ms.fillna(0), unit="ms")).max()
    dur = (finish - start).total_seconds()
    assert (r.total, r.successful, r.failed) == (total, ok, total - ok)
    assert math.isclose(r.duration_s, dur, rel_tol=1e-9)
    assert math.isclose(r.requests_per_s, total / dur, rel_tol=1e-9)
    lat = log[log.ok & log.latency_ms.notna()].latency_ms.to_numpy()
    assert math.isclose(r.median_ms, float(np.median(lat)), rel_tol=1e-12)
    assert math.isclose(r.std_ms, float(np.std(lat, ddof=1)), rel_tol=1e-9)
    t = service.throughput_stats(spark, d).first()
    assert t.total == total and math.isclose(t.success_pct, 100 * ok / total)
    s = service.latency_stats(spark, d).first()
    assert s.n == len(lat) and math.isclose(s.mean_ms, float(lat.mean()), rel_tol=1e-9)


def test_empty_log(spark):
    empty = spark.createDataFrame([], REQUEST_LOG)
    r = SV.load_test_report(empty).first()
    assert r.total == 0 and r.success_pct == 0 and r.requests_per_s == 0
    assert r.mean_ms == 0 and r.median_ms == 0 and r.std_ms is None


def test_prediction_drift_brute_force(spark, data_root):
    d = str(data_root / "sf0.01")
    log = _log_frame(spark, d)
    s = log[log.ok & log.probability.notna()].copy()
    s["week"] = (s.started_at - pd.to_timedelta(s.started_at.dt.weekday, unit="D")).dt.normalize()
    s["bin"] = np.minimum(np.floor(s.probability * 10), 9).astype(int)
    base_week = s.week.min()
    base = s[s.week == base_week].bin.value_counts(normalize=True)
    got = {pd.Timestamp(r.week_start): r for r in service.prediction_drift_psi(spark, d).collect()}
    assert len(got) == s.week.nunique()
    for week, grp in s.groupby("week"):
        q = grp.bin.value_counts(normalize=True)
        psi = 0.0
        for b in range(10):
            pb, qb = max(base.get(b, 0.0), 1e-4), max(q.get(b, 0.0), 1e-4)
            psi += (qb - pb) * math.log(qb / pb)
        assert got[week].n == len(grp)
        assert math.isclose(got[week].psi, psi, rel_tol=1e-9, abs_tol=1e-12)


def test_evaluate_model_versions_brute_force(spark, data_root):
    d = str(data_root / "sf0.01")
    log = _log_frame(spark, d)
    s = log[log.ok & log.probability.notna() & log.model_version.notna()]
    req = duck(d, "SELECT request_id, customer_id FROM score_requests")
    lab = duck(d, "SELECT customer_id, defaulted_within_90d AS label FROM credit_labels "
                  "WHERE defaulted_within_90d IN (0, 1)")
    rows = s.merge(req, on="request_id").merge(lab, on="customer_id")
    got = {r.model_version: r for r in service.evaluate_model_versions(spark, d).collect()}
    assert set(got) == set(rows.model_version)
    for v, g in rows.groupby("model_version"):
        pos = g[g.label == 1].probability.to_numpy()
        neg = g[g.label == 0].probability.to_numpy()
        auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) \
            / (len(pos) * len(neg))
        tp = int(((g.prediction == 1) & (g.label == 1)).sum())
        assert got[v].n == len(g) and got[v].tp == tp
        assert math.isclose(got[v].auc, auc, rel_tol=1e-12)


def test_roc_auc_ties(spark):
    df = spark.createDataFrame([("a", 0.5, 1), ("a", 0.5, 0), ("a", 0.9, 1), ("a", 0.1, 0),
                                ("b", 0.3, 1)], "v string, probability double, label int")
    got = {r.v: r.auc for r in SV.roc_auc(df, ["v"]).collect()}
    assert got["a"] == pytest.approx((1 + 0.5 + 1 + 1) / 4) and got["b"] is None
