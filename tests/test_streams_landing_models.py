"""Streaming jobs equal their batch answers however input is split and after a
restart; merge, versioned publishing and model training behave as specified."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators import merge as MG
from ledgerlens.operators import modeling as ML
from ledgerlens.operators import quality as Q
from ledgerlens.operators import scoring as SC
from ledgerlens.plans import landing, modeling
from ledgerlens.plans.features import training_rows
from ledgerlens.sources import tables
from ledgerlens.streaming import jobs
from tests.oracle import same_rows

TEST_MODEL = SC.LogisticModel(intercept=0.1, weights=(0.01, 0.0001, -0.0002, 0.001,
                                                       0.4, 0.2, -0.1, -0.5, 0.3))


def split_into_files(df, folder: str, n: int, order: str | None = None) -> list[str]:
    """Write ``df`` as ``n`` Parquet files, one per folder name, in ``order``."""
    ordered = df.repartitionByRange(n, order) if order else df.repartition(n)
    tmp = f"{folder}/_all"
    ordered.write.parquet(tmp)
    files = sorted(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    out = []
    for i, f in enumerate(files):
        target = f"{folder}/part-{i:04d}.parquet"
        os.link(f"{tmp}/{f}", target)
        out.append(target)
    return out


def stage(files: list[str], folder: str, upto: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for f in files[:upto]:
        target = f"{folder}/{os.path.basename(f)}"
        if not os.path.exists(target):
            os.link(f, target)


@pytest.fixture(scope="module")
def odd(data_root):
    return str(data_root / "odd")


def test_ingest_exactly_once_after_restart(spark, odd, tmp_path):
    landing_df = tables.read_txn_landing(spark, odd)
    files = split_into_files(landing_df, str(tmp_path / "files"), 6)
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    stage(files, src, 3)
    jobs.ingest_landing(spark, src, root, max_files_per_trigger=1)
    stage(files, src, 6)
    got = jobs.ingest_landing(spark, src, root, max_files_per_trigger=2)
    good, _ = MG.split_lines(Q.parse_landed(landing_df))
    same_rows(got.select(*good.columns), good)
    assert got.groupBy("file_name", "line_no").count().filter("count > 1").count() == 0
    quarantine = spark.read.parquet(f"{root}/quarantine")
    assert quarantine.count() + got.count() == landing_df.count()
    assert quarantine.filter(F.col("reason").isNull()).count() == 0


def test_request_stream_matches_batch(spark, odd, tmp_path):
    req = tables.read_score_requests(spark, odd)
    files = split_into_files(req, str(tmp_path / "files"), 4)
    src = str(tmp_path / "src")
    stage(files, src, 2)
    root = str(tmp_path / "out")
    jobs.score_requests(spark, src, root, TEST_MODEL, max_files_per_trigger=1)
    stage(files, src, 4)
    got = jobs.score_requests(spark, src, root, TEST_MODEL)
    assert got.count() == req.count() == got.select("request_id").distinct().count()
    batch = SC.score_valid(SC.validate_payloads(req), TEST_MODEL).select(
        "request_id", "probability", "prediction")
    same_rows(got.filter("valid").select("request_id", "probability", "prediction"), batch)
    assert got.filter(~F.col("valid") & F.col("error").isNull()).count() == 0
    with pytest.raises(ValueError):
        jobs.score_requests(spark, src, str(tmp_path / "x"), None)


@pytest.mark.parametrize("compact_every", [2, 20])
def test_incremental_features_equal_batch(spark, odd, tmp_path, compact_every):
    tx = tables.read_bank_txns(spark, odd)
    files = split_into_files(tx, str(tmp_path / "files"), 5, order="loaded_at")
    src, root = str(tmp_path / "src"), str(tmp_path / "state")
    stage(files, src, 2)
    jobs.incremental_features(spark, src, root, max_files_per_trigger=1,
                              compact_every=compact_every)
    stage(files, src, 5)
    got = jobs.incremental_features(spark, src, root, max_files_per_trigger=1,
                                    compact_every=compact_every)
    same_rows(got, feat.training_features(tx))
    if compact_every == 2:
        assert os.path.isdir(f"{root}/compacted/batch_id=1")
        assert os.path.isdir(f"{root}/compacted/batch_id=3")


def test_latency_windows_stream(spark, odd, tmp_path):
    log = tables.read_request_log(spark, odd)
    files = split_into_files(log, str(tmp_path / "files"), 4)
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    stage(files, src, 2)
    jobs.latency_windows(spark, src, root, max_files_per_trigger=1)
    stage(files, src, 4)
    got = {r.window_start: r for r in jobs.latency_windows(spark, src, root).collect()}
    pdf = log.withColumn("w", F.window("started_at", "5 minutes").start).toPandas()
    assert len(got) == pdf.w.nunique()
    for w, g in pdf.groupby("w"):
        r = got[w.to_pydatetime()]
        assert r.requests == len(g)
        assert r.n_failed == int((g.status.isna() | (g.status != 200)).sum())
        lat = np.sort(g.latency_ms.dropna().to_numpy())
        for k, p in [("p50_ms", .5), ("p95_ms", .95), ("p99_ms", .99)]:
            if len(lat) == 0:
                assert r[k] is None
                continue
            lo = np.searchsorted(lat, r[k], side="left")
            hi = np.searchsorted(lat, r[k], side="right") - 1
            target = p * (len(lat) - 1)
            slack = 0.01 * len(lat) + 1
            assert r[k] in set(lat.tolist()) and lo - slack <= target <= hi + slack, (w, k)


def test_upsert_and_rerun(spark, odd, tmp_path):
    root = str(tmp_path)
    posted = f"{odd}/bank_txns.parquet"
    land = f"{odd}/txn_landing.parquet"
    first = landing.upsert_to(spark, posted, land, f"{root}/v1", f"{root}/q1",
                              loaded_at=dt.datetime(2025, 7, 8))
    second = landing.upsert_to(spark, f"{root}/v1", land, f"{root}/v2", f"{root}/q2",
                               loaded_at=dt.datetime(2025, 7, 8))
    same_rows(first, second)
    parsed = Q.parse_landed(tables.read_txn_landing(spark, odd))
    good, bad = MG.split_lines(parsed)
    winners = MG.latest_per_id(good)
    assert first.join(winners.select("transaction_id"), "transaction_id").count() == winners.count()
    tx = tables.read_bank_txns(spark, odd)
    untouched = tx.join(winners.select("transaction_id"), "transaction_id", "left_anti").count()
    assert first.count() == untouched + winners.count()
    assert spark.read.parquet(f"{root}/q1").count() == bad.count()


def test_publish_versions(spark, odd, tmp_path):
    root = str(tmp_path / "versions")
    m1 = landing.publish_version(spark, odd, root, "v1.0").first()
    back = landing.read_version(spark, root, "v1.0")
    same_rows(back, training_rows(spark, odd))
    assert m1.row_count == back.count() and m1.n_issues > 0
    assert m1.columns.startswith("customer_id string, txn_count bigint")
    with pytest.raises(landing.VersionExistsError):
        landing.publish_version(spark, odd, root, "v1.0")
    landing.publish_version(spark, odd, root, "v1.1")
    assert landing.read_version(spark, root, "v1.0").count() == m1.row_count
    assert spark.read.parquet(f"{root}/manifest").count() == 2


def _auc(labels, probs):
    pos = probs[labels == 1]
    neg = probs[labels == 0]
    return ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) \
        / (len(pos) * len(neg))


def test_train_reload_and_score(spark, data_root, tmp_path):
    d = str(data_root / "sf0.1")
    root = str(tmp_path / "models")
    out = modeling.train_model_to(spark, d, root, "v1", seed=42).toPandas()
    assert out.probability.between(0, 1).all()
    labelled = training_rows(spark, d).filter(F.col("defaulted_within_90d").isin(0, 1))
    test_rows = ML.split_by_customer(labelled, 0.2, 42)[1].count()
    assert len(out) == test_rows >= 300
    assert _auc(out.defaulted_within_90d.to_numpy(), out.probability.to_numpy()) >= 0.58
    meta = ML.read_metadata(spark, root, "v1")
    assert meta["features"][0] == "txn_count" and meta["test_auc"] >= 0.58
    model = ML.load(spark, root, "v1")
    again = ML.score_features(model, training_rows(spark, d)).toPandas()
    joined = out.merge(again.drop_duplicates("customer_id"), on="customer_id")
    assert np.allclose(joined.probability_x, joined.probability_y, atol=1e-12)
    scores = modeling.score_with_model(spark, d, root, "v1", str(tmp_path / "scores")).toPandas()
    assert ((scores.probability >= 0.5) == (scores.prediction == 1)).all()
    with pytest.raises(Exception):
        ML.load(spark, root, "missing")


def test_tune(spark, data_root, tmp_path):
    d = str(data_root / "sf0.1")
    out = modeling.tune_model_to(spark, d, str(tmp_path / "m"), "tuned").toPandas()
    assert out.chosen.sum() == 1
    assert out.mean_auc.between(0, 1).all()
    chosen = out[out.chosen].mean_auc.iloc[0]
    assert chosen == out.mean_auc.max() and chosen >= 0.58
    assert math.isfinite(chosen)


def test_service_levels_stream_matches_batch(spark, odd, tmp_path):
    from ledgerlens.operators import service as SV
    log = tables.read_request_log(spark, odd)
    files = split_into_files(log, str(tmp_path / "files"), 3)
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    stage(files, src, 1)
    jobs.service_levels_stream(spark, src, root, max_files_per_trigger=1)
    stage(files, src, 3)
    got = {r.window_start: r for r in jobs.service_levels_stream(spark, src, root).collect()}
    exact = {r.window_start: r for r in SV.service_levels(log).collect()}
    assert set(got) == set(exact)
    for w, e in exact.items():
        g = got[w]
        assert (g.requests, g.rate_4xx, g.rate_5xx, g.rate_failed, g.alert_errors) == (
            e.requests, e.rate_4xx, e.rate_5xx, e.rate_failed, e.alert_errors)
        assert (g.p50_ms is None) == (e.p50_ms is None)
