"""Cleaning, preparation and monitoring jobs against SQL or brute-force Python."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators import cleaning as CL
from ledgerlens.operators import features as feat
from ledgerlens.plans import cleaning, prep
from ledgerlens.plans.features import TRAINING_SET_SQL
from ledgerlens.sources import tables
from ledgerlens.sources.schemas import BANK_TXNS, FEATURE_COLUMNS
from tests.oracle import assert_same, duck, rows_of, same_value

SQL_CASES = [
    (cleaning, "infer_type_from_text", cleaning.INFER_TYPE_FROM_TEXT_SQL),
    (cleaning, "row_accounting", cleaning.ROW_ACCOUNTING_SQL),
    (cleaning, "impute_time_from_median", cleaning.MISSING_TIME_MEDIAN_SQL),
    (prep, "impute_feature_nulls", prep.IMPUTE_FEATURE_NULLS_SQL),
    (prep, "cap_feature_outliers", prep.CAP_FEATURE_OUTLIERS_SQL),
    (prep, "standardize_features", prep.STANDARDIZE_FEATURES_SQL),
    (prep, "feature_label_correlation", prep.FEATURE_LABEL_CORRELATION_SQL),
    (prep, "amount_volatility", prep.AMOUNT_VOLATILITY_SQL),
    (prep, "keyword_hit_rates", prep.KEYWORD_HIT_RATES_SQL),
    (prep, "unmatched_frequent_words", prep.UNMATCHED_FREQUENT_WORDS_SQL),
    (prep, "monitor_input_completeness", prep.MONITOR_INPUT_COMPLETENESS_SQL),
    (prep, "risk_bands", prep.RISK_BANDS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("module,name,sql", SQL_CASES, ids=[c[1] for c in SQL_CASES])
def test_matches_sql(spark, data_root, folder, module, name, sql):
    d = str(data_root / folder)
    assert_same(getattr(module, name)(spark, d), d, sql, tol=1e-8)


def test_drop_incomplete_rows(spark, data_root):
    d = str(data_root / "odd")
    got = cleaning.drop_incomplete_rows(spark, d).count()
    exp = duck(d, "SELECT count(*) AS n FROM bank_txns WHERE transaction_id IS NOT NULL "
                  "AND customer_id IS NOT NULL AND amount IS NOT NULL").n[0]
    assert got == exp
    labels = cleaning.drop_incomplete_rows(spark, d, "labels").count()
    assert labels == duck(d, "SELECT count(*) AS n FROM credit_labels WHERE customer_id IS NOT NULL "
                             "AND defaulted_within_90d IS NOT NULL").n[0]


def test_infer_type_from_sign_and_descriptions(spark):
    rows = [("A", "C", None, 5, None, None), ("B", "C", None, -5, None, "x"),
            ("C", "C", None, 0, None, None), ("D", "C", None, None, "Debit ", None),
            ("E", "C", None, 1, "transfer", "  ")]
    df = spark.createDataFrame(
        [(i, c, t, None if a is None else __import__("decimal").Decimal(a), ty, de, None)
         for i, c, t, a, ty, de in rows], BANK_TXNS)
    sign = {r.transaction_id: (r.txn_type, r.imputed)
            for r in CL.infer_type_from_sign(df).collect()}
    assert sign == {"A": ("credit", True), "B": ("debit", True), "C": (None, False),
                    "D": ("Debit ", False), "E": ("transfer", False)}
    desc = {r.transaction_id: (r.description, r.was_missing)
            for r in CL.impute_descriptions(df).collect()}
    assert desc["A"] == ("UNKNOWN TRANSACTION", True)
    assert desc["D"] == ("DEBIT TRANSACTION", True)
    assert desc["E"] == ("  ", False)
    flag = {r.transaction_id: r.description for r in CL.impute_descriptions(df, "flag").collect()}
    assert flag["A"] is None


def brute_neighbours(pdf: pd.DataFrame) -> dict:
    """Per-customer loop over rows in id order; returns id-keyed results."""
    out = {}
    keyed = pdf[pdf.customer_id.notna() & pdf.transaction_id.notna()]
    for _, g in keyed.groupby("customer_id"):
        g = g.sort_values(["transaction_id", "txn_timestamp"], na_position="last")
        us = [None if pd.isna(t) else int(pd.Timestamp(t).value // 1000) for t in g.txn_timestamp]
        known = [(i, u) for i, u in enumerate(us) if u is not None]
        if not known:
            continue
        seq = all(b[1] >= a[1] for a, b in zip(known, known[1:]))
        gap = 0.0 if len(known) == 1 else (max(u for _, u in known) - min(u for _, u in known)) / (len(known) - 1)
        for i, (tid, u) in enumerate(zip(g.transaction_id, us)):
            if u is not None:
                out.setdefault(tid, []).append((u, False))
                continue
            if not seq:
                continue
            prev = [(j, v) for j, v in known if j < i]
            if prev:
                j, v = prev[-1]
                guess = v + gap * (i - j)
            else:
                j, v = known[0]
                guess = v - gap * (j - i)
            out.setdefault(tid, []).append((math.floor(guess / 1e6) * 1_000_000, True))
    return out


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_neighbour_imputation_brute_force(spark, data_root, parts):
    d = str(data_root / "odd")
    tx = tables.read_bank_txns(spark, d)
    got_rows = CL.impute_time_from_neighbours(tx, partitions=parts).collect()
    pdf = duck(d, "SELECT * FROM bank_txns")
    exp = brute_neighbours(pdf)
    got = {}
    passing = 0
    for r in got_rows:
        if r.customer_id is None or r.transaction_id is None:
            passing += 1
            continue
        u = None if r.txn_timestamp is None else int(
            (r.txn_timestamp - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        got.setdefault(r.transaction_id, []).append((u, r.imputed))
    assert passing == int((pdf.customer_id.isna() | pdf.transaction_id.isna()).sum())
    assert set(got) == set(exp)
    for k in exp:
        assert sorted(got[k]) == sorted(exp[k]), k


def test_neighbour_imputation_small_case(spark):
    def t(s):
        return None if s is None else dt.datetime.fromisoformat(s)
    rows = [("T1", "A", None), ("T2", "A", "2025-01-01T00:00:00"), ("T3", "A", None),
            ("T4", "A", "2025-01-03T00:00:00"), ("T5", "A", None),
            ("U1", "B", "2025-01-05T00:00:00"), ("U2", "B", None), ("U3", "B", "2025-01-01T00:00:00"),
            ("V1", "C", None)]
    df = spark.createDataFrame([(i, c, t(ts), None, None, None, None) for i, c, ts in rows],
                               BANK_TXNS)
    got = {r.transaction_id: (r.txn_timestamp, r.imputed)
           for r in CL.impute_time_from_neighbours(df, partitions=2).collect()}
    # Two known times two days apart: the gap is two days per step.
    assert got["T1"] == (dt.datetime(2024, 12, 30), True)
    assert got["T3"] == (dt.datetime(2025, 1, 3), True)
    assert got["T5"] == (dt.datetime(2025, 1, 5), True)
    assert "U2" not in got and got["U1"][1] is False and "V1" not in got


SNAPSHOT_MONTHS = [dt.date(2024, 2, 1), dt.date(2024, 12, 1), dt.date(2025, 6, 1)]


def snapshot_sql(as_of: dt.datetime) -> str:
    """The training-set SQL over rows dated before ``as_of``, with ``as_of`` as the reference time."""
    lit = f"TIMESTAMP '{as_of.isoformat(sep=' ')}'"
    sql = TRAINING_SET_SQL.replace(
        "WITH b AS (SELECT min(txn_timestamp) AS first_ts, max(txn_timestamp) AS ref_ts FROM bank_txns),",
        f"WITH bank_txns AS (SELECT * FROM bank_txns_all WHERE txn_timestamp < {lit}),\n"
        f"b AS (SELECT min(txn_timestamp) AS first_ts, {lit} AS ref_ts FROM bank_txns),")
    sql = sql.replace("FROM g LEFT JOIN credit_labels l ON g.customer_id = l.customer_id",
                      "FROM g LEFT JOIN (SELECT NULL::VARCHAR AS customer_id, NULL::INT AS defaulted_within_90d) l ON false")
    return sql


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_monthly_snapshots_brute_force(spark, data_root, folder):
    d = str(data_root / folder)
    got = feat.monthly_feature_snapshots(tables.read_bank_txns(spark, d), dt.date(2024, 1, 1),
                                         dt.date(2025, 6, 1)).toPandas()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW bank_txns_all AS SELECT * FROM read_parquet('{d}/bank_txns.parquet')")
    for m in SNAPSHOT_MONTHS:
        nxt = dt.datetime(m.year + (m.month == 12), m.month % 12 + 1, 1)
        exp = con.execute(snapshot_sql(nxt)).df().drop(columns=["defaulted_within_90d"])
        g = got[got.snapshot_month == m].drop(columns=["snapshot_month"])
        ge, ee = rows_of(g[list(exp.columns)]), rows_of(exp)
        assert len(ge) == len(ee), m
        for a, b in zip(ge, ee):
            assert all(same_value(x, y, 1e-9) for x, y in zip(a, b)), (m, a, b)


def test_feature_drift_brute_force(spark, data_root):
    d = str(data_root / "sf0.01")
    snaps = feat.monthly_feature_snapshots(tables.read_bank_txns(spark, d), prep.DRIFT_BASELINE,
                                           prep.DRIFT_CURRENT).toPandas()
    base = snaps[snaps.snapshot_month == prep.DRIFT_BASELINE]
    cur = snaps[snaps.snapshot_month == prep.DRIFT_CURRENT]
    got = {r.feature: r for r in prep.feature_drift_psi(spark, d).collect()}
    for f in FEATURE_COLUMNS:
        b = base[f].astype(float)
        c = cur[f].astype(float)
        cuts = sorted(set(np.quantile(b.dropna(), [i / 10 for i in range(1, 10)]).tolist()))

        def bins(s):
            return s.map(lambda v: -1 if pd.isna(v) else sum(1 for q in cuts if q < v))
        bb, cb = bins(b), bins(c)
        labels = list(range(len(cuts) + 1)) + ([-1] if (bb == -1).any() or (cb == -1).any() else [])
        psi = 0.0
        for k in labels:
            p = max((bb == k).mean(), 1e-4)
            q = max((cb == k).mean(), 1e-4)
            psi += (q - p) * math.log(q / p)
        assert got[f].n_bins == len(labels), f
        assert math.isclose(got[f].psi, psi, rel_tol=1e-9, abs_tol=1e-12), f


def test_model_specific_sets(spark, data_root):
    d = str(data_root / "odd")
    out = prep.model_specific_training_sets(spark, d).toPandas()
    n_labelled = int(duck(d, f"SELECT count(*) AS n FROM ({TRAINING_SET_SQL}) "
                             "WHERE defaulted_within_90d IS NOT NULL").n[0])
    assert (out.variant == "tree").sum() == n_labelled
    assert (out.variant == "regression").sum() == n_labelled
    reg = out[out.variant == "regression"]
    assert reg.debit_to_credit_ratio.notna().all() and reg.income_stability_ratio.notna().all()
    assert abs(reg.txn_count.mean()) < 0.5
