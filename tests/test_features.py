"""Feature values on hand-built inputs with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import features as feat
from ledgerlens.plans.features import training_set
from ledgerlens.sources.schemas import BANK_TXNS, CREDIT_LABELS, TRAINING_COLUMNS


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def money(x):
    return None if x is None else Decimal(x)


def txns(spark, rows):
    full = [(i, c, ts(t), money(a), ty, d, dt.datetime(2025, 7, 1)) for i, c, t, a, ty, d in rows]
    return spark.createDataFrame(full, BANK_TXNS)


# Three invented customers; the latest row is on 11 May at 20:00.
SAMPLE = [
    ("K1", "P-7", "2025-05-01T08:00:00", "1000.00", "credit", "NORTHWIND SALARY MAY"),
    ("K2", "P-7", "2025-05-06T08:00:00", "-250.00", "debit", "MORTGAGE 0099"),
    ("K3", "P-7", "2025-05-11T08:00:00", "-150.00", "debit", "HULU MONTHLY"),
    ("K4", "P-8", "2025-05-11T20:00:00", "400.00", "credit", "GIFT FROM MUM"),
    ("K5", "P-9", "2025-05-08T19:00:00", "80.00", "credit", "PAYROLL 17"),
    ("K6", "P-9", "2025-05-09T00:00:00", "-100.00", "debit", "CORNER SHOP"),
]
SAMPLE_LABELS = [("P-7", 0), ("P-8", 1), ("P-9", 1)]
# customer, count, debit, credit, avg, ratio, days, stability, salary, risky, rent, subs, label
SAMPLE_EXPECTED = [
    ("P-7", 3, -400.0, 1000.0, 200.0, 0.4, 10, 1.0, 1, 0, 1, 1, 0),
    ("P-8", 1, 0.0, 400.0, 400.0, 0.0, 0, 1.0, 0, 0, 0, 0, 1),
    ("P-9", 2, -100.0, 80.0, -10.0, 1.25, 3, 1.0, 1, 0, 0, 0, 1),
]

EDGE = [
    ("E01", "A", "2025-01-01T12:00:00", "1000.00", "credit", "ACME PAYROLL"),
    ("E02", "A", "2025-03-01T12:00:00", "500.00", "credit", "REFUND"),
    ("E03", "A", "2025-03-01T11:59:59", "250.00", "credit", "SALARY"),
    ("E04", "B", "2025-03-30T13:00:00", "-20.00", "debit", "BET365"),
    ("E05", "B", "2025-03-30T14:00:00", "-10.00", "debit", "AMAZON-PRIME*UK"),
    ("E06", "C", "2025-03-30T12:00:01", "300.00", "debit", "RENT REFUND"),
    (None, "C", "2025-03-15T00:00:00", "-50.00", "debit", "CASINO"),
    ("E08", "D", None, "100.00", "credit", "PAYROLL"),
    ("E09", None, "2025-03-31T12:00:00", "-5.00", "debit", "FEE"),
    ("E10", "F", "2025-02-10T00:00:00", None, "debit", None),
    ("E11", "F", "2025-02-11T00:00:00", None, "debit", "PARENT BETTER RENTAL"),
]
EDGE_EXPECTED = {
    "A": (3, 0.0, 1750.0, 583.3333333333, 0.0, 30, 0.5714285714, 1, 0, 0, 0),
    "B": (2, -30.0, 0.0, -15.0, None, 90, None, 0, 1, 0, 1),
    "C": (1, -50.0, 300.0, 125.0, 0.1666666667, 0, 1.0, 0, 0, 1, 0),
    "D": (1, 0.0, 100.0, 100.0, 0.0, 90, None, 0, 0, 0, 0),
    "F": (2, 0.0, 0.0, None, None, 90, None, 0, 0, 0, 0),
}


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))


def test_sample_training_set(spark):
    tx = txns(spark, SAMPLE)
    labels = spark.createDataFrame(SAMPLE_LABELS, CREDIT_LABELS)
    out = training_set(tx, labels)
    assert out.columns == TRAINING_COLUMNS
    rows = {r.customer_id: r for r in out.collect()}
    assert len(rows) == len(SAMPLE_EXPECTED)
    for exp in SAMPLE_EXPECTED:
        got = rows[exp[0]]
        values = [got[c] for c in TRAINING_COLUMNS]
        for g, e in zip(values[1:], exp[1:]):
            assert close(g, e, 1e-9), (exp[0], values, exp)


def test_edge_cases(spark):
    out = feat.training_features(txns(spark, EDGE))
    rows = {r.customer_id: r for r in out.collect()}
    assert set(rows) == set(EDGE_EXPECTED)
    for cust, exp in EDGE_EXPECTED.items():
        got = [rows[cust][c] for c in TRAINING_COLUMNS[1:-1]]
        for g, e in zip(got, exp):
            assert close(g, e, 1e-9 if e is None or e == int(e) else 1e-8), (cust, got, exp)


def test_salary_consistency_thresholds(spark):
    rows = []
    # Nine salary months out of ten credit months: consistent.
    for m in range(1, 11):
        desc = "ACME PAYROLL" if m <= 9 else "REFUND"
        rows.append((f"X{m:02d}", "NINE", f"2024-{m:02d}-05T09:00:00", "10.00", "credit", desc))
    # Eight out of nine: not consistent.
    for m in range(1, 10):
        desc = "ACME PAYROLL" if m <= 8 else "REFUND"
        rows.append((f"Y{m:02d}", "EIGHT", f"2024-{m:02d}-05T09:00:00", "10.00", "credit", desc))
    out = {r.customer_id: r for r in feat.customer_features(txns(spark, rows)).collect()}
    assert out["NINE"].credit_months == 10 and out["NINE"].flag_consistent_salary == 1
    assert out["EIGHT"].credit_months == 9 and out["EIGHT"].flag_consistent_salary == 0


def test_duplicate_label_multiplies_rows(spark):
    tx = txns(spark, SAMPLE[:3])
    labels = spark.createDataFrame([("P-7", 0), ("P-7", 1), ("GHOST", 1)],
                                   CREDIT_LABELS)
    out = training_set(tx, labels).collect()
    assert sorted(r.defaulted_within_90d for r in out) == [0, 1]


def test_empty_input(spark):
    out = training_set(txns(spark, []), spark.createDataFrame([], CREDIT_LABELS))
    assert out.count() == 0


@pytest.mark.parametrize("text,expected", [
    ("BET365", "bet"), ("AMAZON-PRIME*UK", "amazon prime uk"), ("CAFÉ", "caf"),
    ("   ", ""), (None, ""), ("\tRent\t  FEB ", "rent feb"),
])
def test_clean_text(spark, text, expected):
    from pyspark.sql import functions as F

    from ledgerlens.functions.text import clean_text
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(clean_text(F.col("t")).alias("c")).first().c
    assert got == expected
    again = df.select(clean_text(clean_text(F.col("t"))).alias("c")).first().c
    assert again == expected
