"""Quality checks: hand-built faults fire exactly once each; stored tables agree with SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators import quality as Q
from ledgerlens.plans import audit
from ledgerlens.sources.schemas import TXN_LANDING
from tests.oracle import assert_same, duck

CLEAN = ("T1", "CUST_1", "2025-03-01T10:00:00", "-12.50", "debit", "COFFEE")


def landing(spark, rows):
    return spark.createDataFrame(
        [(f"landing/f{i}.csv", i + 2, *r) for i, r in enumerate(rows)], TXN_LANDING)


def labels_text(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, defaulted_within_90d string")


def test_clean_input_gives_empty_report(spark):
    rows = [CLEAN, ("T2", "CUST_2", "2025-03-02T11:00:00", "1500.00", "credit", "ACME PAYROLL")]
    labs = labels_text(spark, [("CUST_1", "0"), ("CUST_2", "1")])
    assert Q.quality_report(landing(spark, rows), labs).count() == 0


def test_each_fault_fires(spark):
    rows = [
        CLEAN,
        (None, "CUST_1", "2025-03-01T10:00:00", "-1.00", "debit", "X"),        # null id
        ("T3", "CUST_1", "NA", "-1.00", "debit", "X"),                          # marker time
        ("T4", "CUST_1", "2025-02-30T10:00:00", "-1.00", "debit", "X"),         # invalid time
        ("T5", "CUST_1", "2025-03-01T10:00:00", "abc", "debit", "X"),           # non-numeric
        ("T6", "CUST_1", "2025-03-01T10:00:00", "-1.00", "transfer", "X"),      # bad type
        ("T7", "CUST_1", "2025-03-01T10:00:00", "0.00", "debit", "X"),          # zero
        ("T8", "CUST_1", "2025-03-01T10:00:00", "-2000000.00", "debit", "X"),   # extreme
        ("T9", "CUST_1", "2099-01-01T00:00:00", "-1.00", "debit", "X"),         # future
        ("T10", "CUST_1", "1999-12-31T23:59:59", "-1.00", "debit", "X"),        # before 2000
        ("T11", "CUST_1", "2025-03-01T10:00:00", "-5.00", "credit", "X"),       # credit < 0
        ("T12", "CUST_1", "2025-03-01T10:00:00", "5.00", "debit", "X"),         # debit > 0
        ("T13", "CUST_X13", "2025-03-01T10:00:00", "-1.00", "debit", "X"),      # unlabelled
        CLEAN,                                                                  # copy of row 1
    ]
    labs = labels_text(spark, [("CUST_1", "0"), ("CUST_Z", "1"), ("CUST_Z", "0"), (None, "2")])
    got = {(r.table_name, r.issue, r.column_name): r.n
           for r in Q.quality_report(landing(spark, rows), labs).collect()}
    expected = {
        ("transactions", "null_values", "transaction_id"): 1,
        ("transactions", "null_values", "txn_timestamp"): 1,
        ("transactions", "invalid_timestamp", "txn_timestamp"): 1,
        ("transactions", "non_numeric", "amount"): 1,
        ("transactions", "invalid_value", "txn_type"): 1,
        ("transactions", "zero_amount", "amount"): 1,
        ("transactions", "extreme_amount", "amount"): 1,
        ("transactions", "future_date", "txn_timestamp"): 1,
        ("transactions", "date_before_2000", "txn_timestamp"): 1,
        ("transactions", "credit_negative", "amount"): 1,
        ("transactions", "debit_positive", "amount"): 1,
        ("transactions", "unlabelled_customer", "customer_id"): 1,
        ("transactions", "duplicate_rows", None): 1,
        ("transactions", "duplicate_keys", "transaction_id"): 1,
        ("labels", "null_values", "customer_id"): 1,
        ("labels", "invalid_value", "defaulted_within_90d"): 1,
        ("labels", "duplicate_keys", "customer_id"): 1,
        ("labels", "inactive_customer", "customer_id"): 2,
    }
    assert got == expected


def test_amount_and_time_parsing(spark):
    rows = [(t, a) for t, a in [
        ("2025-07-01T10:00:00", " 12.30 "), ("2025-07-01 10:00:00", "1e3"),
        ("2025-07-01T10:00:00Z", "1,234.50"), ("2025", "£12.50"), ("31/07/2025 10:00", "-20.3"),
        ("2025-07-03T25:61:00", "12.345"), ("2025-07-01T23:59:60", "--5.00"),
    ]]
    df = spark.createDataFrame(
        [("f", i, "T", "C", t, a, "debit", "d") for i, (t, a) in enumerate(rows)], TXN_LANDING)
    out = sorted(Q.parse_landed(df).collect(), key=lambda r: r.line_no)
    assert out[0].txn_timestamp == dt.datetime(2025, 7, 1, 10) and str(out[0].amount) == "12.30"
    assert all(r.txn_timestamp is None for r in out[1:])
    assert [None if r.amount is None else str(r.amount) for r in out[1:]] == [
        None, None, None, "-20.30", None, None]
    bad = {r.line_no for r in Q.non_numeric_amounts(df).collect()}
    assert bad == {2, 3, 6}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_audit_matches_sql(spark, data_root, folder):
    d = str(data_root / folder)
    assert assert_same(audit.audit_input_quality(spark, d), d, audit.AUDIT_SQL) > 0


@pytest.mark.parametrize("name,sql", [
    ("parse_landed_transactions", audit.PARSE_LANDED_SQL),
    ("duplicate_keys", audit.DUPLICATE_KEYS_SQL),
    ("unlabelled_customers", audit.UNLABELLED_CUSTOMERS_SQL),
    ("inactive_labelled_customers", audit.INACTIVE_LABELLED_CUSTOMERS_SQL),
    ("out_of_range_dates", audit.OUT_OF_RANGE_DATES_SQL),
    ("sign_mismatches", audit.SIGN_MISMATCHES_SQL),
    ("invalid_categories", audit.INVALID_CATEGORIES_SQL),
])
def test_checks_match_sql(spark, data_root, name, sql):
    d = str(data_root / "odd")
    assert_same(getattr(audit, name)(spark, d), d, sql)


def test_schema_violations(spark):
    rows = [("f", 2, "T1", "C1", "2025-01-01T00:00:00", "abc", "debit", "x"),
            ("f", 3, None, "NA", "bad", "1.00", "credit", "y")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, transaction_id string, "
                               "customer_id string, txn_timestamp string, amount string, "
                               "txn_type string, channel string")
    got = {(r.column_name, r.issue): r.n for r in Q.schema_violations(df).collect()}
    assert got == {("description", "missing_column"): 1, ("channel", "extra_column"): 1,
                   ("amount", "wrong_type"): 1, ("txn_timestamp", "wrong_type"): 1,
                   ("transaction_id", "null_required"): 1, ("customer_id", "null_required"): 1}


def test_read_credit_labels(spark, data_root):
    d = str(data_root / "odd")
    got = audit.read_credit_labels(spark, d).toPandas()
    raw = duck(d, "SELECT * FROM credit_labels")
    assert len(got) == len(raw)
    valid = got.customer_id.notna() & got.defaulted_within_90d.isin([0, 1])
    assert (got.is_valid == valid).all()
