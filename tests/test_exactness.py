"""Cases that once gave wrong results: text after a value, copies of rows, stopped runs, large counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import parsing as P
from ledgerlens.functions.payload import is_object, parse_object
from ledgerlens.operators import cleaning as CL
from ledgerlens.operators.features import monthly_feature_snapshots
from ledgerlens.operators.monitoring import feature_drift_psi
from ledgerlens.operators.quality import unlabelled_customers
from ledgerlens.operators.service import roc_auc
from ledgerlens.plans import landing
from ledgerlens.sources.schemas import BANK_TXNS


def test_nothing_may_follow_a_time_or_an_amount(spark):
    rows = spark.createDataFrame([("2025-01-01T00:00:00", "12.30"), ("2025-01-01T00:00:00\n", "12.30\n")], "t string, a string")
    got = rows.select(P.parse_timestamp("t").isNotNull(), P.parse_amount("a").isNotNull(), P.is_number_text("a")).collect()
    assert [tuple(r) for r in got] == [(True, True, True), (False, False, False)]


def test_nothing_may_follow_a_json_object(spark):
    texts = {'{"a":1}': True, ' {"a": [1, "]"]}\n': True, '{"a":1} trailing': False, '{"a":1}{"a":1}': False,
             '{"a":1},{"a":1}': False, '{"a":1}]': False, "[1]": False, "": False, None: False, '{"a":1': False, "1": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ok for r in rows.select("t", is_object(parse_object(F.col("t"))).alias("ok")).collect()}
    assert got == texts


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_copies_of_the_first_known_row_do_not_add_steps(spark, parts):
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [("T1", "A", None), ("T2", "A", None)] + [("T3", "A", day(11))] * 6 + [("T4", "A", day(18))]
    df = spark.createDataFrame([(i, c, t, None, None, None, None) for i, c, t in rows], BANK_TXNS)
    got = {r.transaction_id: r.txn_timestamp for r in CL.impute_time_from_neighbours(df, partitions=parts).collect()}
    # Seven known times over seven days: 7 / 6 days for each step back from the first copy.
    assert got["T2"] == day(11) - dt.timedelta(hours=28) and got["T1"] == day(11) - dt.timedelta(hours=56)


def test_rows_without_a_customer_set_the_first_time_of_snapshots(spark):
    rows = [("T0", None, dt.datetime(2024, 1, 5)), ("T1", "A", dt.datetime(2025, 2, 1))]
    tx = spark.createDataFrame([(i, c, t, -5, "debit", "x", None) for i, c, t in rows],
                               "transaction_id string, customer_id string, txn_timestamp timestamp_ntz, amount int, "
                               "txn_type string, description string, loaded_at timestamp_ntz")
    tx = tx.withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    got = monthly_feature_snapshots(tx, dt.date(2025, 2, 1), dt.date(2025, 2, 1)).first()
    # Without a credit, a day more than since the earliest row of all.
    assert got.days_since_last_credit == (dt.datetime(2025, 3, 1) - dt.datetime(2024, 1, 5)).days + 1


def test_drift_has_a_row_for_every_feature(spark):
    base = spark.createDataFrame([(float(i), None) for i in range(50)], "a double, b double")
    now = spark.createDataFrame([(float(i), 1.0) for i in range(50)], "a double, b double")
    got = {r.feature: r for r in feature_drift_psi(base, now, ["a", "b"]).collect()}
    assert set(got) == {"a", "b"} and got["a"].psi == pytest.approx(0) and got["b"].psi > 1 and got["b"].n_bins == 2


def test_roc_area_of_billions_of_rows(spark):
    n = 4_000_000_000
    rows = spark.createDataFrame([("v", 0.2, 0, n), ("v", 0.8, 1, n), ("v", 0.2, 1, n), ("v", 0.8, 0, n)],
                                 "v string, probability double, label int, k long")
    assert roc_auc(rows, ["v"], weight="k").first().auc == pytest.approx(0.5)


def test_versions_stay_apart_and_stopped_runs_leave_no_rows(spark, sf_small, scratch, monkeypatch):
    count = lambda v: landing.read_version(spark, scratch, v).count()
    with monkeypatch.context() as m:
        m.setattr(landing.F, "count", lambda *_: 1 / 0)  # stops between the data and the manifest row
        with pytest.raises(ZeroDivisionError):
            landing.publish_version(spark, sf_small, scratch, "1.1")
    n = landing.publish_version(spark, sf_small, scratch, "1.1").first().row_count
    landing.publish_version(spark, sf_small, scratch, "1.10")
    assert count("1.1") == count("1.10") == n
    with pytest.raises(LookupError):
        landing.read_version(spark, scratch, "1")


def test_customers_are_distinct_before_they_move(spark, sf_small):
    tx, labels = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("bank_txns", "credit_labels"))
    plan = unlabelled_customers(tx, labels)._jdf.queryExecution().executedPlan().toString()
    below = [line for line in plan.split("\n") if "Exchange" in line or "HashAggregate" in line or "FileScan" in line]
    for i, line in enumerate(below):
        assert "FileScan" not in line or "HashAggregate" in below[i - 1], plan
