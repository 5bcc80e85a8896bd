"""Recurring payments and flag phrases. Payees, customers and labels are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerlens.operators.flag_phrases import flag_phrases
from ledgerlens.operators.recurring import recurring_payments
from ledgerlens.plans import discovery
from tests.oracle import assert_same

TX = "customer_id string, txn_timestamp timestamp_ntz, amount int, description string"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_recurring_payments_match_sql(spark, data_root, folder):
    d = str(data_root / folder)
    assert assert_same(discovery.recurring_payments(spark, d), d, discovery.RECURRING_PAYMENTS_SQL) > 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_flag_phrases_match_sql(spark, data_root, folder):
    d = str(data_root / folder)
    assert assert_same(discovery.find_flag_phrases(spark, d), d, discovery.FLAG_PHRASES_SQL) > 0


def test_planted_series_are_found_among_irregular_spending(spark):
    """Periods shifted by weekends and with missed payments, next to payees visited at random."""
    rng, rows, planted = random.Random(4), [], set()
    start = dt.datetime(2024, 1, 1, 9)
    for c in range(60):
        for s, period in enumerate(rng.sample([7, 14, 28, 30, 91], 3)):
            name, day = f"service {'abcdefghij'[c % 10]}{'xyz'[s]}", start + dt.timedelta(rng.randrange(20))
            planted.add((f"C{c}", name, period))
            while day < start + dt.timedelta(500):
                if rng.random() > 0.04:  # a missed payment now and then
                    paid = day + dt.timedelta({5: 2, 6: 1}.get(day.weekday(), 0))  # due on a weekend: paid on Monday
                    rows.append((f"C{c}", paid, -10 - s, f"{name.upper()} {paid:%b}"))
                day += dt.timedelta(period)
        for _ in range(120):
            rows.append((f"C{c}", start + dt.timedelta(rng.randrange(500)), -rng.randrange(1, 90), f"shop {'pqrstu'[rng.randrange(6)]}"))
    found = {(r.customer_id, r.payee, round(r.period_days)) for r in recurring_payments(spark.createDataFrame(rows, TX)).collect()}
    right = {f for f in found if any(f[:2] == p[:2] and abs(f[2] - p[2]) <= 1 for p in planted)}
    assert len(right) >= 0.9 * len(planted) and len(right) >= 0.9 * len(found)


def test_no_rows_give_no_rows(spark):
    none = spark.createDataFrame([], TX)
    labels = spark.createDataFrame([], "customer_id string, defaulted_within_90d int")
    assert recurring_payments(none).count() == flag_phrases(none, labels).count() == 0


def test_phrases_linked_to_default_come_first(spark):
    rng, rows, labels = random.Random(1), [], []
    for c in range(400):
        bad = rng.random() < 0.3
        labels += [(f"C{c}", int(bad))] * rng.choice([1, 2])
        texts = ["corner shop", "fuel station", rng.choice(["red cab", "blue cab"])]
        texts += ["quick pay day loan"] if rng.random() < (0.6 if bad else 0.05) else []
        rows += [(f"C{c}", None, -1, t.title()) for t in texts] * 2 + [(f"C{c}", None, 1, "loan payroll")]
    labels += [("C0", 1 - labels[0][1]), ("C1", None), ("nobody", 1)]
    found = flag_phrases(spark.createDataFrame(rows, TX), spark.createDataFrame(labels, "customer_id string, defaulted_within_90d int"))
    best = found.orderBy("score", ascending=False).limit(9).collect()
    assert {r.phrase for r in best} == {"quick", "pay", "day", "loan", "quick pay", "pay day", "day loan", "quick pay day", "pay day loan"}
    assert all(r.default_rate > 2 * r.other_rate for r in best)
    shop = found.filter("phrase = 'corner shop'").first()
    assert shop.n_customers == 399 and shop.other_rate is None and abs(shop.score) < 1e-9
