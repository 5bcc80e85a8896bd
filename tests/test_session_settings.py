"""Answers do not depend on the session time zone or on ANSI mode."""

from __future__ import annotations

import pytest

from ledgerlens.plans import audit, cleaning, features, service
from tests.oracle import assert_same


@pytest.fixture()
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("module,name,sql", [
    (audit, "out_of_range_dates", audit.OUT_OF_RANGE_DATES_SQL),
    (features, "training_rows", features.TRAINING_SET_SQL),
    (cleaning, "impute_time_from_median", cleaning.MISSING_TIME_MEDIAN_SQL),
    (service, "monitor_service_levels", service.MONITOR_SERVICE_LEVELS_SQL),
], ids=["out_of_range_dates", "training_rows", "impute_time_from_median", "service_levels"])
def test_results_ignore_session_zone(pacific, data_root, module, name, sql):
    d = str(data_root / "odd")
    assert_same(getattr(module, name)(pacific, d), d, sql)


@pytest.fixture()
def lenient(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("module,name,sql", [
    (audit, "audit_input_quality", audit.AUDIT_SQL),
    (features, "training_rows", features.TRAINING_SET_SQL),
    (service, "classify_responses", service.CLASSIFY_RESPONSES_SQL),
], ids=["audit", "training_rows", "classify_responses"])
def test_results_ignore_ansi_mode(lenient, data_root, module, name, sql):
    d = str(data_root / "odd")
    assert_same(getattr(module, name)(lenient, d), d, sql)
