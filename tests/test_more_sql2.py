"""Audit checks and request-log summaries agree with their reference SQL."""

from __future__ import annotations

import pytest

from ledgerlens.plans import audit, service
from tests.oracle import assert_same

CASES = [
    (audit, "null_counts", audit.NULL_COUNTS_SQL),
    (audit, "duplicate_rows", audit.DUPLICATE_ROWS_SQL),
    (audit, "invalid_timestamps", audit.INVALID_TIMESTAMPS_SQL),
    (audit, "non_numeric_amounts", audit.NON_NUMERIC_AMOUNTS_SQL),
    (audit, "extreme_amounts", audit.EXTREME_AMOUNTS_SQL),
    (audit, "zero_amounts", audit.ZERO_AMOUNTS_SQL),
    (audit, "read_credit_labels", audit.READ_CREDIT_LABELS_SQL),
    (service, "throughput_stats", service.THROUGHPUT_STATS_SQL),
    (service, "latency_stats", service.LATENCY_STATS_SQL),
    (service, "load_test_report", service.LOAD_TEST_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, data_root, folder, module, name, sql):
    d = str(data_root / folder)
    assert_same(getattr(module, name)(spark, d), d, sql)
