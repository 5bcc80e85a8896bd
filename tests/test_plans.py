"""Plan checks: work stays in the JVM, filters and column pruning reach the scan,
and windows over transaction rows are partitioned and linear."""

from __future__ import annotations

import re

import pytest

from ledgerlens.operators import cleaning as CL
from ledgerlens.plans import audit, cleaning, features, prep, profiles, scoring, service
from ledgerlens.sources import tables

PLANNED = [
    (features, "training_rows"), (features, "customer_base_aggregates"),
    (features, "tag_keyword_sets"), (audit, "parse_landed_transactions"),
    (audit, "null_counts"), (audit, "duplicate_keys"), (profiles, "transaction_summary"),
    (profiles, "class_distribution"), (scoring, "validate_score_payloads"),
    (scoring, "model_input_features"), (service, "classify_responses"),
    (service, "error_summary"), (prep, "keyword_hit_rates"), (prep, "risk_bands"),
    (prep, "monthly_feature_snapshots"), (prep, "monitor_input_completeness"),
    (cleaning, "infer_type_from_text"), (cleaning, "latest_posted_transactions"),
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", PLANNED, ids=[n for _, n in PLANNED])
def test_no_python_evaluation(spark, sf_small, module, name):
    plan = physical(getattr(module, name)(spark, sf_small))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)


def test_flagship_scan_is_pruned_and_filtered(spark, sf_small):
    plan = physical(features.training_rows(spark, sf_small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "bank_txns" in line]
    assert scans
    main = [s for s in scans if "description" in s]
    assert main and "IsNotNull(customer_id)" in main[0]
    for s in scans:
        assert "loaded_at" not in s and "txn_type" not in s
    # Two hash exchanges (customer-month, then customer), plus the one-row bounds.
    assert len(re.findall(r"Exchange hashpartitioning\(customer_id", plan)) == 2


def test_neighbour_windows_are_partitioned_and_linear(spark, sf_small):
    df = CL.impute_time_from_neighbours(tables.read_bank_txns(spark, sf_small))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "windowspecdefinition" in line]
    assert windows
    for w in windows:
        # A frame from a later row to the partition end is re-evaluated per row.
        assert not re.search(r"RowFrame, [0-9]+, unboundedfollowing", w), w
        assert "windowspecdefinition(customer_id" in w or "windowspecdefinition(_pid" in w
