"""Properties: results ignore row order and partitioning."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators.quantiles import exact_percentiles
from ledgerlens.sources import tables
from tests.oracle import same_rows

values = st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                            st.one_of(st.none(), st.integers(-50, 50).map(float),
                                      st.floats(-1e6, 1e6, allow_nan=False))),
                  min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=values, parts=st.sampled_from([1, 3, 17]))
def test_exact_percentiles_match_numpy(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    got = {r.g: r for r in exact_percentiles(df, "v", probs, ["g"], partitions=parts).collect()}
    groups = {g for g, v in rows if v is not None}
    assert set(got) == groups
    for g in groups:
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for k, p in probs.items():
            exp = float(np.quantile(vals, p))
            assert abs(got[g][k] - exp) <= 1e-9 * max(1.0, abs(exp)), (g, k)


def test_features_ignore_partitioning(spark, data_root):
    tx = tables.read_bank_txns(spark, str(data_root / "odd"))
    shuffled = tx.repartition(13, F.rand(seed=7))
    same_rows(feat.training_features(shuffled), feat.training_features(tx))
