"""The shared work folder stays the same for the life of a session."""

from __future__ import annotations

from ledgerlens.session import checkpoint_root, work_path


def test_many_calls_return_one_folder(spark):
    first = checkpoint_root(spark)
    assert {checkpoint_root(spark) for _ in range(500)} == {first}
    assert spark.sparkContext.getCheckpointDir() == first


def test_fresh_paths_differ_and_stay_below_the_root(spark):
    a, b = work_path(spark, "x", fresh=True), work_path(spark, "x", fresh=True)
    assert a != b and a.startswith(checkpoint_root(spark)) and b.startswith(checkpoint_root(spark))
