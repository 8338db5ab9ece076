"""Plan shape: filters reach the scan, no Python in the hot path, windows are partitioned."""

from __future__ import annotations

import os

import pytest

from loopline.plans import analytics as A


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(tables_root):
    return os.path.join(tables_root, "sf0.01")


def test_trailing_window_pushes_bounds_into_scan(spark, sf):
    p = plan_of(A.trailing_window_rows(spark, sf))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in p


@pytest.mark.parametrize("name", ["five_minute_rollup", "gap_report", "interpolate_targets",
                                  "lag_previous", "window_flow_stats", "trailing_peak_flow",
                                  "locf_regular_grid", "typed_defaults"])
def test_no_python_udf(spark, sf, name):
    from loopline.plans import loading
    job = getattr(A, name, None) or getattr(loading, name)
    p = plan_of(job(spark, sf))
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_series_windows_are_partitioned_by_detector_and_slice(spark, sf):
    p = plan_of(A.detect_gaps(spark, sf))
    assert "Window [lag(" in p
    assert "hashpartitioning(detector_id#" in p and "_slice" in p


def test_rollup_aggregates_partially_before_shuffle(spark, sf):
    p = plan_of(A.five_minute_rollup(spark, sf))
    assert "partial_max(flow" in p


def test_scan_reads_only_needed_columns(spark, sf):
    p = plan_of(A.series_extent(spark, sf))
    assert "ReadSchema: struct<time:timestamp,detector_id:string>" in p
