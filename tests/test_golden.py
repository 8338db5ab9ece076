"""The golden table: hand-checked answers for the traffic questions."""

from __future__ import annotations

import pytest

from loopline.plans import analytics as A
from tests.tables import GOLDEN, at, write_readings


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_readings(spark, str(tmp_path_factory.mktemp("golden")), GOLDEN)


def by_key(df, key="detector_id"):
    return {r[key]: r for r in df.collect()}


def test_counts(spark, golden):
    rows = A.readings_per_detector(spark, golden).collect()
    assert [(r.detector_id, r.readings) for r in rows] == [
        ("detector_1", 5), ("detector_2", 4), ("detector_3", 6)]
    assert A.row_count(spark, golden).first().original_count == 15


def test_trailing_window_and_peak(spark, golden):
    window = A.trailing_window_rows(spark, golden).collect()
    assert min(r.time for r in window) == at(3600).replace(tzinfo=None)
    assert {r.detector_id for r in window} == {"detector_1", "detector_2"}
    peak = by_key(A.trailing_peak_flow(spark, golden))
    assert set(peak) == {"detector_1", "detector_2"}
    assert peak["detector_1"].time == at(7200).replace(tzinfo=None)
    assert peak["detector_1"].flow == 3600
    stats = by_key(A.trailing_flow_stats(spark, golden))
    s1 = stats["detector_1"]
    assert (s1.records, s1.avg_flow, s1.max_flow, s1.min_flow) == (3, 3000.0, 3600.0, 1800.0)
    stale = by_key(A.stale_detectors(spark, golden))
    assert set(stale) == {"detector_3"}
    assert stale["detector_3"].stale_seconds == 18000 - 92


def test_interpolation_at_offset(spark, golden):
    est = by_key(A.speed_at_series_offset(spark, golden))
    d2 = est["detector_2"]
    assert d2.before_time == at(100).replace(tzinfo=None) and d2.after_time == at(300).replace(tzinfo=None)
    assert d2.ratio == 0.25 and d2.estimate == 11.0
    d3 = est["detector_3"]
    assert d3.before_time == at(92).replace(tzinfo=None)
    assert d3.after_time is None and d3.estimate is None and d3.ratio is None


def test_gaps_and_fills(spark, golden):
    rows = A.gap_report(spark, golden).where("detector_id = 'detector_3'").orderBy("gap_rank").collect()
    got = [(r.gap_rank, r.gap_seconds, r.suggested_fill) for r in rows]
    assert got == [(1, 60.0, 6.5), (2, 11.0, 13.0), (3, 10.5, 3.0)]
    all_gaps = A.detect_gaps(spark, golden).collect()
    assert all(r.gap_seconds > 10 for r in all_gaps)
    assert not any(r.prev_time == at(0).replace(tzinfo=None) and r.detector_id == "detector_3"
                   for r in all_gaps)


def test_completeness(spark, golden):
    c = by_key(A.series_completeness(spark, golden))["detector_3"]
    assert (c.total_points, c.span_seconds) == (6, 92.0)
    assert c.points_per_second == 6 / 92


def test_rollup_and_reduction(spark, golden):
    red = A.rollup_reduction(spark, golden).first()
    assert (red.original_count, red.aggregated_count) == (15, 21)
    assert red.reduction_pct == pytest.approx(-40.0)
    card = A.rollup_cardinality(spark, golden).first()
    assert (card.distinct_buckets, card.distinct_detectors, card.aggregated_count) == (7, 3, 21)
    top = [(r.bucket, r.detector_id, r.avg_flow, r.max_flow, r.total_vehicles)
           for r in A.five_minute_rollup(spark, golden).orderBy("bucket", "detector_id").collect()]
    expected = [
        (0, "detector_1", 9000.0, 9000.0, 3), (0, "detector_2", 2700.0, 3600.0, 2),
        (0, "detector_3", 2000.0, 3600.0, 4), (300, "detector_2", 3600.0, 3600.0, 1),
        (3300, "detector_1", 8000.0, 8000.0, 2), (3600, "detector_1", 1800.0, 1800.0, 1),
        (7200, "detector_1", 3600.0, 3600.0, 1), (10800, "detector_1", 3600.0, 3600.0, 1),
        (18000, "detector_2", 7200.0, 7200.0, 2)]
    assert top == [(at(b).replace(tzinfo=None), d, a, m, v) for b, d, a, m, v in expected]


def test_latest_rows_cut_a_bucket(spark, golden):
    rows = A.latest_rollup_rows(spark, golden, k=7).collect()
    assert [r.row_pos for r in rows] == list(range(1, 8))
    assert [(r.bucket, r.detector_id) for r in rows][-2:] == [
        (at(300).replace(tzinfo=None), "detector_2"), (at(0).replace(tzinfo=None), "detector_1")]
