"""Edge cases: bad text, empty tables, repeats, nulls, exact hits, long gaps, time zones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loopline.functions.timeutil import time_bucket
from loopline.operators import ingest, ranges
from loopline.plans import analytics as A
from loopline.schema import READINGS_SCHEMA
from tests.tables import at, reading, write_readings

ELEMENT_SCHEMA = ("element_id long, load_id long, seq int, _begin string, _end string, _id string, "
                  "_nVehContrib string, _flow string, _occupancy string, _speed string, "
                  "_harmonicMeanSpeed string, _length string, _nVehEntered string")


def element(eid, begin="1.00", ident="d", flow=None, vehicles=None, load=1, seq=0, occupancy=None):
    return (eid, load, seq, begin, None, ident, None, flow, occupancy, None, None, None, vehicles)


@pytest.fixture()
def elements(spark):
    # Made-up raw elements for the test, some deliberately malformed.
    rows = [
        element(1, flow=" 1.5 "), element(2, flow="1.234e+01"), element(3, flow=""),
        element(4, flow="abc"), element(5, flow="1,5"), element(6, vehicles="1.0"),
        element(7, vehicles="+12"), element(8, begin=None), element(9, ident=None),
        element(10, ident="x" * 51), element(11, ident="é" * 50), element(12, begin="1.001"),
        element(13, begin=" 2.5e1 "), element(14, begin="n/a"), element(15, occupancy="n/a"),
    ]
    return spark.createDataFrame(rows, ELEMENT_SCHEMA)


@pytest.fixture()
def loads(spark):
    return spark.createDataFrame([(1, "/f.xml", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
                                   dt.datetime(2024, 1, 1, 1, tzinfo=dt.timezone.utc))],
                                 "load_id long, file_path string, base_time timestamp, received_at timestamp")


def test_typed_defaults_rules(elements):
    rows = {r.element_id: r for r in ingest.typed_defaults(elements).collect()}
    assert rows[1].flow == 1.5 and rows[1].bad_attributes == []
    assert rows[2].flow == 12.34
    for eid in (3, 4, 5):
        assert rows[eid].flow is None and rows[eid].bad_attributes == ["flow"]
    assert rows[6].nVehEntered is None and rows[6].bad_attributes == ["nVehEntered"]
    assert rows[7].nVehEntered == 12
    assert rows[1].nVehContrib == 0 and rows[1].speed == 0.0
    assert rows[15].bad_attributes == ["occupancy"]


def test_first_broken_rule(elements, loads):
    reasons = {r.element_id: r.reason for r in ingest.validate_elements(elements, loads).collect()}
    assert reasons[1] is None and reasons[2] is None and reasons[7] is None
    assert reasons[3] == reasons[4] == reasons[5] == reasons[6] == "bad_measure"
    assert reasons[8] == "no_begin" and reasons[9] == "no_id" and reasons[10] == "long_id"
    assert reasons[11] is None
    assert reasons[13] is None and reasons[14] == "bad_begin"


def test_offsets_are_exact(elements, loads):
    times = {r.element_id: r.time for r in ingest.offset_to_timestamp(elements, loads).collect()}
    assert times[12] == dt.datetime(2024, 1, 1, 0, 0, 1, 1000)
    assert times[13] == dt.datetime(2024, 1, 1, 0, 0, 25)
    assert times[14] is None and times[8] is None


def test_missing_base_time_rejects_load(spark, elements):
    loads = spark.createDataFrame([(1, "/f.xml", None, dt.datetime(2024, 1, 1))],
                                  "load_id long, file_path string, base_time timestamp, received_at timestamp")
    v = ingest.load_status(elements.where("element_id IN (1, 2)"), loads).first()
    assert v.missing_base_time and v.bad_elements == 0 and not v.accepted
    assert ingest.accepted_readings(elements, loads).count() == 0


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], READINGS_SCHEMA).write.parquet(f"{folder}/detector_readings.parquet")
    assert A.trailing_peak_flow(spark, folder).count() == 0
    assert A.trailing_window_rows(spark, folder).count() == 0
    red = A.rollup_reduction(spark, folder).first()
    assert (red.original_count, red.aggregated_count, red.reduction_pct) == (0, 0, None)
    card = A.rollup_cardinality(spark, folder).first()
    assert tuple(card) == (0, 0, 0)
    assert A.latest_time(spark, folder).first().latest_time is None
    assert A.detect_gaps(spark, folder).count() == 0


def test_null_flow_never_peaks_but_counts(spark, tmp_path):
    folder = write_readings(spark, str(tmp_path), [
        reading("d", 0, None, 5), reading("d", 10, 100, 5), reading("d", 20, 300, 5),
        reading("d", 30, 300, 7), reading("d", 40, None, 9)])
    peak = A.trailing_peak_flow(spark, folder).first()
    assert (peak.time, peak.flow, peak.speed) == (at(20).replace(tzinfo=None), 300.0, 5.0)
    s = A.trailing_flow_stats(spark, folder).first()
    assert (s.records, s.avg_flow) == (5, 700 / 3)


def test_peak_tie_breaks_nulls_last(spark):
    df = spark.createDataFrame([reading("d", 5, 10, None, occupancy=1.0),
                                reading("d", 5, 10, 3.0, occupancy=None)], READINGS_SCHEMA)
    p = ranges.peak_reading(df).first()
    assert (p.speed, p.occupancy) == (3.0, None)


def test_single_reading_series(spark, tmp_path):
    folder = write_readings(spark, str(tmp_path), [reading("solo", 7, 1, 1)])
    c = A.series_completeness(spark, folder).first()
    assert (c.total_points, c.span_seconds, c.points_per_second) == (1, 0.0, None)
    assert A.detect_gaps(spark, folder).count() == 0
    assert A.interpolate_regular_grid(spark, folder).count() == 0


def test_gap_across_empty_days_found_once(spark, tmp_path):
    folder = write_readings(spark, str(tmp_path), [
        reading("d", 0, 1, 1), reading("d", 1, 1, 2), reading("d", 5 * 86400 + 0.25, 1, 3)])
    gaps = A.detect_gaps(spark, folder).collect()
    assert [(g.prev_time, g.gap_seconds) for g in gaps] == [(at(1).replace(tzinfo=None), 5 * 86400 - 0.75)]
    lag = {r.time: r for r in A.lag_previous(spark, folder).collect()}
    assert lag[at(5 * 86400 + 0.25).replace(tzinfo=None)].prev_speed == 2.0


def test_weekly_buckets_start_on_monday(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 3, 12, tzinfo=dt.timezone.utc),),
                                (dt.datetime(1969, 12, 31, 12, tzinfo=dt.timezone.utc),)], "t timestamp")
    got = sorted(r.b for r in df.select(time_bucket("t", "7 days").alias("b")).collect())
    assert got == [dt.datetime(1969, 12, 29), dt.datetime(2024, 1, 1)]


def test_repeats_and_conflicts(spark, tmp_path):
    r = reading("d", 0, 1, 1)
    folder = write_readings(spark, str(tmp_path), [r, r, r, reading("d", 0, 2, 1), reading("d", 9, 1, 1)])
    dup = A.duplicate_readings_report(spark, folder).first()
    assert (dup.rows, dup.distinct_rows, dup.repeats) == (5, 3, 2)
    conf = A.conflicting_readings(spark, folder).first()
    assert (conf.versions, conf.copies) == (2, 4)
    assert A.dedupe_readings(spark, folder).count() == 3
    assert A.lag_previous(spark, folder).count() == 5


def test_window_open_bounds_and_empty_windows(spark, tmp_path):
    folder = write_readings(spark, str(tmp_path), [reading("d", s, s, 1) for s in (0, 3600, 7300, 9000)])
    spark.createDataFrame(
        [(1, "d", None, at(3600)), (2, "d", at(3600), None), (3, "d", at(10), at(5)),
         (4, "nobody", at(0), at(10)), (5, "d", at(3599), at(7300))],
        "window_id long, detector_id string, start_time timestamp, end_time timestamp") \
        .write.parquet(f"{folder}/report_windows.parquet")
    stats = {r.window_id: r for r in A.window_flow_stats(spark, folder).collect()}
    assert (stats[1].records, stats[1].max_flow) == (2, 3600.0)
    assert (stats[2].records, stats[2].min_flow) == (3, 3600.0)
    assert stats[3].records == 0 and stats[3].avg_flow is None and stats[4].records == 0
    assert (stats[5].records, stats[5].avg_flow) == (2, (3600 + 7300) / 2)
    peaks = {r.window_id: r.flow for r in A.window_peak_flow(spark, folder).collect()}
    assert peaks == {1: 3600.0, 2: 9000.0, 5: 7300.0}
    assert A.time_range_filter(spark, folder).where(F.col("window_id") == 2).count() == 3
