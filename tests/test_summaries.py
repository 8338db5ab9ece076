"""Stored day summaries: the same answers as the readings themselves, after every kind of change."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from loopline.plans.summaries import refresh_summaries, trailing_reduction, trailing_week_reduction
from loopline.schema import READINGS_SCHEMA
from loopline.sources.readings_table import compact_chunks, drop_chunks, read_readings, write_readings
from loopline.sources.tables import readings
from tests.tables import reading

DAY = 86_400


def _check(answer, rows, days=7):
    """Compare with counts over the readings: exact, but for detectors within 5%."""
    by_day = defaultdict(list)
    for r in rows.selectExpr("unix_micros(time) div 300000000 as bucket", "detector_id").collect():
        by_day[dt.date(1970, 1, 1) + dt.timedelta(days=r.bucket // 288)].append(r)
    found = {r.day: r for r in answer.collect()}
    assert set(found) == set(by_day)
    for day, r in found.items():
        inside = [x for i in range(days) for x in by_day.get(day - dt.timedelta(days=i), [])]
        detectors = len({x.detector_id for x in inside})
        assert (r.readings, r.buckets) == (len(inside), len({x.bucket for x in inside}))
        assert abs(r.approx_detectors - detectors) <= 0.05 * detectors
        assert r.reduction_pct == pytest.approx((1 - r.buckets * r.approx_detectors / r.readings) * 100)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trailing_week_matches_readings(spark, tables_root, scale):
    folder = os.path.join(tables_root, scale)
    _check(trailing_week_reduction(spark, folder), readings(spark, folder))


def test_only_new_readings_are_summarised(spark, tmp_path):
    table = f"{tmp_path}/table"

    def add(*rows):
        write_readings(spark.createDataFrame(list(rows), READINGS_SCHEMA), table)

    def refreshed():
        parts = refresh_summaries(spark, table)
        _check(trailing_reduction(spark, table, 3), read_readings(spark, table), 3)
        return [(p.day, p.rows) for p in parts]

    assert trailing_reduction(spark, table).collect() == []
    add(reading("a", 0), reading("a", 0), reading("A", 299), reading("", DAY - 1), reading("a ", 4 * DAY), reading("a", -1))
    assert refreshed() == [("2023-12-31", 1), ("2024-01-01", 4), ("2024-01-05", 1)]
    add(reading("b", 10), reading("b", 2 * DAY))
    assert refreshed() == [("2024-01-01", 1), ("2024-01-03", 1)]
    assert refreshed() == []
    compact_chunks(spark, table, "2024-01-02T00:00:00+00:00", "0 days")
    assert refreshed() == [("2023-12-31", 1), ("2024-01-01", 5)]
    drop_chunks(spark, table, "2024-01-02T00:00:00+00:00", "0 days")
    assert refreshed() == []
