"""Small tables built by the tests, written as a tables folder."""

from __future__ import annotations

import datetime as dt

from loopline.schema import READINGS_SCHEMA

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def reading(det: str, seconds: float, flow=0.0, speed=0.0, vehicles=0, occupancy=0.0,
            contrib=0, length=0.0):
    def num(v, kind):
        return None if v is None else kind(v)
    return (at(seconds), det, num(contrib, int), num(flow, float), num(occupancy, float),
            num(speed, float), num(length, float), num(vehicles, int))


def write_readings(spark, folder: str, rows) -> str:
    spark.createDataFrame(rows, READINGS_SCHEMA).write.mode("overwrite") \
        .parquet(f"{folder}/detector_readings.parquet")
    return folder


# The golden table: three detectors whose rows exercise window bounds, ties,
# exact hits, missing neighbours, gaps of exactly and just over 10 s, the
# no-vehicle marker and a fractional time.
GOLDEN = [
    reading("detector_1", 0, 9000, 9, 3),
    reading("detector_1", 3599, 8000, 9, 2),
    reading("detector_1", 3600, 1800, 11, 1),
    reading("detector_1", 7200, 3600, 12, 1),
    reading("detector_1", 10800, 3600, 13, 1),
    reading("detector_2", 0, 3600, 8, 1),
    reading("detector_2", 100, 1800, 10, 1),
    reading("detector_2", 300, 3600, 14, 1),
    reading("detector_2", 18000, 7200, 12, 2),
    reading("detector_3", 0, 3600, 10, 1),
    reading("detector_3", 10, 3600, 12, 1),
    reading("detector_3", 21, 3600, 14, 1),
    reading("detector_3", 81, 0, -1, 0),
    reading("detector_3", 81.5, 0, 0, 0),
    reading("detector_3", 92, 1200, 6, 1),
]
