"""Properties over generated series: sums, neighbours, spans and partition independence."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loopline.operators import rollup
from loopline.schema import READINGS_SCHEMA

BASE = dt.datetime(2024, 3, 30, 23, tzinfo=dt.timezone.utc)

readings_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "Ä"]), st.integers(0, 3 * 86400 * 1000),
              st.one_of(st.none(), st.floats(-1, 120, allow_nan=False)),
              st.one_of(st.none(), st.integers(0, 50))),
    min_size=1, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    data = [(BASE + dt.timedelta(milliseconds=ms), d, 0, None if s is None else s * 10, 0.0, s, 0.0, v)
            for d, ms, s, v in rows]
    return spark.createDataFrame(data, READINGS_SCHEMA)


@SETTINGS
@given(readings_strategy)
def test_rollup_vehicle_sums_match_raw(spark, rows):
    df = frame(spark, rows)
    total = df.agg(F.sum("nVehEntered")).first()[0]
    rolled = rollup.downsample(df).agg(F.sum("total_vehicles")).first()[0]
    assert rolled == total


windows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "zz"]),
              st.one_of(st.none(), st.integers(-3600 * 1000, 3 * 86400 * 1000)),
              st.one_of(st.none(), st.integers(0, 4 * 86400 * 1000))),
    min_size=1, max_size=6)
