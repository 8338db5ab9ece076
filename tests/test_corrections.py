"""Merging loads: the newest load wins per detector and time, whatever the order and wherever a run stops."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loopline.operators import ingest
from loopline.plans.corrections import merge_loads, merge_reloaded_readings
from loopline.schema import RAW_ATTRIBUTES, READINGS_SCHEMA
from loopline.sources import tables
from loopline.sources.readings_table import stored_rows, write_readings
from tests.tables import BASE, at, reading


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_equals_applying_loads_one_by_one(spark, tables_root, scale):
    folder = os.path.join(tables_root, scale)
    elements, loads = tables.interval_elements(spark, folder), tables.load_files(spark, folder)
    accepted = ingest.load_status(elements, loads).where("accepted").select("load_id")
    loaded = (ingest.to_readings(elements.join(accepted, "load_id", "left_semi"), loads, ["load_id", "seq", "element_id"])
              .join(loads.select("load_id", "received_at"), "load_id"))
    micros = F.unix_micros("time").alias("us")
    columns = ["detector_id", micros, "nVehContrib", "flow", "occupancy", "speed", "length", "nVehEntered"]
    stored: dict[tuple, list] = {}
    for r in tables.readings(spark, folder).select(*columns).collect():
        stored.setdefault(tuple(r[:2]), []).append((*r, None))
    for r in loaded.orderBy("received_at", "load_id", "seq", "element_id").select(*columns, "load_id").collect():
        stored[tuple(r[:2])] = [tuple(r)]
    found = merge_reloaded_readings(spark, folder).select(*columns, "load_id").collect()
    # Text form, since NaN is not equal to itself.
    assert Counter(map(repr, map(tuple, found))) == Counter(repr(r) for rows in stored.values() for r in rows)


def test_late_older_load_stop_and_rerun(spark, tmp_path):
    table, state = f"{tmp_path}/table", f"{tmp_path}/state"
    write_readings(spark.createDataFrame([reading("a", 0, flow=1), reading("a", 0, flow=1), reading("b", 0, flow=1),
                                          reading("b", 0, flow=1), reading("a", 90_000, flow=1)], READINGS_SCHEMA), table)
    loads = spark.createDataFrame([(1, "f", BASE, at(10)), (2, "f", BASE, at(20))],
                                  "load_id long, file_path string, base_time timestamp, received_at timestamp")

    def elements(*rows):
        """Made-up elements: load, position, begin, detector, flow."""
        df = spark.createDataFrame(list(rows), "load_id long, seq int, _begin string, _id string, _flow string")
        missing = [F.lit(None).cast("string").alias(a) for a in RAW_ATTRIBUTES if a not in df.columns]
        return df.select("*", *missing, F.col("seq").cast("long").alias("element_id"))

    def flows():
        return sorted((r.detector_id, r.time.day, r.flow, r.load_id) for r in stored_rows(spark, table).collect())

    def stop():
        raise RuntimeError("stopped")

    before = flows()
    newer = elements((2, 0, "0", "a", "5"), (2, 1, "0", "a", "6"), (2, 2, "1", "c", "7"))
    with pytest.raises(RuntimeError, match="stopped"):
        merge_loads(spark, newer, loads, table, state, stop)
    assert flows() == before
    expected = [("a", 1, 6.0, 2), ("a", 2, 1.0, None), ("b", 1, 1.0, None), ("b", 1, 1.0, None), ("c", 1, 7.0, 2)]
    for _ in range(2):
        merge_loads(spark, newer, loads, table, state)
        assert flows() == expected
    # A load received earlier but merged later doesn't undo the newer one.  Meanwhile another reading is added.
    added = []

    def append_once():
        if not added:
            added.append(write_readings(spark.createDataFrame([reading("d", 5, flow=9)], READINGS_SCHEMA), table))

    merge_loads(spark, elements((1, 0, "0", "a", "2"), (1, 1, "0", "b", "3")), loads, table, state, append_once)
    assert flows() == [("a", 1, 6.0, 2), ("a", 2, 1.0, None), ("b", 1, 3.0, 1), ("c", 1, 7.0, 2), ("d", 1, 9.0, None)]
