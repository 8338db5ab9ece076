"""Lane and corridor jobs: approximate percentiles against exact ranks, and small hand-checked cases."""

from __future__ import annotations

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from loopline.plans import analytics, network
from loopline.sources import tables


def test_speed_percentiles_hold_their_rank(spark, tables_root):
    sf = os.path.join(tables_root, "sf0.01")
    lane = {r.detector_id: r.lane_id for r in tables.detectors(spark, sf).collect()}
    speeds = defaultdict(list)
    for d, h, v in tables.readings(spark, sf).where("speed >= 0").select(
            "detector_id", F.expr("unix_seconds(time) div 3600"), "speed").collect():
        if d in lane:
            speeds[lane[d], h].append(v)
    found = network.speed_percentiles_per_lane(spark, sf).withColumn("h", F.expr("unix_seconds(hour) div 3600")).collect()
    assert len(found) == len(speeds)
    for r in found:
        s = sorted(speeds[r.lane_id, r.h])
        assert r.n == len(s)
        for q, v in ((0.5, r.p50_speed), (0.85, r.p85_speed)):
            ranks = [i for i, x in enumerate(s, 1) if x == v]
            assert ranks and min(abs(i - math.ceil(q * r.n)) for i in ranks) <= 0.01 * r.n


def _write(spark, folder, readings):
    """Made-up readings (seconds, detector, flow, speed), two detectors on one lane and one on another."""
    spark.createDataFrame(readings, "s long, detector_id string, flow double, speed double").select(
        F.timestamp_seconds("s").alias("time"), "detector_id", F.lit(1).alias("nVehContrib"), "flow",
        F.lit(1.0).alias("occupancy"), "speed", F.lit(4.0).alias("length"), F.lit(1).alias("nVehEntered")) \
        .write.parquet(f"{folder}/detector_readings.parquet")
    spark.createDataFrame([("a", "L1", 60.0), ("b", "L1", 60.0), ("c", "L2", 60.0)],
                          "detector_id string, lane_id string, freq double").write.parquet(f"{folder}/detectors.parquet")
    spark.createDataFrame([("L1", 100.0, 20.0), ("L2", 50.0, 10.0)],
                          "lane_id string, length double, speed_limit double").write.parquet(f"{folder}/lanes.parquet")
    spark.createDataFrame([(1, ["L1", "L2", "L1"]), (2, ["L1", "gone"]), (3, ["L2"])],
                          "corridor_id long, lane_ids array<string>").write.parquet(f"{folder}/corridors.parquet")
    return folder


def test_small_network(spark, tmp_path):
    sf = _write(spark, str(tmp_path), [
        (0, "a", 60.0, 4.0), (60, "a", 120.0, 6.0), (300, "b", 60.0, 5.0), (600, "a", 60.0, 15.0), (900, "a", 60.0, 5.0),
        (960, "c", 60.0, -1.0), (970, "elsewhere", 60.0, 1.0)])
    runs = network.congestion_episodes(spark, sf).orderBy("start_time").select(F.unix_seconds("start_time"), F.unix_seconds(
        "end_time"), "buckets", "min_speed").collect()
    assert [tuple(r) for r in runs] == [(0, 600, 2, 5.0), (900, 1200, 1, 5.0)]
    times = {r.corridor_id: (r.entries, r.measured_entries, r.travel_seconds, r.free_flow_seconds)
             for r in network.corridor_travel_times(spark, sf).collect()}
    assert times == {1: (3, 2, 100 / 7 + 5 + 100 / 7, 15.0), 2: (2, 1, None, None)}
    outages = analytics.detector_outage_intervals(spark, sf).select("detector_id", "outage_seconds").collect()
    assert sorted(map(tuple, outages)) == [("a", 300.0), ("a", 540.0)]


def test_balance_finds_a_detector_that_miscounts(spark, tmp_path):
    # Made-up counts: every minute one vehicle drives E1, E2 and E3; the detector on E2 misses
    # every other one, and the detector on E3 was silent for half of the second hour.
    seen = {"a": lambda m: 1, "b": lambda m: m % 2, "c": lambda m: 1 if m < 90 else None}
    rows = [(60 * m, d, f(m)) for d, f in seen.items() for m in range(120) if f(m) is not None]
    spark.createDataFrame([*rows, rows[0], (0, "a", 0), (30, "a", None)], "s long, detector_id string, nVehEntered int").select(
        F.timestamp_seconds("s").alias("time"), "detector_id", F.lit(1).alias("nVehContrib"), F.lit(1.0).alias("flow"),
        F.lit(1.0).alias("occupancy"), F.lit(1.0).alias("speed"), F.lit(4.0).alias("length"), "nVehEntered") \
        .write.parquet(f"{tmp_path}/detector_readings.parquet")
    spark.createDataFrame([("a", "E1_0", 60.0), ("b", "E2_0", 60.0), ("c", "E3_0", 60.0)],
                          "detector_id string, lane_id string, freq double").write.parquet(f"{tmp_path}/detectors.parquet")
    spark.createDataFrame([(f"E{i}_0", f"E{i}") for i in (1, 2, 3)], "lane_id string, edge_id string") \
        .write.parquet(f"{tmp_path}/lanes.parquet")
    spark.createDataFrame([(1, ["E1_0", "E2_0", "E3_0"]), (2, ["E1_0", None, "E3_0"]), (3, [])],
                          "corridor_id long, lane_ids array<string>").write.parquet(f"{tmp_path}/corridors.parquet")
    found = {(r.edge_id, r.previous_edge_id, r.h): (r.difference, r.coverage, r.previous_coverage)
             for r in network.edge_flow_balance(spark, str(tmp_path)).withColumn("h", F.expr("unix_seconds(hour) div 3600")).collect()}
    assert found == {("E2", "E1", 0): (-30.0, 1.0, 1.0), ("E2", "E1", 1): (-30.0, 1.0, 1.0),
                     ("E3", "E2", 0): (30.0, 1.0, 1.0), ("E3", "E2", 1): (0.0, 0.5, 1.0)}


def test_jams_spread_over_neighbouring_lanes(spark, tmp_path):
    # Made-up slow buckets (number of the 5-minute bucket, lane).  E1 has two lanes that take turns; C2 follows
    # E1_1 on a corridor; D and F meet only through a missing lane, and G touches F in time without overlap.
    slow = [(0, "E1_0"), (1, "E1_0"), (1, "E1_1"), (2, "E1_1"), (2, "C2"), (3, "C2"), (20, "E1_0"), (20, "D"), (20, "F"), (21, "G")]
    lanes = {"E1_0": "E1", "E1_1": "E1", "C2": "C", "D": "D", "F": "F", "G": "G"}
    spark.createDataFrame([(300 * b, lane) for b, lane in slow], "s long, detector_id string").select(
        F.timestamp_seconds("s").alias("time"), "detector_id", F.lit(1).alias("nVehContrib"), F.lit(1.0).alias("flow"),
        F.lit(1.0).alias("occupancy"), F.lit(2.0).alias("speed"), F.lit(4.0).alias("length"), F.lit(1).alias("nVehEntered")) \
        .write.parquet(f"{tmp_path}/detector_readings.parquet")
    spark.createDataFrame([(x, x, 60.0) for x in lanes], "detector_id string, lane_id string, freq double") \
        .write.parquet(f"{tmp_path}/detectors.parquet")
    spark.createDataFrame([(x, e, 10.0) for x, e in lanes.items()], "lane_id string, edge_id string, speed_limit double") \
        .write.parquet(f"{tmp_path}/lanes.parquet")
    spark.createDataFrame([(1, ["C2", "E1_1"]), (2, ["D", None, "F", "G"]), (3, [])], "corridor_id long, lane_ids array<string>") \
        .write.parquet(f"{tmp_path}/corridors.parquet")
    jams = network.traffic_jams(spark, str(tmp_path)).select("origin_lane_id", F.unix_seconds("start_time"), F.unix_seconds(
        "end_time"), "episodes", "lanes", "congested_minutes").collect()
    assert sorted(map(tuple, jams)) == [("D", 6000, 6300, 1, 1, 5), ("E1_0", 0, 1200, 3, 3, 30), ("E1_0", 6000, 6300, 1, 1, 5),
                                        ("F", 6000, 6300, 1, 1, 5), ("G", 6300, 6600, 1, 1, 5)]
