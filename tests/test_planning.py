"""Forecasts against held-back flows and plain medians; corridor demand against a slow, simple solver."""

from __future__ import annotations

import os
import statistics
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from loopline.functions.least_squares import nonnegative_solution
from loopline.plans import planning
from loopline.plans.loading import clean_readings
from loopline.sources import tables

HOUR = "unix_seconds(hour) div 3600 AS h"


def _least_error(a: np.ndarray, b: np.ndarray) -> float:
    """Squared error of the best non-negative fit, one unknown after the other until nothing moves."""
    x = np.zeros(a.shape[1])
    for _ in range(20_000):
        before = x.copy()
        for j in range(len(x)):
            x[j] = max(0.0, x[j] - a[:, j] @ (a @ x - b) / (a[:, j] @ a[:, j]))
        if np.abs(x - before).max() <= 1e-9 * (1 + np.abs(x).max()):
            break
    return float(((a @ x - b) ** 2).sum())


def test_solver_reaches_the_least_error():
    rng = np.random.default_rng(3)
    for n, m in ((1, 1), (4, 9), (12, 7), (30, 40)):
        a = rng.integers(0, 3, (m, n)) * (rng.random((m, n)) < 0.4)
        a[0] = 1
        for b in (rng.random(m) * 900, np.zeros(m), -rng.random(m), rng.normal(size=m)):
            row, column = np.nonzero(a)
            x = nonnegative_solution(row, column, a[row, column].astype(float), b)
            assert x.min() >= 0
            assert ((a @ x - b) ** 2).sum() - _least_error(a.astype(float), b) <= 1.0001e-4 * (b @ b)


def test_demand_of_small_network(spark):
    corridors = spark.createDataFrame([(1, ["A", "B"]), (2, ["B", None, "C", "C"]), (3, ["X"]), (4, ["unmeasured"]), (5, []),
                                       (6, None)], "corridor_id long, lane_ids array<string>")
    flows = spark.createDataFrame([("A", 0, 100.0), ("B", 0, 150.0), ("C", 0, 100.0), ("X", 0, 7.0), ("C", 3600, 40.0),
                                   ("off", 0, 1.0), ("A", 7200, float("nan")), ("X", 7200, 1e200)], "lane_id string, s long, lane_flow double") \
        .select("lane_id", F.timestamp_seconds("s").alias("hour"), "lane_flow")
    found = {(r.corridor_id, r.h): (r.flow, r.measured_lanes) for r in
             planning.corridor_demand(corridors, flows).selectExpr("corridor_id", HOUR, "flow", "measured_lanes").collect()}
    want = {(1, 0): (100, 2), (2, 0): (50, 2), (3, 0): (7, 1), (2, 1): (20, 1), (3, 2): (1e200, 1)}
    assert found.keys() == want.keys()
    for k, (flow, lanes) in want.items():
        assert found[k][1] == lanes and abs(found[k][0] - flow) <= 0.03 * flow


def test_demand_reproduces_measured_flows(spark, tables_root):
    sf = os.path.join(tables_root, "sf0.001")
    lane = {r.detector_id: r.lane_id for r in tables.detectors(spark, sf).collect()}
    seen = defaultdict(list)
    for r in clean_readings(spark, sf).where("flow is not null").select("detector_id", "flow", F.expr(
            "unix_seconds(time) div 3600").alias("h")).collect():
        if r.detector_id in lane:
            seen[r.h, lane[r.detector_id], r.detector_id].append(r.flow)
    flows = defaultdict(lambda: defaultdict(list))
    for (h, lane_id, _), values in seen.items():
        flows[h][lane_id].append(statistics.fmean(values))
    routes = {r.corridor_id: r.lane_ids for r in tables.corridors(spark, sf).collect()}
    found = defaultdict(dict)
    for r in planning.corridor_demand_estimate(spark, sf).selectExpr("corridor_id", HOUR, "flow", "measured_lanes").collect():
        found[r.h][r.corridor_id] = r.flow
        assert r.flow >= 0 and r.measured_lanes == len(set(routes[r.corridor_id]) & set(flows[r.h]))
    for h, by_lane in flows.items():
        used = [c for c, ids in routes.items() if set(ids) & set(by_lane)]
        assert sorted(found.get(h, {})) == sorted(used)
        lanes = sorted({x for c in used for x in routes[c]} & set(by_lane))
        if lanes:
            a = np.array([[routes[c].count(x) for c in used] for x in lanes], float)
            b = np.array([statistics.fmean(by_lane[x]) for x in lanes])
            error = ((a @ [found[h][c] for c in used] - b) ** 2).sum()
            assert error - _least_error(a, b) <= 1.0001e-4 * (b @ b)


def test_forecast_beats_the_usual_flow(spark, tables_root):
    sf = os.path.join(tables_root, "sf0.1")
    hourly = planning.hourly_flow(clean_readings(spark, sf)).checkpoint()
    rows = planning.forecast_last_day(hourly).selectExpr("detector_id", HOUR, "flow", "usual_flow", "forecast").collect()
    series = defaultdict(dict)
    for r in hourly.selectExpr("detector_id", HOUR, "flow").collect():
        series[r.detector_id][r.h] = r.flow
    want = {}
    for d, flows in series.items():
        last = max(flows) // 24
        earlier = {h: f for h, f in flows.items() if h // 24 < last}
        for h, f in flows.items():
            if h // 24 == last and earlier:
                want[d, h] = (f, statistics.median([g for i, g in earlier.items() if i % 24 == h % 24] or earlier.values()))
    assert {(r.detector_id, r.h): (r.flow, r.usual_flow) for r in rows} == want
    assert all(r.forecast >= 0 for r in rows)
    assert sum(abs(r.forecast - r.flow) for r in rows) <= 0.85 * sum(abs(r.usual_flow - r.flow) for r in rows)


def test_forecast_ignores_the_day_it_forecasts(spark):
    # Made-up flows: detector a has two days and a new hour on the third, b stands still, c has one day.
    rows = [("a", 24 * d + h, 100.0 * (h + 1)) for d in range(2) for h in range(3)] + [("a", 48, 500.0), ("a", 53, 1.0)] \
        + [("b", 1, 0.0), ("b", 25, 0.0), ("c", 5, 9.0)]

    def forecasts(scale: float) -> dict:
        hourly = spark.createDataFrame(rows, "detector_id string, n long, flow double").select(
            "detector_id", F.timestamp_seconds(F.col("n") * 3600).alias("hour"),
            F.when(F.expr("n >= 48 or (detector_id = 'b' and n >= 24)"), F.col("flow") + scale).otherwise(F.col("flow")).alias("flow"),
            F.lit(60).cast("long").alias("readings"))
        return {(r.detector_id, r.h): (r.usual_flow, r.forecast) for r in planning.forecast_last_day(hourly).selectExpr(
            "detector_id", HOUR, "usual_flow", "forecast").collect()}

    found = forecasts(0.0)
    assert found == forecasts(777.0)
    assert found.keys() == {("a", 48), ("a", 53), ("b", 25)}
    assert found["a", 53][0] == 200.0 and found["b", 25] == (0.0, 0.0)
    assert abs(found["a", 48][1] - 100.0) < 1e-6


def test_no_readings(spark):
    empty = spark.createDataFrame([], "detector_id string, hour timestamp, flow double, readings long")
    assert planning.forecast_last_day(empty).count() == 0
    lanes = spark.createDataFrame([], "lane_id string, hour timestamp, lane_flow double")
    assert planning.corridor_demand(spark.createDataFrame([(1, ["A"])], "corridor_id long, lane_ids array<string>"), lanes).count() == 0
