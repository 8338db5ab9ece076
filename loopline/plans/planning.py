"""Jobs that plan ahead: hourly flow forecasts, and the demand on each corridor.

Both work on clean readings, reduced first to one flow per detector and UTC hour.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopline.functions.aggregates import exact_mean, exact_sum, ordered_sum
from loopline.functions.least_squares import nonnegative_solution
from loopline.functions.timeutil import floor_div, micros, utc_day
from loopline.operators import rollup
from loopline.operators.components import components
from loopline.plans.loading import clean_readings
from loopline.sources import tables

HOUR_MICROS = 3_600_000_000
# Days of its own readings at an hour of the day that count as much as the pattern all detectors share.
SHARED_PATTERN_DAYS = 20.0
# Levels and pattern depend on each other; a third round changes forecasts by less than 0.1%.
FIT_ROUNDS = 2


def hourly_flow(readings: DataFrame) -> DataFrame:
    """Mean non-null flow per detector and UTC hour, and how many readings it rests on."""
    return (rollup.assign_bucket(readings.where("flow is not null"), "1 hour", rollup.EPOCH, out="hour")
            .groupBy("detector_id", "hour").agg(exact_mean("flow").alias("flow"), F.count("flow").alias("readings")))


def _with_level(cells: DataFrame) -> DataFrame:
    """Add each detector's level: its vehicles over what the shared pattern alone would give."""
    series = Window.partitionBy("detector_id")
    expected = F.sum(F.col("pattern") * F.col("readings")).over(series)
    return cells.withColumn("level", F.coalesce(F.try_divide(F.sum("flows").over(series), expected), F.lit(0.0)))


def forecast_last_day(hourly: DataFrame) -> DataFrame:
    """Forecast the hours of every detector's last UTC day from all earlier days.

    All detectors together give the daily pattern, one factor per hour of the day;
    each detector's earlier hours give its level.  Level times pattern is the
    forecast, drawn towards the detector's own mean at that hour the more days
    it has there.  ``usual_flow`` is its median at that hour, or over all its hours
    if it has none.  Detectors with a single day have no rows.
    """
    day, clock = utc_day("hour"), F.pmod(floor_div(micros("hour"), HOUR_MICROS), F.lit(24))
    last = hourly.groupBy("detector_id").agg(F.max(day).alias("last_day"))
    dated = hourly.join(last, "detector_id").withColumn("clock", clock)
    earlier = dated.where(day < F.col("last_day"))
    cells = (earlier.groupBy("detector_id", "clock")
             .agg(F.median("flow").alias("median"), exact_mean("flow").alias("mean"), F.count("flow").alias("days"),
                  exact_sum(F.col("flow") * F.col("readings")).alias("flows"), F.sum("readings").alias("readings"))
             .checkpoint())
    fitted = cells.withColumn("pattern", F.lit(1.0))
    for _ in range(FIT_ROUNDS):
        pattern = (_with_level(fitted).groupBy("clock")
                   .agg(F.try_divide(F.sum("flows"), F.sum(F.col("level") * F.col("readings"))).alias("pattern"))
                   .withColumn("pattern", F.coalesce("pattern", F.lit(1.0))))
        fitted = cells.join(F.broadcast(pattern), "clock")  # 24 rows
    levels = _with_level(fitted).groupBy("detector_id").agg(F.max("level").alias("level"))
    medians = earlier.groupBy("detector_id").agg(F.median("flow").alias("overall"))
    shared = F.col("level") * F.coalesce("pattern", F.lit(1.0))
    days = F.coalesce("days", F.lit(0))
    forecast = (days * F.coalesce("mean", F.lit(0.0)) + SHARED_PATTERN_DAYS * shared) / (days + SHARED_PATTERN_DAYS)
    return (dated.where(day == F.col("last_day")).select("detector_id", "hour", "clock", "flow")
            .join(levels, "detector_id").join(medians, "detector_id")
            .join(cells.select("detector_id", "clock", "median", "mean", "days"), ["detector_id", "clock"], "left")
            .join(F.broadcast(pattern), "clock", "left")
            .select("detector_id", "hour", "flow", F.coalesce("median", "overall").alias("usual_flow"),
                    F.greatest(forecast, F.lit(0.0)).alias("forecast")))


def flow_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast every detector's hourly flow on its last day, beside the measured and the usual flow."""
    return forecast_last_day(hourly_flow(clean_readings(spark, tables_dir)).checkpoint())


def _demand(entries: pd.DataFrame) -> pd.DataFrame:
    """Corridor flows of one hour on one connected piece of the network."""
    entries = entries.sort_values(["corridor_id", "lane_id"])  # equal results however rows arrive
    lane, lanes = pd.factorize(entries["lane_id"])
    corridor, corridors = pd.factorize(entries["corridor_id"])
    target = np.zeros(len(lanes))
    target[lane] = entries["lane_flow"]
    flow = nonnegative_solution(lane, corridor, entries["passes"].to_numpy(float), target)
    return pd.DataFrame({"corridor_id": corridors, "hour_number": entries["hour_number"].iloc[0], "flow": flow,
                         "measured_lanes": np.bincount(corridor)})


def corridor_demand(corridors: DataFrame, lane_flows: DataFrame) -> DataFrame:
    """Flows per corridor and hour that together come closest to the measured flow of every lane.

    ``lane_flows`` has lane_id, hour and lane_flow.  A corridor's flow passes each of its
    lanes, twice if named twice.  Lanes without a finite flow in an hour don't restrict it;
    corridors without any such lane have no row.  Hours are solved apart from each other,
    and so are corridors that no shared lanes connect: a task holds one hour of one
    connected piece of the network, however long the history is.
    """
    entries = (corridors.select("corridor_id", F.explode("lane_ids").alias("lane_id")).where("lane_id is not null")
               .groupBy("corridor_id", "lane_id").agg(F.count(F.lit(1)).alias("passes")))
    one = F.min("lane_id").over(Window.partitionBy("corridor_id"))
    placed = entries.withColumn("a", one)
    pieces = components(placed.select("a", F.col("lane_id").alias("b"))).withColumnRenamed("node", "a")
    hour: Column = floor_div(micros("hour"), HOUR_MICROS)
    return (placed.join(pieces, "a", "left").withColumn("piece", F.coalesce("component", "a"))
            .join(lane_flows.where(F.abs("lane_flow") < float("inf")).withColumn("hour_number", hour), "lane_id")
            .select("piece", "hour_number", "corridor_id", "lane_id", "passes", "lane_flow")
            .groupBy("piece", "hour_number")
            .applyInPandas(_demand, "corridor_id long, hour_number long, flow double, measured_lanes long")
            .select("corridor_id", F.timestamp_seconds(F.col("hour_number") * 3600).alias("hour"), "flow", "measured_lanes"))


def hourly_lane_flow(hourly: DataFrame, detectors: DataFrame) -> DataFrame:
    """A lane's flow per hour: the mean over its detectors."""
    places = detectors.select("detector_id", "lane_id").where("lane_id is not null").distinct()
    return (hourly.join(places, "detector_id").groupBy("lane_id", "hour")
            .agg((ordered_sum("flow") / F.count(F.lit(1))).alias("lane_flow")))


def corridor_demand_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vehicles per hour on each corridor, so that simulated routes reproduce the measured flows."""
    hourly = hourly_flow(clean_readings(spark, tables_dir))
    return corridor_demand(tables.corridors(spark, tables_dir), hourly_lane_flow(hourly, tables.detectors(spark, tables_dir)))
