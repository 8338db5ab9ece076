"""Data-quality reports: repeats, conflicts, markers, configuration and coverage.

Repeated rows come from reloaded files; conflicting rows share a detector and
time but differ in a measure.  Every report is a chain of aggregates, so a
large group of copies is collapsed map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopline.functions.aggregates import best_reading
from loopline.functions.timeutil import elapsed_seconds, utc_day
from loopline.schema import READING_COLUMNS


def row_count(df: DataFrame) -> DataFrame:
    """One row: all rows, repeated ones and null measures included."""
    return df.agg(F.count(F.lit(1)).alias("original_count"))


def dedupe(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One copy of each distinct row (nulls equal to nulls); conflicting rows all stay."""
    columns = columns or READING_COLUMNS
    return df.select(*columns).dropDuplicates(columns)


def _versions(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_report(df: DataFrame, key: str = "detector_id",
                     columns: list[str] | None = None) -> DataFrame:
    """Per series: rows, distinct rows and repeats (rows minus distinct rows)."""
    columns = columns or READING_COLUMNS
    return (_versions(df, columns).groupBy(key)
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeats", F.col("rows") - F.col("distinct_rows")))


def conflicting_readings(df: DataFrame, keys: list[str] | None = None, time_col: str = "time",
                         columns: list[str] | None = None) -> DataFrame:
    """(series, time) pairs holding two or more different rows: versions and copies."""
    keys = keys or ["detector_id"]
    columns = columns or READING_COLUMNS
    return (_versions(df, columns).groupBy(*keys, time_col)
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("_copies").alias("copies"))
            .where(F.col("versions") >= 2))


def no_vehicle_intervals(df: DataFrame, keys: list[str] | None = None, time_col: str = "time",
                         marker: float = -1.0) -> DataFrame:
    """Per series and UTC day: rows, rows with the no-vehicle speed marker, rows without speed."""
    keys = keys or ["detector_id"]
    return (df.withColumn("day", utc_day(time_col)).groupBy(*keys, "day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("speed") == F.lit(marker), 1)).alias("no_vehicle"),
                 F.count(F.when(F.col("speed").isNull(), 1)).alias("null_speed"))
            .withColumn("no_vehicle_share", F.col("no_vehicle") / F.col("readings")))


def unconfigured_detectors(readings: DataFrame, targets: DataFrame, config: DataFrame,
                           key: str = "detector_id") -> DataFrame:
    """Ids seen in readings or lookup targets but missing from the configuration."""
    r = readings.groupBy(key).agg(F.count(F.lit(1)).alias("readings"))
    t = targets.groupBy(key).agg(F.count(F.lit(1)).alias("targets"))
    seen = r.join(t, key, "full_outer")
    return (seen.join(config.select(key), key, "left_anti")
            .select(key, F.coalesce("readings", F.lit(0)).alias("readings"),
                    F.coalesce("targets", F.lit(0)).alias("targets")))


def completeness_vs_frequency(readings: DataFrame, config: DataFrame, key: str = "detector_id",
                              time_col: str = "time", freq_col: str = "freq") -> DataFrame:
    """Per configured series and UTC day: distinct times against what its interval implies.

    ``expected = floor(span / freq) + 1`` over the day's first-to-last span.
    """
    daily = (readings.withColumn("day", utc_day(time_col)).groupBy(key, "day")
             .agg(F.count_distinct(time_col).alias("distinct_times"),
                  F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi")))
    joined = daily.join(config.select(key, freq_col), key, "inner")
    freq = F.col(freq_col)
    expected = F.when(freq > 0, F.floor(elapsed_seconds("_lo", "_hi") / freq).cast("long") + 1)
    return (joined.withColumn("expected", expected)
            .select(key, "day", "distinct_times", "expected",
                    (F.col("distinct_times") / F.col("expected") * F.lit(100.0))
                    .alias("completeness_pct")))


def reloaded_files(loads: DataFrame) -> DataFrame:
    """Files loaded more than once: load count, first load and first/last arrival."""
    first = F.min(F.struct("received_at", "load_id"))
    return (loads.groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("loads"), first.alias("_first"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .where(F.col("loads") >= 2)
            .select("file_path", "loads", F.col("_first.load_id").alias("first_load_id"),
                    "first_received", "last_received"))


def with_broken_rules(readings: DataFrame, config: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Add ``broken_rules``: why a reading is impossible, empty if it is not.

    ``occupancy``: not within 0 to 100 percent.  ``flow``: not the hourly rate
    that the vehicle count and the detector's reporting interval imply; skipped
    where any of them is unknown.
    """
    freq = config.select("detector_id", "freq").where("freq > 0").distinct()
    implied = F.col("nVehContrib") * F.lit(3600.0) / F.col("freq")
    rules = F.array(F.when(~F.col("occupancy").between(0, 100), "occupancy"),
                    F.when(F.abs(F.col("flow") - implied) > tolerance, "flow"))
    return readings.join(freq, "detector_id", "left").withColumn("broken_rules", F.array_compact(rules)).drop("freq")


def best_per_time(readings: DataFrame) -> DataFrame:
    """One reading per detector and time: the highest flow, then speed, occupancy, counts and length."""
    order = ["flow", "speed", "occupancy", "nVehContrib", "nVehEntered", "length"]
    return (readings.groupBy("time", "detector_id").agg(best_reading(*map(F.col, order)).alias("best"))
            .select("time", "detector_id", "best.*"))
