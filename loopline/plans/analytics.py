"""Analytics jobs over a folder of tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<table>.parquet`` and returns a lazy DataFrame.  Parameters
carry the defaults of the traffic report: a 4-hour trailing window, 5-minute
rollups aligned to Monday 2000-01-03 UTC, a 10-second gap threshold, and a
150-second offset for the interpolation probe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopline.functions.aggregates import exact_mean, exact_sum
from loopline.functions.timeutil import elapsed_seconds, time_shift, utc_day
from loopline.operators import quality, ranges, rollup, series, windows
from loopline.sources import tables

KEY = ["detector_id"]
PEAK_COLUMNS = ("flow", "speed", "occupancy")


# ---------------------------------------------------------------- trailing window

def latest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest reading time in the table, the trailing window's anchor."""
    return ranges.latest_time(tables.readings(spark, tables_dir))


def trailing_window_rows(spark: SparkSession, tables_dir: str, lookback: str = "4 hours") -> DataFrame:
    """All readings in the ``lookback`` ending at the newest reading of the table."""
    return ranges.trailing_window(tables.readings(spark, tables_dir), lookback)


def trailing_peak_flow(spark: SparkSession, tables_dir: str, lookback: str = "4 hours") -> DataFrame:
    """Per detector, the reading with the highest flow in the trailing window."""
    r = tables.readings(spark, tables_dir)
    return ranges.peak_reading(ranges.trailing_window(r, lookback), KEY, "flow",
                               columns=PEAK_COLUMNS)


def trailing_flow_stats(spark: SparkSession, tables_dir: str, lookback: str = "4 hours") -> DataFrame:
    """Per detector with readings in the trailing window: count and flow mean/max/min."""
    r = tables.readings(spark, tables_dir)
    return ranges.range_stats(ranges.trailing_window(r, lookback), KEY, "flow")


def stale_detectors(spark: SparkSession, tables_dir: str, lookback: str = "4 hours") -> DataFrame:
    """Detectors silent for the whole trailing window, with how long they have been silent."""
    return ranges.stale_series(tables.readings(spark, tables_dir), lookback, KEY)


# ---------------------------------------------------------------- per-series facts

def series_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detector's first and last reading time."""
    return ranges.series_extent(tables.readings(spark, tables_dir), KEY)


def readings_per_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings per detector, in ascending detector order."""
    return ranges.count_by_series(tables.readings(spark, tables_dir), KEY, "readings")


def detector_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detector's newest reading (ties: highest flow, speed, occupancy)."""
    return ranges.latest_reading(tables.readings(spark, tables_dir), KEY, columns=PEAK_COLUMNS)


def series_scan(spark: SparkSession, tables_dir: str, detector: str | None = None) -> DataFrame:
    """One detector's readings, all columns; by default the detector with the most rows."""
    r = tables.readings(spark, tables_dir)
    if detector is None:
        detector = ranges.busiest_key(r, "detector_id")
    if detector is None:
        return r.where(F.lit(False))
    return ranges.series_scan(r, detector)


def series_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detector: readings, covered span and readings per second."""
    return ranges.series_completeness(tables.readings(spark, tables_dir), KEY)


def daily_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detector and UTC day: readings, first/last time, span and readings per second."""
    return ranges.daily_completeness(tables.readings(spark, tables_dir), KEY)


def peak_flow_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detector and UTC day, the reading with the highest flow."""
    r = tables.readings(spark, tables_dir).withColumn("day", utc_day("time"))
    return ranges.peak_reading(r, [*KEY, "day"], "flow", columns=PEAK_COLUMNS)


def completeness_vs_configured_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured detector and day: distinct times against its reporting interval."""
    return quality.completeness_vs_frequency(tables.readings(spark, tables_dir),
                                             tables.detectors(spark, tables_dir))


# ---------------------------------------------------------------- data quality

def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored readings."""
    return quality.row_count(tables.readings(spark, tables_dir))


def duplicate_readings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detector: rows, distinct rows and exact repeats."""
    return quality.duplicate_report(tables.readings(spark, tables_dir))


def conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector-and-time pairs holding more than one different reading."""
    return quality.conflicting_readings(tables.readings(spark, tables_dir))


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table without exact repeated rows."""
    return quality.dedupe(tables.readings(spark, tables_dir))


def no_vehicle_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detector and day: intervals with the no-vehicle speed marker or no speed."""
    return quality.no_vehicle_intervals(tables.readings(spark, tables_dir))


def unconfigured_detectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids in readings or lookup targets without a configuration entry."""
    return quality.unconfigured_detectors(tables.readings(spark, tables_dir),
                                          tables.lookup_targets(spark, tables_dir),
                                          tables.detectors(spark, tables_dir))


def reloaded_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files loaded more than once."""
    return quality.reloaded_files(tables.load_files(spark, tables_dir))


# ---------------------------------------------------------------- rollups

def time_bucket_assign(spark: SparkSession, tables_dir: str, width: str = "5 minutes",
                       origin=rollup.MONDAY_ORIGIN) -> DataFrame:
    """Every reading labelled with the start of its bucket; buckets are counted from ``origin``."""
    r = tables.readings(spark, tables_dir).select("detector_id", "time")
    return rollup.assign_bucket(r, width, origin)


def five_minute_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute buckets per detector: mean and peak flow, vehicles entered."""
    return rollup.downsample(tables.readings(spark, tables_dir), KEY, "5 minutes")


def latest_rollup_rows(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` newest rows of the 5-minute rollup."""
    return rollup.latest_buckets(five_minute_rollup(spark, tables_dir), k, KEY)


def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC hours per detector: count, flow mean/max/min, vehicles entered."""
    return rollup.flow_rollup(tables.readings(spark, tables_dir), KEY, "1 hour")


def hourly_flow_vs_usual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detector's mean flow per UTC hour beside its median at that hour of the day."""
    hours = hourly_rollup(spark, tables_dir).where("avg_flow is not null").select("bucket", "detector_id", "avg_flow")
    same_hour = Window.partitionBy("detector_id", F.pmod(F.unix_seconds("bucket"), F.lit(86_400)))
    return (hours.withColumn("days", F.count(F.lit(1)).over(same_hour))
            .withColumn("usual_flow", F.median("avg_flow").over(same_hour))
            .select("bucket", "detector_id", "days", "avg_flow", "usual_flow",
                    F.try_divide("avg_flow", "usual_flow").alias("ratio")))


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC days (always 24 h) per detector: count, flow mean/max/min, vehicles entered."""
    return rollup.flow_rollup(tables.readings(spark, tables_dir), KEY, "1 day")


def weekly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """7-day buckets starting on Mondays per detector."""
    return rollup.flow_rollup(tables.readings(spark, tables_dir), KEY, "7 days",
                              rollup.MONDAY_ORIGIN)


def multi_measure_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute dashboard rollup of flow, speed and occupancy."""
    return rollup.multi_measure_rollup(tables.readings(spark, tables_dir), KEY, "5 minutes")


def rollup_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct 5-minute buckets and detectors, and their product."""
    return rollup.rollup_cardinality(tables.readings(spark, tables_dir), KEY, "5 minutes")


def rollup_reduction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much smaller a 5-minute rollup would be than the raw table."""
    return rollup.rollup_reduction(tables.readings(spark, tables_dir), KEY, "5 minutes")


def approx_rollup_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates of distinct buckets and detectors for very large tables."""
    return rollup.approx_rollup_cardinality(tables.readings(spark, tables_dir), KEY, "5 minutes")


def approx_distinct_detectors_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: readings and an estimate of the detectors reporting."""
    r = rollup.assign_bucket(tables.readings(spark, tables_dir), "1 hour", rollup.EPOCH, out="hour")
    return r.groupBy("hour").agg(F.count(F.lit(1)).alias("readings"),
                                 F.approx_count_distinct("detector_id", 0.01).alias("approx_detectors"))


def approx_flow_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detector and UTC hour: exact non-null flow count, approximate median and p95."""
    r = rollup.assign_bucket(tables.readings(spark, tables_dir), "1 hour", rollup.EPOCH, out="hour")
    return (r.groupBy("detector_id", "hour")
            .agg(F.count("flow").alias("n"),
                 F.percentile_approx("flow", [0.5, 0.95], 10000).alias("_q"))
            .select("detector_id", "hour", "n", F.col("_q")[0].alias("p50_flow"),
                    F.col("_q")[1].alias("p95_flow")))


def approx_median_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detector: exact non-null speed count and an approximate median speed."""
    r = tables.readings(spark, tables_dir)
    return r.groupBy("detector_id").agg(F.count("speed").alias("n"),
                                        F.percentile_approx("speed", 0.5, 10000).alias("median_speed"))


def gapfilled_rollup(spark: SparkSession, tables_dir: str, width: str = "5 minutes") -> DataFrame:
    """5-minute flow rollup on a complete per-detector grid; empty buckets interpolated."""
    r = tables.readings(spark, tables_dir)
    counts = (rollup.assign_bucket(r, width).groupBy("detector_id", "bucket")
              .agg(F.count(F.lit(1)).alias("readings"),
                   exact_mean("flow").alias("avg_flow")))
    grid = series.regular_grid(counts, KEY, width, time_col="bucket", slice_width="1 day",
                               out="bucket")
    full = (grid.join(counts, ["detector_id", "bucket"], "left")
            .select("detector_id", "bucket", F.coalesce("readings", F.lit(0)).alias("readings"),
                    "avg_flow"))
    pts = counts.where(F.col("avg_flow").isNotNull()).select("detector_id", "bucket", "avg_flow")
    targets = full.where(F.col("avg_flow").isNull()).withColumnRenamed("bucket", "target_time")
    found = series.neighbours(pts, targets, KEY, "avg_flow", time_col="bucket",
                              target_time="target_time", slice_width="1 day", sparse_targets=True)
    filled = (series.interpolate(found, "target_time")
              .select(F.col("target_time").alias("bucket"), "detector_id", "readings", "avg_flow",
                      F.col("estimate").alias("filled_flow")))
    present = full.where(F.col("avg_flow").isNotNull()).select(
        "bucket", "detector_id", "readings", "avg_flow", F.col("avg_flow").alias("filled_flow"))
    return present.unionByName(filled)


# ---------------------------------------------------------------- gaps and lags

def lag_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its detector's previous time, speed there and seconds since."""
    return series.lag_previous(tables.readings(spark, tables_dir), KEY, "speed")


def detect_gaps(spark: SparkSession, tables_dir: str, threshold_s: float = 10.0) -> DataFrame:
    """Every gap over ``threshold_s`` seconds between consecutive distinct times."""
    g = series.gaps(tables.readings(spark, tables_dir), threshold_s, KEY, "speed")
    return g.select("detector_id", "prev_time", "curr_time", "gap_seconds")


def gap_fill_suggestions(spark: SparkSession, tables_dir: str, threshold_s: float = 10.0) -> DataFrame:
    """Every gap over 10 s with the speeds at both ends and their mean as a fill."""
    g = series.gap_fill(series.gaps(tables.readings(spark, tables_dir), threshold_s, KEY, "speed"))
    return g.select("detector_id", "prev_time", "curr_time", "gap_seconds", "prev_speed",
                    "curr_speed", "suggested_fill")


def gap_report(spark: SparkSession, tables_dir: str, threshold_s: float = 10.0, k: int = 5) -> DataFrame:
    """Each detector's five longest gaps over 10 s, ranked, with fill suggestions."""
    g = series.gap_fill(series.gaps(tables.readings(spark, tables_dir), threshold_s, KEY, "speed"))
    return (series.top_gaps(g, k, KEY)
            .select("detector_id", "gap_rank", "prev_time", "curr_time", "prev_speed",
                    "curr_speed", "gap_seconds", "suggested_fill"))


def detector_outage_intervals(spark: SparkSession, tables_dir: str, periods: float = 3.0) -> DataFrame:
    """Times without a reading that last longer than ``periods`` of the detector's configured intervals."""
    freq = tables.detectors(spark, tables_dir).select("detector_id", "freq").where("freq > 0").distinct()
    return (series.gaps(tables.readings(spark, tables_dir), 0.0).join(freq, "detector_id")
            .where(F.col("gap_seconds") > F.lit(float(periods)) * F.col("freq"))
            .select("detector_id", F.col("prev_time").alias("outage_start"), F.col("curr_time").alias("outage_end"),
                    F.col("gap_seconds").alias("outage_seconds"), "freq"))


def daily_gap_summary(spark: SparkSession, tables_dir: str, threshold_s: float = 10.0) -> DataFrame:
    """Per detector and the UTC day each gap starts: gap count, total and longest."""
    g = series.gaps(tables.readings(spark, tables_dir), threshold_s, KEY, "speed")
    return (g.withColumn("day", utc_day("prev_time")).groupBy("detector_id", "day")
            .agg(F.count(F.lit(1)).alias("gaps"),
                 exact_sum("gap_seconds").alias("total_gap_seconds"),
                 F.max("gap_seconds").alias("longest_gap_seconds")))


# ---------------------------------------------------------------- as-of and interpolation

def _speed_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.distinct_points(tables.readings(spark, tables_dir), KEY, "speed")


def asof_backward_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lookup target, its detector's latest reading at or before the target."""
    found = series.neighbours(_speed_points(spark, tables_dir),
                              tables.lookup_targets(spark, tables_dir), KEY, "speed")
    return found.select("target_id", "detector_id", "target_time",
                        F.col("_before.t").alias("before_time"),
                        F.col("_before.v").alias("before_speed"))


def asof_forward_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lookup target, its detector's earliest reading at or after the target."""
    found = series.neighbours(_speed_points(spark, tables_dir),
                              tables.lookup_targets(spark, tables_dir), KEY, "speed")
    return found.select("target_id", "detector_id", "target_time",
                        F.col("_after.t").alias("after_time"),
                        F.col("_after.v").alias("after_speed"))


def _interpolated(found: DataFrame, head: list[str]) -> DataFrame:
    est = series.interpolate(found, "target_time")
    return est.select(*head, F.col("_before.t").alias("before_time"),
                      F.col("_before.v").alias("before_speed"),
                      F.col("_after.t").alias("after_time"),
                      F.col("_after.v").alias("after_speed"), "ratio", "estimate")


def interpolate_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lookup target, speed interpolated linearly between the neighbouring readings."""
    found = series.neighbours(_speed_points(spark, tables_dir),
                              tables.lookup_targets(spark, tables_dir), KEY, "speed")
    return _interpolated(found, ["target_id", "detector_id", "target_time"])


def speed_at_series_offset(spark: SparkSession, tables_dir: str, offset: str = "150 seconds") -> DataFrame:
    """Per detector, speed interpolated at its first reading time plus ``offset``."""
    r = tables.readings(spark, tables_dir)
    targets = (r.groupBy("detector_id").agg(F.min("time").alias("_first"))
               .select("detector_id", time_shift("_first", offset).alias("target_time")))
    found = series.neighbours_of_single(r, targets, KEY, "speed")
    return _interpolated(found, ["detector_id", "target_time"])


def interpolate_regular_grid(spark: SparkSession, tables_dir: str, step: str = "60 seconds") -> DataFrame:
    """Each detector's speed resampled on a regular grid by linear interpolation."""
    pts = _speed_points(spark, tables_dir)
    grid = series.regular_grid(pts, KEY, step)
    found = series.neighbours(pts, grid, KEY, "speed", target_time="grid_time",
                              sparse_targets=False)
    est = series.interpolate(found, "grid_time")
    return est.select("detector_id", "grid_time", F.col("estimate").alias("speed_estimate"))


def locf_regular_grid(spark: SparkSession, tables_dir: str, step: str = "60 seconds") -> DataFrame:
    """Each detector's speed on a regular grid, carrying the last reading forward."""
    pts = _speed_points(spark, tables_dir)
    grid = series.regular_grid(pts, KEY, step)
    found = series.neighbours(pts, grid, KEY, "speed", target_time="grid_time",
                              sparse_targets=False)
    return found.select("detector_id", "grid_time", F.col("_before.t").alias("last_time"),
                        F.col("_before.v").alias("speed_value"),
                        elapsed_seconds(F.col("_before.t"), F.col("grid_time")).alias("age_seconds"))


# ---------------------------------------------------------------- report windows

def time_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report window, the readings of its detector inside it (bounds inclusive)."""
    m = windows.readings_in_windows(tables.readings(spark, tables_dir),
                                    tables.report_windows(spark, tables_dir))
    return m.select("window_id", "time", "detector_id", "flow", "speed", "occupancy", "nVehEntered")


def window_flow_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report window: readings inside it and their flow mean/max/min."""
    return windows.window_flow_stats(tables.readings(spark, tables_dir),
                                     tables.report_windows(spark, tables_dir))


def window_peak_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report window, the reading with the highest flow inside it."""
    return windows.window_peak(tables.readings(spark, tables_dir),
                               tables.report_windows(spark, tables_dir))
