"""The traffic report: compress the stored table, then answer four questions.

1. Trailing window: each detector's peak-flow reading and flow statistics over
   the four hours ending at the table's newest reading.
2. Interpolation: each detector's speed 150 s after its first reading.
3. Gaps and density: each detector's five longest gaps over 10 s (with their
   suggested fills), its readings and readings per second.
4. Rollups: each detector's ten newest 5-minute rollup rows and how many it
   has, and the table-wide row reduction a rollup gives.

The answers are joined into one row per detector; every part is a small
per-detector aggregate, so the joins are cheap.  Compression first rewrites
the chunks that still need it (none on a rerun).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopline.functions.timeutil import time_shift
from loopline.operators import ranges, rollup, series
from loopline.sources import readings_table


def traffic_report(spark: SparkSession, table: str, lookback: str = "4 hours",
                   offset: str = "150 seconds", threshold_s: float = 10.0) -> DataFrame:
    """Compress ``table``'s pending chunks, then answer the four questions per detector."""
    compressed = readings_table.compact_chunks(spark, table)
    n_compressed = compressed.count()
    r = readings_table.read_readings(spark, table)
    trailing = readings_table.trailing_read(spark, table, lookback)
    peak = (ranges.peak_reading(trailing, ["detector_id"], "flow")
            .select("detector_id", F.col("time").alias("peak_time"), F.col("flow").alias("peak_flow")))
    stats = ranges.range_stats(trailing, ["detector_id"], "flow")

    targets = (r.groupBy("detector_id").agg(F.min("time").alias("_first"))
               .select("detector_id", time_shift("_first", offset).alias("target_time")))
    interp = (series.interpolate(series.neighbours_of_single(r, targets, ["detector_id"], "speed"))
              .select("detector_id", "target_time", F.col("estimate").alias("speed_estimate")))

    gap = F.struct("gap_rank", "prev_time", "gap_seconds", "suggested_fill")
    longest = (series.top_gaps(series.gap_fill(series.gaps(r, threshold_s)), 5)
               .groupBy("detector_id").agg(F.sort_array(F.collect_list(gap)).alias("longest_gaps")))
    density = ranges.series_completeness(r, ["detector_id"])
    row = F.struct("bucket", "avg_flow", "max_flow", "total_vehicles")
    newest = Window.partitionBy("detector_id").orderBy(F.desc("bucket"))
    rolled = (rollup.downsample(r).withColumn("_age", F.row_number().over(newest)).groupBy("detector_id")
              .agg(F.count(F.lit(1)).alias("rollup_rows"),
                   F.sort_array(F.collect_list(F.when(F.col("_age") <= 10, row)), asc=False).alias("newest_rollup_rows")))
    reduction = rollup.rollup_reduction(r).first()["reduction_pct"]

    out = (density.join(stats, "detector_id", "left").join(peak, "detector_id", "left")
           .join(interp, "detector_id", "left").join(longest, "detector_id", "left")
           .join(rolled, "detector_id", "left"))
    return (out.withColumn("reduction_pct", F.lit(reduction).cast("double"))
            .withColumn("chunks_compressed", F.lit(n_compressed)))
