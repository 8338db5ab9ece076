"""Stored summaries of the readings table, small enough to answer questions over any range of days.

Each write's share of a day never changes once it is part of the table, so it is
summarised once: its number of readings, its 5-minute buckets as a bitmap, and
its detectors as a distinct-count sketch.  Shares are merged when a question is
asked.  Adding readings to a day thus reads only the new ones, and a summary of
readings that were rewritten or dropped since is no longer looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopline.functions.timeutil import floor_div, micros
from loopline.schema import CHUNK_COLUMN
from loopline.session import fresh_path
from loopline.sources import tables
from loopline.sources.paths import path_exists
from loopline.sources.readings_table import STORED_SCHEMA, reading_parts, write_readings
from loopline.sources.table_versions import Part, read_parts

SUMMARY_SCHEMA = f"write string, {CHUNK_COLUMN} date, readings long, buckets binary, detectors binary"
BUCKET_MICROS = 300_000_000
BUCKETS_PER_DAY = 288
SKETCH_BITS = 14  # 16 kB a sketch; estimates are within about 1%


def _stored(spark: SparkSession, table: str) -> DataFrame:
    path = f"{table}/summaries"
    return (spark.read.schema(SUMMARY_SCHEMA).parquet(path) if path_exists(spark, path)
            else spark.createDataFrame([], SUMMARY_SCHEMA))


def _named(spark: SparkSession, parts: list[Part]) -> DataFrame:
    return spark.createDataFrame([(p.write, p.date) for p in parts], f"write string, {CHUNK_COLUMN} date")


def refresh_summaries(spark: SparkSession, table: str) -> list[Part]:
    """Summarise what was written since the last refresh; return the parts that were read for it."""
    known = {tuple(r) for r in _stored(spark, table).select("write", CHUNK_COLUMN).distinct().collect()}
    new = [p for p in reading_parts(spark, table) if (p.write, p.date) not in known]
    if new:
        # The sketch leaves out empty text, so ids get a letter in front.
        (read_parts(spark, table, new, STORED_SCHEMA).groupBy("write", CHUNK_COLUMN)
         .agg(F.count(F.lit(1)).alias("readings"),
              F.bitmap_construct_agg(F.pmod(floor_div(micros("time"), BUCKET_MICROS), F.lit(BUCKETS_PER_DAY))).alias("buckets"),
              F.hll_sketch_agg(F.concat(F.lit("d"), "detector_id"), SKETCH_BITS).alias("detectors"))
         .write.mode("append").parquet(f"{table}/summaries"))
    return new


def day_summaries(spark: SparkSession, table: str) -> DataFrame:
    """Per UTC day with readings: day, readings, buckets (exact) and detectors (a sketch), as last refreshed."""
    current = F.broadcast(_named(spark, reading_parts(spark, table)))
    # Two refreshes at once may both have summarised a write.
    shares = _stored(spark, table).join(current, ["write", CHUNK_COLUMN], "left_semi").dropDuplicates(["write", CHUNK_COLUMN])
    return (shares.groupBy(F.col(CHUNK_COLUMN).alias("day"))
            .agg(F.sum("readings").alias("readings"), F.bitmap_count(F.bitmap_or_agg("buckets")).alias("buckets"),
                 F.hll_union_agg("detectors").alias("detectors")))


def trailing_reduction(spark: SparkSession, table: str, days: int = 7) -> DataFrame:
    """Per day: readings, 5-minute buckets and detectors of the ``days`` up to it, and what a rollup would save.

    Reads stored summaries only.  The percentage is unclamped: a rollup with more
    cells than there are readings gives a negative one.
    """
    found = day_summaries(spark, table)
    # A day counts towards its own range and those of the days after it.
    ends = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    ranges = found.withColumn("end", ends).groupBy(F.col("end").alias("day")).agg(
        F.sum("readings").alias("readings"), F.sum("buckets").alias("buckets"),
        F.hll_sketch_estimate(F.hll_union_agg("detectors")).alias("approx_detectors"))
    cells = F.col("buckets") * F.col("approx_detectors")
    return (ranges.join(found.select("day"), "day", "left_semi")
            .withColumn("reduction_pct", (F.lit(1.0) - cells / F.col("readings")) * 100))


def trailing_week_reduction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the readings by day, summarise them, and report the week up to each day from the summaries."""
    table = fresh_path(spark, "readings")
    write_readings(tables.readings(spark, tables_dir), table, mode="overwrite")
    refresh_summaries(spark, table)
    return trailing_reduction(spark, table)
