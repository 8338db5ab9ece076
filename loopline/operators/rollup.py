"""Time-bucket rollups (downsampling) and rollup-size estimates.

Every rollup is a plain ``groupBy(bucket, key)``: Spark aggregates partially
before the shuffle, so a detector holding a large share of the rows costs no
more than any other.  Bucket starts come from ``timeutil.time_bucket``, on UTC
epoch microseconds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopline.functions.aggregates import exact_mean, total
from loopline.functions.timeutil import MONDAY_ORIGIN, time_bucket

EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def assign_bucket(df: DataFrame, width: str | int = "5 minutes",
                  origin: _dt.datetime | str = MONDAY_ORIGIN,
                  time_col: str = "time", out: str = "bucket") -> DataFrame:
    """Add the start of each row's fixed-width bucket (``bucket <= time < bucket + width``)."""
    return df.withColumn(out, time_bucket(time_col, width, origin))


def downsample(df: DataFrame, keys: list[str] | None = None, width: str | int = "5 minutes",
               origin: _dt.datetime | str = MONDAY_ORIGIN) -> DataFrame:
    """Per bucket and series: mean and peak flow and vehicles entered; empty buckets give no row."""
    keys = keys or ["detector_id"]
    return (assign_bucket(df, width, origin)
            .groupBy("bucket", *keys)
            .agg(exact_mean("flow").alias("avg_flow"),
                 F.max("flow").alias("max_flow"),
                 total("nVehEntered").alias("total_vehicles")))


def flow_rollup(df: DataFrame, keys: list[str] | None = None, width: str | int = "1 hour",
                origin: _dt.datetime | str = EPOCH) -> DataFrame:
    """Per bucket and series: reading count, flow mean/max/min and vehicles entered."""
    keys = keys or ["detector_id"]
    return (assign_bucket(df, width, origin)
            .groupBy("bucket", *keys)
            .agg(F.count(F.lit(1)).alias("readings"),
                 exact_mean("flow").alias("avg_flow"),
                 F.max("flow").alias("max_flow"),
                 F.min("flow").alias("min_flow"),
                 total("nVehEntered").alias("total_vehicles")))


def multi_measure_rollup(df: DataFrame, keys: list[str] | None = None,
                         width: str | int = "5 minutes",
                         origin: _dt.datetime | str = MONDAY_ORIGIN) -> DataFrame:
    """Dashboard rollup of flow, speed and occupancy per bucket and series."""
    keys = keys or ["detector_id"]
    return (assign_bucket(df, width, origin)
            .groupBy("bucket", *keys)
            .agg(F.count(F.lit(1)).alias("readings"),
                 exact_mean("flow").alias("avg_flow"),
                 F.min("flow").alias("min_flow"),
                 F.max("flow").alias("max_flow"),
                 exact_mean("speed").alias("avg_speed"),
                 F.min("speed").alias("min_speed"),
                 F.max("speed").alias("max_speed"),
                 exact_mean("occupancy").alias("avg_occupancy"),
                 F.max("occupancy").alias("max_occupancy"),
                 total("nVehEntered").alias("total_vehicles")))


def latest_buckets(rollup: DataFrame, k: int = 10, keys: list[str] | None = None) -> DataFrame:
    """The ``k`` newest rollup rows, by bucket descending then key; ``row_pos`` is 1-based.

    The limit counts (bucket, key) rows, so the oldest bucket kept may be cut.
    Spark plans this as a top-k (``TakeOrderedAndProject``): each task keeps k
    rows and only those reach the final sort.
    """
    keys = keys or ["detector_id"]
    order = [F.col("bucket").desc()] + [F.col(k_).asc() for k_ in keys]
    top = rollup.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("row_pos", F.row_number().over(w)).select("row_pos", *rollup.columns)


def rollup_cardinality(df: DataFrame, keys: list[str] | None = None,
                       width: str | int = "5 minutes",
                       origin: _dt.datetime | str = MONDAY_ORIGIN) -> DataFrame:
    """Exact distinct buckets and series, and their product (an upper bound on rollup rows)."""
    keys = keys or ["detector_id"]
    key = F.col(keys[0]) if len(keys) == 1 else F.struct(*keys)
    return (assign_bucket(df, width, origin)
            .agg(F.count_distinct("bucket").alias("distinct_buckets"),
                 F.count_distinct(key).alias("distinct_detectors"))
            .withColumn("aggregated_count",
                        F.col("distinct_buckets") * F.col("distinct_detectors")))


def rollup_reduction(df: DataFrame, keys: list[str] | None = None,
                     width: str | int = "5 minutes",
                     origin: _dt.datetime | str = MONDAY_ORIGIN) -> DataFrame:
    """Row count, buckets x series, and the percentage a rollup would save (unclamped)."""
    keys = keys or ["detector_id"]
    key = F.col(keys[0]) if len(keys) == 1 else F.struct(*keys)
    agg = (assign_bucket(df, width, origin)
           .agg(F.count(F.lit(1)).alias("original_count"),
                (F.count_distinct("bucket") * F.count_distinct(key)).alias("aggregated_count")))
    return agg.withColumn(
        "reduction_pct",
        (F.lit(1.0) - F.try_divide(F.col("aggregated_count").cast("double"),
                                   F.col("original_count").cast("double"))) * F.lit(100.0))


def approx_rollup_cardinality(df: DataFrame, keys: list[str] | None = None,
                              width: str | int = "5 minutes",
                              origin: _dt.datetime | str = MONDAY_ORIGIN,
                              rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct buckets and series, for very large tables.

    One pass with fixed-size sketches per task, instead of the exact distinct
    counts' expand-and-shuffle of every distinct value.
    """
    keys = keys or ["detector_id"]
    key = F.col(keys[0]) if len(keys) == 1 else F.struct(*keys)
    return (assign_bucket(df, width, origin)
            .agg(F.count(F.lit(1)).alias("original_count"),
                 F.approx_count_distinct("bucket", rsd).alias("approx_buckets"),
                 F.approx_count_distinct(key, rsd).alias("approx_detectors"))
            .withColumn("approx_aggregated_count",
                        F.col("approx_buckets") * F.col("approx_detectors")))
