"""Jobs over the road network: lanes, and corridors made of lanes.

Each function takes ``(spark, tables_dir)`` like the other jobs.  Readings are
first aggregated per detector and time bucket, which Spark combines before the
shuffle; only those small rows meet the configuration that puts detectors on
lanes.  Readings of detectors that are not configured belong to no lane.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopline.functions.aggregates import MEAN_PARTS_TYPE, mean_of, mean_parts, merged_mean_parts, ordered_sum
from loopline.functions.timeutil import floor_div, micros, time_shift
from loopline.operators import rollup
from loopline.operators.components import components
from loopline.session import work_dir
from loopline.sources import tables

BUCKET = "5 minutes"
BUCKET_MICROS = 300_000_000
HOUR_MICROS = 3_600_000_000
RANK_ACCURACY = 10_000


def _placed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lane of every configured detector."""
    return (tables.detectors(spark, tables_dir).select("detector_id", "lane_id")
            .where("detector_id is not null and lane_id is not null").distinct())


def _lane_speeds(spark: SparkSession, tables_dir: str, counted: Column, width: str, origin=rollup.EPOCH) -> DataFrame:
    """Mean of the counted speeds per lane and bucket: lane_id, bucket, lane_speed."""
    per_detector = (rollup.assign_bucket(tables.readings(spark, tables_dir).where(counted), width, origin)
                    .groupBy("detector_id", "bucket").agg(mean_parts("speed").cast(MEAN_PARTS_TYPE).alias("parts")))
    return (per_detector.join(_placed(spark, tables_dir), "detector_id").groupBy("lane_id", "bucket")
            .agg(merged_mean_parts("parts").alias("parts"))
            .select("lane_id", "bucket", mean_of(F.col("parts")).alias("lane_speed")))


def lane_flow_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute flow and vehicles summed over the detectors of each lane."""
    return (rollup.downsample(tables.readings(spark, tables_dir)).join(_placed(spark, tables_dir), "detector_id")
            .groupBy("bucket", "lane_id")
            .agg(F.count(F.lit(1)).alias("detectors"), ordered_sum("avg_flow").alias("total_flow"),
                 F.sum("total_vehicles").alias("total_vehicles")))


def speed_percentiles_per_lane(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 85th-percentile speed per lane and UTC hour, from non-negative speeds."""
    counted = tables.readings(spark, tables_dir).where("speed >= 0").join(_placed(spark, tables_dir), "detector_id")
    return (rollup.assign_bucket(counted, "1 hour", rollup.EPOCH, out="hour").groupBy("lane_id", "hour")
            .agg(F.count("speed").alias("n"),
                 F.percentile_approx("speed", [0.5, 0.85], RANK_ACCURACY).alias("p"))
            .select("lane_id", "hour", "n", F.col("p")[0].alias("p50_speed"), F.col("p")[1].alias("p85_speed")))


def congestion_episodes(spark: SparkSession, tables_dir: str, share: float = 0.5) -> DataFrame:
    """Unbroken runs of 5-minute buckets in which a lane is slower than ``share`` of its speed limit."""
    limits = tables.lanes(spark, tables_dir).select("lane_id", "speed_limit").distinct()
    slow = (_lane_speeds(spark, tables_dir, F.col("speed") >= 0, BUCKET, rollup.MONDAY_ORIGIN)
            .join(limits, "lane_id").where(F.col("lane_speed") < F.lit(float(share)) * F.col("speed_limit")))
    # Within a run, bucket number and row number grow together, so their difference names the run.
    place = F.row_number().over(Window.partitionBy("lane_id").orderBy("bucket"))
    return (slow.withColumn("run", floor_div(micros("bucket"), BUCKET_MICROS) - place).groupBy("lane_id", "run")
            .agg(F.min("bucket").alias("start_time"), time_shift(F.max("bucket"), BUCKET).alias("end_time"),
                 F.count(F.lit(1)).alias("buckets"), F.min("lane_speed").alias("min_speed")).drop("run"))


def _following_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of lanes (before, after) that some corridor drives one directly after the other."""
    return tables.corridors(spark, tables_dir).select(F.explode(F.transform(
        "lane_ids", lambda lane, i: F.struct(lane.alias("before"), F.get("lane_ids", i + 1).alias("after")))).alias("step")) \
        .select("step.*").where("before is not null and after is not null").distinct()


def _merged_within_stretches(episodes: DataFrame) -> DataFrame:
    """Add ``part``: the first episode (start_time, lane_id) of those on its road stretch that it overlaps in a row.

    All lanes of a stretch are neighbours, so one ordered pass finds these rows of
    episodes, without comparing the lanes pair by pair.
    """
    order = Window.partitionBy("edge_id").orderBy("start_time", "lane_id")
    latest_end = F.max("end_time").over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.when(latest_end.isNull() | (F.col("start_time") >= latest_end), F.struct("start_time", "lane_id"))
    return (episodes.withColumn("first", first)
            .withColumn("part", F.last("first", ignorenulls=True).over(order)).drop("first"))


def traffic_jams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Congestion that hangs together: episodes at overlapping times on neighbouring lanes, as one jam.

    Lanes are neighbours on the same road stretch, or if a corridor drives one
    directly after the other.  A jam is named by its earliest episode.
    """
    work_dir(spark)
    lanes = tables.lanes(spark, tables_dir).select("lane_id", "edge_id").distinct()
    episodes = _merged_within_stretches(congestion_episodes(spark, tables_dir).join(lanes, "lane_id")).checkpoint()
    # Episodes meet only those of the same hour, so a lane's history is never paired with another's.
    hours = F.sequence(floor_div(micros("start_time"), HOUR_MICROS), floor_div(micros("end_time") - 1, HOUR_MICROS))
    here = episodes.select("lane_id", "start_time", "end_time", "part", F.explode(hours).alias("hour"))
    there = here.toDF("after", "other_start", "other_end", "other_part", "hour")
    links = (here.join(_following_lanes(spark, tables_dir).withColumnRenamed("before", "lane_id"), "lane_id")
             .join(there, ["after", "hour"]).where("start_time < other_end and other_start < end_time")
             .select(F.col("part").alias("a"), F.col("other_part").alias("b")))
    return (episodes.join(components(links).withColumnRenamed("node", "part"), "part", "left")
            .groupBy(F.coalesce("component", "part").alias("origin"))
            .agg(F.max("end_time").alias("end_time"), F.count(F.lit(1)).alias("episodes"),
                 F.count_distinct("lane_id").alias("lanes"), (F.sum("buckets") * 5).alias("congested_minutes"))
            .select(F.col("origin.lane_id").alias("origin_lane_id"), "origin.start_time", "end_time", "episodes", "lanes",
                    "congested_minutes"))


def corridor_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds to drive each corridor per UTC hour, at measured speeds and at the speed limits.

    A lane without a measured speed in an hour is driven at its speed limit.  A
    sum is null if any entry of the corridor lacks what it needs.
    """
    speeds = _lane_speeds(spark, tables_dir, F.col("speed") > 0, "1 hour").withColumnRenamed("bucket", "hour")
    lanes = tables.lanes(spark, tables_dir).select("lane_id", "length", "speed_limit").distinct()
    entries = (tables.corridors(spark, tables_dir).distinct()
               .select("corridor_id", F.posexplode("lane_ids").alias("place", "lane_id")))
    hours = entries.join(speeds, "lane_id").select("corridor_id", "hour").distinct()

    def seconds(speed: Column) -> Column:
        return F.when((F.col("length") > 0) & (speed > 0), F.col("length") / speed)

    def total(name: str) -> Column:
        """Sum in driving order; one missing entry makes it null."""
        return F.aggregate(F.sort_array(F.collect_list(F.struct("place", name))), F.lit(0.0), lambda s, e: s + e[name])

    return (entries.join(lanes, "lane_id", "left").join(hours, "corridor_id")
            .join(speeds, ["lane_id", "hour"], "left")
            .withColumn("driven", seconds(F.coalesce("lane_speed", "speed_limit")))
            .withColumn("free", seconds(F.col("speed_limit")))
            .groupBy("corridor_id", "hour")
            .agg(F.count(F.lit(1)).cast("int").alias("entries"), F.count("lane_speed").cast("int").alias("measured_entries"),
                 total("driven").alias("travel_seconds"), total("free").alias("free_flow_seconds")))


def _stretch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles per road stretch and UTC hour, with how many lanes and how much of the hour they rest on."""
    # Repeated readings of one time count once, by the highest value.
    counts = (tables.readings(spark, tables_dir).where("nVehEntered is not null")
              .groupBy("detector_id", "time").agg(F.max("nVehEntered").alias("vehicles")))
    per_detector = (rollup.assign_bucket(counts, "1 hour", rollup.EPOCH, out="hour").groupBy("detector_id", "hour")
                    .agg(F.sum("vehicles").alias("vehicles"), F.count(F.lit(1)).alias("times")))
    places = tables.detectors(spark, tables_dir).select("detector_id", "lane_id", "freq").distinct()
    per_lane = (per_detector.join(places, "detector_id").groupBy("lane_id", "hour")
                .agg((F.sum("vehicles") / F.count(F.lit(1))).alias("vehicles"),
                     F.min(F.col("times") * F.col("freq") / 3600).alias("coverage")))
    return (per_lane.join(tables.lanes(spark, tables_dir).select("lane_id", "edge_id").distinct(), "lane_id")
            .groupBy("edge_id", "hour")
            .agg(ordered_sum("vehicles").alias("vehicles"), F.count(F.lit(1)).alias("lanes"),
                 F.min("coverage").alias("coverage")))


def _following_stretches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different stretches that some corridor drives one directly after the other."""
    lanes = tables.lanes(spark, tables_dir).select("lane_id", "edge_id")
    return (_following_lanes(spark, tables_dir)
            .join(lanes.toDF("before", "previous_edge_id"), "before").join(lanes.toDF("after", "edge_id"), "after")
            .where("edge_id != previous_edge_id").select("edge_id", "previous_edge_id").distinct())


def edge_flow_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles entering each road stretch per UTC hour against the stretch before it.

    A lasting difference at full coverage points to a detector that miscounts; one
    at low coverage, or with fewer lanes than usual, to an outage.
    """
    here = _stretch_counts(spark, tables_dir)
    before = here.select(F.col("edge_id").alias("previous_edge_id"), "hour",
                         *[F.col(c).alias(f"previous_{c}") for c in ("vehicles", "lanes", "coverage")])
    return (here.join(_following_stretches(spark, tables_dir), "edge_id").join(before, ["previous_edge_id", "hour"])
            .select("edge_id", "previous_edge_id", "hour", "vehicles", "previous_vehicles",
                    (F.col("vehicles") - F.col("previous_vehicles")).alias("difference"),
                    "lanes", "previous_lanes", "coverage", "previous_coverage"))
