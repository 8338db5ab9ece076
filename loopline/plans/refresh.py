"""Stored 5-minute rollups: mergeable partial results per bucket and detector, split by UTC day.

New readings are aggregated first and then merged into the stored rows of the
days they touch; other days are not read.  A day's rows are replaced in the same
version of the table that takes the merged readings into account, so nothing is
lost or counted twice, wherever a run stops.  Reading the rollup recombines
nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopline.functions.aggregates import MEAN_PARTS_TYPE, mean_of, mean_parts, merged_mean_parts
from loopline.functions.timeutil import utc_day
from loopline.operators import ingest
from loopline.operators.rollup import assign_bucket
from loopline.schema import CHUNK_COLUMN
from loopline.sources.load_ledger import plan_loads
from loopline.sources.table_versions import Part, commit, current_parts, new_write, read_parts, store_rows

ROLLUP = "rollup"
PARTIALS_SCHEMA = (f"bucket timestamp, detector_id string, readings long, flow_parts {MEAN_PARTS_TYPE}, "
                   "max_flow double, total_vehicles long")


def bucket_partials(rows: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Mergeable per-(bucket, detector) partial aggregates of readings."""
    return (assign_bucket(rows, width).groupBy("bucket", "detector_id")
            .agg(F.count(F.lit(1)).alias("readings"), mean_parts("flow").alias("flow_parts"),
                 F.max("flow").alias("max_flow"),
                 F.sum(F.col("nVehEntered").cast("long")).alias("total_vehicles")))


def merge_partials(partials: DataFrame) -> DataFrame:
    """One row per bucket and detector from several partial aggregates of it."""
    return (partials.groupBy("bucket", "detector_id")
            .agg(F.sum("readings").alias("readings"), merged_mean_parts("flow_parts").alias("flow_parts"),
                 F.max("max_flow").alias("max_flow"), F.sum("total_vehicles").alias("total_vehicles")))


def finished(partials: DataFrame) -> DataFrame:
    """The rollup's own columns from merged partials; ``flows`` counts the non-null flows."""
    return partials.select("bucket", "detector_id", "readings", F.col("flow_parts.n").alias("flows"),
                           mean_of(F.col("flow_parts")).alias("avg_flow"), "max_flow", "total_vehicles")


def stored_partials(spark: SparkSession, table: str) -> DataFrame:
    parts = [p for p in current_parts(spark, table)[1] if p.kind == ROLLUP]
    return read_parts(spark, table, parts, PARTIALS_SCHEMA)


def stored_rollup(spark: SparkSession, table: str) -> DataFrame:
    """The rollup as of the newest version: bucket, detector_id, readings, flows, avg_flow, max_flow, total_vehicles."""
    return finished(stored_partials(spark, table))


def merge_into_rollup(partials: DataFrame, days: Iterable[str], table: str, consumed: Iterable[Part] = (),
                      write: str | None = None, before_commit: Callable[[], None] = lambda: None) -> bool:
    """Merge partials of the given UTC days into the stored rollup, taking ``consumed`` parts out of use.

    False if another writer changed any of these parts meanwhile; nothing is merged then.
    """
    spark, write, days = partials.sparkSession, write or new_write(), set(days)
    old = [p for p in current_parts(spark, table)[1] if p.kind == ROLLUP and p.day in days]
    rows = merge_partials(partials.unionByName(read_parts(spark, table, old, PARTIALS_SCHEMA).drop("write", CHUNK_COLUMN))
                          if old else partials).withColumn(CHUNK_COLUMN, utc_day("bucket"))
    order = [CHUNK_COLUMN, "detector_id", "bucket"]
    new = store_rows(rows.repartitionByRange(*order).sortWithinPartitions(*order), table, ROLLUP, write, compression="zstd")
    before_commit()
    gone = {*old, *consumed}

    def swap(parts: list[Part]) -> list[Part] | None:
        present = {p for p in parts if p in gone or (p.kind == ROLLUP and p.day in days)}
        return [*(p for p in parts if p not in gone), *new] if present == gone else None

    return commit(spark, table, write, swap)


def refresh_rollup_per_load(spark: SparkSession, elements: DataFrame, loads: DataFrame, state_dir: str) -> DataFrame:
    """Merge every accepted load not yet applied into the stored rollup; return the rollup.

    Loads waiting together are applied in one go: partial results add up, so the
    rollup equals applying them one by one in order of arrival.  The ledger
    names the loads applied; a rerun without new loads changes nothing.
    """
    table, write = f"{state_dir}/table", new_write()
    accepted = ingest.load_status(elements, loads).where("accepted")
    pending = plan_loads(accepted, table, f"{state_dir}/ledger", write)
    if not pending.isEmpty():
        partials = bucket_partials(ingest.to_readings(elements.join(pending, "load_id", "left_semi"), loads)).persist()
        days = [r[0] for r in partials.select(utc_day("bucket").cast("string")).distinct().collect()]
        while not merge_into_rollup(partials, days, table, write=write):
            pass
        partials.unpersist()
    return stored_rollup(spark, table).drop("flows")
