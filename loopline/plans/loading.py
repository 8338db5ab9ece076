"""Loading raw interval files into the readings table, exactly once per load.

The ingest validates every element and the load's base time, quarantines
rejected loads with their reason, and appends the accepted loads' rows to the
day-split readings table as one version.  It can be stopped at any moment and
run again: a ledger says which loads each write holds, and only loads of
committed writes count as landed.

Two load ids of one file are two loads, and both land.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopline.operators import ingest
from loopline.operators.quality import best_per_time, with_broken_rules
from loopline.plans.refresh import refresh_rollup_per_load
from loopline.session import fresh_path
from loopline.sources import readings_table, tables
from loopline.sources.load_ledger import landed_loads, load_write, plan_loads
from loopline.sources.table_versions import new_write

log = logging.getLogger(__name__)


class IngestStopped(RuntimeError):
    """Raised by a step hook to stop an ingest part-way (used to test restarts)."""


def ingest_loads(spark: SparkSession, elements: DataFrame, loads: DataFrame, table: str,
                 state_dir: str, on_step: Callable[[str], None] | None = None, write: str | None = None,
                 one_by_one: bool = False) -> DataFrame:
    """Land every accepted load that has not landed yet; return (load_id, rows_written) for this run.

    ``state_dir`` holds the ledger and the quarantine; one ingest at a time may
    use it.  ``on_step`` is called with a step name between the phases
    ('checked', 'planned', 'written', 'committed') and may raise to simulate a
    stop.  ``write`` names the write that adds the rows.  With ``one_by_one`` each
    load is appended on its own, in the order received; otherwise all show at once.
    """
    step = on_step or (lambda name: None)
    write = write or new_write()
    ledger = f"{state_dir}/ledger"
    # Landed loads are not checked again.
    elements = elements.join(landed_loads(spark, table, ledger).select("load_id"), "load_id", "left_anti")
    statuses = ingest.load_status(elements, loads).persist()
    try:
        rejected = ingest.rejected_loads(statuses)
        if not rejected.isEmpty():
            (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("load_id").parquet(f"{state_dir}/quarantine"))
        step("checked")
        pending = plan_loads(statuses.where("accepted"), table, ledger, write)
        step("planned")
        if not pending.isEmpty():
            rows = ingest.to_readings(elements.join(pending, "load_id", "left_semi"), loads, ["load_id"])
            if one_by_one:
                received = pending.join(loads, "load_id").orderBy("received_at", "load_id")
                readings_table.write_in_turn(rows.withColumn("write", load_write(F.lit(write))), table,
                                             [r[0] for r in received.select(load_write(F.lit(write))).collect()],
                                             before_commit=lambda: step("written"))
            else:
                readings_table.write_readings(rows, table, write=write, before_commit=lambda: step("written"))
        step("committed")
        return pending.withColumnRenamed("rows", "rows_written")
    finally:
        statuses.unpersist()


def stored_readings(spark: SparkSession, table: str) -> DataFrame:
    """The eight reading columns of an ingested table (empty if no load has landed)."""
    return readings_table.read_readings(spark, table)


# ---------------------------------------------------------------- jobs over a tables folder

def typed_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed measures of every raw element, absent ones as zero, bad text flagged."""
    return ingest.typed_defaults(tables.interval_elements(spark, tables_dir))


def offset_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading time of every raw element: its load's base time plus its offset."""
    return ingest.offset_to_timestamp(tables.interval_elements(spark, tables_dir),
                                      tables.load_files(spark, tables_dir))


def validate_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first rule each raw element breaks, or null."""
    return ingest.validate_elements(tables.interval_elements(spark, tables_dir),
                                    tables.load_files(spark, tables_dir))


def ingest_rejected_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the ingest rejects, with why; written to a quarantine folder and read back."""
    rejected = ingest.rejected_loads(ingest.load_status(tables.interval_elements(spark, tables_dir),
                                                          tables.load_files(spark, tables_dir)))
    path = fresh_path(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_detector_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every raw load into a new readings table; return the stored rows."""
    table, state = fresh_path(spark, "readings"), fresh_path(spark, "ingest-state")
    ingest_loads(spark, tables.interval_elements(spark, tables_dir),
                 tables.load_files(spark, tables_dir), table, state)
    return stored_readings(spark, table)


def ingest_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every raw load, then report the rows each load brought in per detector; logs their total."""
    table, state = fresh_path(spark, "readings"), fresh_path(spark, "ingest-state")
    loads = tables.load_files(spark, tables_dir)
    landed = ingest_loads(spark, tables.interval_elements(spark, tables_dir), loads, table, state)
    log.info("%d rows loaded", landed.agg(F.coalesce(F.sum("rows_written"), F.lit(0))).first()[0])
    stored = readings_table.stored_rows(spark, table)
    return (stored.groupBy("load_id", "detector_id")
            .agg(F.count(F.lit(1)).alias("rows_loaded"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))
            .join(loads.select("load_id", "file_path"), "load_id")
            .select("load_id", "detector_id", "file_path", "rows_loaded", "first_time", "last_time"))


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a clean copy of the readings, one per detector and time, and read it back.

    Impossible readings are written to a quarantine folder with the rules they break.
    """
    judged = with_broken_rules(tables.readings(spark, tables_dir), tables.detectors(spark, tables_dir))
    table = fresh_path(spark, "clean-readings")
    judged.where(F.size("broken_rules") > 0).write.parquet(fresh_path(spark, "impossible-readings"))
    readings_table.write_readings(best_per_time(judged.where(F.size("broken_rules") == 0)), table, mode="overwrite")
    return readings_table.read_readings(spark, table)


def append_readings(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """Append ``batch`` to the readings table as one all-or-nothing write; report rows added.

    Repeated rows are kept and nothing is deduplicated, so appending a batch
    twice adds it twice.  A null time or detector id, or an id over 50
    characters, fails the whole write.
    """
    n = readings_table.write_readings(batch, table, mode="append")
    return spark.createDataFrame([(n,)], "rows_written bigint")


def rewrite_partitioned_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the readings split by UTC day (by detector, newest first) and read them back."""
    table = fresh_path(spark, "readings")
    readings_table.write_readings(tables.readings(spark, tables_dir), table, mode="overwrite")
    return readings_table.read_readings(spark, table, with_chunk_date=True)


def list_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily chunks of the readings: bounds, rows, detectors, first and last time."""
    return readings_table.list_chunks(tables.readings(spark, tables_dir))


def continuous_rollup_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply loads one by one, refreshing a stored 5-minute rollup; return the final rollup."""
    state = fresh_path(spark, "rollup-state")
    return refresh_rollup_per_load(spark, tables.interval_elements(spark, tables_dir),
                                   tables.load_files(spark, tables_dir), state)

