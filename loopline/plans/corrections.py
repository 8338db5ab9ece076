"""Loading files whose readings replace earlier ones instead of adding to them.

A simulator run that is repeated, or a file that is corrected, brings the same
detectors and times again.  Here the newest load wins for each detector and time,
whichever order the loads are applied in.  Only the days that a load touches are
rewritten, as one version of the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopline.functions.timeutil import utc_day
from loopline.operators import ingest
from loopline.schema import MEASURES, READING_COLUMNS
from loopline.session import fresh_path
from loopline.sources import tables
from loopline.sources.load_ledger import plan_loads
from loopline.sources.readings_table import revise_days, stored_rows, write_readings
from loopline.sources.table_versions import new_write

KEY = ["detector_id", "time"]


def merge_loads(spark: SparkSession, elements: DataFrame, loads: DataFrame, table: str, state_dir: str,
                before_commit: Callable[[], None] = lambda: None) -> None:
    """Merge every accepted load not merged yet into the readings table.

    A loaded reading replaces all stored rows of its detector and time, unless they
    come from a load received later.  Of a load's own readings of one detector and
    time, the last in the file counts.  Other rows stay as they are, repeats included.
    """
    write = new_write()
    accepted = ingest.load_status(elements, loads).where("accepted")
    pending = plan_loads(accepted, table, f"{state_dir}/ledger", write)
    if pending.isEmpty():
        return
    received = loads.select("load_id", "received_at")
    loaded = ingest.to_readings(elements.join(pending, "load_id", "left_semi"), loads, ["load_id", "seq", "element_id"])
    # The greatest struct is the reading of the newest load that is last in its file.
    newest = (loaded.join(received, "load_id").groupBy(*KEY)
              .agg(F.max(F.struct("received_at", "load_id", "seq", "element_id", *MEASURES)).alias("r"))
              .select(*KEY, "r.received_at", "r.load_id", *[f"r.{m}" for m in MEASURES]).persist())
    try:
        days = {r[0] for r in newest.select(utc_day("time").cast("string")).distinct().collect()}
        revise_days(spark, table, days, lambda stored: _newest_loads(
            stored.join(received, "load_id", "left").unionByName(newest)), write, before_commit)
    finally:
        newest.unpersist()


def _newest_loads(rows: DataFrame) -> DataFrame:
    """Per detector and time the rows of the newest load; all rows where no load has any."""
    load = F.struct("received_at", "load_id")
    last = rows.where("load_id is not null").groupBy(*KEY).agg(F.max(load).alias("last_load"))
    return (rows.join(last, KEY, "left").where(F.col("last_load").isNull() | load.eqNullSafe(F.col("last_load")))
            .select(*READING_COLUMNS, "load_id"))


def merge_reloaded_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the readings, merge every raw load into them, and return the table with each row's load."""
    table, state = fresh_path(spark, "readings"), fresh_path(spark, "merge-state")
    write_readings(tables.readings(spark, tables_dir), table, mode="overwrite")
    merge_loads(spark, tables.interval_elements(spark, tables_dir), tables.load_files(spark, tables_dir), table, state)
    return stored_rows(spark, table).select(*READING_COLUMNS, "load_id")
