"""Regular upkeep of the readings table: roll up and drop expired days, compress aged ones, report each day."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopline.plans.loading import ingest_loads
from loopline.plans.refresh import ROLLUP, bucket_partials, merge_into_rollup, stored_partials, stored_rollup
from loopline.schema import CHUNK_COLUMN
from loopline.sources.readings_table import READINGS, STORED_SCHEMA, compact_chunks, ended_by, reading_parts
from loopline.sources.table_versions import current_parts, new_write, read_parts


def downsample_expired(spark: SparkSession, table: str, as_of: dt.datetime | str, keep: str = "30 days",
                       before_commit: Callable[[], None] = lambda: None) -> DataFrame:
    """Replace days that ended by ``as_of - keep`` with their 5-minute rollup; return the stored rollup.

    One version of the table both stores a day's rollup and stops using its
    readings.  Readings that arrive later for such a day are merged into its
    stored rows by the next run.
    """
    while expired := [p for p in reading_parts(spark, table) if ended_by(p, as_of, keep)]:
        rows = read_parts(spark, table, expired, STORED_SCHEMA)
        if merge_into_rollup(bucket_partials(rows), {p.day for p in expired}, table, expired, before_commit=before_commit):
            break
    return stored_rollup(spark, table)


def nightly_run(spark: SparkSession, table: str, elements: DataFrame, loads: DataFrame, state_dir: str,
                as_of: dt.datetime | str, keep: str = "30 days", compress_after: str = "7 days",
                on_step: Callable[[str], None] = lambda name: None) -> DataFrame:
    """Land new loads, roll up and drop expired days, compress aged ones; return every day's state.

    One row per UTC day that ever had a reading: chunk_date; state ('expired',
    'compacted' or 'open'); readings, raw or rolled up; added, how many of them
    this run loaded; rollup_rows.  ``on_step`` is called between the phases and
    may raise; a later run then finishes the work.
    """
    write, added = new_write(), defaultdict(int)
    ingest_loads(spark, elements, loads, table, state_dir, on_step, write)
    for p in reading_parts(spark, table):
        if p.write == write:
            added[p.day] += p.rows
    downsample_expired(spark, table, as_of, keep, lambda: on_step("rolled up"))
    on_step("expired")
    compact_chunks(spark, table, as_of, compress_after, before_commit=lambda: on_step("compressed"))
    return day_states(spark, table, added)


def day_states(spark: SparkSession, table: str, added: dict[str, int]) -> DataFrame:
    """The state of each day, from the table's newest version and the rollup of expired days."""
    raw, rolled = defaultdict(list), {}
    for p in current_parts(spark, table)[1]:
        if p.kind == READINGS:
            raw[p.day].append(p)
        elif p.kind == ROLLUP:
            rolled[p.day] = p
    rows = []
    for day in sorted({*raw, *rolled}):
        parts = raw[day]
        state = "expired" if day in rolled else "compacted" if len(parts) == 1 and parts[0].compacted else "open"
        rows.append((dt.date.fromisoformat(day), state, sum(p.rows for p in parts), added.get(day, 0),
                     rolled[day].rows if day in rolled else 0))
    days = spark.createDataFrame(rows, "chunk_date date, state string, raw long, added long, rollup_rows long")
    expired = stored_partials(spark, table).groupBy(CHUNK_COLUMN).agg(F.sum("readings").alias("rolled_up"))
    return days.join(expired, CHUNK_COLUMN, "left").select(
        CHUNK_COLUMN, "state", (F.col("raw") + F.coalesce("rolled_up", F.lit(0))).alias("readings"), "added", "rollup_rows")
