"""The stored readings table: Parquet files split by UTC day, read and written by version.

A day's rows are ordered by detector, then newest first.  A range read on
``time`` also bounds ``chunk_date``, so whole days are skipped; times carry
min/max statistics and compacted days a Bloom filter on ``detector_id``, so row
groups are skipped too.

Every write, rewrite or removal of days is one new version of the table (see
``table_versions``): appends and maintenance may run at the same time.
"""

from __future__ import annotations

import datetime as _dt
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopline.functions.timeutil import MICROS_PER_DAY, day_start, duration_micros, instant_micros, utc_day
from loopline.schema import CHUNK_COLUMN, MAX_DETECTOR_ID_CHARS, READING_COLUMNS
from loopline.sources.table_versions import (Part, commit, commit_in_turn, current_parts, new_write, read_parts, store_rows,
                                              store_writes)

READINGS = "readings"
STORED_SCHEMA = ("time timestamp, detector_id string, nVehContrib int, flow double, occupancy double, "
                 "speed double, length double, nVehEntered int, load_id long")
APPENDED = {"compression": "snappy"}
COMPACTED = {"compression": "zstd", "parquet.bloom.filter.enabled#detector_id": "true",
             "parquet.bloom.filter.expected.ndv#detector_id": "100000"}
CHANGED_DAYS = "chunk_date date, rows bigint"


def with_chunk(df: DataFrame) -> DataFrame:
    """Add ``chunk_date``, the UTC day of ``time``."""
    return df.withColumn(CHUNK_COLUMN, utc_day("time"))


def checked(df: DataFrame) -> DataFrame:
    """Fail the whole job on a null time, a null detector id or an id over 50 characters.

    The check is an expression inside the write itself, so a bad row aborts the
    job before a version is published, and nothing is added.
    """
    bad = (F.col("time").isNull() | F.col("detector_id").isNull()
           | (F.char_length("detector_id") > MAX_DETECTOR_ID_CHARS))
    guard = F.when(bad, F.raise_error(F.lit("reading with null time, null detector_id or "
                                            "detector_id over 50 characters")))
    return df.withColumn("detector_id", F.coalesce(guard.cast("string"), F.col("detector_id")))


def _layout(df: DataFrame, *first: str) -> DataFrame:
    # Range partitioning on (day, detector, time desc) splits a busy day or a
    # busy detector over many tasks; each task then sorts its contiguous range.
    order = [*map(F.col, first), F.col(CHUNK_COLUMN).asc(), F.col("detector_id").asc(), F.col("time").desc()]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def _store(rows: DataFrame, table: str, write: str, options: dict[str, str]) -> list[Part]:
    # Microsecond timestamps carry min/max statistics.
    rows.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return store_rows(_layout(rows), table, READINGS, write, **options)


def write_readings(df: DataFrame, table: str, mode: str = "append", write: str | None = None,
                   before_commit: Callable[[], None] = lambda: None) -> int:
    """Add readings to the table as a whole, or replace all of it (``overwrite``); return the rows written.

    A column load_id is stored if there is one.  ``write`` names the write, so a
    caller can find out later whether it was committed.
    """
    write = write or new_write()
    columns = READING_COLUMNS + (["load_id"] if "load_id" in df.columns else [])
    new = _store(with_chunk(checked(df.select(*columns))), table, write, APPENDED)
    before_commit()
    commit(df.sparkSession, table, write, lambda parts: [
        *(p for p in parts if mode == "append" or p.kind != READINGS), *new])
    return sum(p.rows for p in new)


def write_in_turn(df: DataFrame, table: str, writes: list[str], before_commit: Callable[[], None] = lambda: None) -> None:
    """Add the readings of many writes, named in the column write; each shows as a whole, in the order of ``writes``.

    One job stores all of them, so a small write costs no job of its own.
    """
    rows = with_chunk(checked(df.select(*READING_COLUMNS, "load_id", "write")))
    df.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    stored = store_writes(_layout(rows, "write"), table, READINGS, writes, **APPENDED)
    before_commit()
    commit_in_turn(df.sparkSession, table, stored)


def revise_days(spark: SparkSession, table: str, days: set[str], revise: Callable[[DataFrame], DataFrame],
                write: str, before_commit: Callable[[], None] = lambda: None) -> None:
    """Replace the stored rows of some days by ``revise(rows)``, which must stay within these days.

    If another writer changes one of the days meanwhile, its rows are revised anew.
    """
    replaced = False
    while not replaced:
        old = [p for p in reading_parts(spark, table) if p.day in days]
        rows = revise(read_parts(spark, table, old, STORED_SCHEMA).drop("write", CHUNK_COLUMN))
        new = _store(with_chunk(checked(rows)), table, write, APPENDED)
        before_commit()
        replaced = commit(spark, table, write, lambda parts: [*(p for p in parts if p not in old), *new]
                          if {p for p in parts if p.kind == READINGS and p.day in days} == set(old) else None)


def reading_parts(spark: SparkSession, table: str) -> list[Part]:
    return [p for p in current_parts(spark, table)[1] if p.kind == READINGS]


def stored_rows(spark: SparkSession, table: str) -> DataFrame:
    """All stored columns: the readings, load_id (null if unknown), write and chunk_date."""
    return read_parts(spark, table, reading_parts(spark, table), STORED_SCHEMA)


def read_readings(spark: SparkSession, table: str, with_chunk_date: bool = False) -> DataFrame:
    """The eight reading columns (plus ``chunk_date``); empty if nothing was ever written."""
    return stored_rows(spark, table).select(*READING_COLUMNS, *([CHUNK_COLUMN] if with_chunk_date else []))


def range_read(spark: SparkSession, table: str, start: _dt.datetime | None = None,
               end: _dt.datetime | None = None) -> DataFrame:
    """Readings with ``start <= time <= end``, bounding ``chunk_date`` too so whole days are skipped."""
    cond: Column = F.lit(True)
    if start is not None:
        cond = cond & (F.col("time") >= F.lit(start)) & (
            F.col(CHUNK_COLUMN) >= F.lit(_utc_date(start)))
    if end is not None:
        cond = cond & (F.col("time") <= F.lit(end)) & (F.col(CHUNK_COLUMN) <= F.lit(_utc_date(end)))
    return stored_rows(spark, table).where(cond).select(*READING_COLUMNS)


def trailing_read(spark: SparkSession, table: str, lookback: str) -> DataFrame:
    """Readings of the ``lookback`` up to the newest one; only the days concerned are opened."""
    parts = reading_parts(spark, table)
    last_day = [p for p in parts if p.day == max(q.day for q in parts)]
    newest = read_parts(spark, table, last_day, STORED_SCHEMA).agg(F.unix_micros(F.max("time"))).first()[0]
    if newest is None:
        return read_readings(spark, table)
    end = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=newest)
    return range_read(spark, table, end - _dt.timedelta(microseconds=duration_micros(lookback)), end)


def _utc_date(t: _dt.datetime) -> _dt.date:
    return _dt.date(1970, 1, 1) + _dt.timedelta(days=instant_micros(t) // MICROS_PER_DAY)


def list_chunks(df: DataFrame) -> DataFrame:
    """One row per UTC day holding readings: bounds, rows, distinct detectors, first/last time."""
    if CHUNK_COLUMN not in df.columns:
        df = with_chunk(df)
    return (df.groupBy(CHUNK_COLUMN)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("detector_id").alias("detectors"),
                 F.min("time").alias("min_time"), F.max("time").alias("max_time"))
            .select(CHUNK_COLUMN, day_start(CHUNK_COLUMN).alias("chunk_start"),
                    day_start(F.date_add(CHUNK_COLUMN, 1)).alias("chunk_end"),
                    "rows", "detectors", "min_time", "max_time"))


def ended_by(part: Part, as_of: _dt.datetime | str | None, age: str | None) -> bool:
    """Whether the part's day ended at or before ``as_of - age``; without ``as_of`` every day did."""
    if as_of is None:
        return True
    end = ((part.date - _dt.date(1970, 1, 1)).days + 1) * MICROS_PER_DAY
    return end <= instant_micros(as_of) - (duration_micros(age) if age else 0)


def compact_chunks(spark: SparkSession, table: str, as_of: _dt.datetime | str | None = None,
                   older_than: str | None = None, days_at_once: int = 92,
                   before_commit: Callable[[], None] = lambda: None) -> DataFrame:
    """Rewrite days compressed, by detector then newest first; return chunk_date and rows of each.

    A day is due if any of its rows were appended since its last rewrite.  Rows
    appended while it is rewritten stay beside the new files, and the day is due
    again.  Every ``days_at_once`` days are published together, so a stopped run
    loses at most that much work.
    """
    by_day: dict[str, list[Part]] = defaultdict(list)
    for p in reading_parts(spark, table):
        if ended_by(p, as_of, older_than):
            by_day[p.day].append(p)
    due = sorted(day for day, parts in by_day.items() if len(parts) > 1 or not parts[0].compacted)
    done: list[Part] = []
    for i in range(0, len(due), days_at_once):
        old = {day: by_day[day] for day in due[i:i + days_at_once]}
        rows = read_parts(spark, table, [p for parts in old.values() for p in parts], STORED_SCHEMA).drop("write")
        write = new_write()
        new = [Part(p.kind, p.day, p.write, p.rows, True) for p in _store(rows, table, write, COMPACTED)]
        before_commit()
        swapped: list[Part] = []

        def swap(parts: list[Part]) -> list[Part]:
            # A day that another rewrite changed meanwhile is left to it.
            swapped[:] = [p for p in new if set(old[p.day]) <= set(parts)]
            replaced = {q for p in swapped for q in old[p.day]}
            return [*(p for p in parts if p not in replaced), *swapped]

        commit(spark, table, write, swap)
        done += swapped
    return spark.createDataFrame([(p.date, p.rows) for p in done], CHANGED_DAYS)


def drop_chunks(spark: SparkSession, table: str, as_of: _dt.datetime | str,
                keep: str = "30 days") -> DataFrame:
    """Remove whole days whose end is at or before ``as_of - keep``; later days are untouched.

    Returns one row per day dropped in this run with the readings removed.
    """
    dropped: dict[_dt.date, int] = {}

    def drop(parts: list[Part]) -> list[Part] | None:
        dropped.clear()
        old = [p for p in parts if p.kind == READINGS and ended_by(p, as_of, keep)]
        for p in old:
            dropped[p.date] = dropped.get(p.date, 0) + p.rows
        return [p for p in parts if p not in old] if old else None

    commit(spark, table, new_write(), drop)
    return spark.createDataFrame(sorted(dropped.items()), CHANGED_DAYS)
