"""Range filters, trailing windows, per-series statistics and peak readings.

Whole-row picks ("the reading with the highest flow") are aggregates of a
struct whose fields spell out the order, so Spark combines partial results
before the shuffle and no series ever has to fit in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopline.functions.aggregates import best_reading, exact_mean
from loopline.functions.timeutil import (duration_micros, elapsed_seconds, from_micros,
                                         micros, utc_day)


def latest_time(df: DataFrame, time_col: str = "time") -> DataFrame:
    """One row: the newest time across all series (null for an empty table)."""
    return df.agg(F.max(time_col).alias("latest_time"))


def latest_micros(df: DataFrame, time_col: str = "time") -> int | None:
    """The newest time as epoch microseconds, or None for an empty table.

    This is one aggregate value.  Fetching it lets later filters use it as a
    literal, which Spark pushes into the Parquet scan to skip row groups;
    a scalar subquery would not be pushed down.
    """
    row = df.agg(micros(F.max(time_col)).alias("us")).first()
    return None if row is None else row["us"]


def _ts(us: int) -> Column:
    return from_micros(F.lit(us).cast("long"))


def time_range_filter(df: DataFrame, start: _dt.datetime | Column | None = None,
                      end: _dt.datetime | Column | None = None,
                      time_col: str = "time") -> DataFrame:
    """Rows with ``start <= time <= end``; a missing bound leaves that side open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time_col) >= (start if isinstance(start, Column) else F.lit(start)))
    if end is not None:
        cond = cond & (F.col(time_col) <= (end if isinstance(end, Column) else F.lit(end)))
    return df.where(cond)


def trailing_window(df: DataFrame, lookback: str = "4 hours", time_col: str = "time",
                    anchor_us: int | None = None) -> DataFrame:
    """Rows in ``[T - lookback, T]``, where T is the newest time of the whole table.

    The anchor is taken before any per-series filter, so a stale series gets an
    empty window.  An empty table gives no rows.
    """
    if anchor_us is None:
        anchor_us = latest_micros(df, time_col)
    if anchor_us is None:
        return df.where(F.lit(False))
    lo = anchor_us - duration_micros(lookback)
    return df.where((F.col(time_col) >= _ts(lo)) & (F.col(time_col) <= _ts(anchor_us)))


def series_scan(df: DataFrame, key_value: str, key: str = "detector_id") -> DataFrame:
    """One series' rows, matched exactly (case, blanks and Unicode count)."""
    return df.where(F.col(key) == F.lit(key_value))


def busiest_key(df: DataFrame, key: str = "detector_id") -> str | None:
    """The key with the most rows (ties to the smallest key); one aggregate value."""
    row = (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col(key).asc()).select(key).first())
    return None if row is None else row[key]


def range_stats(df: DataFrame, keys: list[str] | None = None, measure: str = "flow") -> DataFrame:
    """Per series: rows (null measures included) and mean/max/min of the non-null measure."""
    keys = keys or ["detector_id"]
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        exact_mean(measure).alias(f"avg_{measure}"),
        F.max(measure).alias(f"max_{measure}"),
        F.min(measure).alias(f"min_{measure}"))


def peak_order(by: str = "flow", time_col: str = "time",
               tie_break: tuple[str, ...] = ("speed", "occupancy")) -> list[Column]:
    """Struct fields for 'highest ``by``, then earliest time, then highest tie-breaks'."""
    return ([F.col(by).alias("_by"), (-micros(time_col)).alias("_neg_us")]
            + [F.col(c).alias(f"_tb_{c}") for c in tie_break]
            + [F.col(time_col).alias("_time")])


def peak_reading(df: DataFrame, keys: list[str] | None = None, by: str = "flow",
                 time_col: str = "time", columns: tuple[str, ...] = ("flow", "speed", "occupancy"),
                 tie_break: tuple[str, ...] = ("speed", "occupancy")) -> DataFrame:
    """Per group, the whole row with the highest ``by``; null ``by`` never wins.

    Ties go to the earliest time, then the highest tie-break columns, with
    nulls ranked last.  Repeated rows cannot change the answer.
    """
    keys = keys or ["detector_id"]
    extra = [c for c in columns if c not in tie_break and c != by]
    fields = peak_order(by, time_col, tie_break) + [F.col(c).alias(f"_x_{c}") for c in extra]
    best = (df.where(F.col(by).isNotNull())
            .groupBy(*keys).agg(best_reading(*fields).alias("_best")))
    out = [F.col("_best._time").alias(time_col)]
    for c in columns:
        if c == by:
            out.append(F.col("_best._by").alias(c))
        elif c in tie_break:
            out.append(F.col(f"_best._tb_{c}").alias(c))
        else:
            out.append(F.col(f"_best._x_{c}").alias(c))
    return best.select(*keys, *out)


def latest_reading(df: DataFrame, keys: list[str] | None = None, time_col: str = "time",
                   columns: tuple[str, ...] = ("flow", "speed", "occupancy")) -> DataFrame:
    """Per series, the row with the greatest time; ties to the highest ``columns`` in order."""
    keys = keys or ["detector_id"]
    fields = [F.col(time_col).alias("_t")] + [F.col(c).alias(f"_c{i}") for i, c in enumerate(columns)]
    best = df.groupBy(*keys).agg(best_reading(*fields).alias("_b"))
    return best.select(*keys, F.col("_b._t").alias(time_col),
                       *[F.col(f"_b._c{i}").alias(c) for i, c in enumerate(columns)])


def series_extent(df: DataFrame, keys: list[str] | None = None, time_col: str = "time") -> DataFrame:
    """Per series, first and last time."""
    keys = keys or ["detector_id"]
    return df.groupBy(*keys).agg(F.min(time_col).alias("min_time"),
                                 F.max(time_col).alias("max_time"))


def count_by_series(df: DataFrame, keys: list[str] | None = None,
                    name: str = "readings") -> DataFrame:
    """Per series row counts, in ascending key order (code-point order for strings)."""
    keys = keys or ["detector_id"]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).orderBy(*keys)


def series_completeness(df: DataFrame, keys: list[str] | None = None,
                        time_col: str = "time") -> DataFrame:
    """Per series: rows, exact span in seconds, and rows per second (null for a zero span)."""
    keys = keys or ["detector_id"]
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_points"),
                                F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi"))
    span = elapsed_seconds("_lo", "_hi")
    return agg.select(*keys, "total_points", span.alias("span_seconds"),
                      F.when(span > 0, F.col("total_points") / span).alias("points_per_second"))


def daily_completeness(df: DataFrame, keys: list[str] | None = None,
                       time_col: str = "time") -> DataFrame:
    """Per series and UTC day: rows, first/last time, exact span and rows per second."""
    keys = keys or ["detector_id"]
    agg = (df.withColumn("day", utc_day(time_col))
           .groupBy(*keys, "day")
           .agg(F.count(F.lit(1)).alias("points"),
                F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time")))
    span = elapsed_seconds("first_time", "last_time")
    return agg.select(*keys, "day", "points", "first_time", "last_time",
                      span.alias("span_seconds"),
                      F.when(span > 0, F.col("points") / span).alias("points_per_second"))


def stale_series(df: DataFrame, lookback: str = "4 hours", keys: list[str] | None = None,
                 time_col: str = "time", anchor_us: int | None = None) -> DataFrame:
    """Series whose newest reading is older than ``T - lookback`` (T: newest in the table)."""
    keys = keys or ["detector_id"]
    if anchor_us is None:
        anchor_us = latest_micros(df, time_col)
    if anchor_us is None:
        return (df.groupBy(*keys).agg(F.max(time_col).alias("last_time")).where(F.lit(False))
                .withColumn("stale_seconds", F.lit(None).cast("double")))
    lo = anchor_us - duration_micros(lookback)
    last = df.groupBy(*keys).agg(F.max(time_col).alias("last_time"))
    return (last.where(F.col("last_time") < _ts(lo))
            .withColumn("stale_seconds", elapsed_seconds(F.col("last_time"), _ts(anchor_us))))
