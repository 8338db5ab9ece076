"""From raw interval text to typed, timestamped, validated readings.

A load is one XML file.  Its elements carry attributes as text: ``_begin``
(seconds after the load's base time), ``_id`` (the detector) and six measures.
A load lands only as a whole: if its base time is missing or any element is
invalid, none of its rows are written, and the load is quarantined with the
reason.  Validity is decided per element with JVM expressions, then per load
with one aggregate; the status is joined back on the load id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopline.functions.text import (DECIMAL_PATTERN, decimal_text_ok, int_text_ok,
                                     parse_double, parse_int, parse_offset_micros)
from loopline.schema import INT_MEASURES, MAX_DETECTOR_ID_CHARS, MEASURES, READING_COLUMNS

# Validation rules in the order they are checked; the first one broken names the element.
REASONS = ["no_base_time", "no_begin", "bad_begin", "no_id", "long_id", "bad_measure"]


def _attr(m: str) -> Column:
    return F.col(f"_{m}")


def measure_ok(m: str) -> Column:
    """True when the measure attribute is absent or parses under its type's rule."""
    a = _attr(m)
    ok = int_text_ok(a) if m in INT_MEASURES else decimal_text_ok(a)
    return a.isNull() | F.coalesce(ok, F.lit(False))


def typed_measure(m: str) -> Column:
    """Typed measure: absent gives 0, unparsable text gives null."""
    a = _attr(m)
    if m in INT_MEASURES:
        return F.when(a.isNull(), F.lit(0)).otherwise(parse_int(a)).cast("int").alias(m)
    return F.when(a.isNull(), F.lit(0.0)).otherwise(parse_double(a)).cast("double").alias(m)


def typed_defaults(elements: DataFrame) -> DataFrame:
    """Typed measures per element, with the names of attributes whose text is not a number."""
    bad = F.array_compact(F.array(*[F.when(~measure_ok(m), F.lit(m)) for m in MEASURES]))
    return elements.select("element_id", *[typed_measure(m) for m in MEASURES],
                           bad.alias("bad_attributes"))


def with_base_time(elements: DataFrame, loads: DataFrame) -> DataFrame:
    """Attach each element's load base time (null for an unknown load)."""
    return elements.join(loads.select("load_id", "base_time"), "load_id", "left")


def reading_time(begin: Column, base_time: Column) -> Column:
    """base_time + begin seconds, rounded to the nearest microsecond, as a UTC instant."""
    return F.timestamp_micros(F.unix_micros(base_time) + parse_offset_micros(begin))


def offset_to_timestamp(elements: DataFrame, loads: DataFrame) -> DataFrame:
    """Each element's reading time (null without a base time or a decimal ``_begin``)."""
    return (with_base_time(elements, loads)
            .select("element_id", "load_id", reading_time(F.col("_begin"), F.col("base_time"))
                    .alias("time")))


def first_broken_rule(base_time: Column | None = None) -> Column:
    """Name of the first rule an element breaks, or null if it is valid."""
    base_time = F.col("base_time") if base_time is None else base_time
    begin, ident = F.col("_begin"), F.col("_id")
    measures_ok = F.lit(True)
    for m in MEASURES:
        measures_ok = measures_ok & measure_ok(m)
    offset = parse_offset_micros(begin)
    return (F.when(base_time.isNull(), F.lit("no_base_time"))
            .when(begin.isNull(), F.lit("no_begin"))
            .when(~F.coalesce(begin.rlike(DECIMAL_PATTERN), F.lit(False)) | offset.isNull(),
                  F.lit("bad_begin"))
            .when(ident.isNull(), F.lit("no_id"))
            .when(F.char_length(ident) > MAX_DETECTOR_ID_CHARS, F.lit("long_id"))
            .when(~measures_ok, F.lit("bad_measure")))


def validate_elements(elements: DataFrame, loads: DataFrame) -> DataFrame:
    """One row per element: element_id, load_id and the first rule it breaks (null if valid)."""
    return (with_base_time(elements, loads)
            .select("element_id", "load_id", first_broken_rule().alias("reason")))


def load_status(elements: DataFrame, loads: DataFrame) -> DataFrame:
    """Per load with elements: their number, whether the base time is missing, bad elements, first bad seq.

    The element rule here ignores the base time, which is reported separately.
    """
    checked = (with_base_time(elements, loads)
               .withColumn("_bad", first_broken_rule(F.lit(0)).isNotNull()))
    per_load = checked.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_bad"), 1)).alias("bad_elements"),
        F.min(F.when(F.col("_bad"), F.col("seq"))).alias("first_bad_seq"))
    return (per_load.join(loads.select("load_id", "file_path", "base_time"), "load_id", "left")
            .select("load_id", "file_path", F.col("base_time").isNull().alias("missing_base_time"),
                    "rows", "bad_elements", "first_bad_seq",
                    (F.col("base_time").isNotNull() & (F.col("bad_elements") == 0))
                    .alias("accepted")))


def rejected_loads(statuses: DataFrame) -> DataFrame:
    """Loads that land nothing, with what made them invalid."""
    return (statuses.where(~F.col("accepted"))
            .select("load_id", "file_path", "missing_base_time", "bad_elements", "first_bad_seq"))


def to_readings(elements: DataFrame, loads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed, timestamped readings of every element (no validity filter), with the columns in ``keep``."""
    return with_base_time(elements, loads).select(
        reading_time(F.col("_begin"), F.col("base_time")).alias("time"), F.col("_id").alias("detector_id"),
        *[typed_measure(m) for m in MEASURES], *keep)


def accepted_readings(elements: DataFrame, loads: DataFrame, statuses: DataFrame | None = None,
                      keep_load_id: bool = False) -> DataFrame:
    """Readings of every element of every accepted load; a reloaded file lands twice."""
    statuses = statuses if statuses is not None else load_status(elements, loads)
    ok = statuses.where(F.col("accepted")).select("load_id")
    rows = to_readings(elements.join(ok, "load_id", "left_semi"), loads, ["load_id"])
    return rows if keep_load_id else rows.select(*READING_COLUMNS)

