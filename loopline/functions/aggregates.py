"""Aggregate expressions with results that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact fixed-point sums: a double sum depends on the order partial results
# meet, so the same data split differently could differ in the last bits.
# Summing DECIMAL(38,10) is exact and order-free; the mean is then one division.
SUM_DECIMAL = "decimal(38,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_parts(c: Column | str) -> Column:
    """What a mean needs, as one struct that ``merged_mean_parts`` can add up over groups.

    Values of 0 or between 0.001 and 1e15 in size are summed exactly; a group
    with any other value falls back to its plain floating-point sum.
    """
    col = _col(c)
    fits = (col == 0) | F.abs(col).between(1e-3, 1e15)
    return F.struct(F.count(col).alias("n"), F.sum(F.when(fits, col.try_cast(SUM_DECIMAL))).alias("exact_sum"),
                    F.sum(col).alias("plain_sum"), F.bool_and(fits).alias("exact"))


MEAN_PARTS_TYPE = f"struct<n:long,exact_sum:{SUM_DECIMAL},plain_sum:double,exact:boolean>"


def merged_mean_parts(name: str) -> Column:
    """Add up the parts in column ``name``."""
    return F.struct(F.sum(f"{name}.n").alias("n"), F.sum(f"{name}.exact_sum").alias("exact_sum"),
                    F.sum(f"{name}.plain_sum").alias("plain_sum"), F.bool_and(f"{name}.exact").alias("exact"))


def mean_of(parts: Column) -> Column:
    """The mean from its parts, null if there are no values."""
    total = F.when(parts["exact"], parts["exact_sum"].cast("double")).otherwise(parts["plain_sum"])
    return F.try_divide(total, parts["n"])


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-null values, null if there are none; see ``mean_parts`` for its precision."""
    return mean_of(mean_parts(c))


def exact_sum(c: Column | str) -> Column:
    """Sum of the non-null values as DOUBLE, independent of partitioning."""
    return F.sum(_col(c).cast(SUM_DECIMAL)).cast("double")


def ordered_sum(c: Column | str) -> Column:
    """Sum of a group's few non-null values in ascending order, null if there are none."""
    values = F.sort_array(F.collect_list(_col(c)))
    return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda s, x: s + x))


def total(c: Column | str) -> Column:
    """Integer sum of the non-null values as BIGINT, null if all are null."""
    return F.sum(_col(c).cast("long"))


def best_reading(*order: Column) -> Column:
    """Greatest struct of ``order`` fields; nulls rank below any value in each field.

    Used as an aggregate, this picks a whole row by a lexicographic order in one
    partial/final aggregation, so a very large group never needs one task.
    """
    return F.max(F.struct(*order))
