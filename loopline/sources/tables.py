"""Readers for the Parquet tables a job works on.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers only project and never collect; Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopline.schema import READING_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the scan yields fewer partitions.

    Row-by-row work such as text validation is CPU-bound; a table stored in
    one large row group would otherwise run in one task.  A table of many
    files already has enough partitions and is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings: time, detector_id and the six measures."""
    return read_table(spark, tables_dir, "detector_readings").select(*READING_COLUMNS)


def interval_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw XML interval elements, one row per element, attributes as text."""
    return spread(read_table(spark, tables_dir, "interval_elements"))


def load_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per load of one XML file, with the instant its offsets count from."""
    return read_table(spark, tables_dir, "load_files")


def detectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector configuration: lane, position and reporting interval."""
    return read_table(spark, tables_dir, "detectors")


def lookup_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instants at which a detector's value is wanted."""
    return read_table(spark, tables_dir, "lookup_targets")


def report_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inclusive time ranges to report on, per detector; a null bound is open."""
    return read_table(spark, tables_dir, "report_windows")


def lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road lanes: length and speed limit."""
    return read_table(spark, tables_dir, "lanes")


def corridors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes as lists of lane ids, in driving order."""
    return read_table(spark, tables_dir, "corridors")
