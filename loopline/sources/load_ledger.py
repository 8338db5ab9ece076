"""Which loads have landed in a versioned table.

A run first notes the loads it is about to write under the name of that write.
They count as landed once a version of the table was made by the write, or, where
it lands its loads one by one, by the load's own part of it.  Nothing
has to be undone or marked after a stop: the next run finds the loads not landed
and writes them again under another name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopline.sources.paths import path_exists
from loopline.sources.table_versions import committed_writes

LEDGER_SCHEMA = "load_id long, rows long, write string"


def load_write(write: str | Column, load_id: str | Column = "load_id") -> Column:
    """The name under which a write lands one load alone."""
    return F.concat_ws("-", write, load_id)


def landed_loads(spark: SparkSession, table: str, ledger: str) -> DataFrame:
    """load_id, rows and write of every load whose rows are in the table."""
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    made = committed_writes(spark, table).withColumnRenamed("write", "made")
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger) \
        .withColumn("made", F.explode(F.array("write", load_write("write")))).join(made, "made", "left_semi").drop("made")


def plan_loads(loads: DataFrame, table: str, ledger: str, write: str) -> DataFrame:
    """Note those of ``loads`` (load_id, rows) that have not landed yet for ``write``, and return them."""
    spark = loads.sparkSession
    loads.join(landed_loads(spark, table, ledger), "load_id", "left_anti").select("load_id", "rows") \
        .withColumn("write", F.lit(write)).write.mode("append").partitionBy("write").parquet(ledger)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("write") == write).select("load_id", "rows")
