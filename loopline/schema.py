"""Schemas of the readings table and of raw interval elements."""

from __future__ import annotations

from pyspark.sql import types as T

# The readings table: one detector over one counting interval, stamped with the
# interval's start.  There is no unique key.
READING_COLUMNS = ["time", "detector_id", "nVehContrib", "flow", "occupancy",
                   "speed", "length", "nVehEntered"]
READINGS_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampType(), True),
    T.StructField("detector_id", T.StringType(), True),
    T.StructField("nVehContrib", T.IntegerType(), True),
    T.StructField("flow", T.DoubleType(), True),
    T.StructField("occupancy", T.DoubleType(), True),
    T.StructField("speed", T.DoubleType(), True),
    T.StructField("length", T.DoubleType(), True),
    T.StructField("nVehEntered", T.IntegerType(), True),
])
MAX_DETECTOR_ID_CHARS = 50

# Measures of a reading and their types; an absent raw attribute becomes 0.
INT_MEASURES = ["nVehContrib", "nVehEntered"]
DOUBLE_MEASURES = ["flow", "occupancy", "speed", "length"]
MEASURES = ["nVehContrib", "flow", "occupancy", "speed", "length", "nVehEntered"]

# Raw <interval> attributes kept as text; Spark names XML attributes with a leading '_'.
RAW_ATTRIBUTES = ["_begin", "_end", "_id", "_nVehContrib", "_flow", "_occupancy",
                  "_speed", "_length", "_nVehEntered"]

CHUNK_COLUMN = "chunk_date"
