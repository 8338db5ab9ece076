"""Scanning XML interval files: exact text, document order, complete documents only."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loopline.operators import ingest
from loopline.plans.loading import stored_readings
from loopline.streaming.ingest_stream import start_ingest_stream


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


# Made-up files for the test: name, text and the ids of the elements that count.
DOCUMENTS = [
    ("nested", "<d><interval id='a'><interval id='x'/></interval><g><interval id='y'/></g><interval id='b'/></d>", ["a", "b"]),
    ("comments", "<?xml version='1.0'?><!-- <interval id='x'/> --><d><!-- < > --><interval id='1>0'/></d>\n<!-- end -->\n", ["1>0"]),
    ("text", "<d>a &lt; b<![CDATA[<interval id='x'/>]]><interval\n  id = \"c\"\n></interval></d>", ["c"]),
    ("root", "<interval id='x'><interval id='d'/></interval>", ["d"]),
    ("none", "<d/>", []),
    ("empty", "", []),
    ("cut", "<d><interval id='x'/><interval id='x'/></d", []),
    ("cut-element", "<d><interval id='x'/><interval id=", []),
    ("two-roots", "<d><interval id='x'/></d><d/>", []),
    ("crossed", "<d><interval id='x'></d></interval>", []),
]


def test_stream_lands_complete_files_only(spark, tmp_path):
    source, state = f"{tmp_path}/in", f"{tmp_path}/state"
    write(f"{source}/whole.xml", "<d><interval begin='1' id='a'/><g><interval begin='2' id='x'/></g></d>")
    write(f"{source}/cut.xml", "<d><interval begin='1' id='x'/><interval begin='2' id='x'/>")
    names = spark.createDataFrame([("whole.xml", 1), ("cut.xml", 2)], "file_name string, load_id long")
    loads = names.select("load_id", F.col("file_name").alias("file_path"), F.timestamp_seconds(F.lit(0)).alias("base_time"))
    start_ingest_stream(spark, source, names, loads, f"{tmp_path}/table", state, f"{tmp_path}/ckpt").awaitTermination()
    assert [r.detector_id for r in stored_readings(spark, f"{tmp_path}/table").collect()] == ["a"]
    assert [tuple(r) for r in spark.read.parquet(f"{state}/incomplete").collect()] == [("cut.xml", 2)]
