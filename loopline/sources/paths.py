"""Path helpers on the cluster's file system (local, HDFS or object store alike)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies directly in ``folder``; none if it doesn't exist."""
    p, fs = _fs_path(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files under ``path`` together."""
    p, fs = _fs_path(spark, path)
    return fs.getContentSummary(p).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    p, fs = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with its whole content at once; False if it exists already.

    Of several callers that publish the same path one succeeds.  This needs a
    file system whose rename is atomic and doesn't replace a file, like HDFS.
    """
    p, fs = _fs_path(spark, path)
    fs.mkdirs(p.getParent())
    draft = p.getParent().suffix(f"/_draft-{uuid.uuid4().hex}")
    if fs.getUri().getScheme() == "file":
        # A local rename would replace the file; a second name for the draft can't.
        name, final = draft.toUri().getPath(), p.toUri().getPath()
        with open(name, "x", encoding="utf-8") as f:
            f.write(text)
        try:
            os.link(name, final)
        except FileExistsError:
            return False
        finally:
            os.unlink(name)
        return True
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if fs.rename(draft, p):
        return True
    fs.delete(draft, False)
    return False
