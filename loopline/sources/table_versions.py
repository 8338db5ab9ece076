"""Versions of a day-split table: which folders hold its rows at any moment.

Writers put rows into new folders that no reader looks at yet.  A writer then
publishes a version, a small file that lists every folder in use.  A version's
number can be published once only, so of two writers the second starts from the
first one's version and tries again.  Readers take the newest version.  So a
write shows as a whole or not at all, no write undoes another, and a stop at any
moment leaves the table as the last version describes it.

Folders that dropped out of use are not deleted, since readers of an earlier
version may still need them; ``unused_folders`` names them for clean-up.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopline.schema import CHUNK_COLUMN
from loopline.sources.paths import file_names, publish_text, read_text


@dataclass(frozen=True)
class Part:
    """The rows that one write put into one UTC day."""

    kind: str
    day: str
    write: str
    rows: int
    compacted: bool = False

    @property
    def date(self) -> dt.date:
        return dt.date.fromisoformat(self.day)

    @property
    def folder(self) -> str:
        return f"{self.kind}/write={self.write}/{CHUNK_COLUMN}={self.day}"


def new_write() -> str:
    """A name for one write; it starts with a letter, so it never reads as a number."""
    return f"w{uuid.uuid4().hex[:16]}"


def current_parts(spark: SparkSession, table: str) -> tuple[int, list[Part]]:
    """The newest version's number and parts; (0, []) for a table without one."""
    numbers = [int(n[:-5]) for n in file_names(spark, f"{table}/versions") if n.endswith(".json")]
    if not numbers:
        return 0, []
    content = json.loads(read_text(spark, _version_file(table, max(numbers))))
    return max(numbers), [Part(**p) for p in content["parts"]]


def _version_file(table: str, number: int) -> str:
    return f"{table}/versions/{number:012d}.json"


def commit(spark: SparkSession, table: str, write: str, change: Callable[[list[Part]], Iterable[Part] | None]) -> bool:
    """Publish ``change(current parts)`` as the next version, made by ``write``.

    If another writer publishes first, ``change`` is called again on its parts.  It
    may return None to give up; the result then is False.
    """
    while True:
        number, parts = current_parts(spark, table)
        changed = change(parts)
        if changed is None:
            return False
        if _publish(spark, table, number + 1, write, changed):
            return True


def _publish(spark: SparkSession, table: str, number: int, write: str, parts: Iterable[Part]) -> bool:
    return publish_text(spark, _version_file(table, number), json.dumps({"write": write, "parts": [vars(p) for p in parts]}))


def commit_in_turn(spark: SparkSession, table: str, stored: dict[str, list[Part]]) -> None:
    """Publish one version for each write, which adds the write's parts to the table."""
    newest = None
    for write, new in stored.items():
        while True:
            # After its own version a writer knows the newest one, until another writer publishes the next.
            number, parts = newest or current_parts(spark, table)
            newest = number + 1, [*parts, *new]
            if _publish(spark, table, *newest[:1], write, newest[1]):
                break
            newest = None


def committed_writes(spark: SparkSession, table: str) -> DataFrame:
    """Names of all writes that ever made a version, in the column write."""
    if not file_names(spark, f"{table}/versions"):
        return spark.createDataFrame([], "write string")
    return spark.read.schema("write string").json(f"{table}/versions")


def store_rows(rows: DataFrame, table: str, kind: str, write: str, **options: str) -> list[Part]:
    """Write rows, which have the column chunk_date, and return the parts they make; none is in use yet."""
    spark, path = rows.sparkSession, f"{table}/{kind}/write={write}"
    rows.write.mode("overwrite").options(**options).partitionBy(CHUNK_COLUMN).parquet(path)
    if not any(n.startswith(CHUNK_COLUMN) for n in file_names(spark, path)):
        return []
    counts = spark.read.parquet(path).groupBy(F.col(CHUNK_COLUMN).cast("string")).count().collect()
    return [Part(kind, day, write, n) for day, n in sorted(map(tuple, counts))]


def store_writes(rows: DataFrame, table: str, kind: str, writes: list[str], **options: str) -> dict[str, list[Part]]:
    """Like ``store_rows`` for many writes in one job: rows also have the column write, one of ``writes``."""
    spark, path = rows.sparkSession, f"{table}/{kind}"
    # Of the folder that all writes share, only the folders written here are touched.
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options) \
        .partitionBy("write", CHUNK_COLUMN).parquet(path)
    stored = {write: [] for write in writes}
    counts = spark.read.schema(f"write string, {CHUNK_COLUMN} date").option("basePath", path) \
        .parquet(*[f"{path}/write={w}" for w in writes]).groupBy("write", F.col(CHUNK_COLUMN).cast("string")).count()
    for write, day, n in sorted(map(tuple, counts.collect())):
        stored[write].append(Part(kind, day, write, n))
    return stored


def read_parts(spark: SparkSession, table: str, parts: list[Part], schema: str) -> DataFrame:
    """The rows of parts of one kind: the columns of ``schema``, write and chunk_date."""
    full = f"{schema}, write string, {CHUNK_COLUMN} date"
    if not parts:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", f"{table}/{parts[0].kind}") \
        .parquet(*[f"{table}/{p.folder}" for p in parts])


def unused_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders that earlier versions used and the newest doesn't."""
    number, parts = current_parts(spark, table)
    used = {p.folder for p in parts}
    earlier = spark.read.schema("parts array<struct<kind:string,day:string,write:string>>").json(f"{table}/versions") \
        .select(F.inline("parts")).distinct().collect() if number else []
    return sorted({Part(p.kind, p.day, p.write, 0).folder for p in earlier} - used)
