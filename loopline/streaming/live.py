"""Live views over readings arriving load by load.

The source is a folder of Parquet files, one per arriving load, read in
arrival order.  Every micro-batch turns the state that the previous one left into
a new state, next to the query's checkpoint.  Two copies of the state are kept in
turn, so a replayed micro-batch starts from the same state again, and disk use
stays level.  What a view emits for good is written once, under the number of
its micro-batch.  A small mark is written last; readers look only at what it covers.

* ``five_minute_rollup_stream`` -- 5-minute rollup; a bucket is emitted when the
  watermark passes its end, and readings that come later go to a table of their own.
* ``latest_reading_stream`` -- the newest reading per detector; nothing is dropped
  for lateness.
* ``gap_alert_stream`` -- gaps over a threshold per detector, from the times that
  are not yet final.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loopline.functions.timeutil import duration_micros
from loopline.operators.rollup import assign_bucket
from loopline.plans.refresh import PARTIALS_SCHEMA, bucket_partials, finished, merge_partials
from loopline.schema import READING_COLUMNS, READINGS_SCHEMA
from loopline.sources.paths import path_exists
from loopline.streaming.ingest_stream import ANY_AGE

LATEST_SCHEMA = "detector_id string, time timestamp, flow double, speed double, occupancy double"
ALERT_SCHEMA = "detector_id string, prev_time timestamp, curr_time timestamp, gap_seconds double"
CLOSED_SCHEMA = "bucket timestamp, detector_id string, avg_flow double, max_flow double, total_vehicles long"
LATE_SCHEMA = ("load_id long, watermark timestamp, time timestamp, detector_id string, nVehContrib int, flow double, "
               "occupancy double, speed double, length double, nVehEntered int")
TIMES_SCHEMA = "detector_id string, time timestamp, last boolean"
MARK_SCHEMA = "batch_id long, newest_us long"


def arriving_readings(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming readings from Parquet files arriving in ``source_dir``.

    Each row carries its file's arrival stamp (modification time, then name) and
    its load_id, null if the files have none.
    """
    schema = T.StructType([*READINGS_SCHEMA.fields, T.StructField("load_id", T.LongType())])
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", ANY_AGE)
            .parquet(source_dir)
            .withColumn("_arrival", F.struct(F.col("_metadata.file_modification_time").alias("m"),
                                             F.col("_metadata.file_name").alias("n"))))


# ---------------------------------------------------------------- state between micro-batches

def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _state(spark: SparkSession, state_dir: str, batch_id: int, schema: str) -> DataFrame:
    """The state that a micro-batch left."""
    return _read(spark, f"{state_dir}/state-{batch_id % 2}", schema)


def _keep_state(rows: DataFrame, state_dir: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{state_dir}/state-{batch_id % 2}")


def _stored_once(rows: DataFrame, path: str) -> DataFrame:
    """Write a micro-batch's result in place of the previous one, and read it back for all that is made from it.

    A cached result would keep every shuffle partition, however small, and each
    would become a file in every output.
    """
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _emit(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add a micro-batch's final rows to an output; a replay replaces them."""
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _emitted(spark: SparkSession, path: str, last_batch: int, schema: str) -> DataFrame:
    return _read(spark, path, f"{schema}, batch_id long").where(F.col("batch_id") <= last_batch).drop("batch_id")


def _mark(spark: SparkSession, state_dir: str, batch_id: int, newest_us: int | None) -> None:
    spark.createDataFrame([(batch_id, newest_us)], MARK_SCHEMA).coalesce(1).write.mode("overwrite") \
        .parquet(f"{state_dir}/mark-{batch_id % 2}")


def _last_mark(spark: SparkSession, state_dir: str, before: int = 1 << 62) -> tuple[int, int | None]:
    """The last finished micro-batch (-1 if there is none) and the newest reading time up to it."""
    marks = [r for i in (0, 1) for r in _read(spark, f"{state_dir}/mark-{i}", MARK_SCHEMA).collect() if r.batch_id < before]
    return max(((r.batch_id, r.newest_us) for r in marks), default=(-1, None))


def _start(readings: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    def persisted(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    w = readings.writeStream.foreachBatch(persisted).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def _with_watermarks(batch: DataFrame, newest_us: int | None, delay_us: int) -> tuple[DataFrame, int | None]:
    """Add ``_wm``, the watermark (in microseconds) that each row's arrival sees, from earlier arrivals only.

    Also returns the newest reading time after the micro-batch.
    """
    arrivals = batch.groupBy("_arrival").agg(F.unix_micros(F.max("time")).alias("max_us")).orderBy("_arrival").collect()
    seen = []
    for a in arrivals:
        seen.append((a["_arrival"]["n"], None if newest_us is None else newest_us - delay_us))
        newest_us = max((t for t in (newest_us, a["max_us"]) if t is not None), default=None)
    marks = batch.sparkSession.createDataFrame(seen, "_n string, _wm long")
    return batch.withColumn("_n", F.col("_arrival.n")).join(F.broadcast(marks), "_n"), newest_us


# ---------------------------------------------------------------- views

def five_minute_rollup_stream(readings: DataFrame, state_dir: str, checkpoint: str,
                              delay: str = "10 minutes", width: str = "5 minutes",
                              available_now: bool = True) -> StreamingQuery:
    """Start the live rollup: per bucket and detector, mean and peak flow, vehicles entered.

    Arrivals are files, ordered by their ``_arrival`` stamp.  The watermark an
    arrival sees is the greatest reading time of all earlier arrivals minus
    ``delay``; a reading whose bucket ends at or before it is late.  The rule is
    applied per arrival even when a micro-batch holds several files, so batching
    never changes the result.  (Spark's built-in late-row rule for aggregations
    uses the previous micro-batch's watermark.)

    The state holds open buckets only.  Once the watermark has passed a bucket's
    end, its rows are emitted and leave the state; late readings are emitted to
    a table of their own.
    """
    delay_us, width_us = duration_micros(delay), duration_micros(width)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows, newest_us = _with_watermarks(batch, _last_mark(spark, state_dir, batch_id)[1], delay_us)
        end = F.unix_micros("bucket") + F.lit(width_us)
        rows = assign_bucket(rows, width).withColumn("_late", F.coalesce(end <= F.col("_wm"), F.lit(False)))
        _emit(rows.where("_late").select("load_id", F.timestamp_micros("_wm").alias("watermark"), *READING_COLUMNS),
              f"{state_dir}/late", batch_id)
        open_before = _state(spark, state_dir, batch_id - 1, PARTIALS_SCHEMA)
        merged = _stored_once(merge_partials(bucket_partials(rows.where("not _late").drop("bucket"), width)
                                             .unionByName(open_before)), f"{state_dir}/merged")
        closed = F.lit(False) if newest_us is None else end <= F.lit(newest_us - delay_us)
        _emit(finished(merged.where(closed)).drop("readings", "flows"), f"{state_dir}/closed", batch_id)
        _keep_state(merged.where(~closed), state_dir, batch_id)
        _mark(spark, state_dir, batch_id, newest_us)

    return _start(readings, write, checkpoint, available_now)


def closed_buckets(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rollup rows emitted so far; each was written once, when the watermark passed its bucket's end."""
    return _emitted(spark, f"{state_dir}/closed", _last_mark(spark, state_dir)[0], CLOSED_SCHEMA)


def rollup_view(spark: SparkSession, state_dir: str) -> DataFrame:
    """The live rollup: all emitted rows (``final``) and the open buckets as they stand."""
    still_open = _state(spark, state_dir, _last_mark(spark, state_dir)[0], PARTIALS_SCHEMA)
    return closed_buckets(spark, state_dir).withColumn("final", F.lit(True)).unionByName(
        finished(still_open).drop("readings", "flows").withColumn("final", F.lit(False)))


def late_readings(spark: SparkSession, state_dir: str) -> DataFrame:
    """Readings that came too late for the live rollup, with their load and the watermark it saw, for backfilling."""
    return _emitted(spark, f"{state_dir}/late", _last_mark(spark, state_dir)[0], LATE_SCHEMA)


def latest_reading_stream(readings: DataFrame, state_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start the live newest-reading view (ties: highest flow, speed, occupancy)."""
    columns = ["detector_id", "time", "flow", "speed", "occupancy"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _state(spark, state_dir, batch_id - 1, LATEST_SCHEMA).unionByName(batch.select(*columns))
        _keep_state(rows.groupBy("detector_id").agg(F.max(F.struct(*columns[1:])).alias("newest"))
                    .select("detector_id", "newest.*"), state_dir, batch_id)
        _mark(spark, state_dir, batch_id, None)

    return _start(readings, write, checkpoint, available_now)


def latest_readings(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest reading of every detector so far."""
    return _state(spark, state_dir, _last_mark(spark, state_dir)[0], LATEST_SCHEMA)


def gap_alert_stream(readings: DataFrame, state_dir: str, checkpoint: str,
                     threshold_s: float = 10.0, delay: str = "10 minutes",
                     available_now: bool = True) -> StreamingQuery:
    """Start the live gap alerts.

    A reading is late if its time is at or before the watermark its arrival
    sees (as in ``five_minute_rollup_stream``); late readings are ignored.
    Per detector, the state holds the newest final time and the distinct times
    after the watermark, which may still gain a neighbour.  Once the watermark
    passes a time it is final, and a gap ending there over ``threshold_s`` is
    emitted as an alert.
    """
    delay_us = duration_micros(delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows, newest_us = _with_watermarks(batch, _last_mark(spark, state_dir, batch_id)[1], delay_us)
        wm_after = None if newest_us is None else newest_us - delay_us
        kept = (rows.where(F.col("_wm").isNull() | (F.unix_micros("time") > F.col("_wm")))
                .select("detector_id", "time", F.lit(False).alias("last")))
        pool = _state(spark, state_dir, batch_id - 1, TIMES_SCHEMA).unionByName(kept)
        pool = pool.groupBy("detector_id", "time").agg(F.max("last").alias("last"))
        final = F.lit(False) if wm_after is None else (F.unix_micros("time") <= F.lit(wm_after))
        # Final times come before all others, so a final time follows a final one.
        w = Window.partitionBy("detector_id").orderBy("time")
        chain = _stored_once(pool.withColumn("final", F.col("last") | final).withColumn("prev_time", F.lag("time").over(w)),
                             f"{state_dir}/times")
        closed = chain.where("final")
        new_alerts = (closed.where(~F.col("last") & F.col("prev_time").isNotNull())
                      .select("detector_id", "prev_time", F.col("time").alias("curr_time"),
                              ((F.unix_micros("time") - F.unix_micros("prev_time")) / F.lit(1e6))
                              .alias("gap_seconds"))
                      .where(F.col("gap_seconds") > F.lit(float(threshold_s))))
        _emit(new_alerts, f"{state_dir}/alerts", batch_id)
        newest = closed.groupBy("detector_id").agg(F.max("time").alias("time")) \
            .withColumn("last", F.lit(True))
        pending = chain.where(~F.col("final")).select("detector_id", "time", "last")
        _keep_state(newest.unionByName(pending), state_dir, batch_id)
        _mark(spark, state_dir, batch_id, newest_us)

    return _start(readings, write, checkpoint, available_now)


def final_gaps(spark: SparkSession, state_dir: str, threshold_s: float = 10.0) -> DataFrame:
    """All alerts once the input has ended: those emitted plus gaps among still-pending times."""
    last_batch = _last_mark(spark, state_dir)[0]
    emitted = _emitted(spark, f"{state_dir}/alerts", last_batch, ALERT_SCHEMA)
    rest = _state(spark, state_dir, last_batch, TIMES_SCHEMA)
    w = Window.partitionBy("detector_id").orderBy("time")
    tail = (rest.withColumn("prev_time", F.lag("time").over(w))
            .where(~F.col("last") & F.col("prev_time").isNotNull())
            .select("detector_id", "prev_time", F.col("time").alias("curr_time"),
                    ((F.unix_micros("time") - F.unix_micros("prev_time")) / F.lit(1e6))
                    .alias("gap_seconds"))
            .where(F.col("gap_seconds") > F.lit(float(threshold_s))))
    return emitted.unionByName(tail)

