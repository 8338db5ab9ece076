"""Continuous ingest of arriving XML interval files.

Each arriving file is one load.  The stream reads files with an explicit
all-text schema, in arrival order (file modification time), a few files per
micro-batch, and hands each micro-batch to the batch ingest
(``plans.loading.ingest_loads``): validation, whole-load rejection into the
quarantine, and an append of accepted rows to the day-split readings table.
Nothing is dropped for lateness.  A file that is not a complete XML document
lands nothing and is listed in the ``incomplete`` folder of the ingest's state;
send it again under a new name.

Exactly once: Spark's checkpoint makes a restarted query resume from the
first micro-batch not yet committed, and the ingest's load ledger makes
replaying that micro-batch harmless -- a load already in the table is
recognised and not written again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loopline.plans.loading import ingest_loads
from loopline.sources.paths import file_names
from loopline.sources.xml_intervals import PIECES, complete_elements, parsed_files

# Files are taken whatever their modification time: copies often keep an old one.
ANY_AGE = "36500d"


def catch_up_size(spark: SparkSession, source_dir: str, least: int = 8, batches: int = 12) -> int:
    """Files to take per micro-batch so that the files now in ``source_dir`` need at most ``batches`` of them.

    Every micro-batch has a fixed cost, whatever it holds; with a fixed number of
    files each, a long backlog would mostly wait for that.  No result depends on
    the size.
    """
    return max(least, -(-len(file_names(spark, source_dir)) // batches))


def arriving_pieces(spark: SparkSession, source_dir: str, files_per_batch: int = 16) -> DataFrame:
    """Streaming text of the files arriving in ``source_dir``, in pieces for ``parsed_files``."""
    return (spark.readStream.options(**PIECES).option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", ANY_AGE).text(source_dir)
            .select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value"))


def _loads_of(files: DataFrame, arrivals: DataFrame) -> DataFrame:
    return files.join(arrivals.select(F.col("file_name").alias("file"), "load_id"), "file")


def _current(rows: DataFrame | Callable[[], DataFrame]) -> DataFrame:
    return rows() if callable(rows) else rows


def _require_registered(parsed: DataFrame, arrivals: DataFrame) -> None:
    files = parsed.where("complete is not null").select(F.col("file").alias("file_name"))
    unknown = files.join(arrivals, "file_name", "left_anti").limit(5).collect()
    if unknown:
        raise LookupError(f"files without a load id, such as {[r.file_name for r in unknown]}; "
                          "register them and start the stream again")


def start_ingest_stream(spark: SparkSession, source_dir: str, arrivals: DataFrame | Callable[[], DataFrame],
                        loads: DataFrame | Callable[[], DataFrame], table: str, state_dir: str, checkpoint: str,
                        available_now: bool = True, on_batch=None,
                        files_per_batch: int = 16) -> StreamingQuery:
    """Start the ingest stream.

    ``arrivals`` maps each arriving ``file_name`` to its ``load_id``;
    ``loads`` gives each load's base time.  Either may be a function that reads
    the table anew for each micro-batch, so loads can be registered while the
    stream runs.  A file without a load id stops the stream before its
    micro-batch lands; a restart takes the file up again.
    ``on_batch(batch_id)`` is called before a micro-batch is ingested (it may
    raise, to test restarts).
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        if on_batch is not None:
            on_batch(batch_id)
        known = _current(arrivals)
        parsed = parsed_files(batch).persist()
        try:
            _require_registered(parsed, known)
            cut_short = _loads_of(parsed.where("not complete").select("file"), known)
            if not cut_short.isEmpty():
                (cut_short.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("load_id").parquet(f"{state_dir}/incomplete"))
            ingest_loads(spark, _loads_of(complete_elements(parsed), known), _current(loads), table, state_dir)
        finally:
            parsed.unpersist()

    writer = (arriving_pieces(spark, source_dir, files_per_batch).writeStream.foreachBatch(land)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
