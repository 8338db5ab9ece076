"""Streaming jobs on small hand-built arrivals: lateness rules, restarts, batching."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from loopline.plans import loading
from loopline.schema import READINGS_SCHEMA
from loopline.streaming import ingest_stream, live

T0 = dt.datetime(2024, 4, 1, 10, 0, tzinfo=dt.timezone.utc)
START = time.time() - 3600


def minute(m: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=m)


def arrivals(spark, folder: str, loads: list[list[tuple]]) -> str:
    """Write each load's readings as one Parquet file, stamped in arrival order."""
    src = os.path.join(folder, "arrivals")
    os.makedirs(src, exist_ok=True)
    for i, rows in enumerate(loads):
        tmp = os.path.join(folder, f"tmp-{i}")
        spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.parquet(tmp)
        part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        dst = os.path.join(src, f"{i:04d}.parquet")
        os.replace(os.path.join(tmp, part), dst)
        os.utime(dst, (START + i, START + i))
    return src


def r(det: str, m: float, flow: float = 60.0, vehicles: int = 1):
    return (minute(m), det, 1, float(flow), 5.0, 10.0, 4.0, vehicles)


# Arrival 1 reaches 10:30, so arrival 2 sees a watermark of 10:20: its 10:05
# and 10:16 readings fall in buckets ending at or before 10:20 and are late;
# its 10:21 reading is kept.  Arrival 2 reaches 10:40, so arrival 3 sees 10:30:
# b's 10:25 and 10:29.5 readings (bucket ending 10:30) are late, a's 10:31 is kept.
LOADS = [
    [r("a", 0), r("a", 4), r("a", 30), r("b", 2)],
    [r("a", 5, 600), r("a", 16, 600), r("a", 21, 120), r("b", 40)],
    [r("b", 25), r("b", 29.5), r("a", 31)],
]


@pytest.mark.parametrize("per_batch", [1, 2, 3])
def test_rollup_drops_rows_of_buckets_closed_by_the_watermark(spark, tmp_path, per_batch):
    src = arrivals(spark, str(tmp_path), LOADS)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    live.five_minute_rollup_stream(live.arriving_readings(spark, src, per_batch), state, ckpt).awaitTermination()
    got = {(row.bucket, row.detector_id): (row.avg_flow, row.total_vehicles)
           for row in live.rollup_view(spark, state).collect()}
    naive = lambda m: minute(m).replace(tzinfo=None)
    assert got == {
        (naive(0), "a"): (60.0, 2), (naive(30), "a"): (60.0, 2), (naive(0), "b"): (60.0, 1),
        (naive(20), "a"): (120.0, 1), (naive(40), "b"): (60.0, 1)}
    late = sorted((row.detector_id, row.time, row.watermark) for row in live.late_readings(spark, state).collect())
    assert late == [("a", naive(5), naive(20)), ("a", naive(16), naive(20)),
                    ("b", naive(25), naive(30)), ("b", naive(29.5), naive(30))]
    # The watermark ends at 10:30: earlier buckets were written once and left the state.
    closed = [(row.bucket, row.detector_id) for row in live.closed_buckets(spark, state).collect()]
    assert sorted(closed) == [(naive(0), "a"), (naive(0), "b"), (naive(20), "a")]


def test_rollup_stream_goes_on_after_a_stop_with_level_state(spark, tmp_path, monkeypatch):
    src = arrivals(spark, str(tmp_path), [[r("a", 20 * i), r("b", 20 * i + 1), r("a", 20 * i - 40)] for i in range(7)])
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    keep_state, calls = live._keep_state, []

    def stop_once(rows, state_dir, batch_id):
        keep_state(rows, state_dir, batch_id)
        calls.append(batch_id)
        if batch_id == 3 and calls.count(3) == 1:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(live, "_keep_state", stop_once)
    with pytest.raises(Exception):
        live.five_minute_rollup_stream(live.arriving_readings(spark, src, 1), state, ckpt).awaitTermination()
    live.five_minute_rollup_stream(live.arriving_readings(spark, src, 1), state, ckpt).awaitTermination()
    assert calls == [0, 1, 2, 3, 3, 4, 5, 6]
    naive = lambda m: minute(m).replace(tzinfo=None)
    rows = sorted((row.detector_id, row.bucket, row.total_vehicles, row.final) for row in live.rollup_view(spark, state).collect())
    # The watermark ends at 11:51; the first arrival has no watermark, so its 9:20 reading counts.
    assert rows == sorted([("a", naive(-40), 1, True)] + [(d, naive(20 * i), 1, 20 * i + 5 <= 111) for i in range(7) for d in "ab"])
    assert live.late_readings(spark, state).count() == 6
    kept = [spark.read.parquet(f"{state}/state-{i}").count() for i in (0, 1)]
    assert max(kept) == 2


@pytest.mark.parametrize("per_batch", [1, 3])
def test_gap_alerts_ignore_late_rows(spark, tmp_path, per_batch):
    src = arrivals(spark, str(tmp_path), LOADS)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    live.gap_alert_stream(live.arriving_readings(spark, src, per_batch), state, ckpt).awaitTermination()
    got = sorted((g.detector_id, g.prev_time, g.curr_time) for g in live.final_gaps(spark, state).collect())
    naive = lambda m: minute(m).replace(tzinfo=None)
    # a: 0, 4, 30 (arrival 1), 21 (arrival 2; 5 and 16 are at or before 10:20),
    #    31 (arrival 3; watermark 10:30, so 10:31 is kept).
    # b: 2, 40 (arrival 3 sees 10:30, so 10:25 and 10:29.5 are late).
    assert got == [("a", naive(0), naive(4)), ("a", naive(4), naive(21)), ("a", naive(21), naive(30)),
                   ("a", naive(30), naive(31)), ("b", naive(2), naive(40))]


def test_latest_reading_stream_keeps_newest(spark, tmp_path):
    src = arrivals(spark, str(tmp_path), LOADS)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    live.latest_reading_stream(live.arriving_readings(spark, src, 1), state, ckpt).awaitTermination()
    got = {row.detector_id: row.time for row in live.latest_readings(spark, state).collect()}
    assert got == {"a": minute(31).replace(tzinfo=None), "b": minute(40).replace(tzinfo=None)}


def test_ingest_stream_restart_lands_each_load_once(spark, tmp_path):
    src = tmp_path / "xml"
    src.mkdir()
    # Made-up simulator files for the test; the second is a reload of the first.
    doc = ('<detector>\n  <interval begin="{b}" id="{d}" flow="60.00" speed="10.00"/>\n'
           '  <interval begin="{c}" id="{d}" nVehEntered="2"/>\n</detector>\n')
    files = [("0000-1.xml", 1, doc.format(b="0.00", c="60.00", d="a")),
             ("0001-2.xml", 2, doc.format(b="0.00", c="60.00", d="a")),
             ("0002-3.xml", 3, doc.format(b="5.5", c="abc", d="b")),
             ("0003-4.xml", 4, doc.format(b="1.25", c="2.5", d="c"))]
    for i, (name, _, text) in enumerate(files):
        (src / name).write_text(text)
        os.utime(src / name, (START + i, START + i))
    base = T0
    loads = spark.createDataFrame([(1, "/x.xml", base, base), (2, "/x.xml", base, base),
                                   (3, "/y.xml", base, base), (4, "/z.xml", base, base)],
                                  "load_id long, file_path string, base_time timestamp, received_at timestamp")
    names = spark.createDataFrame([(n, i) for n, i, _ in files], "file_name string, load_id long")
    table, state, ckpt = str(tmp_path / "t"), str(tmp_path / "s"), str(tmp_path / "c")

    def stop(batch_id):
        if batch_id == 1 and not stopped:
            stopped.append(batch_id)
            raise RuntimeError("stopped for the test")
    stopped: list[int] = []
    q = ingest_stream.start_ingest_stream(spark, str(src), names, loads, table, state, ckpt,
                                          on_batch=stop, files_per_batch=1)
    with pytest.raises(Exception):
        q.awaitTermination()
    ingest_stream.start_ingest_stream(spark, str(src), names, loads, table, state, ckpt,
                                      files_per_batch=1).awaitTermination()
    rows = sorted((x.detector_id, x.time, x.nVehEntered) for x in loading.stored_readings(spark, table).collect())
    naive = lambda s: (base + dt.timedelta(seconds=s)).replace(tzinfo=None)
    assert rows == sorted([("a", naive(0), 0), ("a", naive(60), 2)] * 2
                          + [("c", naive(1.25), 0), ("c", naive(2.5), 2)])
    quarantined = [q.load_id for q in spark.read.parquet(f"{state}/quarantine").collect()]
    assert quarantined == [3]


def test_backlog_needs_few_micro_batches(spark, tmp_path):
    for i in range(100):
        (tmp_path / f"{i}.parquet").touch()
    size = ingest_stream.catch_up_size(spark, str(tmp_path))
    assert size == 9 and -(-100 // size) <= 12
    assert ingest_stream.catch_up_size(spark, str(tmp_path), least=50) == 50
    assert ingest_stream.catch_up_size(spark, str(tmp_path / "nothing yet")) == 8


def part_files(folder: str) -> int:
    return sum(f.endswith(".parquet") for f in os.listdir(folder))


def test_a_small_micro_batch_of_the_rollup_leaves_one_file_each(spark, tmp_path):
    src = arrivals(spark, str(tmp_path), LOADS)
    state = str(tmp_path / "state")
    live.five_minute_rollup_stream(live.arriving_readings(spark, src, 3), state, str(tmp_path / "ckpt")).awaitTermination()
    assert live.closed_buckets(spark, state).count() > 1
    assert part_files(f"{state}/closed/batch_id=0") == 1
    assert part_files(f"{state}/state-0") == 1
