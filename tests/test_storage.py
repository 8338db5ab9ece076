"""The day-split readings table: writes, chunk listing, compaction, retention, appends, ingest."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loopline.operators import rollup
from loopline.plans import loading, upkeep
from loopline.schema import READINGS_SCHEMA
from loopline.sources import readings_table as RT
from loopline.sources import table_versions
from tests.tables import reading

JAN = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
AS_OF = "2024-01-31T00:00:00+00:00"


def daily_rows(days=30, per_day=3):
    return [(JAN + dt.timedelta(days=d, hours=h), f"d{h % 2}", 1, float(d), 0.0, 1.0, 0.0, 1)
            for d in range(days) for h in range(per_day)]


@pytest.fixture()
def table(spark, tmp_path):
    path = str(tmp_path / "readings")
    RT.write_readings(spark.createDataFrame(daily_rows(), READINGS_SCHEMA), path, mode="overwrite")
    return path


def _rows(spark, path):
    return sorted(map(tuple, RT.read_readings(spark, path).collect()))


def test_write_splits_by_day_and_sorts(spark, table):
    days = sorted(d.name for d in Path(table).glob("readings/write=*/chunk_date=*"))
    assert len(days) == 30 and days[0] == "chunk_date=2024-01-01"
    back = RT.read_readings(spark, table, with_chunk_date=True)
    assert back.where(F.col("chunk_date") != F.to_date(F.col("time"))).count() == 0
    plan = RT.range_read(spark, table, JAN, JAN + dt.timedelta(hours=5))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters" in plan and "chunk_date" in plan


def test_list_chunks(spark, table):
    chunks = RT.list_chunks(RT.read_readings(spark, table, with_chunk_date=True)).orderBy("chunk_date").collect()
    assert len(chunks) == 30
    first = chunks[0]
    assert (first.rows, first.detectors) == (3, 2)
    assert first.chunk_start == dt.datetime(2024, 1, 1) and first.chunk_end == dt.datetime(2024, 1, 2)


def test_compaction_is_repeatable_and_keeps_rows(spark, table, tmp_path):
    before = _rows(spark, table)
    done = RT.compact_chunks(spark, table, as_of="2024-01-31T00:00:00+00:00", older_than="7 days", days_at_once=10)
    days = sorted(r.chunk_date for r in done.collect())
    assert days == [dt.date(2024, 1, d) for d in range(1, 24)]
    assert _rows(spark, table) == before
    again = RT.compact_chunks(spark, table, as_of="2024-01-31T00:00:00+00:00", older_than="7 days")
    assert again.count() == 0
    files = [f for f in RT.stored_rows(spark, table).where("chunk_date = '2024-01-05'").inputFiles() if "2024-01-05" in f]
    assert files and all(f.endswith(".zstd.parquet") for f in files)
    rest = RT.compact_chunks(spark, table)
    assert rest.count() == 7
    RT.write_readings(spark.createDataFrame([daily_rows(1)[0]], READINGS_SCHEMA), table)
    assert [r.chunk_date for r in RT.compact_chunks(spark, table).collect()] == [
        dt.date(2024, 1, 1)]
    assert len(_rows(spark, table)) == len(before) + 1


def test_retention_drops_whole_days(spark, table):
    before = _rows(spark, table)
    dropped = RT.drop_chunks(spark, table, "2024-01-31T00:00:00+00:00", keep="10 days")
    days = sorted(r.chunk_date for r in dropped.collect())
    assert days == [dt.date(2024, 1, d) for d in range(1, 21)]
    assert sum(r.rows for r in dropped.collect()) == 60
    after = _rows(spark, table)
    assert after == [r for r in before if r[0] >= dt.datetime(2024, 1, 21)]
    assert RT.drop_chunks(spark, table, "2024-01-31T00:00:00+00:00", keep="10 days").count() == 0


def test_append_is_all_or_nothing(spark, table):
    n0 = RT.read_readings(spark, table).count()
    batch = spark.createDataFrame(daily_rows(2), READINGS_SCHEMA)
    assert loading.append_readings(spark, batch, table).first().rows_written == 6
    assert loading.append_readings(spark, batch, table).first().rows_written == 6
    assert RT.read_readings(spark, table).count() == n0 + 12
    bad = spark.createDataFrame([reading("x" * 51, 0, 1, 1)], READINGS_SCHEMA)
    with pytest.raises(Exception):
        loading.append_readings(spark, batch.unionByName(bad), table)
    assert RT.read_readings(spark, table).count() == n0 + 12


ELEMENTS = ("element_id long, load_id long, seq int, _begin string, _end string, _id string, "
            "_nVehContrib string, _flow string, _occupancy string, _speed string, "
            "_harmonicMeanSpeed string, _length string, _nVehEntered string")


@pytest.fixture()
def raw(spark):
    def el(eid, load, seq, begin, ident, flow="1"):
        return (eid, load, seq, begin, None, ident, "1", flow, "0", "5", None, "4", "1")
    elements = spark.createDataFrame(
        [el(1, 10, 0, "0.00", "a"), el(2, 10, 1, "1.50", "b"),
         el(3, 11, 0, "0.00", "a"), el(4, 11, 1, "1.50", "b"),          # a reload of load 10
         el(5, 12, 0, "0.00", "a"), el(6, 12, 1, "2.00", "a", "abc"),   # one bad element
         el(7, 13, 0, "0.00", "c"), el(8, 14, 0, "86400.25", "c")], ELEMENTS)
    base = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    loads = spark.createDataFrame(
        [(10, "/x.xml", base, base), (11, "/x.xml", base, base + dt.timedelta(hours=1)),
         (12, "/y.xml", base, base), (13, "/z.xml", None, base), (14, "/w.xml", base, base)],
        "load_id long, file_path string, base_time timestamp, received_at timestamp")
    return elements, loads


def test_ingest_lands_accepted_loads_once(spark, raw, tmp_path):
    elements, loads = raw
    table, state = str(tmp_path / "t"), str(tmp_path / "s")
    report = loading.ingest_loads(spark, elements, loads, table, state)
    assert sorted((r.load_id, r.rows_written) for r in report.collect()) == [(10, 2), (11, 2), (14, 1)]
    rows = loading.stored_readings(spark, table)
    assert rows.count() == 5
    q = {r.load_id: r for r in spark.read.parquet(f"{state}/quarantine").collect()}
    assert set(q) == {12, 13}
    assert (q[12].bad_elements, q[12].first_bad_seq, q[12].missing_base_time) == (1, 1, False)
    assert (q[13].bad_elements, q[13].missing_base_time) == (0, True)
    assert loading.ingest_loads(spark, elements, loads, table, state).count() == 0
    assert loading.stored_readings(spark, table).count() == 5


@pytest.mark.parametrize("stop_at", ["checked", "planned", "written", "committed"])
def test_ingest_restart_after_stop(spark, raw, tmp_path, stop_at):
    elements, loads = raw
    table, state = str(tmp_path / "t"), str(tmp_path / "s")

    def hook(step):
        if step == stop_at:
            raise loading.IngestStopped(step)
    with pytest.raises(loading.IngestStopped):
        loading.ingest_loads(spark, elements, loads, table, state, on_step=hook)
    loading.ingest_loads(spark, elements, loads, table, state)
    loading.ingest_loads(spark, elements, loads, table, state)
    assert loading.stored_readings(spark, table).count() == 5


def test_loads_land_one_by_one_from_one_job(spark, raw, tmp_path, monkeypatch):
    elements, loads = raw
    table, state = str(tmp_path / "t"), str(tmp_path / "s")
    RT.write_readings(spark.createDataFrame(daily_rows(1), READINGS_SCHEMA), table)
    publish, seen, stored = table_versions.publish_text, [], []
    store = RT.store_writes
    monkeypatch.setattr(RT, "store_writes", lambda *a, **k: stored.append(1) or store(*a, **k))

    def stop_at_third(spark, path, text):
        seen.append(sorted({r.load_id for r in RT.stored_rows(spark, table).collect() if r.load_id}))
        if len(seen) == 2:  # another writer comes in between
            RT.write_readings(spark.createDataFrame(daily_rows(1), READINGS_SCHEMA), table)
        if len(seen) == 5:
            raise loading.IngestStopped
        return publish(spark, path, text)
    monkeypatch.setattr(table_versions, "publish_text", stop_at_third)
    with pytest.raises(loading.IngestStopped):
        loading.ingest_loads(spark, elements, loads, table, state, one_by_one=True)
    # Received: 10 and 14, then 11.  The third try belongs to the other writer, the fourth repeats the second.
    assert seen == [[], [10], [10], [10], [10, 14]] and stored == [1]
    monkeypatch.setattr(table_versions, "publish_text", publish)
    rest = loading.ingest_loads(spark, elements, loads, table, state, one_by_one=True)
    assert [tuple(r) for r in rest.collect()] == [(11, 2)]
    assert loading.ingest_loads(spark, elements, loads, table, state).count() == 0
    assert RT.read_readings(spark, table).count() == 5 + 2 * 3


def test_landed_loads_are_not_checked_again(spark, raw, tmp_path, monkeypatch):
    elements, loads = raw
    table, state = str(tmp_path / "t"), str(tmp_path / "s")
    loading.ingest_loads(spark, elements, loads, table, state)
    check, checked = loading.ingest.load_status, []
    monkeypatch.setattr(loading.ingest, "load_status", lambda e, l: checked.extend(
        r.load_id for r in e.select("load_id").distinct().collect()) or check(e, l))
    loading.ingest_loads(spark, elements, loads, table, state)
    assert sorted(checked) == [12, 13]


def test_rollup_refresh_matches_batch_rollup(spark, raw, tmp_path):
    from loopline.operators import ingest, rollup
    from loopline.plans import refresh
    elements, loads = raw
    state = str(tmp_path / "rollup")
    first = refresh.refresh_rollup_per_load(spark, elements.where("load_id = 10"), loads, state)
    assert sorted(r.readings for r in first.collect()) == [1, 1]
    full = refresh.refresh_rollup_per_load(spark, elements, loads, state)
    expected = rollup.downsample(ingest.accepted_readings(elements, loads))
    got = sorted((r.bucket, r.detector_id, r.avg_flow, r.max_flow, r.total_vehicles) for r in full.collect())
    assert got == sorted(tuple(r) for r in expected.collect())
    assert sorted(r.readings for r in full.collect()) == [1, 2, 2]
    again = refresh.refresh_rollup_per_load(spark, elements, loads, state)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, full.collect()))


def test_rewrite_stopped_before_its_version_changes_nothing(spark, table):
    before = _rows(spark, table)

    def stop():
        raise loading.IngestStopped
    for job in (lambda: RT.compact_chunks(spark, table, before_commit=stop),
                lambda: upkeep.downsample_expired(spark, table, AS_OF, "7 days", stop),
                lambda: RT.write_readings(spark.createDataFrame(daily_rows(2), READINGS_SCHEMA), table, before_commit=stop)):
        with pytest.raises(loading.IngestStopped):
            job()
        assert _rows(spark, table) == before
    assert RT.compact_chunks(spark, table).count() == 30 and _rows(spark, table) == before
    assert len(table_versions.unused_folders(spark, table)) == 30


def test_rewrites_keep_rows_appended_meanwhile(spark, table):
    before = _rows(spark, table)
    extra = spark.createDataFrame(daily_rows(1), READINGS_SCHEMA)
    done = RT.compact_chunks(spark, table, before_commit=lambda: RT.write_readings(extra, table))
    assert done.count() == 30 and len(_rows(spark, table)) == len(before) + 3
    assert [r.chunk_date for r in RT.compact_chunks(spark, table).collect()] == [dt.date(2024, 1, 1)]
    # The appended rows of an expired day wait for the next run.
    rolled = upkeep.downsample_expired(spark, table, AS_OF, "7 days", lambda: RT.write_readings(extra, table))
    assert rolled.agg(F.sum("readings")).first()[0] == 23 * 3 + 3 and len(_rows(spark, table)) == 7 * 3 + 3
    rolled = upkeep.downsample_expired(spark, table, AS_OF, "7 days")
    assert rolled.agg(F.sum("readings")).first()[0] == 23 * 3 + 6 and len(_rows(spark, table)) == 7 * 3


def test_concurrent_writers_lose_nothing(spark, table):
    before = len(_rows(spark, table))
    extra = spark.createDataFrame(daily_rows(3), READINGS_SCHEMA)
    with ThreadPoolExecutor(4) as pool:
        jobs = [pool.submit(RT.write_readings, extra, table) for _ in range(5)]
        jobs += [pool.submit(RT.compact_chunks, spark, table, days_at_once=7) for _ in range(2)]
        for job in jobs:
            job.result()
    assert len(_rows(spark, table)) == before + 5 * 9


def test_expired_days_become_their_rollup(spark, table):
    readings = RT.read_readings(spark, table).checkpoint()
    late = spark.createDataFrame([(JAN + dt.timedelta(minutes=1), "d0", 1, None, 0.0, 1.0, 0.0, None),
                                  (JAN + dt.timedelta(minutes=6), "new", 1, 7.5, 0.0, 1.0, 0.0, 2)], READINGS_SCHEMA)
    upkeep.downsample_expired(spark, table, AS_OF, "7 days")
    RT.write_readings(late, table)
    got = upkeep.downsample_expired(spark, table, AS_OF, "7 days")
    old = readings.unionByName(late).where("time < '2024-01-24'")
    want = rollup.downsample(old).join(rollup.assign_bucket(old).groupBy("bucket", "detector_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count("flow").alias("flows")), ["bucket", "detector_id"]).select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert sorted(map(tuple, RT.read_readings(spark, table).collect())) == sorted(map(tuple, readings.where("time >= '2024-01-24'").collect()))
    version = table_versions.current_parts(spark, table)
    upkeep.downsample_expired(spark, table, AS_OF, "7 days")
    assert table_versions.current_parts(spark, table) == version


@pytest.mark.parametrize("stop_at", [None, "planned", "written", "rolled up", "expired", "compressed"])
def test_nightly_run_ends_alike_wherever_it_stops(spark, raw, tmp_path, stop_at):
    elements, loads = raw
    table, state = str(tmp_path / "t"), str(tmp_path / "s")
    start = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    first = [(start + dt.timedelta(days=d, hours=1), "a", 1, 1.0, 0.0, 1.0, 0.0, 1) for d in (-9, 0, 5, 30)]
    RT.write_readings(spark.createDataFrame(first, READINGS_SCHEMA), table)

    def hook(step):
        if step == stop_at:
            raise loading.IngestStopped(step)

    def run(on_step):
        return upkeep.nightly_run(spark, table, elements, loads, state, "2024-03-03T00:00:00+00:00", on_step=on_step)
    if stop_at:
        with pytest.raises(loading.IngestStopped):
            run(hook)
    days = {str(r.chunk_date): tuple(r)[1:] for r in run(lambda step: None).collect()}
    landed = stop_at in (None, "planned", "written")
    assert days == {"2024-01-23": ("expired", 1, 0, 1), "2024-02-01": ("expired", 5, 4 * landed, 3),
                    "2024-02-02": ("compacted", 1, int(landed), 0), "2024-02-06": ("compacted", 1, 0, 0),
                    "2024-03-02": ("open", 1, 0, 0)}
    version = table_versions.current_parts(spark, table)
    again = {str(r.chunk_date): tuple(r)[1:] for r in run(lambda step: None).collect()}
    assert again == {day: (state, n, 0, rows) for day, (state, n, _, rows) in days.items()}
    assert table_versions.current_parts(spark, table) == version


def test_rare_detector_skips_row_groups(spark, tmp_path):
    """Compacted days answer 'not here' for a detector from their Bloom filters."""
    table = str(tmp_path / "readings")
    rows = spark.range(20000).select(F.timestamp_seconds(F.lit(1704067200) + F.col("id") % 3000).alias("time"),
                                     F.format_string("d%04d", F.col("id") % 500 * 2).alias("detector_id"),
                                     *[F.lit(1).cast(READINGS_SCHEMA[c].dataType).alias(c) for c in READINGS_SCHEMA.names[2:]])
    RT.write_readings(rows, table)
    RT.compact_chunks(spark, table)
    scanned = RT.read_readings(spark, table).where("detector_id = 'd0501'")  # between two ids, so only the filter can tell
    scanned.collect()
    metrics = {}

    def scans(plan):
        if "FileSourceScan" in plan.getClass().getSimpleName():
            metrics["rows"] = plan.metrics().apply("numOutputRows").value()
        for i in range(plan.children().size()):
            scans(plan.children().apply(i))
    plan = scanned._jdf.queryExecution().executedPlan()
    scans(plan.executedPlan() if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec" else plan)
    assert metrics == {"rows": 0}
