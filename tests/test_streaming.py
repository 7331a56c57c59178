"""Streaming jobs over message files: late events, restarts from the checkpoint, exactly-once copies."""

import datetime as dt
import json
import os

from quire.operators import events as ev
from quire.plans.event_jobs import read_landed
from quire.sources.messages import MESSAGE_SCHEMA, read_message_files
from quire.streaming import jobs
from quire.streaming.sinks import start_stream

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def land(spark, folder, name, rows):
    """Write made-up messages (offset, event time, device) as one Parquet file in ``folder``."""
    data = [
        (0, off, T0, "article-activity", b"u", json.dumps(
            {"user_id": "u", "article_id": "a", "timestamp": ts.strftime("%Y-%m-%dT%H:%M:%SZ"), "device_type": dev}
        ).encode())
        for off, ts, dev in rows
    ]
    df = spark.createDataFrame(data, MESSAGE_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_late_events_still_count_in_complete_mode(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(source)
    stream = ev.parse_events(read_message_files(spark, source, max_files_per_trigger=1))
    counts = ev.article_spikes(stream, "1 minute", above=0)
    query = start_stream(counts, sink="table", mode="complete", checkpoint=f"{out}/ck", path=f"{out}/result")
    try:
        for i, seconds in enumerate((10, 3600, 3605, 20)):
            land(spark, source, f"b{i}", [(i, T0 + dt.timedelta(seconds=seconds), "mobile")])
            query.processAllAvailable()
    finally:
        query.stop()
    got = {(r.window_start, r.view_count) for r in spark.read.parquet(f"{out}/result").collect()}
    assert got == {(T0, 2), (T0 + dt.timedelta(hours=1), 2)}


def test_restarts_neither_lose_nor_double_count(spark, scratch):
    source = os.path.join(scratch, "in")
    devices = ["mobile", "desktop", "tablet", "tv", "Mobile"]
    for f in range(5):
        land(spark, source, f"f{f}", [(f * 100 + i, T0 + dt.timedelta(seconds=i), devices[(f + i) % 5]) for i in range(40)])
    restarted = jobs.monitor_with_restarts(spark, "device_usage", source, stops=3, out_dir=os.path.join(scratch, "r"))
    batch = ev.device_usage(ev.parse_events(spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", True).parquet(source)))
    assert sorted(map(tuple, restarted.collect())) == sorted(map(tuple, batch.collect()))
    assert sum(r["count"] for r in restarted.collect()) == 120


def test_message_copy_is_exactly_once_across_runs(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "copy")
    land(spark, source, "first", [(i, T0, "mobile") for i in range(10)])
    assert jobs.read_messages(spark, source, out_dir=out).count() == 10
    land(spark, source, "second", [(10 + i, T0, "tv") for i in range(5)])
    copied = jobs.read_messages(spark, source, out_dir=out)
    assert sorted(r.offset for r in copied.collect()) == list(range(15))
    assert copied.columns == ["partition", "offset", "ingest_ts", "key", "value"]


def test_ingest_stream_splits_events_and_quarantine(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "ingest")
    land(spark, source, "good", [(i, T0, "mobile") for i in range(3)])
    bad = spark.createDataFrame([(1, 0, T0, "article-activity", None, b"{bad")], MESSAGE_SCHEMA)
    bad.write.parquet(os.path.join(source, "bad"))
    landed = jobs.ingest_stream(spark, source, out_dir=out)
    assert landed.count() == 3
    quarantine = read_landed(spark, f"{out}/landed", "quarantine").collect()
    assert [(r.partition, r.reason, r.value) for r in quarantine] == [(1, "not_json", b"{bad")]


def test_user_sessions_on_a_stream_close_behind_the_watermark(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "sessions")
    os.makedirs(source)
    stream = ev.parse_events(read_message_files(spark, source, max_files_per_trigger=1))
    sessions = ev.user_sessions(stream, "30 minutes")
    query = start_stream(sessions, sink="append_table", mode="append", checkpoint=f"{out}/ck", path=f"{out}/result")
    try:
        for i, minutes in enumerate((0, 30, 200, 400)):  # half an hour apart is one session
            land(spark, source, f"b{i}", [(i, T0 + dt.timedelta(minutes=minutes), "mobile")])
            query.processAllAvailable()
    finally:
        query.stop()
    got = sorted((r.session_start, r.session_end, r.events) for r in spark.read.parquet(f"{out}/result").collect())
    assert got[:2] == [
        (T0, T0 + dt.timedelta(minutes=60), 2),
        (T0 + dt.timedelta(minutes=200), T0 + dt.timedelta(minutes=230), 1),
    ]


def test_start_monitor_runs_until_stopped(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "live")
    land(spark, source, "a", [(i, T0, "tablet") for i in range(4)])
    query = jobs.start_monitor(
        read_message_files(spark, source), "device_usage", sink="table", checkpoint=f"{out}/ck", path=f"{out}/result"
    )
    try:
        query.processAllAvailable()
        land(spark, source, "b", [(10 + i, T0, "mobile") for i in range(2)])
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert sorted(map(tuple, spark.read.parquet(f"{out}/result").collect())) == [("mobile", 2), ("tablet", 4)]


def test_latest_start_reads_only_new_messages(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "copy")
    land(spark, source, "old", [(i, T0, "mobile") for i in range(3)])
    stream = read_message_files(spark, source, starting="latest")
    query = start_stream(stream, sink="append_table", mode="append", checkpoint=f"{out}/ck", path=f"{out}/result")
    try:
        query.processAllAvailable()
        # Made-up messages appended by the broker after the start.
        arrived = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(minutes=5)
        new = [(0, 100 + i, arrived, "article-activity", b"u", b"{}") for i in range(2)]
        spark.createDataFrame(new, MESSAGE_SCHEMA).write.parquet(os.path.join(source, "new"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.offset for r in spark.read.parquet(f"{out}/result").collect()) == [100, 101]


def minute(m, s=0):
    return T0 + dt.timedelta(minutes=m, seconds=s)


def test_bounded_monitor_drops_only_events_behind_the_watermark(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "bounded")
    os.makedirs(source)
    stream = read_message_files(spark, source, max_files_per_trigger=1)
    query = jobs.start_bounded_monitor(stream, "suspicious_users", checkpoint=f"{out}/ck", path=f"{out}/result")
    try:
        land(spark, source, "a", [(i, minute(0, i), "mobile") for i in range(21)])
        query.processAllAvailable()
        land(spark, source, "b", [(100 + i, minute(10, i), "mobile") for i in range(22)])
        query.processAllAvailable()
        # Made-up late events for minute 0, behind the watermark once minute 10 has been seen.
        land(spark, source, "c", [(200 + i, minute(0, 30), "mobile") for i in range(5)])
        query.processAllAvailable()
        land(spark, source, "d", [(300 + i, minute(10, 40), "mobile") for i in range(3)])
        query.processAllAvailable()
    finally:
        query.stop()
    got = {(r.window_start, r.click_count) for r in jobs.read_bounded_monitor(spark, "suspicious_users", f"{out}/result").collect()}
    assert got == {(minute(0), 21), (minute(10), 25)}


def test_message_tables_stream_as_a_file_a_folder_and_a_partitioned_folder(spark, scratch):
    land(spark, scratch, "plain", [(i, T0, "mobile") for i in range(6)])
    table = spark.read.parquet(os.path.join(scratch, "plain"))
    table.write.partitionBy("partition").parquet(os.path.join(scratch, "parted"))
    file = next(os.path.join(scratch, "plain", f) for f in os.listdir(os.path.join(scratch, "plain")) if f.endswith(".parquet"))
    expected = sorted((r.partition, r.offset) for r in table.collect())
    for k, place in enumerate((file, os.path.join(scratch, "plain"), os.path.join(scratch, "parted"))):
        copied = jobs.read_messages(spark, place, out_dir=os.path.join(scratch, f"out{k}"))
        assert sorted((r.partition, r.offset) for r in copied.collect()) == expected


def test_latest_start_is_kept_across_restarts(spark, scratch):
    source, mark = os.path.join(scratch, "in"), os.path.join(scratch, "start")
    land(spark, source, "old", [(0, T0, "mobile")])
    read_message_files(spark, source, starting="latest", start_folder=mark)
    first = spark.read.text(mark).first()[0]
    read_message_files(spark, source, starting="latest", start_folder=mark)
    assert spark.read.text(mark).first()[0] == first
