"""The alert and board streams against batch computations, also across restarts."""

import collections
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from quire.plans import event_jobs, stream_jobs
from quire.sources.messages import MESSAGE_SCHEMA, read_message_files
from quire.streaming import alerts, board

T0 = dt.datetime(2026, 3, 2)


def plain_alerts(messages, limits):
    """Alerts of (ingest time, event time, category, article, user) rows, times in microseconds."""
    agreed = collections.defaultdict(lambda: ([], []))
    for category, article_events, user_clicks in limits:
        agreed[category][0].append(article_events)
        agreed[category][1].append(user_clicks)
    counts, latest = collections.Counter(), max(m[0] for m in messages)
    for ingest, at, category, article, user in messages:
        if at is None:
            continue
        for k, (monitor, seconds, subject) in enumerate((("article_spike", 600, article), ("suspicious_user", 60, user))):
            length = seconds * 1_000_000
            start = at // length * length
            if (k == 0 or article is not None) and ingest < start + 2 * length <= latest:
                counts[monitor, start, category, subject] += 1
    found = set()
    for (monitor, start, category, subject), n in counts.items():
        k = int(monitor == "suspicious_user")
        known = [x for x in agreed[category][k] if x is not None] if category in agreed else []
        threshold = min(known) if known else (250, 20)[k]
        if n > threshold:
            found.add((monitor, start, category, subject, n, threshold))
    return found


def written(df):
    rows = df.select("monitor", F.unix_micros("window_start"), "category", "subject", "events", "threshold").collect()
    assert len(set(rows)) == len(rows)
    return set(map(tuple, rows))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_equal_a_batch_computation(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    parsed = event_jobs.parse_events(spark, folder)
    times = spark.read.parquet(f"{folder}/event_messages.parquet").select("partition", "offset", "ingest_ts")
    rows = parsed.join(times, ["partition", "offset"]).select(
        F.unix_micros("ingest_ts"), F.unix_micros("timestamp"), "category", "article_id", "user_id").collect()
    limits = spark.read.parquet(f"{folder}/alert_thresholds.parquet").select("category", "article_events", "user_clicks").collect()
    expected = plain_alerts(list(map(tuple, rows)), list(map(tuple, limits)))
    assert expected and written(stream_jobs.monitor_alerts(spark, folder)) == expected


def message(i, at, arrived, user="u", article="a", category="finance"):
    """A made-up message of an event at second ``at`` that the broker appended at second ``arrived``."""
    value = {"user_id": user, "article_id": article, "category": category,
             "timestamp": (T0 + dt.timedelta(seconds=at)).strftime("%Y-%m-%dT%H:%M:%SZ")}
    return (0, i, T0 + dt.timedelta(seconds=arrived), "article-activity", None, json.dumps(value).encode())


def test_each_alert_is_written_once_across_restarts(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(source)
    # Three clicks a minute and two that arrive in the next one, which still count.
    files = [[message(100 * m + i, 60 * m + i, 60 * m + i) for i in range(3)]
             + [message(100 * m + 50 + i, 60 * (m - 1), 60 * m + after) for i, after in enumerate((55, 59))] for m in range(6)]
    files[3].append(message(399, 0, 239))  # far too late for minute 0
    limits = spark.createDataFrame([("finance", 12, 4), ("finance", None, 9)], "category string, article_events long, user_clicks long")
    for n, rows in enumerate(files):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"f{n}"))
        if n in (1, 2, 5):  # the job ends after these and starts again from its checkpoint
            stream = read_message_files(spark, source, max_files_per_trigger=1)
            alerts.start_alerts(stream, limits, out, f"{out}/checkpoint", "availableNow").awaitTermination()
    micros = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    plain = []
    for row in (r for rows in files for r in rows):
        value = json.loads(row[5])
        at = dt.datetime.strptime(value["timestamp"], "%Y-%m-%dT%H:%M:%SZ")
        plain.append((micros + int((row[2] - T0).total_seconds()) * 1_000_000, micros + int((at - T0).total_seconds()) * 1_000_000,
                      value["category"], value["article_id"], value["user_id"]))
    expected = plain_alerts(plain, [("finance", 12, 4), ("finance", None, 9)])
    assert len(expected) == 4 and written(alerts.read_alerts(spark, out)) == expected
    assert len(os.listdir(f"{out}/open")) < len(files)


MONITORS = {
    "locations": ("top_locations", "location", "count"),
    "devices": ("device_usage", "device_type", "count"),
    "sessions": ("active_sessions_exact", "location", "active_sessions"),
    "articles": ("article_spikes", "article_id", "view_count"),
    "users": ("suspicious_users", "user_id", "click_count"),
}


def test_board_equals_the_five_monitors(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = stream_jobs.monitor_board_stream(spark, folder).collect()
    for monitor, (job, name, value) in MONITORS.items():
        expected = getattr(event_jobs, job)(spark, folder)
        expected = {(getattr(r, "window_start", None), getattr(r, "window_end", None), r[name]): r[value] for r in expected.collect()}
        shown = sorted((r for r in rows if r.monitor == monitor), key=lambda r: r.place)
        assert [r.place for r in shown] == list(range(1, len(shown) + 1))
        assert [r.value for r in shown] == sorted((r.value for r in shown), reverse=True)
        got = {(r.window_start, r.window_end, r.name): r.value for r in shown}
        if monitor == "sessions":
            assert got.keys() == expected.keys() and all(abs(got[k] - n) <= max(1, 0.15 * n) for k, n in expected.items())
        else:
            assert got == expected


def test_board_counts_each_message_once_across_a_restart(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for n in range(3):
        rows = [message(100 * n + i, i, i, user=f"u{i % 2}") for i in range(22)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"f{n}"))
        if n != 1:
            stream = read_message_files(spark, source, max_files_per_trigger=1)
            board.start_board(stream, f"{out}/checkpoint", f"{out}/board", "availableNow").awaitTermination()
    got = {(r.monitor, r.place, r.name, r.value) for r in spark.read.parquet(f"{out}/board").collect()}
    assert got == {("locations", 1, None, 66), ("sessions", 1, None, 0), ("users", 1, "u0", 33), ("users", 2, "u1", 33)}
