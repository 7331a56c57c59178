"""Reading times, return visits and the event history against plain computations."""

import bisect
import collections
import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from quire.operators import reading
from quire.plans import event_jobs
from quire.sources import history

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
DAY = 86_400_000_000


def plain_reading_times(rows):
    """Views and reading times by article, from (user, session, article, microseconds) rows."""
    clicks = collections.Counter((u, at // 60_000_000) for u, _, article, at in rows if at is not None and article is not None)
    crawlers = {u for (u, _), n in clicks.items() if n > 20 and u is not None}
    sessions, views = collections.defaultdict(set), set()
    for user, session, article, at in rows:
        if session is not None and at is not None and user not in crawlers:
            sessions[session].add(at)
            if article is not None:
                views.add((session, article, at))
    found = collections.defaultdict(list)
    times = {s: sorted(t) for s, t in sessions.items()}
    for session, article, at in views:
        later = bisect.bisect_right(times[session], at)
        found[article].append((times[session][later] - at) / 1e6 if later < len(times[session]) else None)
    return found


def check_reading_times(got, expected):
    assert {r.article_id: r.views for r in got} == {a: len(t) for a, t in expected.items()} and len(got) == len(expected)
    for r in got:
        times = [t for t in expected[r.article_id] if t is not None]
        assert r.timed_views == len(times) and (r.median_seconds is None) == (not times)
        if times:
            assert sum(t <= r.median_seconds for t in times) >= 0.49 * len(times) <= sum(t >= r.median_seconds for t in times)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reading_times_of_messages(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    rows = event_jobs.parse_events(spark, folder).select("user_id", "session_id", "article_id", F.unix_micros("timestamp")).collect()
    check_reading_times(event_jobs.article_reading_time(spark, folder).collect(), plain_reading_times(list(map(tuple, rows))))


def test_reading_times_in_long_sessions_and_without_crawlers(spark):
    pick = random.Random(6)
    rows = [(f"u{i % 90}", "long", pick.choice(["a", "b", None]), START + timedelta(milliseconds=pick.randrange(400) * 900)) for i in range(900)]
    rows += [("bot", "s", "a", START + timedelta(seconds=i)) for i in range(21)] + [(None, "s", "a", START), (None, "s", None, START + timedelta(days=2))]
    events = spark.createDataFrame(rows, "user_id string, session_id string, article_id string, timestamp timestamp")
    plain = [(u, s, a, round(t.timestamp() * 1e6)) for u, s, a, t in rows]
    check_reading_times(reading.reading_times(events).collect(), plain_reading_times(plain))
    assert reading.reading_times(events.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retention_of_readers(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    days = collections.defaultdict(set)
    for user, article, at in event_jobs.parse_events(spark, folder).select("user_id", "article_id", F.unix_micros("timestamp")).collect():
        if None not in (user, article, at):
            days[user].add(at // DAY)
    expected = collections.Counter((min(d), x - min(d)) for d in days.values() for x in d)
    got = event_jobs.reader_retention(spark, folder).collect()
    epoch = datetime(1970, 1, 1).date()
    assert {((r.first_day - epoch).days, r.days_later): r.readers for r in got} == expected
    assert all(r.share == r.readers / expected[(r.first_day - epoch).days, 0] for r in got)


def plain_history(spark, folder):
    parsed = event_jobs.parse_events(spark, folder)
    messages = spark.read.parquet(f"{folder}/event_messages.parquet").select("partition", "offset", "ingest_ts", "key", "value")
    first = {}
    for r in messages.join(parsed, ["partition", "offset"]).filter("timestamp is not null").collect():
        event = (r.key and bytes(r.key), bytes(r.value))
        if event not in first or (r.ingest_ts, r.partition, r.offset) < (first[event].ingest_ts, first[event].partition, first[event].offset):
            first[event] = r
    return {(r.partition, r.offset): (r.ingest_ts, r.user_id, r.article_id, r.timestamp, r.category, r.session_id) for r in first.values()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_has_each_event_once_where_it_came_first(spark, data_dir, scratch, folder):
    folder = os.path.join(data_dir, folder)
    got = event_jobs.daily_event_load(spark, folder, scratch + "/history").withColumn("_day", F.unix_micros("timestamp")).collect()
    assert {(r.partition, r.offset): (r.ingest_ts, r.user_id, r.article_id, r.timestamp, r.category, r.session_id) for r in got} == (
        plain_history(spark, folder))
    assert all((r.day - datetime(1970, 1, 1).date()).days == r._day // DAY for r in got)


def test_history_changes_only_days_with_news(spark, scratch):
    # Invented messages: one event of each of three days, one delivered twice.
    def message(offset, day, hours):
        value = f'{{"user_id":"u","timestamp":"2026-03-0{day}T10:00:00Z"}}'.encode()
        return (0, offset, START + timedelta(hours=hours), b"k", value)

    def load(*rows):
        return [d.day for d in history.load_messages(spark.createDataFrame(list(rows), schema), path)]

    schema, path = "partition int, offset long, ingest_ts timestamp, key binary, value binary", scratch + "/history"
    assert load(message(1, 2, 11), message(2, 3, 36), message(3, 3, 37)) == [2, 3]
    assert load(message(4, 4, 60), message(5, 2, 61)) == [4]
    assert load(message(4, 4, 60), message(5, 2, 61)) == []
    assert load(message(0, 3, 35)) == [3]  # an earlier delivery that was loaded late
    assert {(r.day.day, r.offset) for r in history.read_history(spark, path).collect()} == {(2, 1), (3, 0), (4, 4)}


def test_stored_events_are_not_shuffled_for_news(spark):
    rows = [(day, f"e{i}".encode(), i) for day in (2, 3) for i in range(20)]
    stored = spark.createDataFrame(rows, "day int, digest binary, offset long")
    news = spark.createDataFrame([(2, b"e5", 100, True), (3, b"new", 101, False)], "day int, digest binary, offset long, replaces boolean")
    merged = history.with_news(stored, news)
    assert "Exchange hashpartitioning" not in merged._jdf.queryExecution().toString()
    assert sorted(map(tuple, merged.collect())) == sorted([r for r in rows if r[:2] != (2, b"e5")] + [(2, b"e5", 100), (3, b"new", 101)])
