"""Message decoding and the monitoring aggregates on small made-up events."""

import datetime as dt
import json

import pytest

from quire.operators import events as ev

MSG = "partition int, offset bigint, ingest_ts timestamp, value binary"
EVENT = "user_id string, article_id string, timestamp timestamp, category string, location string, device_type string, session_id string"
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def messages(spark, values):
    """Broker messages made up for the test, one per value."""
    return spark.createDataFrame([(0, i, T0, v) for i, v in enumerate(values)], MSG)


def obj(**fields):
    return json.dumps(fields).encode()


def test_decoding_rules(spark):
    # Made-up message values, including deliberately corrupted ones.
    values = [
        b"{bad",
        None,
        b"",
        b"\xff\xfe{}",
        b'[{"user_id": "u"}]',
        b'{"user_id": "u"} trailing',
        obj(user_id="u1", timestamp="nope", device_type="mobile"),
        obj(user_id=42, timestamp=1772409600, category="Finance "),
        obj(user_id="u3", timestamp="2026-03-02 00:00:05"),
        obj(user_id="u4", timestamp="2026-03-02T02:00:05.250+02:00"),
        obj(user_id="u5", timestamp="2026-02-30T00:00:00Z"),
        obj(user_id="café", timestamp=None, location="Zürich", extra={"debug": [1, 2]}),
        obj(user_id="u7", timestamp="1772409600"),
        obj(user_id="u8", timestamp="2026-03-02T00:00:05Z\n"),
    ]
    got = {r.offset: r for r in ev.parse_events(messages(spark, values)).collect()}
    for i in range(6):
        assert all(got[i][f] is None for f in ("user_id", "timestamp", "category", "device_type")), i
    assert (got[6].user_id, got[6].timestamp, got[6].device_type) == ("u1", None, "mobile")
    assert (got[7].user_id, got[7].timestamp, got[7].category) == ("42", dt.datetime(2026, 3, 2), "Finance ")
    assert got[8].timestamp == dt.datetime(2026, 3, 2, 0, 0, 5)
    assert got[9].timestamp == dt.datetime(2026, 3, 2, 0, 0, 5, 250000)
    assert got[10].timestamp is None
    assert (got[11].user_id, got[11].location, got[11].timestamp) == ("café", "Zürich", None)
    assert got[12].timestamp is None
    assert got[13].timestamp is None
    reasons = {r.offset: r.reason for r in ev.undecodable_messages(messages(spark, values)).collect()}
    assert reasons == {0: "not_json", 1: "not_json", 2: "not_json", 3: "not_json", 4: "not_json", 5: "not_json",
                       6: "no_timestamp", 10: "no_timestamp", 11: "no_timestamp", 12: "no_timestamp",
                       13: "no_timestamp"}


def events(spark, rows):
    return spark.createDataFrame(rows, EVENT)


def at(minutes=0, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def test_top_locations_ranks_across_windows(spark):
    rows = []
    for w in (0, 15):
        for loc in range(6):
            rows += [("u", "a", at(w, 1), "finance", f"L{loc}", "mobile", "s")] * (loc + 1 + (w // 15))
    rows += [("u", "a", at(1), "Finance", "L9", "mobile", "s")] * 50
    top = ev.top_locations(events(spark, rows), k=10).collect()
    assert len(top) == 10
    assert sorted((r["count"] for r in top), reverse=True) == [7, 6, 6, 5, 5, 4, 4, 3, 3, 2]


def test_window_bounds(spark):
    rows = [("u", "a", at(14, 59), "finance", "L", "mobile", "s"), ("u", "a", at(15, 0), "finance", "L", "mobile", "s")]
    got = sorted((r.window_start, r.window_end, r["count"]) for r in ev.top_locations(events(spark, rows)).collect())
    assert got == [(at(0), at(15), 1), (at(15), at(30), 1)]


def test_device_usage_exact_match_and_untimed_rows(spark):
    rows = [("u", "a", None, "c", "L", d, "s") for d in ("mobile", "Mobile", "tv", None, " desktop")]
    assert [(r.device_type, r["count"]) for r in ev.device_usage(events(spark, rows)).collect()] == [("mobile", 1)]


def test_active_sessions(spark):
    rows = [("u", "a", at(1), "c", "L", "m", s) for s in ("a", "a", "b", None)]
    rows += [("u", "a", at(1), "c", None, "m", None)]
    exact = {(r.location, r.active_sessions) for r in ev.active_sessions(events(spark, rows), exact=True).collect()}
    assert exact == {("L", 2), (None, 0)}
    approx = {(r.location, r.active_sessions) for r in ev.active_sessions(events(spark, rows)).collect()}
    assert approx == exact


def test_active_sessions_estimate_stays_close(spark):
    rows = [("u", "a", at(m % 5), "c", f"L{m % 7}", "m", f"s{m * 7919 % 3001}") for m in range(6000)]
    df = events(spark, rows)
    exact = {(r.location, r.window_start): r.active_sessions for r in ev.active_sessions(df, exact=True).collect()}
    approx = {(r.location, r.window_start): r.active_sessions for r in ev.active_sessions(df).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(1, 0.15 * n)


def test_article_spikes_threshold_and_null_article(spark):
    rows = [("u", "a1", at(1), "c", "L", "m", "s")] * 250 + [("u", "a2", at(1), "c", "L", "m", "s")] * 251
    rows += [("u", None, at(2), "c", "L", "m", "s")] * 251
    got = {(r.article_id, r.view_count) for r in ev.article_spikes(events(spark, rows)).collect()}
    assert got == {("a2", 251), (None, 251)}


def test_suspicious_users_count_article_events_only(spark):
    rows = [("u1", "a", at(0, s), "c", "L", "m", "s") for s in range(21)]
    rows += [("u2", "a" if s else None, at(0, s), "c", "L", "m", "s") for s in range(21)]
    got = {(r.user_id, r.click_count) for r in ev.suspicious_users(events(spark, rows)).collect()}
    assert got == {("u1", 21)}


@pytest.mark.parametrize("window,expected", [("1 minute", 2), ("1 hour", 4)])
def test_window_lengths(spark, window, expected):
    rows = [("u", "a", at(m), "c", "L", "m", f"s{i}") for i, m in enumerate((0, 0, 1, 2))]
    got = ev.active_sessions(events(spark, rows), window, exact=True).agg({"active_sessions": "max"}).first()[0]
    assert got == expected


def test_redelivered_messages(spark):
    later = T0 + dt.timedelta(minutes=3)
    rows = [
        (0, 1, T0, b"u1", b'{"a": 1}'),
        (1, 7, later, b"u1", b'{"a": 1}'),
        (0, 2, later, b"u1", b'{"a": 1}'),
        (0, 3, T0, None, b'{"b": 2}'),
        (2, 4, later, None, b'{"b": 2}'),
        (0, 5, T0, b"u2", b'{"a": 1}'),
        (0, 6, T0, None, None),
        (0, 8, later, None, None),
    ]
    schema = "partition int, offset bigint, ingest_ts timestamp, key binary, value binary"
    got = ev.redelivered_messages(spark.createDataFrame(rows, schema))
    assert {(r.partition, r.offset, r.first_partition, r.first_offset, r.deliveries) for r in got.collect()} == {
        (1, 7, 0, 1, 3), (0, 2, 0, 1, 3), (2, 4, 0, 3, 2)
    }


def test_event_lateness(spark):
    rows = [
        (0, 0, T0 + dt.timedelta(seconds=5), obj(timestamp="2026-03-02T00:00:00Z")),
        (0, 1, T0 + dt.timedelta(hours=2), obj(timestamp="2026-03-02T00:00:00Z")),
        (0, 2, T0, obj(timestamp="2026-03-02T00:01:00Z")),
        (1, 0, T0, obj(timestamp="nope")),
    ]
    got = ev.event_lateness(ev.decode_messages(spark.createDataFrame(rows, MSG))).collect()
    assert [(r.partition, r.events, r.ahead, r.late_1m, r.late_1h, r.late_1d, r.max_lag_seconds) for r in got] == [
        (0, 3, 1, 1, 1, 0, 7200.0)
    ]


def test_user_sessions_split_on_idle_gap(spark):
    rows = [("u", "a", at(m), "c", "L", "m", "s") for m in (0, 10, 40, 71)] + [(None, "a", at(5), "c", "L", "m", "s")]
    got = sorted(
        ((r.user_id or "", r.session_start, r.session_end, r.events) for r in ev.user_sessions(events(spark, rows)).collect())
    )
    assert got == [("", at(5), at(35), 1), ("u", at(0), at(70), 3), ("u", at(71), at(101), 1)]


def test_session_activity(spark):
    rows = [("u", a, at(m), "c", "L", "m", "s1") for m, a in ((0, "a"), (3, "b"), (9, "a"), (4, None))]
    rows += [("v", "a", None, "c", "L", "m", "s2"), ("w", "a", at(1), "c", "L", "m", None)]
    got = {r.session_id: (r.user_id, r.first_event, r.last_event, r.events, r.articles)
           for r in ev.session_activity(events(spark, rows)).collect()}
    assert got == {"s1": ("u", at(0), at(9), 4, 2), "s2": ("v", None, None, 1, 1)}


def test_only_one_json_object_per_message_is_accepted(spark):
    # Made-up values: two objects, trailing text, single quotes, a bare NaN, arrays, brackets that end an array
    # early, and two valid ones.
    values = ['{"user_id":"u1"}{"user_id":"u2"}', '{"user_id":"u1"} junk }', "{'user_id':'u1'}", '{"user_id":NaN}',
              '[{"user_id":"u1"}]', '{"user_id":"u1"},{"user_id":"u2"}', '{"user_id":"u1"}]}',
              '{"user_id":"u1"}] [{"user_id":"u2"}', '{"user_id":"u1"}],[{}', ' {"user_id":"u1"} ', '{"user_id":7,"x":{"y":[1]}}']
    rows = [(0, i, v.encode()) for i, v in enumerate(values)]
    got = ev.parse_events(spark.createDataFrame(rows, "partition int, offset bigint, value binary")).orderBy("offset").collect()
    assert [r.user_id for r in got] == [None] * 9 + ["u1", "7"]
