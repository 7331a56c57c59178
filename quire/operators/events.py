"""News-activity events: decoding broker messages and the monitoring aggregates.

Every aggregate accepts a batch or a streaming DataFrame of parsed events. Windows are tumbling and
epoch-aligned, ``[start, end)``; rows without an event time are left out of windowed results. On a
stream a watermark equal to the window length is declared; in complete output mode (the default for
the monitoring jobs) it evicts nothing, so late events still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.events import EVENT_SCHEMA, JSON_OPTIONS, event_time, utf8_text

DEVICES = ("mobile", "desktop", "tablet")

# Relative standard deviation of the session estimate: 4096 registers (about 3 KB) per group keeps
# small groups within max(1, 15%) of the exact count, where the 5% default does not.
SESSION_RSD = 0.02
_MARK = "end of value"
_FIELDS = ("user_id", "article_id", "category", "location", "device_type", "session_id")


def decode_messages(messages: DataFrame, keep=("partition", "offset", "ingest_ts", "value")) -> DataFrame:
    """(keep..., is_json, user_id, article_id, timestamp, category, location, device_type, session_id).

    The value is read as UTF-8 (invalid bytes become U+FFFD) and parsed with the fixed event schema.
    A NULL value, or anything other than a single JSON object, gives seven NULL fields and
    ``is_json`` false. String fields keep JSON strings exactly and take JSON numbers as text.
    """
    # The value is parsed as an array with a mark behind it. Only if the value is one JSON value, and nothing in it
    # closes the array early, does the mark come out as the second and last element.
    text = utf8_text("value")
    body = F.btrim(text, F.lit(" \t\n\r"))
    decoded = F.struct(
        F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"user_id":"{_MARK}"}}]')), EVENT_SCHEMA, JSON_OPTIONS).alias("_d"),
        (body.startswith(F.lit("{")) & body.endswith(F.lit("}"))).alias("_shape"),
    )
    # A one-row generator keeps later filters on event fields (say, on the event time) above the
    # parse; otherwise the optimizer copies the parse into the filter and each value is parsed twice.
    staged = messages.select(*keep, F.inline(F.array(decoded)))
    first, last = F.get("_d", F.lit(0)), F.get("_d", F.lit(1))
    is_json = F.coalesce((F.size("_d") == 2) & first.isNotNull() & (last["user_id"] == _MARK) & F.col("_shape"), F.lit(False))
    staged = staged.select(*keep, first.alias("_d"), is_json.alias("is_json"))
    fields = [F.when(F.col("is_json"), F.col("_d")[f]).alias(f) for f in _FIELDS]
    ts = F.when(F.col("is_json"), event_time(F.col("_d")["timestamp"])).alias("timestamp")
    return staged.select(*keep, "is_json", *fields[:2], ts, *fields[2:])


def parse_events(messages: DataFrame) -> DataFrame:
    """(partition, offset, user_id, article_id, timestamp, category, location, device_type, session_id)."""
    return decode_messages(messages, keep=("partition", "offset")).drop("is_json")


EVENT_COLUMNS = (
    "partition", "offset", "ingest_ts", "user_id", "article_id", "timestamp", "category", "location",
    "device_type", "session_id",
)
QUARANTINE_COLUMNS = ("partition", "offset", "ingest_ts", "value", "reason")


def landing_rows(messages: DataFrame) -> DataFrame:
    """Every message once, decoded, with ``table`` = 'events' or 'quarantine' for a partitioned write.

    Event rows carry the typed fields; quarantine rows keep the raw value and the reason. One pass
    parses each value once for both tables.
    """
    decoded = decode_messages(messages)
    untimed = F.col("timestamp").isNull()
    reason = F.when(F.col("is_json"), F.lit("no_timestamp")).otherwise(F.lit("not_json"))
    return decoded.select(
        *EVENT_COLUMNS,
        F.when(untimed, F.col("value")).alias("value"),
        F.when(untimed, reason).alias("reason"),
        F.when(untimed, F.lit("quarantine")).otherwise(F.lit("events")).alias("table"),
    )


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """(partition, offset, ingest_ts, value, reason) for messages without a usable event time.

    reason is 'not_json' when the value is NULL or not a single JSON object, else 'no_timestamp'.
    """
    decoded = decode_messages(messages)
    return decoded.filter(F.col("timestamp").isNull()).select(
        "partition",
        "offset",
        "ingest_ts",
        "value",
        F.when(F.col("is_json"), F.lit("no_timestamp")).otherwise(F.lit("not_json")).alias("reason"),
    )


def _windowed(events: DataFrame, length: str, watermark: str | None) -> DataFrame:
    timed = events.filter(F.col("timestamp").isNotNull())
    if events.isStreaming:
        timed = timed.withWatermark("timestamp", watermark or length)
    return timed.withColumn("window", F.window("timestamp", length))


def _flat(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *cols
    )


def location_counts(
    events: DataFrame, category: str = "finance", window: str = "15 minutes", watermark=None
) -> DataFrame:
    """(window, location, count) for events of one category (exact, case-sensitive match)."""
    kept = events.filter(F.col("category") == F.lit(category))
    return _windowed(kept, window, watermark).groupBy("window", "location").agg(F.count(F.lit(1)).alias("count"))


def top_locations(
    events: DataFrame, category: str = "finance", window: str = "15 minutes", k: int = 10, ranked: bool = True,
    watermark=None,
) -> DataFrame:
    """(window_start, window_end, location, count): the k busiest pairs across all windows.

    Ties for the last places are broken by window start and location. With ``ranked=False`` all
    groups are returned unsorted, which a stream can emit in update mode.
    """
    counts = location_counts(events, category, window, watermark)
    if ranked:
        counts = counts.orderBy(F.col("count").desc(), F.col("window.start"), F.col("location")).limit(k)
    return _flat(counts, "location", "count")


def device_usage(events: DataFrame, devices=DEVICES, ranked: bool = False) -> DataFrame:
    """(device_type, count): running count per listed device (exact match), no time window."""
    out = events.filter(F.col("device_type").isin(list(devices))).groupBy("device_type").agg(
        F.count(F.lit(1)).alias("count")
    )
    return out.orderBy(F.col("count").desc(), "device_type") if ranked else out


def active_sessions(
    events: DataFrame, window: str = "5 minutes", exact: bool = False, ranked: bool = False, watermark=None,
    rsd: float = SESSION_RSD,
) -> DataFrame:
    """(window_start, window_end, location, active_sessions): distinct non-NULL session ids.

    The default estimates with HyperLogLog++ (mergeable, fixed memory per group, so partial
    aggregation and streaming state stay small); ``exact=True`` counts exactly (batch only: Spark
    cannot count distinct values on a stream).
    """
    timed = _windowed(events, window, watermark)
    measure = F.count_distinct("session_id") if exact else F.approx_count_distinct("session_id", rsd)
    out = timed.groupBy("window", "location").agg(measure.cast("bigint").alias("active_sessions"))
    if ranked:
        out = out.orderBy(F.col("active_sessions").desc(), F.col("window.start"), F.col("location"))
    return _flat(out, "location", "active_sessions")


def article_spikes(
    events: DataFrame, window: str = "10 minutes", above: int = 250, ranked: bool = False, watermark=None
) -> DataFrame:
    """(window_start, window_end, article_id, view_count): articles with more than ``above`` events."""
    timed = _windowed(events, window, watermark)
    out = timed.groupBy("window", "article_id").agg(F.count(F.lit(1)).alias("view_count")).filter(
        F.col("view_count") > above
    )
    if ranked:
        out = out.orderBy(F.col("view_count").desc(), F.col("window.start"), F.col("article_id"))
    return _flat(out, "article_id", "view_count")


def suspicious_users(
    events: DataFrame, window: str = "1 minute", above: int = 20, ranked: bool = False, watermark=None
) -> DataFrame:
    """(window_start, window_end, user_id, click_count): users with more than ``above`` article events.

    Only events with a non-NULL article_id count.
    """
    timed = _windowed(events, window, watermark)
    out = timed.groupBy("window", "user_id").agg(F.count("article_id").alias("click_count")).filter(
        F.col("click_count") > above
    )
    if ranked:
        out = out.orderBy(F.col("click_count").desc(), F.col("window.start"), F.col("user_id"))
    return _flat(out, "user_id", "click_count")


# Lateness thresholds, in seconds, reported by event_lateness.
LATENESS_SECONDS = {"late_1m": 60, "late_10m": 600, "late_1h": 3600, "late_1d": 86400}


def event_lateness(decoded: DataFrame) -> DataFrame:
    """(partition, events, ahead, late_1m, late_10m, late_1h, late_1d, max_lag_seconds) per broker partition.

    ``decoded`` has partition, ingest_ts and timestamp (see :func:`decode_messages`). The lag is broker
    time minus event time; ``ahead`` counts events stamped after their arrival, ``late_*`` those that
    arrived more than the given time after their event time. It shows how long a watermark must wait.
    """
    timed = decoded.filter(F.col("timestamp").isNotNull())
    lag = F.unix_micros("ingest_ts") - F.unix_micros("timestamp")
    return timed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(lag < 0, 1)).alias("ahead"),
        *[F.count(F.when(lag > s * 1_000_000, 1)).alias(name) for name, s in LATENESS_SECONDS.items()],
        (F.max(lag) / F.lit(1_000_000.0)).alias("max_lag_seconds"),
    )


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Messages that repeat an earlier delivery (same key and value), with the first delivery.

    (partition, offset, ingest_ts, first_partition, first_offset, first_ingest_ts, deliveries): one row
    per later copy; the first delivery is the earliest by (ingest_ts, partition, offset). NULL values
    are not messages and are skipped; NULL keys match each other. An 8-byte hash of key and value
    first finds candidate groups (a small shuffle, pre-aggregated per task), so only candidates are
    compared in full.
    """
    valued = messages.filter(F.col("value").isNotNull()).withColumn(
        "_h", F.xxhash64(F.coalesce(F.col("key"), F.lit(b"")), F.col("key").isNull(), "value")
    )
    repeated = valued.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_h")
    candidates = valued.join(repeated, "_h", "left_semi")
    groups = candidates.groupBy("_h", "key", "value").agg(
        F.min(F.struct("ingest_ts", "partition", "offset")).alias("_first"),
        F.count(F.lit(1)).alias("deliveries"),
    ).filter(F.col("deliveries") > 1)
    same = (
        (candidates["_h"] == groups["_h"])
        & candidates["key"].eqNullSafe(groups["key"])
        & (candidates["value"] == groups["value"])
    )
    joined = candidates.join(groups, same)
    first = F.col("_first")
    is_first = (
        (F.col("ingest_ts") == first["ingest_ts"])
        & (F.col("partition") == first["partition"])
        & (F.col("offset") == first["offset"])
    )
    return joined.filter(~is_first).select(
        candidates["partition"],
        candidates["offset"],
        candidates["ingest_ts"],
        first["partition"].alias("first_partition"),
        first["offset"].alias("first_offset"),
        first["ingest_ts"].alias("first_ingest_ts"),
        "deliveries",
    )


def session_activity(events: DataFrame) -> DataFrame:
    """(session_id, user_id, first_event, last_event, events, articles) per non-NULL session id.

    user_id is the smallest user seen in the session (a session belongs to one user); articles counts
    distinct non-NULL article ids. Events without an event time count, but do not move the bounds.
    """
    return (
        events.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("timestamp").alias("first_event"),
            F.max("timestamp").alias("last_event"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("article_id").alias("articles"),
        )
    )


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def _seconds(duration: str) -> int:
    amount, unit = duration.split()
    return int(amount) * _UNIT_SECONDS[unit.lower().rstrip("s")]


def user_sessions(events: DataFrame, gap: str = "30 minutes", watermark: str | None = None) -> DataFrame:
    """(user_id, session_start, session_end, events): runs of a user's activity split by idle gaps.

    A session starts at an event and ends ``gap`` after the last event of the run; an event that comes
    more than ``gap`` after the previous one starts a new session. NULL users form their own runs.

    In batch, time is cut into blocks of length ``gap``. Two events in one block are less than ``gap``
    apart, so a block never splits: events reduce to one (first, last, count) row per user and block
    with map-side partial aggregation, and only these block rows are ordered per user to chain blocks
    into sessions. A very active user therefore never sends its events to one task. On a stream the
    same result comes from ``session_window`` (append mode, closed as the watermark passes).
    """
    timed = events.filter(F.col("timestamp").isNotNull())
    if events.isStreaming:
        timed = timed.withWatermark("timestamp", watermark or gap)
        out = timed.groupBy("user_id", F.session_window("timestamp", gap).alias("session")).agg(
            F.count(F.lit(1)).alias("events")
        )
        return out.select(
            "user_id", F.col("session.start").alias("session_start"), F.col("session.end").alias("session_end"), "events"
        )
    gap_us = _seconds(gap) * 1_000_000
    micros = F.unix_micros("timestamp")
    blocks = timed.groupBy("user_id", F.floor(micros / F.lit(gap_us)).alias("_blk")).agg(
        F.min(micros).alias("_first"), F.max(micros).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    in_time = Window.partitionBy("user_id").orderBy("_blk")
    starts = F.when(
        F.lag("_last").over(in_time).isNull() | (F.col("_first") - F.lag("_last").over(in_time) > F.lit(gap_us)), 1
    ).otherwise(0)
    numbered = blocks.withColumn("_starts", starts).withColumn(
        "_run", F.sum("_starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("user_id", "_run").agg(
        F.timestamp_micros(F.min("_first")).alias("session_start"),
        F.timestamp_micros(F.max("_last") + F.lit(gap_us)).alias("session_end"),
        F.sum("_n").alias("events"),
    ).drop("_run")
