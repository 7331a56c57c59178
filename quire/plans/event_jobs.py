"""Batch jobs over the news-activity messages (event_messages): decoding and monitoring aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import events as ev
from quire.operators import reading, recommend
from quire.session import materialize, work_path
from quire.sources import history
from quire.sources.tables import read_table, spread


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The broker messages, spread over the cluster for decoding."""
    return spread(read_table(spark, base_dir, "event_messages"))


def parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.parse_events(messages(spark, base_dir))


def parse_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message decoded into the seven event fields, keyed by (partition, offset)."""
    return parsed(spark, base_dir)


def undecodable_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages without a usable event time, with the reason, for quarantine."""
    return ev.undecodable_messages(messages(spark, base_dir))


def top_locations(spark: SparkSession, base_dir: str, category: str = "finance", window: str = "15 minutes", k: int = 10) -> DataFrame:
    """The k busiest (window, location) pairs for one category, across all windows."""
    return ev.top_locations(parsed(spark, base_dir), category, window, k)


def device_usage(spark: SparkSession, base_dir: str, devices=ev.DEVICES) -> DataFrame:
    """Event count per allowed device type, with no time window."""
    return ev.device_usage(parsed(spark, base_dir), devices)


def active_sessions(spark: SparkSession, base_dir: str, window: str = "5 minutes") -> DataFrame:
    """Estimated distinct sessions per window and location."""
    return ev.active_sessions(parsed(spark, base_dir), window)


def active_sessions_exact(spark: SparkSession, base_dir: str, window: str = "5 minutes") -> DataFrame:
    """Exact distinct sessions per window and location."""
    return ev.active_sessions(parsed(spark, base_dir), window, exact=True)


def article_spikes(spark: SparkSession, base_dir: str, window: str = "10 minutes", above: int = 250) -> DataFrame:
    """Articles with more than ``above`` events in one window."""
    return ev.article_spikes(parsed(spark, base_dir), window, above)


def suspicious_users(spark: SparkSession, base_dir: str, window: str = "1 minute", above: int = 20) -> DataFrame:
    """Users with more than ``above`` article events in one window."""
    return ev.suspicious_users(parsed(spark, base_dir), window, above)


def event_ingest_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land all messages as a typed event table plus a quarantine table; returns the event table.

    One pass decodes each message once and writes both tables as partitions of one dataset
    (``table=events`` and ``table=quarantine``), replaced as a whole, so rerunning over the same
    messages gives the same rows. The streaming variant is :func:`quire.streaming.jobs.ingest_stream`.
    """
    out = out_dir or work_path(spark, "event_ingest_table")
    ev.landing_rows(messages(spark, base_dir)).write.mode("overwrite").partitionBy("table").parquet(out)
    return read_landed(spark, out, "events")


def read_landed(spark: SparkSession, path: str, table: str = "events") -> DataFrame:
    """One table of a landing dataset: 'events' (typed fields) or 'quarantine' (raw value and reason)."""
    columns = ev.EVENT_COLUMNS if table == "events" else ev.QUARANTINE_COLUMNS
    return spark.read.parquet(path).filter(F.col("table") == table).select(*columns)


def event_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late events arrive per broker partition, to size the monitors' watermarks."""
    return ev.event_lateness(ev.decode_messages(messages(spark, base_dir)))


def redelivered_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Later deliveries of an already delivered message, with the position of the first delivery."""
    return ev.redelivered_messages(messages(spark, base_dir))


def session_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session id: its user, first and last event time, events and distinct articles."""
    return ev.session_activity(parsed(spark, base_dir))


def user_sessions(spark: SparkSession, base_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Each user's runs of activity separated by more than ``gap`` without events."""
    return ev.user_sessions(parsed(spark, base_dir), gap)


def next_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many sessions lead from each article to each other one, as a base for 'read next' suggestions."""
    return reading.next_articles(parsed(spark, base_dir))


def audience_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views, readers and sessions per day and category, per day, per category and in all."""
    return reading.audience(messages(spark, base_dir))


def article_reading_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and median reading time of each article, without crawlers."""
    return reading.reading_times(materialize(parsed(spark, base_dir).select("user_id", "session_id", "article_id", "timestamp")))


def reader_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each reader the ``k`` best articles they have not opened, judged by readers with similar reading."""
    return recommend.recommend_articles(parsed(spark, base_dir), k)


def reader_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the readers first seen on each day, how many come back on each later day."""
    return reading.retention(parsed(spark, base_dir))


def daily_event_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the messages into an event history by event day, one run per day of arrival; returns the history."""
    out = out_dir or work_path(spark, "event_history")
    table = messages(spark, base_dir)
    for (day,) in sorted(table.select(F.unix_date(reading.utc_day("ingest_ts"))).distinct().collect()):
        # Plain bounds let the scan skip files and row groups of other days.
        begin, end = (F.timestamp_seconds(F.lit(86_400 * n)) for n in (day, day + 1))
        history.load_messages(table.filter((F.col("ingest_ts") >= begin) & (F.col("ingest_ts") < end)), out)
    return history.read_history(spark, out)
