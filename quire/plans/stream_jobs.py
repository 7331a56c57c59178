"""Streaming jobs over the message table of a folder (``event_messages.parquet``, a file or a folder of files).

On a cluster fed by the broker, the same jobs run on :func:`quire.sources.messages.read_kafka`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.session import work_path
from quire.sources.messages import read_message_files
from quire.sources.tables import read_table, table_path
from quire.streaming import alerts, board, jobs


def finance_locations_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continuously rank the ten busiest (15-minute window, location) pairs for finance events."""
    return jobs.monitor(spark, "finance_locations", table_path(base_dir, "event_messages"), out_dir=out_dir)


def device_usage_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continuously count events per allowed device type."""
    return jobs.monitor(spark, "device_usage", table_path(base_dir, "event_messages"), out_dir=out_dir)


def active_sessions_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continuously estimate distinct sessions per five-minute window and location."""
    return jobs.monitor(spark, "active_sessions", table_path(base_dir, "event_messages"), out_dir=out_dir)


def article_spikes_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continuously flag articles with more than 250 events in a ten-minute window."""
    return jobs.monitor(spark, "article_spikes", table_path(base_dir, "event_messages"), out_dir=out_dir)


def suspicious_users_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continuously flag users with more than 20 article events in a one-minute window."""
    return jobs.monitor(spark, "suspicious_users", table_path(base_dir, "event_messages"), out_dir=out_dir)


def read_message_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the messages as a stream from the earliest position into a table, each exactly once."""
    return jobs.read_messages(spark, table_path(base_dir, "event_messages"), out_dir=out_dir)


def event_ingest_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming landing of typed events plus quarantine; returns the event table."""
    return jobs.ingest_stream(spark, table_path(base_dir, "event_messages"), out_dir=out_dir)


def monitor_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Article spikes and suspicious users above the limits of their category, one row per alert of a closed window."""
    out = out_dir or work_path(spark, "monitor_alerts")
    stream = read_message_files(spark, table_path(base_dir, "event_messages"))
    limits = read_table(spark, base_dir, "alert_thresholds")
    alerts.start_alerts(stream, limits, f"{out}/result", f"{out}/checkpoint", "availableNow").awaitTermination()
    return alerts.read_alerts(spark, f"{out}/result")


def monitor_board_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One board of all five monitors from a single read of the messages, the busiest rows first."""
    out = out_dir or work_path(spark, "monitor_board")
    stream = read_message_files(spark, table_path(base_dir, "event_messages"))
    board.start_board(stream, f"{out}/checkpoint", f"{out}/result", "availableNow").awaitTermination()
    return spark.read.parquet(f"{out}/result")
