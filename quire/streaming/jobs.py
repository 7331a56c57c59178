"""Long-running monitoring and ingest jobs over the message stream.

Each job reads the topic (or message files) from the earliest position, decodes values with the
fixed event schema and keeps its result in a table that is rewritten after every trigger (complete
output mode, so late events still count). The bounded variants run in update mode instead, letting
the watermark evict old windows, and write changed rows per trigger. Progress lives in the
checkpoint: a stopped job restarted with the same checkpoint neither loses nor double-counts a
message.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import events as ev
from quire.plans.event_jobs import read_landed
from quire.session import work_path
from quire.sources.messages import read_message_files
from quire.streaming.sinks import run_one_trigger_then_stop, run_to_end, start_stream

# Streaming forms of the monitoring aggregates, in complete output mode, busiest rows first.
MONITORS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "finance_locations": lambda e: ev.top_locations(e, "finance", "15 minutes", 10),
    "device_usage": lambda e: ev.device_usage(e, ranked=True),
    "active_sessions": lambda e: ev.active_sessions(e, "5 minutes", ranked=True),
    "article_spikes": lambda e: ev.article_spikes(e, "10 minutes", 250, ranked=True),
    "suspicious_users": lambda e: ev.suspicious_users(e, "1 minute", 20, ranked=True),
}


# The same monitors without sorting or limits, for update output mode with bounded state, and the
# columns that identify one result row.
BOUNDED_MONITORS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "finance_locations": lambda e: ev.top_locations(e, "finance", "15 minutes", 10, ranked=False),
    "device_usage": lambda e: ev.device_usage(e),
    "active_sessions": lambda e: ev.active_sessions(e, "5 minutes"),
    "article_spikes": lambda e: ev.article_spikes(e, "10 minutes", 250),
    "suspicious_users": lambda e: ev.suspicious_users(e, "1 minute", 20),
}
MONITOR_KEYS = {
    "finance_locations": ("window_start", "location"),
    "device_usage": ("device_type",),
    "active_sessions": ("window_start", "location"),
    "article_spikes": ("window_start", "article_id"),
    "suspicious_users": ("window_start", "user_id"),
}


def start_bounded_monitor(
    messages: DataFrame, name: str, checkpoint: str, path: str, trigger: str | None = None
):
    """Start a monitor in update output mode, so its state stays bounded on an endless stream.

    The watermark (as long as the window) lets Spark drop the state of windows it has passed; events
    later than that are not counted, the price of bounded state. Each trigger writes the rows it
    changed to its own folder under ``path``; :func:`read_bounded_monitor` returns the current table.
    The ranked monitor (top locations) keeps every group here; rank when reading.
    """
    return start_stream(
        BOUNDED_MONITORS[name](ev.parse_events(messages)), sink="append_table", mode="update",
        checkpoint=checkpoint, path=path, trigger=trigger, name=f"{name}_bounded",
    )


def read_bounded_monitor(spark: SparkSession, name: str, path: str) -> DataFrame:
    """The current result table of a bounded monitor: per key, the row of the latest trigger."""
    keys = list(MONITOR_KEYS[name])
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return latest.select(*keys, "_v.*")


def start_monitor(
    messages: DataFrame,
    name: str,
    sink: str = "console",
    checkpoint: str | None = None,
    path: str | None = None,
    trigger: str | None = None,
):
    """Start a monitoring job on a raw message stream and return the running ``StreamingQuery``.

    ``messages`` comes from :func:`quire.sources.messages.read_kafka` (or message files). The result
    table is emitted in complete mode after every trigger: printed untruncated (``sink="console"``)
    or rewritten as a Parquet table at ``path`` (``sink="table"``). Call ``awaitTermination`` on the
    returned query to run until stopped.
    """
    return start_stream(
        MONITORS[name](ev.parse_events(messages)), sink=sink, mode="complete", checkpoint=checkpoint, path=path,
        trigger=trigger, name=name,
    )


def message_stream(spark: SparkSession, source: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_message_files(spark, source, glob, max_files_per_trigger)


def monitor(
    spark: SparkSession,
    name: str,
    source: str,
    glob: str | None = None,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run one monitoring job over the messages available now and return its result table.

    ``out_dir`` holds the result table (``result``) and the checkpoint (``checkpoint``); calling again
    with the same ``out_dir`` resumes from the checkpoint.
    """
    out = out_dir or work_path(spark, f"{name}_stream")
    events = ev.parse_events(message_stream(spark, source, glob, max_files_per_trigger))
    run_to_end(MONITORS[name](events), "table", f"{out}/checkpoint", f"{out}/result")
    return spark.read.parquet(f"{out}/result")


def monitor_with_restarts(
    spark: SparkSession,
    name: str,
    source: str,
    glob: str | None = None,
    out_dir: str | None = None,
    stops: int = 2,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Run a monitoring job, stopping it after a trigger and restarting from its checkpoint ``stops``
    times, then let it finish; the final table equals an uninterrupted run."""
    out = out_dir or work_path(spark, f"{name}_restarts")
    for _ in range(stops):
        events = ev.parse_events(message_stream(spark, source, glob, max_files_per_trigger))
        run_one_trigger_then_stop(MONITORS[name](events), "table", f"{out}/checkpoint", f"{out}/result")
    return monitor(spark, name, source, glob, out, max_files_per_trigger)


def read_messages(spark: SparkSession, source: str, glob: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Copy raw messages from the stream into a table, each exactly once, and return the table."""
    out = out_dir or work_path(spark, "message_copy")
    stream = message_stream(spark, source, glob)
    run_to_end(stream, "append_table", f"{out}/checkpoint", f"{out}/result", mode="append")
    return spark.read.parquet(f"{out}/result").drop("batch")


def ingest_stream(spark: SparkSession, source: str, glob: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Land messages as a typed event table and a quarantine table, one folder per trigger.

    One query decodes each message once; every trigger writes its rows to its own folder, split into
    ``table=events`` and ``table=quarantine``. A replayed trigger rewrites its own folder, so no row is
    written twice. Returns the event table.
    """
    out = out_dir or work_path(spark, "event_ingest")
    rows = ev.landing_rows(message_stream(spark, source, glob))
    run_to_end(rows, "append_table", f"{out}/checkpoint", f"{out}/landed", mode="append", partition_by=("table",))
    return read_landed(spark, f"{out}/landed", "events")
