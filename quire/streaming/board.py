"""One live board of all five monitors, from a single read of the message stream.

Every event becomes one entry for each monitor that counts it, and one aggregation keeps them all. Distinct sessions
are estimated by sketches, which merge between tasks and triggers; the other monitors' sketches stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.operators.events import DEVICES, decode_messages
from quire.operators.positions import number_rows

COLUMNS = ("monitor", "place", "window_start", "window_end", "name", "value")
_SKETCH_BITS = 12  # 4096 registers: a standard error under 2%
_MICROS = 1_000_000


def board_counts(messages: DataFrame, category: str = "finance", views: int = 250, clicks: int = 20) -> DataFrame:
    """(monitor, window_start, window_end, name, value): the current result of all five monitors, unranked.

    'locations' counts the events of one category per 15 minutes, 'devices' those of each listed device type ever,
    'sessions' estimates the distinct sessions per location and 5 minutes, 'articles' has articles with more than
    ``views`` events in 10 minutes, and 'users' those with more than ``clicks`` article events in one minute.
    """
    events = decode_messages(messages, keep=())
    timed = F.col("timestamp").isNotNull()

    def entry(monitor: str, counted: Column, name: str, seconds: int | None = None) -> Column:
        start, end = F.lit(None), F.lit(None)
        if seconds:
            start = F.floor(F.unix_micros("timestamp") / F.lit(seconds * _MICROS)) * seconds
            start, end = F.timestamp_seconds(start), F.timestamp_seconds(start + seconds)
        session = F.col("session_id") if monitor == "sessions" else F.lit(None)
        return F.when(counted, F.struct(
            F.lit(monitor).alias("monitor"), start.cast("timestamp").alias("window_start"), end.cast("timestamp").alias("window_end"),
            F.col(name).alias("name"), session.cast("string").alias("session")))

    entries = F.array_compact(F.array(
        entry("locations", timed & (F.col("category") == category), "location", 900),
        entry("devices", F.col("device_type").isin(list(DEVICES)), "device_type"),
        entry("sessions", timed, "location", 300),
        entry("articles", timed, "article_id", 600),
        entry("users", timed & F.col("article_id").isNotNull(), "user_id", 60)))
    counts = events.select(F.inline(entries)).groupBy("monitor", "window_start", "window_end", "name").agg(
        F.count("*").alias("events"), F.hll_sketch_agg("session", _SKETCH_BITS).alias("sessions"))
    value = F.when(F.col("monitor") == "sessions", F.hll_sketch_estimate("sessions")).otherwise(F.col("events"))
    least = F.when(F.col("monitor") == "articles", views).when(F.col("monitor") == "users", clicks).otherwise(-1)
    return counts.select("monitor", "window_start", "window_end", "name", value.alias("value")).filter(F.col("value") > least)


def rank_board(counts: DataFrame, top_locations: int = 10) -> DataFrame:
    """The board: each monitor's rows numbered from the highest value down, with the busiest locations only."""
    placed = number_rows(counts, "monitor", [F.col("value").desc(), "window_start", "name"], "place")
    return placed.filter((F.col("monitor") != "locations") | (F.col("place") <= top_locations)).select(*COLUMNS)


def start_board(messages: DataFrame, checkpoint: str, path: str | None = None, trigger: str | None = None) -> StreamingQuery:
    """Start the board on a stream of messages. Every trigger emits it whole, the highest values first.

    It replaces the table at ``path``, or is printed if there is none. The counts live in the checkpoint, so a
    restarted board goes on where it stopped. ``trigger`` is None, 'availableNow' or an interval.
    """

    def emit(counts: DataFrame, batch_id: int) -> None:
        board = rank_board(counts).orderBy("place", "monitor")
        if path:
            board.write.mode("overwrite").parquet(path)
        else:
            for row in board.toLocalIterator():
                print(*row, sep="\t")

    writer = board_counts(messages).writeStream.outputMode("complete").foreachBatch(emit).option(
        "checkpointLocation", checkpoint).queryName("monitor_board")
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
