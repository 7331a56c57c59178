"""Alerts for paging: articles and users above the limits of their news category, once their window has closed.

Each trigger adds its messages to the counts of open windows, writes the alerts of the windows that closed, and hands
the counts of the others to the next trigger. Time is the broker's: a window closes one window length after its end,
and messages appended later do not count. What is kept between triggers thus covers the last few minutes, however
long the job runs.

A trigger writes alerts and open counts to a folder of its own, and a trigger that is repeated after a failure
replaces that folder, so every alert is written once. Messages have to reach the stream in about the order in which
the broker appended them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.operators.events import decode_messages

# Per monitor: window in seconds, column of limits, limit for categories without one.
ARTICLES = ("article_spike", 600, "article_events", 250)
USERS = ("suspicious_user", 60, "user_clicks", 20)
_MICROS = 1_000_000

GROUP = ("monitor", "window_start", "window_end", "category", "subject")
ALERT_SCHEMA = ("monitor string, window_start timestamp, window_end timestamp, category string, subject string, "
                "events bigint, threshold bigint")
_OPEN_SCHEMA = ALERT_SCHEMA.replace("threshold", "clock")


def window_counts(messages: DataFrame) -> DataFrame:
    """(monitor, window_start, window_end, category, subject, events) of messages that came before their window closed."""
    events = decode_messages(messages, keep=("ingest_ts",)).filter("timestamp is not null")

    def entry(monitor: tuple, subject: str) -> Column:
        name, seconds, *_ = monitor
        start = F.floor(F.unix_micros("timestamp") / F.lit(seconds * _MICROS)) * seconds
        return F.struct(F.lit(name).alias("monitor"), F.timestamp_seconds(start).alias("window_start"),
                        F.timestamp_seconds(start + seconds).alias("window_end"), "category", F.col(subject).alias("subject"))

    by_article = F.array(entry(ARTICLES, "article_id"))
    both = F.when(F.col("article_id").isNull(), by_article).otherwise(F.concat(by_article, F.array(entry(USERS, "user_id"))))
    rows = events.select("ingest_ts", F.inline(both))
    return rows.filter(F.unix_micros("ingest_ts") < closing_time()).groupBy(*GROUP).agg(F.count("*").alias("events"))


def closing_time() -> Column:
    """One window length after the window's end, in microseconds."""
    return 2 * F.unix_micros("window_end") - F.unix_micros("window_start")


def with_threshold(counts: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``threshold``: the lowest limit agreed for exactly this category, else the monitor's own."""
    agreed = limits.groupBy("category").agg(*(F.min(column).cast("bigint").alias(column) for _, _, column, _ in (ARTICLES, USERS)))
    of_article, of_user = (F.coalesce(F.col(column), F.lit(default).cast("bigint")) for _, _, column, default in (ARTICLES, USERS))
    return counts.join(agreed, "category", "left").select(
        *GROUP, "events", F.when(F.col("monitor") == ARTICLES[0], of_article).otherwise(of_user).alias("threshold"))


def start_alerts(messages: DataFrame, limits: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Start writing alerts from a stream of messages to the table at ``path``; :func:`read_alerts` reads it.

    ``limits`` has category, article_events and user_clicks. ``trigger`` is None, 'availableNow' or an interval.
    """
    made: dict[int, str] = {}  # folders of open counts that this run wrote, by trigger

    def close_windows(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts, clock = window_counts(batch), batch.agg(F.max(F.unix_micros("ingest_ts")).alias("clock"))
        if batch_id:
            earlier = spark.read.schema(_OPEN_SCHEMA).parquet(f"{path}/open/batch={batch_id - 1}")
            counts = counts.unionByName(earlier.filter("monitor is not null").drop("clock")).groupBy(*GROUP).agg(
                F.sum("events").alias("events"))
            clock = clock.unionByName(earlier.select("clock")).agg(F.max("clock").alias("clock"))
        now = clock.first()[0] or 0
        counts = counts.persist()
        closed = closing_time() <= now
        with_threshold(counts.filter(closed), limits).filter("events > threshold").write.mode("overwrite").parquet(
            f"{path}/alerts/batch={batch_id}")
        made[batch_id] = f"{path}/open/batch={batch_id}"
        # The clock is a row of its own, without a monitor.
        counts.filter(~closed).unionByName(spark.range(1).select(F.lit(now).alias("clock")), allowMissingColumns=True).write.mode(
            "overwrite").parquet(made[batch_id])
        counts.unpersist()
        if batch_id - 2 in made:  # only a repeated trigger would read it, and the one after it is done
            _remove(spark, made.pop(batch_id - 2))

    writer = messages.writeStream.foreachBatch(close_windows).option("checkpointLocation", checkpoint).queryName("alerts")
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def _remove(spark: SparkSession, folder: str) -> None:
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts written so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{path}/alerts").select(*GROUP, "events", "threshold")
