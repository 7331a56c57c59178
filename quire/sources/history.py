"""An event history in which every event is stored once, in a folder for the day on which it happened.

Messages arrive late and are delivered again. Each load therefore looks only into the days that its events belong
to, and writes only those days anew in which something changes, so a load can be repeated at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.events import EVENT_COLUMNS, decode_messages
from quire.operators.reading import message_digest, utc_day
from quire.session import broadcast_small, save_compact

_SCHEMA = ("digest binary, partition int, offset bigint, ingest_ts timestamp, user_id string, article_id string, timestamp timestamp, "
           "category string, location string, device_type string, session_id string, day date")
_FIRST = ("ingest_ts", "partition", "offset")
_FILES = 8  # that a load adds to a day at most


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """(day, partition, offset, ingest_ts, and the seven event fields) of every event in the history."""
    return _stored(spark, path).select("day", *EVENT_COLUMNS)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(path)


def load_messages(messages: DataFrame, path: str) -> list:
    """Add the events of some messages to the history at ``path``; returns the days that were written anew.

    Messages equal in key and value are one event, placed where it was first delivered: at the lowest broker time,
    then partition, then offset. Events without a time are left out.
    """
    spark = messages.sparkSession
    decoded = decode_messages(messages.withColumn("digest", message_digest()), keep=("digest", "partition", "offset", "ingest_ts"))
    events = decoded.filter("timestamp is not null").select("digest", *EVENT_COLUMNS, utc_day("timestamp").alias("day"))
    events = save_compact(events, "arrived_events")
    touched = [row.day for row in events.select("day").distinct().collect()]

    known = _stored(spark, path).filter(F.col("day").isin(touched)).select("day", "digest", F.struct(*_FIRST).alias("first"))
    news = _first_deliveries(events).join(known, ["day", "digest"], "left").filter(
        F.col("first").isNull() | (F.struct(*_FIRST) < F.col("first")))
    news = save_compact(news.withColumn("replaces", F.col("first").isNotNull()).drop("first"), "new_events")
    changed = sorted(row.day for row in news.select("day").distinct().collect())
    if changed:
        rows = with_news(_stored(spark, path).filter(F.col("day").isin(changed)), news)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return changed


def with_news(stored: DataFrame, news: DataFrame) -> DataFrame:
    """The stored events and the new ones, which take the place of stored ones where ``replaces`` is true.

    Stored events are copied where they are read. Only few turn out to have been delivered earlier, so no event is shuffled.
    """
    replaced = broadcast_small(news.filter("replaces").select("day", "digest"))
    return stored.join(replaced, ["day", "digest"], "left_anti").unionByName(news.drop("replaces").coalesce(_FILES))


def _first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event, that of its first delivery."""
    others = [c for c in events.columns if c not in ("digest", "day")]
    first = events.groupBy("day", "digest").agg(F.min_by(F.struct(*others), F.struct(*_FIRST)).alias("first"))
    return first.select("digest", "first.*", "day")
