"""Broker messages of the news-activity topic, as a stream or a table.

Messages have the broker's columns: partition, offset, ingest_ts, key and value (bytes). A stream can
come from the Kafka topic itself or from message files with the same columns (for replays, tests and
clusters that land the topic as files first).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "partition int, offset bigint, ingest_ts timestamp, topic string, key binary, value binary"
MESSAGE_COLUMNS = ("partition", "offset", "ingest_ts", "key", "value")


def kafka_options(servers: str, topic: str, starting: str = "earliest", **extra) -> dict:
    """Reader options for subscribing to one topic from a starting position ('earliest' or 'latest')."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting}
    opts.update(extra)
    return opts


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest", **extra) -> DataFrame:
    """Stream of (partition, offset, ingest_ts, key, value) from a Kafka topic.

    Needs the Spark Kafka connector on the classpath. Offsets are tracked in the query checkpoint,
    so a restarted query resumes where it stopped.
    """
    raw = spark.readStream.format("kafka").options(**kafka_options(servers, topic, starting, **extra)).load()
    return raw.select("partition", "offset", F.col("timestamp").alias("ingest_ts"), "key", "value")


def read_message_files(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    starting: str = "earliest",
    start_folder: str | None = None,
) -> DataFrame:
    """Stream of (partition, offset, ingest_ts, key, value) from Parquet message files at ``path``.

    ``path`` is one file, a folder of files, or a folder partitioned by columns (``partition=3/...``);
    other subfolders are read as well.

    With ``starting="earliest"`` the stream reads every message from the first file on. With
    ``starting="latest"`` it reads only messages the broker appended after this call (ingest_ts later
    than now), like a Kafka subscription from the latest offset. A query that is to resume after a stop
    needs ``start_folder``, a folder beside its checkpoint that keeps the time of the first start, so
    that messages which arrived meanwhile are read. Processed files are recorded in the
    query checkpoint, so a restart neither skips nor repeats a file.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    path, found, recursive = _locate(spark, path)
    glob = found or glob
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    messages = reader.parquet(path).select(*MESSAGE_COLUMNS)
    if starting == "latest":
        messages = messages.filter(F.col("ingest_ts") > F.lit(_first_start(spark, start_folder)))
    return messages


def _locate(spark: SparkSession, path: str) -> tuple[str, str | None, bool]:
    """The folder to stream, the file name in it if ``path`` is a file, and whether to look into subfolders.

    Spark streams folders only, and finds partition columns only where it does not look into subfolders itself.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(place):
        return path, None, True
    if store.getFileStatus(place).isFile():
        return place.getParent().toString(), place.getName(), False
    return path, None, not any(f.isDirectory() and "=" in f.getPath().getName() for f in store.listStatus(place))


def _first_start(spark: SparkSession, folder: str | None) -> datetime:
    """The time of the first start kept in ``folder``, or now, which is then kept."""
    now = datetime.now(timezone.utc)
    if folder is None:
        return now
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        spark.createDataFrame([(now.isoformat(),)], "start string").coalesce(1).write.text(folder)
    return datetime.fromisoformat(spark.read.text(folder).first()[0])


def read_message_table(spark: SparkSession, path: str) -> DataFrame:
    """Messages at rest (a Parquet table) as a batch DataFrame with the same columns."""
    return spark.read.parquet(path).select(*MESSAGE_COLUMNS)
