"""The input tables of the library, read from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("book_lines", "chapter_texts", "chapter_labels", "labelled_features", "event_messages", "alert_thresholds")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the scan yields fewer partitions than cores.

    Chapter texts are few, long rows: a scan of one large row group would leave all the regex and
    tokenising work to one task. On large inputs the scan already has enough splits and nothing changes.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
