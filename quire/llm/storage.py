"""Intermediate tables of a job, written to the shared folder so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quire.session import work_path


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the session's shared work folder and read it back."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
