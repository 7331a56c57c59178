"""CSV reading and writing that keeps text intact.

Quotes are escaped by doubling them (RFC 4180) on both sides, edge spaces are kept, NULL is written
as a marker (``\\N`` by default) and multi-line fields are read back whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_MARK = "\\N"
EMPTY_KEY = "\\empty"

_WRITE = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}
_READ = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", null_value: str | None = NULL_MARK, **options) -> None:
    """Write ``df`` as CSV with a header.

    mode 'overwrite' replaces earlier output at ``path`` entirely; 'errorifexists' fails, writing
    nothing, when ``path`` exists.
    """
    opts = dict(_WRITE, **options)
    if null_value is not None:
        opts["nullValue"] = null_value
    df.write.mode(mode).options(**opts).csv(path)


def write_sorted_csv(df: DataFrame, path: str, order, mode: str = "overwrite", **options) -> None:
    """Write ``df`` as CSV in the given global order (a range-partitioned sort, not one task)."""
    write_csv(df.orderBy(*order), path, mode=mode, **options)


def read_csv(
    spark: SparkSession, path: str, schema=None, infer: bool = False, null_value: str | None = NULL_MARK, **options
) -> DataFrame:
    """Read CSV with a header: all columns as strings, or typed by ``schema`` or by inference."""
    opts = dict(_READ, **options)
    if null_value is not None:
        opts["nullValue"] = null_value
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv_per_key(
    df: DataFrame, path: str, key: str, order, columns, mode: str = "overwrite", **options
) -> None:
    """Write one CSV file per value of ``key`` (folder ``key=<value>``), rows in ``order``.

    Rows are hash-partitioned on the key so each value's rows are written by one task into one file.
    Every field is quoted (so edge spaces survive any reader) except NULL, written as the marker.
    """
    # An empty folder name would be read as NULL, so it is written as a mark, and keys like the mark are escaped.
    name = F.when(F.col(key) == "", EMPTY_KEY).when(F.col(key).startswith("\\"), F.concat(F.lit("\\"), key)).otherwise(F.col(key))
    laid_out = df.withColumn(key, name).repartition(key).sortWithinPartitions(key, *order).select(key, *columns)
    opts = dict(_WRITE, nullValue=NULL_MARK, quoteAll=True)
    opts.update(options)
    laid_out.write.mode(mode).partitionBy(key).options(**opts).csv(path)


def read_csv_per_key(spark: SparkSession, path: str, key: str, columns, position: str = "row_no", **options) -> DataFrame:
    """Read files written by :func:`write_csv_per_key`: (key, position, columns...), all strings.

    ``position`` is the 1-based data-row number within each file. Multi-line CSV files are not split,
    so every file is read by one task in order and the position follows from a monotonic id.
    """
    schema = ", ".join(f"`{c}` string" for c in (*columns, key))
    raw = read_csv(spark, path, schema=schema, **options).select(
        key, *columns, F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_id")
    )
    firsts = raw.groupBy("_file").agg(F.min("_id").alias("_first_id"))
    name = F.when(F.col(key) == EMPTY_KEY, "").when(F.col(key).startswith("\\"), F.expr(f"substring(`{key}`, 2)")).otherwise(F.col(key))
    return raw.join(firsts, "_file").select(
        name.alias(key),
        (F.col("_id") - F.col("_first_id") + 1).cast("int").alias(position),
        *columns,
    )
