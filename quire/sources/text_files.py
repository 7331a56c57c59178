"""Plain-text books read as numbered lines, keeping each file's line order.

``spark.read.text`` reads each file split in order but carries no line numbers. A monotonically
increasing id taken right at the scan increases along each split, and every split lies in one task.
Lines are counted per (file, split); the per-file running total over splits (a small table with one
row per split) plus the offset inside the split gives the line number, with no sort of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, book: str | None = None, **options) -> DataFrame:
    """(book, line_no, line): line_no is the 1-based line number within each file.

    ``book`` names the column that identifies a book (for example a partition column of the folder
    layout); by default it is the file path. Book names stay strings, also where they
    look like numbers. Lines end at LF or CRLF; the line keeps tabs, no-break spaces, edge spaces and any
    CR within it.
    """
    name = F.col(book) if book else F.col("_metadata.file_path")
    schema = f"value string, `{book}` string" if book else "value string"
    raw = spark.read.schema(schema).options(**{"lineSep": "\n"} | options).text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        name.alias("book"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_id"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    splits = raw.groupBy("_file", "block_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id")
    )
    earlier = Window.partitionBy("_file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_file", "block_start", "_first_id", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    return raw.join(splits, ["_file", "block_start"]).select(
        "book", (F.col("_before") + F.col("_id") - F.col("_first_id") + 1).alias("line_no"), "line"
    )
