"""File round trips: chapter CSVs per book, the feature sheet with inferred types, and safe writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import lengths
from quire.session import work_path
from quire.sources.csv_files import read_csv, read_csv_per_key, write_csv, write_csv_per_key
from quire.sources.tables import read_table

CHAPTER_COLUMNS = ("chapter_id", "chapter_title", "text")
LENGTH_SCHEMA = "book string, row_no int, chapter_id string, chapter_title string, num_words int"


def write_chapter_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each book's chapters as its own CSV (header, row_no order, doubled quotes, NULL as \\N)
    and return what a CSV reader gets back: (book, row_no, chapter_id, chapter_title, text)."""
    out = out_dir or work_path(spark, "chapter_csv")
    chapters = read_table(spark, base_dir, "chapter_texts")
    write_csv_per_key(chapters, out, "book", ["row_no"], CHAPTER_COLUMNS, mode="overwrite")
    return read_csv_per_key(spark, out, "book", CHAPTER_COLUMNS)


def read_chapter_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chapter CSV files read back with every column as a string; quotes, commas and spaces intact."""
    return write_chapter_csv(spark, base_dir, out_dir)


def read_feature_csv_inferred(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The labelled feature sheet saved as CSV (NULL as an empty field) and read with inferred types."""
    out = out_dir or work_path(spark, "feature_csv")
    write_csv(read_table(spark, base_dir, "labelled_features"), out, mode="overwrite", null_value="")
    return read_csv(spark, out, infer=True)


def write_csv_no_overwrite(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write chapter lengths as CSV to a new path, failing if it exists; return the rows read back."""
    out = out_dir or work_path(spark, "chapter_lengths_csv")
    write_csv(lengths.chapter_lengths(read_table(spark, base_dir, "chapter_texts")), out, mode="errorifexists")
    return read_csv(spark, out, schema=LENGTH_SCHEMA)
