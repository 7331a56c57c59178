"""Jobs over raw book lines (book_lines): chapter segmentation and the analyses built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import features as feat
from quire.operators import lengths, names, pairs
from quire.operators.chapters import segment_chapters as segment
from quire.session import materialize, work_path
from quire.sources.csv_files import read_csv_per_key, write_csv_per_key
from quire.sources.tables import read_table

CHAPTER_KEYS = ("book", "seq")
CHAPTER_COLUMNS = ("chapter_id", "chapter_title", "text")


def segmented(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chapters of every book, kept once because several analyses read them."""
    return materialize(segment(read_table(spark, base_dir, "book_lines")))


def segment_chapters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut every book into chapters at 'Chapter <number>' headings: (book, seq, id, title, text)."""
    return segment(read_table(spark, base_dir, "book_lines"))


def chapter_features_from_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chapters straight from book lines, with name counts and sentence statistics."""
    return feat.chapter_features(segment_chapters(spark, base_dir), keys=("book", "seq", "chapter_id", "chapter_title"))


def long_words_from_lines(spark: SparkSession, base_dir: str, longer_than: int = 13) -> DataFrame:
    """Long-word counts per segmented chapter: (book, seq, chapter_id, chapter_title, count)."""
    return lengths.long_word_counts(
        segment_chapters(spark, base_dir), longer_than, keys=("book", "seq", "chapter_id", "chapter_title")
    )


def name_pairs_from_lines(spark: SparkSession, base_dir: str, above: int = 100, distance: int = 50) -> DataFrame:
    """Name pairs within ``distance`` tokens, from book lines: segment, find names, count pairs."""
    chapters = segmented(spark, base_dir)
    vocab = materialize(names.frequent_names(chapters, above))
    return pairs.proximity_pairs(chapters, vocab, distance, keys=CHAPTER_KEYS)


def book_chapter_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one chapter CSV per book (chapter_id,chapter_title,text in seq order), replacing old output.

    Returns the segmented chapters. Books without headings have no chapters and get no file.
    """
    out = out_dir or work_path(spark, "book_chapter_export")
    chapters = segmented(spark, base_dir)
    write_csv_per_key(chapters, out, "book", ["seq"], CHAPTER_COLUMNS, mode="overwrite")
    return chapters


def read_book_chapter_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the files of :func:`book_chapter_export` back as (book, seq, chapter_id, chapter_title, text)."""
    return read_csv_per_key(spark, path, "book", CHAPTER_COLUMNS, position="seq")
