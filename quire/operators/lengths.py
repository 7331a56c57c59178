"""Chapter lengths, long words and per-book length summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import decimal_number, token_count, tokens
from quire.operators.positions import rank_within

ROW_COLUMNS = ("book", "row_no", "chapter_id", "chapter_title")


def chapter_lengths(chapters: DataFrame, keys: tuple[str, ...] = ROW_COLUMNS) -> DataFrame:
    """(keys..., num_words): tokens per chapter row; NULL for NULL text."""
    return chapters.select(*keys, token_count("text").alias("num_words"))


def mean_length(chapters: DataFrame) -> DataFrame:
    """One row, avg_chapter_length: the mean token count over rows with text."""
    return chapters.agg(F.avg(token_count("text")).alias("avg_chapter_length"))


def length_profile(chapters: DataFrame) -> DataFrame:
    """(book, chapter, num_words, avg_chapter_length): words by 1-based chapter ordinal per book.

    Word counts are taken before ranking, so only small columns move in the ranking shuffle. The
    ordinal is the rank of row_no within the book; the overall mean is a scalar subquery, so every
    row carries the same value without a join.
    """
    mean = mean_length(chapters).scalar()
    counted = chapters.select("book", "row_no", token_count("text").alias("num_words"))
    ranked = rank_within(counted, ["book"], "row_no", "chapter")
    return ranked.select(
        "book",
        F.col("chapter").cast("int").alias("chapter"),
        "num_words",
        mean.alias("avg_chapter_length"),
    )


def book_length_summary(chapters: DataFrame) -> DataFrame:
    """(book, chapters, words, avg_chapter_length, longest) per book."""
    n = token_count("text")
    return chapters.groupBy("book").agg(
        F.count(F.lit(1)).alias("chapters"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("words"),
        F.avg(n).alias("avg_chapter_length"),
        F.max(n).alias("longest"),
    )


def long_word_counts(
    chapters: DataFrame, longer_than: int = 13, keys: tuple[str, ...] = ("book", "chapter_id", "chapter_title")
) -> DataFrame:
    """(keys..., count): tokens longer than ``longer_than`` characters, summed over rows sharing keys.

    Long tokens are counted inside each row's token array, so no row per token is produced. Groups
    without long tokens are dropped after the (partial) aggregation: a filter on the per-row count
    would be pushed down and evaluate the token work twice.
    """
    per_row = F.when(F.col("text").isNull(), 0).otherwise(
        F.size(F.filter(tokens("text"), lambda t: F.length(t) > longer_than)))
    return (
        chapters.select(*keys, per_row.alias("n"))
        .groupBy(*keys)
        .agg(F.sum("n").cast("bigint").alias("count"))
        .filter(F.col("count") > 0)
    )


def long_words_in_order(counts: DataFrame) -> DataFrame:
    """Long-word counts of chapters with a numeric id, ordered by book then chapter number."""
    return (
        counts.withColumn("chapter_no", decimal_number("chapter_id"))
        .filter(F.col("chapter_no").isNotNull())
        .select("book", "chapter_id", "chapter_no", "chapter_title", "count")
        .orderBy("book", "chapter_no", "chapter_id", "chapter_title")
    )
