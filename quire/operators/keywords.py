"""The words that set a chapter apart from the other chapters of its book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"\p{L}+"  # an unbroken run of letters


def chapter_keywords(chapters: DataFrame, k: int = 10) -> DataFrame:
    """(book, row_no, word, count, score): the ``k`` words of each chapter row with the highest scores.

    Words are runs of letters in lower case. A word scores its count in the row times the logarithm of how many rows
    the book has for each row that contains the word; rows without a text do not count. Words of all rows are no
    keywords. Ties for the last places go by the word.

    Each row counts its own words first, so words are shuffled once per row they occur in. The best ``k`` of a row are
    kept in every task that scores its words before they meet.
    """
    words = F.transform(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), F.lower)
    texts = chapters.filter("text is not null")
    counted = texts.select("book", "row_no", F.explode(words).alias("word")).groupBy("book", "row_no", "word").agg(
        F.count("*").alias("count"))
    rows = texts.groupBy("book").agg(F.count("*").alias("rows"))
    spread = counted.groupBy("book", "word").agg(F.count("*").alias("found")).join(rows, "book").filter("found < rows")
    scored = counted.join(spread, ["book", "word"]).select(
        "book", "row_no", "word", "count", (F.col("count") * F.log(F.col("rows") / F.col("found"))).alias("score"))
    best = Window.partitionBy("book", "row_no").orderBy(F.col("score").desc(), "word")
    return scored.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k).drop("place")
