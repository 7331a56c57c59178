"""Cutting ordered book lines into chapters.

Per book, lines are stripped of Unicode white space. A heading is a stripped line starting with
'chapter' in any case, white space and a digit. Each heading opens a chapter:

* ``seq``: the heading's 1-based ordinal in the book;
* ``chapter_id``: the stripped heading with every case-sensitive 'Chapter' removed, stripped again;
* ``chapter_title``: the next line, stripped, even if blank or a heading; '' at the end of the book;
* ``text``: the stripped lines after the heading up to the next heading, joined by single spaces.

Lines before the first heading are dropped and repeated ids stay separate chapters.

Lines are attached to chapters with a range join on line-number blocks rather than a window over
the whole book, so a very long book is spread over many tasks. Only the lines of one chapter meet
in one group, because a chapter's text is a single value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import is_heading, strip_unicode
from quire.operators.positions import block_of, rank_within
from quire.session import materialize

LINE_BLOCK = 4096


def segment_chapters(lines: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """(book, line_no, line) -> (book, seq, chapter_id, chapter_title, text)."""
    flagged = lines.select("book", "line_no", strip_unicode("line").alias("s"), is_heading("line").alias("is_head"))

    # One pass finds what is known of each block of lines: its headings, which are few, and its last line.
    heading = F.when(F.col("is_head"), F.struct("line_no", "s"))
    blocks = materialize(flagged.groupBy("book", block_of("line_no", block).alias("blk")).agg(
        F.collect_list(heading).alias("headings"), F.max("line_no").alias("last_line")))
    heads = materialize(rank_within(blocks.select("book", F.inline("headings")), ["book"], "line_no", "seq"))
    following = heads.select(
        "book", (F.col("seq") - 1).alias("seq"), F.col("line_no").alias("next_head"), F.col("s").alias("next_s")
    )
    last_lines = blocks.groupBy("book").agg(F.max("last_line").alias("last_line"))
    chapters = materialize(
        heads.join(following, ["book", "seq"], "left")
        .join(last_lines, "book")
        .select(
            "book",
            "seq",
            F.col("line_no").alias("head_line"),
            strip_unicode(F.replace(F.col("s"), F.lit("Chapter"), F.lit(""))).alias("chapter_id"),
            (F.col("line_no") + 1).alias("first"),
            F.coalesce(F.col("next_head") - 1, F.col("last_line")).alias("last"),
            "next_s",
        )
    )

    spans = chapters.filter(F.col("first") <= F.col("last")).select(
        "book",
        "seq",
        "first",
        "last",
        F.explode(F.sequence(block_of("first", block), block_of("last", block))).alias("blk"),
    )
    body = flagged.filter(~F.col("is_head")).select(
        "book", "line_no", "s", block_of("line_no", block).alias("blk")
    )
    placed = body.join(spans, ["book", "blk"]).filter(F.col("line_no").between(F.col("first"), F.col("last")))
    texts = (
        placed.groupBy("book", "seq")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "s"))).alias("parts"))
        .select(
            "book",
            "seq",
            F.array_join(F.transform("parts", lambda p: p["s"]), " ").alias("text"),
            F.col("parts")[0]["s"].alias("first_s"),
        )
    )
    return chapters.join(texts, ["book", "seq"], "left").select(
        "book",
        F.col("seq").cast("int").alias("seq"),
        "chapter_id",
        F.coalesce("first_s", "next_s", F.lit("")).alias("chapter_title"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
