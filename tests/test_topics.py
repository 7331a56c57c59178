"""Topics of chapters: shares, marking words, and groups of books that share no words."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from quire.operators import topics
from quire.plans import chapter_jobs


def test_chapters_of_groups_without_common_words_have_their_own_topics(spark, data_dir):
    chapters = spark.read.parquet(os.path.join(data_dir, "sf0.1", "chapter_texts.parquet"))
    group = F.pmod(F.xxhash64("book"), F.lit(4))
    letter = F.element_at(F.array(*map(F.lit, "wxyz")), (group + 1).cast("int"))
    renamed = chapters.withColumn("text", F.regexp_replace("text", F.lit(r"(\p{L}+)"), F.concat(F.lit("$1qq"), letter)))
    shares, _ = topics.chapter_topics(renamed)
    largest = shares.groupBy("book", "row_no").agg(F.max_by("topic", "share").alias("topic")).select("topic", group.alias("group")).collect()
    members = collections.defaultdict(collections.Counter)
    for r in largest:
        members[r.topic][r.group] += 1
    assert sum(max(m.values()) for m in members.values()) >= 0.9 * len(largest)


def test_shares_sum_to_one_and_words_are_saved(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    got = collections.defaultdict(dict)
    for r in chapter_jobs.chapter_topics(spark, folder, 4, scratch).collect():
        got[r.book, r.row_no][r.topic] = r.share
    texts = spark.read.parquet(f"{folder}/chapter_texts.parquet").filter(F.col("text").rlike(r"\p{L}")).select("book", "row_no").collect()
    assert got.keys() == set(map(tuple, texts))
    assert all(s.keys() == {0, 1, 2, 3} and sum(s.values()) == pytest.approx(1) and min(s.values()) >= 0 for s in got.values())
    words = spark.read.parquet(f"{scratch}/topic_words").collect()
    assert {(r.topic, r.place) for r in words} == {(t, p) for t in range(4) for p in range(1, 11)}
    assert not {r.word for r in words} & {"the", "and", "he"}


def test_topics_without_words(spark):
    empty = spark.createDataFrame([("b", 1, None), ("b", 2, "12 the")], "book string, row_no int, text string")
    shares, words = topics.chapter_topics(empty)
    assert shares.count() == 0 and words.count() == 0


def test_only_sums_of_words_are_shuffled(spark):
    # Made-up chapters: those of one book have words of their own.
    rows = [(f"b{n % 3}", n, " ".join(f"{'xyz'[n % 3]}{chr(97 + (n * i) % 26)}" for i in range(60))) for n in range(300)]
    tracker, context = spark.sparkContext.statusTracker(), spark.sparkContext
    context.setJobGroup("topics", "topics of a few chapters")
    try:
        shares, _ = topics.chapter_topics(spark.createDataFrame(rows, "book string, row_no int, text string"), 3, 20)
        got = shares.groupBy("book", "row_no").agg(F.max_by("topic", "share").alias("topic")).select("book", "topic").distinct().collect()
        stages = {stage for job in tracker.getJobIdsForGroup("topics") for stage in tracker.getJobInfo(job).stageIds}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(got) == len({r.topic for r in got}) == 3
    assert len(stages) < 150
