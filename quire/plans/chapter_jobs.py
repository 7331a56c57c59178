"""Jobs over the chapter table (chapter_texts): names, lengths, long words, pairs and features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import features as feat
from quire.operators import keywords, lengths, names, networks, pairs, topics
from quire.session import broadcast_small, materialize, work_path
from quire.sources.csv_files import read_csv, write_csv, write_sorted_csv
from quire.sources.tables import read_table, spread

ANCHOR = "Maren"

log = logging.getLogger("quire")


def chapters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chapter rows, spread over the cluster for the text work."""
    return spread(read_table(spark, base_dir, "chapter_texts"))


def name_vocabulary(rows: DataFrame, above: int = 100) -> DataFrame:
    """Frequent names over ``rows``, computed once and kept for the joins that reuse it."""
    return materialize(names.frequent_names(rows, above))


def frequent_names(spark: SparkSession, base_dir: str, above: int = 100) -> DataFrame:
    """Capitalised non-stopword tokens used more than ``above`` times over all chapter rows."""
    return names.frequent_names(chapters(spark, base_dir), above)


def frequent_names_per_book(spark: SparkSession, base_dir: str, above: int = 100) -> DataFrame:
    """Capitalised non-stopword tokens used more than ``above`` times within each book."""
    return names.frequent_names_per_book(chapters(spark, base_dir), above)


def name_mentions_by_chapter(spark: SparkSession, base_dir: str, above: int = 100) -> DataFrame:
    """Raw mentions of each frequent name in each chapter row, as (book, row_no, word, mentions)."""
    rows = chapters(spark, base_dir)
    return names.name_mentions(rows, name_vocabulary(rows, above))


def anchor_mentions(spark: SparkSession, base_dir: str, anchor: str = ANCHOR, above: int = 100) -> DataFrame:
    """Frequent names mentioned in chapters whose text contains the anchor, with counts."""
    rows = chapters(spark, base_dir)
    return names.anchor_mentions(rows, name_vocabulary(rows, above), anchor)


def anchor_mentions_all_names(spark: SparkSession, base_dir: str, above: int = 100) -> DataFrame:
    """For every frequent name as anchor, the other frequent names in chapters containing it."""
    rows = chapters(spark, base_dir)
    return names.anchor_mentions_all(rows, name_vocabulary(rows, above))


def chapter_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens per chapter row."""
    return lengths.chapter_lengths(chapters(spark, base_dir))


def mean_chapter_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: the mean tokens per chapter row."""
    return lengths.mean_length(chapters(spark, base_dir))


def chapter_length_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words per chapter by chapter ordinal within each book, beside the overall mean."""
    return lengths.length_profile(chapters(spark, base_dir))


def book_length_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per book: chapter rows, total words, mean and longest chapter."""
    return lengths.book_length_summary(chapters(spark, base_dir))


def long_word_counts(spark: SparkSession, base_dir: str, longer_than: int = 13) -> DataFrame:
    """Tokens longer than ``longer_than`` characters per (book, chapter_id, chapter_title)."""
    return lengths.long_word_counts(chapters(spark, base_dir), longer_than)


def long_words_in_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-word counts of numbered chapters, in book and chapter-number order."""
    return lengths.long_words_in_order(lengths.long_word_counts(chapters(spark, base_dir)))


def proximity_pairs(spark: SparkSession, base_dir: str, distance: int = 50, above: int = 100) -> DataFrame:
    """Ordered pairs of frequent-name mentions at most ``distance`` tokens apart in a chapter row."""
    rows = chapters(spark, base_dir)
    return pairs.proximity_pairs(rows, name_vocabulary(rows, above), distance)


def top_pairs(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent ordered name pairs, labelled 'A - B'."""
    return pairs.top_pairs(proximity_pairs(spark, base_dir), n)


def top_pairs_per_book(
    spark: SparkSession, base_dir: str, n: int = 20, distance: int = 50, above: int = 100
) -> DataFrame:
    """The ``n`` most frequent ordered name pairs within each book (corpus-wide vocabulary)."""
    rows = chapters(spark, base_dir)
    counted = pairs.proximity_pairs(rows, name_vocabulary(rows, above), distance, by=("book",))
    return pairs.top_pairs_per_book(counted, n)


def character_rank(spark: SparkSession, base_dir: str, distance: int = 50, above: int = 100) -> DataFrame:
    """Each book's frequent names by their place in the network of names that occur near each other."""
    rows = chapters(spark, base_dir)
    vocabulary = broadcast_small(name_vocabulary(rows, above))
    # With each book in one place, its mentions, pairs and links are all counted there.
    counted = pairs.proximity_pairs(rows.repartition("book"), vocabulary, distance, by=("book",))
    return networks.rank_nodes(networks.name_links(counted))


def chapter_keywords(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that most set each chapter apart from the other chapters of its book."""
    return keywords.chapter_keywords(chapters(spark, base_dir), k)


def chapter_topics(spark: SparkSession, base_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Each topic's share in every chapter; the topics' ten most probable words are saved as the table ``topic_words``."""
    shares, words = topics.chapter_topics(chapters(spark, base_dir), k)
    words.write.mode("overwrite").parquet(f"{out_dir or work_path(spark, 'chapter_topics')}/topic_words")
    return shares


def term_counts(spark: SparkSession, base_dir: str, terms=feat.DEFAULT_TERMS) -> DataFrame:
    """Whole-word counts of each main character per chapter row, one column per name."""
    return feat.term_counts(chapters(spark, base_dir), terms)


def sentence_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count, sentence count and mean sentence length per chapter row."""
    return feat.sentence_stats(chapters(spark, base_dir))


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-chapter features with an empty importance label, ready for hand labelling."""
    return feat.feature_table(chapters(spark, base_dir))


def attach_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chapter features of chapters with one agreed hand label, the label filled in."""
    labels = read_table(spark, base_dir, "chapter_labels")
    return feat.labelled_chapter_features(chapters(spark, base_dir), labels)


# Reports: the same results saved as CSV for people and for later jobs.


def frequent_names_report(spark: SparkSession, base_dir: str, out_dir: str | None = None, above: int = 100) -> DataFrame:
    """Save the frequent names as CSV (word,count; most frequent first), replacing an earlier report."""
    out = out_dir or work_path(spark, "frequent_names_report")
    result = name_vocabulary(chapters(spark, base_dir), above)
    write_sorted_csv(result, out, [F.col("count").desc(), "word"], mode="overwrite")
    return read_csv(spark, out, schema="word string, count bigint")


def chapter_length_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save tokens per chapter as CSV to a new path (failing if it exists) and report the mean length.

    The mean is taken from the saved file and logged.
    """
    out = out_dir or work_path(spark, "chapter_length_report")
    rows = chapters(spark, base_dir)
    write_csv(lengths.chapter_lengths(rows), out, mode="errorifexists")
    saved = read_csv(
        spark, out, schema="book string, row_no int, chapter_id string, chapter_title string, num_words int"
    )
    log.info("mean chapter length: %s", saved.agg(F.avg("num_words")).first()[0])
    return saved


def anchor_names_report(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, anchor: str = ANCHOR, above: int = 100
) -> DataFrame:
    """Save the frequent names mentioned in chapters containing the anchor (most frequent first)."""
    out = out_dir or work_path(spark, "anchor_names_report")
    rows = chapters(spark, base_dir)
    result = names.anchor_mentions(rows, name_vocabulary(rows, above), anchor)
    write_sorted_csv(result, out, [F.col("count").desc(), "word"], mode="overwrite")
    return read_csv(spark, out, schema="word string, count bigint")


def long_words_report(spark: SparkSession, base_dir: str, out_dir: str | None = None, longer_than: int = 13) -> DataFrame:
    """Save long-word counts per chapter as CSV, highest first, replacing earlier output."""
    out = out_dir or work_path(spark, "long_words_report")
    result = lengths.long_word_counts(chapters(spark, base_dir), longer_than)
    write_sorted_csv(result, out, [F.col("count").desc(), "book", "chapter_id", "chapter_title"], mode="overwrite")
    return read_csv(spark, out, schema="book string, chapter_id string, chapter_title string, count bigint")


def name_pairs_report(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, above: int = 100, distance: int = 50
) -> DataFrame:
    """Save ordered name-pair counts as CSV (char1,char2,count; highest first).

    The vocabulary is computed once, kept, and reused by the pair search.
    """
    out = out_dir or work_path(spark, "name_pairs_report")
    rows = chapters(spark, base_dir)
    result = pairs.proximity_pairs(rows, name_vocabulary(rows, above), distance)
    write_sorted_csv(result, out, [F.col("count").desc(), "char1", "char2"], mode="overwrite")
    return read_csv(spark, out, schema="char1 string, char2 string, count bigint")


FEATURE_SCHEMA = (
    "book string, row_no int, chapter_id string, chapter_title string, maren int, tobin int, ysolt int, "
    "corvane int, skarn int, hadrek int, word_count int, sentence_count int, avg_sentence_length double, "
    "importance int"
)


def chapter_feature_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the feature table as CSV with an empty importance field for hand labelling.

    NULL is written as an empty field and an empty string as "", so reading the file back with the
    default NULL marker (an unquoted empty field reads as the marker) keeps them apart.
    """
    out = out_dir or work_path(spark, "chapter_feature_export")
    write_csv(feat.feature_table(chapters(spark, base_dir)), out, mode="overwrite", null_value="")
    return read_csv(spark, out, schema=FEATURE_SCHEMA)
