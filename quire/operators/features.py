"""Per-chapter features for classification: name counts, sentence statistics and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import sentence_count, token_count, whole_word_count

# The six main characters whose whole-word mentions are model features, in feature order.
DEFAULT_TERMS = ("Maren", "Tobin", "Ysolt", "Corvane", "Skarn", "Hadrek")

ROW_COLUMNS = ("book", "row_no", "chapter_id", "chapter_title")
STAT_COLUMNS = ("word_count", "sentence_count", "avg_sentence_length")


def term_columns(terms=DEFAULT_TERMS) -> list:
    """One int column per term, named by the term in lower case."""
    return [whole_word_count("text", t).alias(t.lower()) for t in terms]


def stat_columns() -> list:
    words, sentences = token_count("text"), sentence_count("text")
    return [
        words.alias("word_count"),
        sentences.alias("sentence_count"),
        (words / sentences).alias("avg_sentence_length"),
    ]


def term_counts(chapters: DataFrame, terms=DEFAULT_TERMS, keys: tuple[str, ...] = ROW_COLUMNS) -> DataFrame:
    """(keys..., one count per term): whole-word, case-sensitive mentions, in a single projection."""
    return chapters.select(*keys, *term_columns(terms))


def sentence_stats(chapters: DataFrame, keys: tuple[str, ...] = ROW_COLUMNS) -> DataFrame:
    """(keys..., word_count, sentence_count, avg_sentence_length); NULL for NULL text."""
    return chapters.select(*keys, *stat_columns())


def chapter_features(chapters: DataFrame, terms=DEFAULT_TERMS, keys: tuple[str, ...] = ROW_COLUMNS) -> DataFrame:
    """(keys..., term counts, word_count, sentence_count, avg_sentence_length)."""
    return chapters.select(*keys, *term_columns(terms), *stat_columns())


def feature_table(chapters: DataFrame, terms=DEFAULT_TERMS, label: str = "importance") -> DataFrame:
    """Chapter features plus an all-NULL int label column, ready for hand labelling."""
    return chapter_features(chapters, terms).withColumn(label, F.lit(None).cast("int"))


def agreed_labels(labels: DataFrame, on=("book", "chapter_id"), label: str = "importance") -> DataFrame:
    """One row per key whose non-NULL labels all agree; conflicting or undecided keys are dropped."""
    return (
        labels.filter(F.col(label).isNotNull())
        .groupBy(*on)
        .agg(F.min(label).alias("_lo"), F.max(label).alias("_hi"))
        .filter(F.col("_lo") == F.col("_hi"))
        .select(*on, F.col("_lo").alias(label))
    )


def attach_labels(
    features: DataFrame, labels: DataFrame, on=("book", "chapter_id"), label: str = "importance"
) -> DataFrame:
    """Features of chapters with one agreed label, the label filled in; keys match exactly."""
    cols = [c for c in features.columns if c != label]
    joined = features.drop(label).join(agreed_labels(labels, on, label), list(on))
    return joined.select(*cols, label)


def features_with_labels(chapters: DataFrame, labels: DataFrame, label: str = "importance") -> DataFrame:
    """Features of every chapter, with its agreed label or NULL."""
    features = feature_table(chapters, label=label).drop(label)
    return features.join(agreed_labels(labels, label=label), ["book", "chapter_id"], "left").select(*features.columns, label)


def labelled_chapter_features(chapters: DataFrame, labels: DataFrame, label: str = "importance") -> DataFrame:
    """Features of the chapters with one agreed label; texts without a label are never counted."""
    return chapter_features(attach_labels(chapters, labels, label=label), keys=(*ROW_COLUMNS, label)).select(
        *ROW_COLUMNS, *(t.lower() for t in DEFAULT_TERMS), *STAT_COLUMNS, label
    )
