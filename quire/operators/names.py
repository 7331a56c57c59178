"""Frequent names and the chapters they appear in.

Names are matched on raw tokens: a capitalised non-stopword token ('Maren,' and 'MAREN' are not
'Maren'). The vocabulary of frequent names feeds the mention, anchor and pair operators; it is small
relative to the text, so it is counted once. Only tokens that look like names become rows for the joins
with it; a vocabulary of other words is passed with ``names_only=False``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import STOPWORDS, clean_token, is_name_token, tokens
from quire.operators.positions import running_total
from quire.session import broadcast_small, materialize, save_compact

CHAPTER_KEYS = ("book", "row_no")

# Anchors added up together, the most cells (anchors times words) of one such array, and the chapters that one task adds up.
_BLOCK, _CELLS, _ROWS = 256, 1 << 23, 1 << 16


def _name_tokens(chapters: DataFrame, keys: tuple[str, ...], stopwords) -> DataFrame:
    kept = F.filter(tokens("text"), lambda w: is_name_token(w, stopwords))
    return chapters.select(*keys, F.explode(kept).alias("word"))


def frequent_names(chapters: DataFrame, above: int = 100, stopwords=STOPWORDS) -> DataFrame:
    """(word, count): name tokens seen more than ``above`` times over all rows.

    Tokens are filtered inside each row's array before exploding, and the count is aggregated map-side
    first, so a very common name costs one partial row per task.
    """
    return (
        _name_tokens(chapters, (), stopwords)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > above)
    )


def frequent_names_per_book(chapters: DataFrame, above: int = 100, stopwords=STOPWORDS) -> DataFrame:
    """(book, word, count): name tokens seen more than ``above`` times within each book."""
    return (
        _name_tokens(chapters, ("book",), stopwords)
        .groupBy("book", "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > above)
    )


def vocabulary(names: DataFrame) -> DataFrame:
    """The words of a name table, for the joins that look for them.

    The words feed semi-joins (and joins followed by a distinct), so repeated words need no
    de-duplicating shuffle first.
    """
    return names.select("word")


def count_vocabulary_words(
    words: DataFrame, names: DataFrame, keys: tuple[str, ...], vocab: DataFrame | None = None
) -> DataFrame:
    """Count rows of ``words`` (keys..., word) whose word is in the vocabulary, per (keys..., word).

    ``vocab`` is the result of :func:`vocabulary` when the caller already has it.
    """
    vocab = vocabulary(names) if vocab is None else vocab
    return words.join(vocab, "word", "left_semi").groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def candidates(words: Column, names_only: bool = True) -> Column:
    """The words of an array that a vocabulary can hold: name tokens, or all words."""
    return F.filter(words, lambda w: is_name_token(w, ())) if names_only else words


def name_mentions(
    chapters: DataFrame, names: DataFrame, keys: tuple[str, ...] = CHAPTER_KEYS, names_only: bool = True
) -> DataFrame:
    """(keys..., word, mentions): raw tokens equal to each vocabulary word, per chapter row."""
    words = chapters.select(*keys, F.explode(candidates(tokens("text"), names_only)).alias("word"))
    return count_vocabulary_words(words, names, keys).withColumnRenamed("count", "mentions")


def anchor_mentions(
    chapters: DataFrame, names: DataFrame, anchor: str = "Maren", names_only: bool = True
) -> DataFrame:
    """(word, count): vocabulary words in rows whose lower-cased text contains the anchor.

    Tokens lose every character outside [A-Za-z0-9_] before matching; the anchor itself is excluded.
    """
    rows = chapters.filter(F.lower("text").contains(anchor.lower()))
    cleaned = candidates(F.transform(tokens("text"), clean_token), names_only)
    words = rows.select(F.explode(cleaned).alias("word")).filter(F.col("word") != F.lit(anchor))
    return count_vocabulary_words(words, names, ())


def anchor_mentions_all(
    chapters: DataFrame, names: DataFrame, keys: tuple[str, ...] = CHAPTER_KEYS, names_only: bool = True
) -> DataFrame:
    """(anchor, word, count): :func:`anchor_mentions` for every vocabulary word taken as anchor.

    A lower-cased anchor ([a-z]+) can only occur inside a maximal run of [a-z] in the lower-cased text.
    The distinct runs of the whole corpus are matched once against the vocabulary by their substrings
    (an equi-join), giving the anchors each run contains; rows then inherit the anchors of their runs.

    A row has as many combinations of anchor and word as the product of both numbers, so combinations never become
    rows: each task adds up those of a block of anchors in an array, and only the sums leave it.
    """
    # The distinct lengths of the vocabulary words: at most the length of the longest word.
    lengths = sorted(r[0] for r in names.select(F.length("word")).distinct().collect() if r[0])
    if not lengths:
        return chapters.sparkSession.createDataFrame([], "anchor string, word string, count bigint")
    vocab = running_total(vocabulary(names).filter("word is not null").distinct().withColumn("_one", F.lit(1)), ["word"], "_one", "id")
    vocab = materialize(vocab.select("word", F.col("id").cast("int").alias("id")))
    size = vocab.count()
    vocab = broadcast_small(vocab)

    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]+"), 0))
    # Each row's runs, kept because they are needed twice: to find all runs there are, and the rows of those that count.
    kept = save_compact(chapters.select(*keys, F.filter(found, lambda run: F.length(run) >= lengths[0]).alias("runs")), "letter_runs")
    row_runs = kept.select(*keys, F.explode("runs").alias("run"))
    # Every substring of a run that is as long as some vocabulary word, beside the run's number, so a long
    # run is not copied for each of its letters.
    runs = materialize(row_runs.select("run").distinct().withColumn("number", F.monotonically_increasing_id()))
    sized = runs.select("number", "run", F.explode(F.array(*map(F.lit, lengths))).alias("n")).filter(F.length("run") >= F.col("n"))
    places = F.sequence(F.lit(1), F.length("run") - F.col("n") + 1)
    subs = sized.select("number", F.explode(F.transform(places, lambda at: F.substring("run", at, F.col("n")))).alias("sub"))
    inside = subs.join(vocab.select(F.lower("word").alias("sub"), "id"), "sub").select("number", "id").distinct()
    run_anchors = broadcast_small(materialize(runs.join(inside, "number").select("run", "id")))

    block = max(1, min(_BLOCK, _CELLS // size))
    row_anchors = row_runs.join(run_anchors, "run").groupBy(*keys, F.expr(f"id div {block}").alias("block")).agg(
        F.collect_set("id").alias("anchors"))
    cleaned = candidates(F.transform(tokens("text"), clean_token), names_only)
    words = chapters.select(*keys, F.explode(cleaned).alias("word")).join(vocab, "word")
    counted = words.groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("n"))
    row_words = counted.groupBy(*keys).agg(F.collect_list(F.struct("id", "n")).alias("words"))
    part = F.pmod(F.xxhash64(*keys), F.lit(1 + kept.count() // _ROWS))
    both = row_anchors.join(row_words, list(keys)).select(
        "block", part.alias("part"), "anchors", F.col("words.id").alias("words"), F.col("words.n").alias("counts"))
    sums = both.groupBy("block", "part").applyInArrow(_block_sums(block, size), "anchor int, word int, count bigint")
    total = sums.groupBy("anchor", "word").agg(F.sum("count").alias("count"))
    return (
        total.withColumnRenamed("word", "other")
        .join(vocab.select(F.col("id").alias("anchor"), F.col("word").alias("name")), "anchor")
        .join(vocab.select(F.col("id").alias("other"), "word"), "other")
        .select(F.col("name").alias("anchor"), "word", "count")
    )


def _block_sums(block: int, size: int):
    """A function that adds up, over the chapters of a group, the counts of all words beside each anchor of one block."""

    def add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = key[0].as_py() * block
        sums = np.zeros((block, size), np.int64)
        for batch in batches:
            anchors, words, counts = (batch.column(batch.schema.get_field_index(c)) for c in ("anchors", "words", "counts"))
            for a, w, n in zip(anchors, words, counts):
                at = a.values.to_numpy() - first
                sums[at[:, None], w.values.to_numpy()] += n.values.to_numpy()
        own = np.arange(min(block, size - first))
        sums[own, own + first] = 0  # an anchor does not count beside itself
        anchor, word = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array((anchor + first).astype(np.int32)), pa.array(word.astype(np.int32)), pa.array(sums[anchor, word])],
            names=["anchor", "word", "count"])

    return add_up
