"""Hand-worked cases for the text operators, including both sides of every threshold."""

import collections
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quire.operators import lengths, names, pairs

# Made-up chapter rows for the test.
ROWS = [
    ("b", 1, "1", "A", "The Ana met Bo and Ana ran. Bo, Ana's friend, stayed!"),
    ("b", 2, "2", "B", "Bo saw Bo unquestionably"),
    ("b", 3, "x", "C", "A banana for Bo. extraordinary,"),
]
SCHEMA = "book string, row_no int, chapter_id string, chapter_title string, text string"


@pytest.fixture()
def chapters(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture()
def vocab(spark):
    return spark.createDataFrame([("Ana", 2), ("Bo", 3)], "word string, count bigint")


def as_set(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_frequent_names_threshold_is_strict(chapters):
    assert as_set(names.frequent_names(chapters, above=1), "word", "count") == {("Bo", 3), ("Ana", 2)}
    assert as_set(names.frequent_names(chapters, above=2), "word", "count") == {("Bo", 3)}


def test_frequent_names_per_book(spark, chapters):
    more = chapters.union(spark.createDataFrame([("c", 1, "1", "A", "Bo Bo")], SCHEMA))
    got = as_set(names.frequent_names_per_book(more, above=1), "book", "word", "count")
    assert got == {("b", "Bo", 3), ("b", "Ana", 2), ("c", "Bo", 2)}


def test_names_ignore_punctuation_case_and_stopwords(spark):
    rows = spark.createDataFrame([("b", 1, "1", "t", "Maren, MAREN Maren's The The Maren Maren")], SCHEMA)
    assert as_set(names.frequent_names(rows, above=0), "word", "count") == {("Maren", 2)}


def test_lengths_and_mean(chapters):
    assert [r.num_words for r in lengths.chapter_lengths(chapters).orderBy("row_no").collect()] == [11, 4, 5]
    assert lengths.mean_length(chapters).first()[0] == pytest.approx(20 / 3)


def test_token_rules(spark):
    rows = spark.createDataFrame(
        [("b", 1, "1", "t", ""), ("b", 2, "1", "t", " a b "), ("b", 3, "1", "t", None), ("b", 4, "1", "t", "a b\x0bc")],
        SCHEMA,
    )
    got = {r.row_no: r.num_words for r in lengths.chapter_lengths(rows).collect()}
    assert got == {1: 1, 2: 4, 3: None, 4: 2}
    assert lengths.mean_length(rows).first()[0] == pytest.approx((1 + 4 + 2) / 3)


def test_length_profile_ranks_row_numbers_per_book(spark):
    rows = spark.createDataFrame(
        [("b", 10, "1", "t", "a b"), ("b", 3, "1", "t", "a"), ("c", 7, "1", "t", None)], SCHEMA
    )
    got = as_set(lengths.length_profile(rows), "book", "chapter", "num_words", "avg_chapter_length")
    assert got == {("b", 1, 1, 1.5), ("b", 2, 2, 1.5), ("c", 1, None, 1.5)}


def test_book_length_summary(spark):
    rows = spark.createDataFrame(
        [("b", 1, "1", "t", "a b"), ("b", 2, "1", "t", "a"), ("c", 1, "1", "t", None)], SCHEMA
    )
    got = as_set(lengths.book_length_summary(rows), "book", "chapters", "words", "avg_chapter_length", "longest")
    assert got == {("b", 2, 3, 1.5, 2), ("c", 1, 0, None, None)}


def test_anchor_mentions_substring_and_cleaning(chapters, vocab):
    assert as_set(names.anchor_mentions(chapters, vocab, "Ana"), "word", "count") == {("Bo", 3)}


def test_anchor_mentions_all_matches_single_anchor(spark, chapters, vocab):
    every = as_set(names.anchor_mentions_all(chapters, vocab), "anchor", "word", "count")
    single = set()
    for anchor in ("Ana", "Bo"):
        single |= {(anchor, w, c) for w, c in as_set(names.anchor_mentions(chapters, vocab, anchor), "word", "count")}
    assert every == single


def test_name_mentions(chapters, vocab):
    got = as_set(names.name_mentions(chapters, vocab), "row_no", "word", "mentions")
    assert got == {(1, "Ana", 2), (1, "Bo", 1), (2, "Bo", 2)}


def test_long_words(chapters, spark):
    counts = lengths.long_word_counts(chapters)
    assert as_set(counts, "chapter_id", "chapter_title", "count") == {("2", "B", 1), ("x", "C", 1)}
    ordered = lengths.long_words_in_order(counts)
    assert [(r.chapter_id, r.chapter_no, r["count"]) for r in ordered.collect()] == [("2", 2.0, 1)]


def test_long_words_threshold_and_merge(spark):
    rows = spark.createDataFrame(
        [("b", 1, "07", "t", "abcdefghijklm abcdefghijklmn"), ("b", 2, "07", "t", "abcdefghijklmn,"),
         ("b", 3, "4.0", "t", "ábcdefghijklmn"), ("b", 4, "IV", "t", "abcdefghijklmnop"), ("b", 5, None, None, None)],
        SCHEMA,
    )
    counts = lengths.long_word_counts(rows)
    assert as_set(counts, "chapter_id", "count") == {("07", 2), ("4.0", 1), ("IV", 1)}
    ordered = [(r.chapter_id, r.chapter_no) for r in lengths.long_words_in_order(counts).collect()]
    assert ordered == [("4.0", 4.0), ("07", 7.0)]


def test_proximity_pairs_bound_direction_and_self_pairs(chapters, vocab):
    got = as_set(pairs.proximity_pairs(chapters, vocab, distance=2), "char1", "char2", "count")
    assert got == {("Ana", "Bo", 1), ("Bo", "Ana", 1), ("Bo", "Bo", 1)}


def test_top_pairs_label_and_limit(spark):
    counted = spark.createDataFrame(
        [("A", "B", 5), ("B", "A", 3), ("A", "A", 3), ("C", "A", 1)], "char1 string, char2 string, count bigint"
    )
    got = [(r.pair, r["count"]) for r in pairs.top_pairs(counted, 3).collect()]
    assert got == [("A - B", 5), ("A - A", 3), ("B - A", 3)]


def test_top_pairs_per_book(spark):
    counted = spark.createDataFrame(
        [("x", "A", "B", 5), ("x", "B", "A", 3), ("y", "A", "A", 1)], "book string, char1 string, char2 string, count bigint"
    )
    got = as_set(pairs.top_pairs_per_book(counted, 1), "book", "pair", "count")
    assert got == {("x", "A - B", 5), ("y", "A - A", 1)}


def test_no_vocabulary_no_pairs(spark, chapters):
    empty = spark.createDataFrame([], "word string, count bigint")
    assert pairs.proximity_pairs(chapters, empty).count() == 0
    assert names.anchor_mentions_all(chapters, empty).count() == 0


def test_spread_keeps_rows(spark, chapters):
    from quire.sources.tables import spread

    assert sorted(spread(chapters.coalesce(1)).select(F.col("row_no")).toPandas().row_no) == [1, 2, 3]


def naive_pairs(texts, vocab, distance):
    counts = {}
    for text in texts:
        toks = re.split(r"[ \t\n\x0b\f\r]+", text)
        hits = [(i, w) for i, w in enumerate(toks) if w in vocab]
        for i, a in hits:
            for j, b in hits:
                if 0 < j - i <= distance:
                    counts[(a, b)] = counts.get((a, b), 0) + 1
    return counts



@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.lists(st.sampled_from(["Ana", "Bo", "Cy", "x", "", "Ana,"]), max_size=40), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_pairs_equal_naive_self_join(spark, docs, distance):
    texts = [" ".join(d) for d in docs]
    rows = spark.createDataFrame([("b", i, "1", "t", t) for i, t in enumerate(texts)], SCHEMA)
    vocab = spark.createDataFrame([("Ana", 1), ("Bo", 1)], "word string, count bigint")
    got = {(r.char1, r.char2): r["count"] for r in pairs.proximity_pairs(rows, vocab, distance).collect()}
    assert got == naive_pairs(texts, {"Ana", "Bo"}, distance)


def test_name_test_does_not_accept_trailing_line_separators(spark):
    rows = spark.createDataFrame([("b", 1, "1", "t", "Maren  Maren\u0085 Maren Tobin ")], SCHEMA)
    assert as_set(names.frequent_names(rows, above=0), "word", "count") == {("Maren", 1)}


def test_repeated_vocabulary_words_change_nothing(spark, chapters, vocab):
    doubled = vocab.union(vocab)
    for op in (
        lambda v: names.name_mentions(chapters, v),
        lambda v: names.anchor_mentions(chapters, v, "Ana"),
        lambda v: names.anchor_mentions_all(chapters, v),
        lambda v: pairs.proximity_pairs(chapters, v, distance=2),
    ):
        assert sorted(map(tuple, op(doubled).collect())) == sorted(map(tuple, op(vocab).collect()))


def test_anchors_of_many_names_are_added_up_in_blocks(spark):
    """More names than one block holds, in rows whose combinations would outnumber the words by far."""
    known = ["N" + chr(97 + i // 26) + chr(97 + i % 26) + "x" for i in range(300)]
    rows = [("b", i, " ".join(w for j, w in enumerate(known) if (i * j) % 7 < 3)) for i in range(12)] + [("b", 3, "Naax Naax"), (None, 1, "Naax Nabx")]
    chapters = spark.createDataFrame(rows, "book string, row_no int, text string")
    got = names.anchor_mentions_all(chapters, spark.createDataFrame([(w,) for w in known], "word string"))
    assert "FlatMapGroupsInArrow" in got._jdf.queryExecution().toString()
    texts = collections.defaultdict(collections.Counter)
    for book, row_no, text in rows:
        if book:
            texts[row_no].update(text.split())
    expected = collections.Counter()
    for words in texts.values():
        expected.update({(a, w): n for a in words for w, n in words.items() if a != w})
    assert {(r.anchor, r.word): r["count"] for r in got.collect()} == expected
