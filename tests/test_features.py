"""Feature columns and label attachment."""

import pytest

from quire.operators import features as feat

SCHEMA = "book string, row_no int, chapter_id string, chapter_title string, text string"
# Made-up chapter rows for the test.
ROWS = [
    ("b", 1, "1", "A", "The Ana met Bo and Ana ran. Bo, Ana's friend, stayed!"),
    ("b", 2, "2", "B", "Bo saw Bo unquestionably"),
    ("b", 3, "x", "C", "A banana for Bo. extraordinary,"),
]


def test_term_counts_whole_word(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    got = [(r.ana, r.bo) for r in feat.term_counts(rows, ("Ana", "Bo")).orderBy("row_no").collect()]
    assert got == [(3, 2), (0, 2), (0, 1)]


def test_term_boundaries_are_unicode(spark):
    text = "Maren Maren's Maren’s Maren-led Marenwood MAREN OldMaren éMaren Maren2 _Maren (Maren)"
    rows = spark.createDataFrame([("b", 1, "1", "t", text), ("b", 2, "1", "t", None)], SCHEMA)
    got = {r.row_no: r.maren for r in feat.term_counts(rows).collect()}
    assert got == {1: 5, 2: None}


def test_terms_are_literal(spark):
    rows = spark.createDataFrame([("b", 1, "1", "t", "a.b axb a.b")], SCHEMA)
    assert feat.term_counts(rows, ("a.b",)).first()["a.b"] == 2


def test_sentence_stats(spark):
    rows = spark.createDataFrame(ROWS + [("b", 4, "y", "D", "Wait..."), ("b", 5, "z", "E", None)], SCHEMA)
    got = {r.row_no: (r.word_count, r.sentence_count, r.avg_sentence_length) for r in feat.sentence_stats(rows).collect()}
    assert got[1] == (11, 3, pytest.approx(11 / 3))
    assert got[2] == (4, 1, 4.0)
    assert got[3] == (5, 2, 2.5)
    assert got[4] == (1, 4, 0.25)
    assert got[5] == (None, None, None)


def test_feature_table_has_null_int_label(spark):
    table = feat.feature_table(spark.createDataFrame(ROWS, SCHEMA))
    assert table.columns[-1] == "importance"
    assert dict(table.dtypes)["importance"] == "int"
    assert table.filter("importance IS NOT NULL").count() == 0


def test_attach_labels_drops_conflicts_and_undecided(spark):
    rows = spark.createDataFrame(
        [("b", 1, "1", "A", "x"), ("b", 2, "1", "A", "x"), ("b", 3, "2", "B", "y"), ("b", 4, "3", "C", "z"), ("b", 5, "x", "D", "w")],
        SCHEMA,
    )
    labels = spark.createDataFrame(
        [("b", "1", 1), ("b", "1", 1), ("b", "1", None), ("b", "2", 0), ("b", "2", 1), ("b", "3", None), ("b", "x ", 1)],
        "book string, chapter_id string, importance int",
    )
    out = feat.attach_labels(feat.feature_table(rows), labels)
    assert {(r.row_no, r.importance) for r in out.collect()} == {(1, 1), (2, 1)}
    assert out.columns == feat.feature_table(rows).columns
