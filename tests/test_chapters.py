"""Chapter segmentation, checked by hand and against a direct line-by-line implementation."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quire.operators.chapters import segment_chapters
from quire.operators.positions import rank_within

HEADING = re.compile(r"^chapter\s+\d", re.IGNORECASE)
WHITE = "".join(chr(c) for c in range(0x3000 + 1) if chr(c).isspace() and not 0x1C <= c <= 0x1F)


def strip(s):
    return s.strip(WHITE)


def segment_directly(lines):
    """Chapters of one book as the slices between neighbouring heading lines."""
    clean = [strip(line) for line in lines]
    headings = [n for n, line in enumerate(clean) if HEADING.match(line)]
    return [
        (seq, strip(clean[at].replace("Chapter", "")), "".join(clean[at + 1 : at + 2]), " ".join(clean[at + 1 : end]))
        for seq, (at, end) in enumerate(zip(headings, [*headings[1:], len(clean)]), start=1)
    ]


def run(spark, books, block=4096):
    rows = [(book, n + 1, line) for book, lines in books.items() for n, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "book string, line_no bigint, line string")
    got = segment_chapters(df, block=block).orderBy("book", "seq").collect()
    return {book: [(r.seq, r.chapter_id, r.chapter_title, r.text) for r in got if r.book == book] for book in books}


def test_hand_worked_book(spark):
    lines = ["Preface", "Chapter 1", "THE GATE", "Ana met Bo.", "", "\t Bo left.  ",
             "CHAPTER 2", "", "Rain.", "Chapter 3 Coda", "Chapter 1"]
    assert run(spark, {"b": lines})["b"] == [
        (1, "1", "THE GATE", "THE GATE Ana met Bo.  Bo left."),
        (2, "CHAPTER 2", "", " Rain."),
        (3, "3 Coda", "Chapter 1", ""),
        (4, "1", "", ""),
    ]


def test_heading_variants_and_books_without_headings(spark):
    lines = ["  Chapter\t7: Title\r", "Body text ", "chapter 8.", "Chapter Two", "Chapter 9x"]
    got = run(spark, {"b": lines, "none": ["just", "prose"]})
    assert got["none"] == []
    assert got["b"] == [
        (1, "7: Title", "Body text", "Body text"),
        (2, "chapter 8.", "Chapter Two", "Chapter Two"),
        (3, "9x", "", ""),
    ]


line = st.one_of(
    st.sampled_from(["Chapter 1", "CHAPTER 2 x", "chapter\t3", " Chapter 4 ", "Chapter One", "", "  ", " "]),
    st.text(alphabet="ab C\t", max_size=6),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.sampled_from(["x", "y", "z"]), st.lists(line, max_size=30), max_size=3))
def test_matches_direct_segmentation_across_blocks(spark, books):
    got = run(spark, books, block=3)
    assert got == {book: segment_directly(lines) for book, lines in books.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 200)), unique=True, max_size=60))
def test_rank_within_blocks_equals_row_number(spark, keys):
    df = spark.createDataFrame(keys or [("a", 0)], "g string, o int")
    got = {(r.g, r.o): r.pos for r in rank_within(df, ["g"], "o", "pos", block=4).collect()}
    for g in {k for k, _ in (keys or [("a", 0)])}:
        ordered = sorted(o for k, o in (keys or [("a", 0)]) if k == g)
        assert [got[(g, o)] for o in ordered] == list(range(1, len(ordered) + 1))
