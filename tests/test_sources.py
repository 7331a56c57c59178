"""Text and CSV files: line numbering across splits and exact CSV round trips."""

import os

from pyspark.sql import functions as F

from quire.sources.csv_files import read_csv, read_csv_per_key, write_csv, write_csv_per_key
from quire.sources.text_files import read_lines


def test_line_numbers_survive_file_splits(spark, scratch):
    lines = [f"line {i}\t  " if i % 7 else "" for i in range(1, 3001)]
    path = os.path.join(scratch, "book.txt")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(x + ("\r\n" if i % 2 else "\n") for i, x in enumerate(lines)))
    with open(os.path.join(scratch, "other.txt"), "w", encoding="utf-8") as f:
        f.write("only\nthree\nlines\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    book = sorted((r.line_no, r.line) for r in got if r.book.endswith("book.txt"))
    assert book == list(enumerate(lines, start=1))
    other = sorted((r.line_no, r.line) for r in got if r.book.endswith("other.txt"))
    assert other == [(1, "only"), (2, "three"), (3, "lines")]


# Made-up chapter rows with awkward text for the round trip.
AWKWARD = [
    ("b/1.txt", 1, "1", 'she said "go, now"', "line one\nline two"),
    ("b/1.txt", 2, " 2 ", "", "  edge spaces  "),
    ("b/1.txt", 3, None, None, None),
    ("c,2", 1, "x", "quote \" only", 'a,"b",c'),
]
SCHEMA = "book string, row_no int, chapter_id string, chapter_title string, text string"


def test_chapter_csv_per_book_round_trip(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    out = os.path.join(scratch, "csv")
    cols = ("chapter_id", "chapter_title", "text")
    write_csv_per_key(df, out, "book", ["row_no"], cols)
    back = read_csv_per_key(spark, out, "book", cols)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(AWKWARD, key=str)
    assert len([d for d in os.listdir(out) if d.startswith("book=")]) == 2


def test_overwrite_replaces_and_create_refuses(spark, scratch):
    out = os.path.join(scratch, "out")
    write_csv(spark.createDataFrame([("old", 1)] * 3, "word string, count bigint"), out)
    write_csv(spark.createDataFrame([("new", 2)], "word string, count bigint"), out, mode="overwrite")
    assert [tuple(r) for r in read_csv(spark, out, schema="word string, count bigint").collect()] == [("new", 2)]
    try:
        write_csv(spark.createDataFrame([("again", 3)], "word string, count bigint"), out, mode="errorifexists")
        raised = False
    except Exception:
        raised = True
    assert raised
    assert [tuple(r) for r in read_csv(spark, out, schema="word string, count bigint").collect()] == [("new", 2)]


def test_inferred_types(spark, scratch):
    df = spark.createDataFrame(
        [("b", 1, "t", 0.1 + 0.2, None), ("b", None, "", 1 / 3, 1)],
        "book string, chapter_id int, chapter_title string, avg_sentence_length double, importance int",
    )
    out = os.path.join(scratch, "typed")
    write_csv(df, out, null_value="")
    back = read_csv(spark, out, infer=True)
    assert dict(back.dtypes) == {
        "book": "string", "chapter_id": "int", "chapter_title": "string", "avg_sentence_length": "double", "importance": "int"
    }
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert back.filter(F.col("chapter_title") == "").count() == 1


def test_kafka_options_subscribe_to_one_topic():
    from quire.sources.messages import kafka_options

    opts = kafka_options("broker-1:9092", "article-activity")
    assert opts == {
        "kafka.bootstrap.servers": "broker-1:9092", "subscribe": "article-activity", "startingOffsets": "earliest"
    }
    assert kafka_options("b:1", "t", starting="latest")["startingOffsets"] == "latest"


def test_book_export_files_read_back_with_a_standard_reader(spark, data_dir, scratch):
    import csv
    import glob
    import urllib.parse

    from quire.plans import book_jobs

    out = os.path.join(scratch, "export")
    chapters = book_jobs.book_chapter_export(spark, os.path.join(data_dir, "odd"), out_dir=out)
    expected = {}
    for r in chapters.collect():
        expected.setdefault(r.book, []).append((r.seq, [r.chapter_id, r.chapter_title, r.text]))
    files = glob.glob(os.path.join(out, "book=*", "*.csv"))
    assert len(files) == len(expected)
    for path in files:
        book = urllib.parse.unquote(os.path.basename(os.path.dirname(path))[len("book="):])
        with open(path, encoding="utf-8", newline="") as f:
            rows = list(csv.reader(f))
        assert rows[0] == ["chapter_id", "chapter_title", "text"]
        assert rows[1:] == [fields for _, fields in sorted(expected[book])]
    again = book_jobs.read_book_chapter_export(spark, out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, chapters.collect()))


def test_book_names_and_line_ends_survive_files(spark, scratch):
    for book, text in (("007", "one\rtwo\nthree\r\n"), ("1984", "four\n")):
        os.makedirs(os.path.join(scratch, "books", f"book={book}"))
        with open(os.path.join(scratch, "books", f"book={book}", "b.txt"), "w", newline="") as f:
            f.write(text)
    got = sorted(map(tuple, read_lines(spark, os.path.join(scratch, "books"), book="book").collect()))
    assert got == [("007", 1, "one\rtwo"), ("007", 2, "three"), ("1984", 1, "four")]


def test_empty_book_name_survives_csv(spark, scratch):
    rows = spark.createDataFrame([("", 1, "a"), ("\\x", 1, "b"), ("c", 1, None)], "book string, row_no int, text string")
    write_csv_per_key(rows, os.path.join(scratch, "csv"), "book", ["row_no"], ["text"])
    got = read_csv_per_key(spark, os.path.join(scratch, "csv"), "book", ["text"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, rows.collect()))
