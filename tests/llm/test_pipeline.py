"""The corpus pipeline, stage by stage, on odd rows and on planted documents."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, kept string, score double, _row int"


def words(n, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghiklmnoprstu", k=pick.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents with NULLs, copies, a benchmark item, an address, junk, and columns named like results."""
    place = str(tmp_path_factory.mktemp("corpus"))
    item = words(40, 900)
    clean = [(i, words(80 + i, i), "en", f"s{i % 3}") for i in range(30)]
    changed = clean[0][1].replace(clean[0][1].split()[40], "changed", 1)
    odd = [(100, clean[0][1], "en", "s1"), (101, changed, "en", None), (102, None, None, None), (103, "", "en", "s1"), (None, words(90, 70), None, None),
           (104, f"{words(60, 71)} {item} {words(20, 72)}", "en", "s2"), (105, f"{words(60, 73)} jo.berg@post.example {words(9, 74)}", "en", "s2"),
           (106, "word " * 200, "en", "s0"), (107, words(20_000, 75), "en", "s0"), (5, clean[5][1], "en", "s2")]
    rows = [(i, t, lang, source, len(t) if t else None, "mine", None, 0.5, 1) for i, t, lang, source in clean + odd]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string").write.parquet(f"{place}/benchmark.parquet")
    return place


def test_each_stage_takes_out_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = {"quality rules": {102, 103, 106}, "near-duplicates": {100, 101}, "decontamination": {104}, "personal data": set()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, after = docs, stage(spark, docs, folder).persist()
        assert after.columns == before.columns
        left = {r.doc_id for r in after.select("doc_id").collect()}
        assert {r.doc_id for r in before.select("doc_id").collect()} - left == gone[name], name
        assert {(r.n_words, r.kept, r.score, r._row) for r in after.collect()} == {("mine", None, 0.5, 1)}
        docs = after
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert "[email]" in texts[105] and "jo.berg" not in texts[105] and texts[107] == words(20_000, 75)
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(mixed) == docs.count() and sum(r.taken for r in mixed) > 0


def test_every_stage_takes_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_pipeline_over_a_folder(spark, data_dir):
    mixed = corpus_pipeline.run(spark, os.path.join(data_dir, "odd")).collect()
    assert mixed and all(0 <= r.taken <= 3 * r.size for r in mixed)
