"""Split, forest and AUC: brute-force AUC, repartitioning invariance and repeatable trees."""

import os
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quire.operators import features, forest
from quire.plans import model_jobs

FEATURE_SCHEMA = ", ".join(
    ["book string", "chapter_id int", "chapter_title string"] + [f"{c} int" for c in forest.FEATURES[:8]]
    + ["avg_sentence_length double", "importance int"]
)


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([0.0, 0.5, 1.0, 2.0, 2.5, -1.0]), st.sampled_from([0, 1, None])), max_size=40))
def test_auc_equals_pair_count(spark, rows):
    df = spark.createDataFrame(rows or [(0.0, None)], "score double, importance int")
    got = forest.auc(df, "score").collect()
    expected = brute_auc([(s, y) for s, y in rows if y is not None])
    assert len(got) == 1
    assert got[0].positives == sum(1 for _, y in rows if y == 1)
    assert got[0].negatives == sum(1 for _, y in rows if y == 0)
    assert (got[0].auc is None and expected is None) or got[0].auc == pytest.approx(expected)


def test_auc_per_group_with_many_scores(spark):
    rnd = random.Random(7)
    rows = [(g, rnd.random(), rnd.randint(0, 1)) for g in ("a", "b") for _ in range(3000)]
    df = spark.createDataFrame(rows, "split string, score double, importance int")
    got = {r.split: r.auc for r in forest.auc(df, "score", by=("split",)).collect()}
    for g in ("a", "b"):
        assert got[g] == pytest.approx(brute_auc([(s, y) for k, s, y in rows if k == g]))


def sheet(spark, n=400, seed=3):
    """A labelled feature sheet made up for the test; two name counts carry the label."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        y = rnd.randint(0, 1)
        counts = [rnd.randint(0, 20) + (25 * y if c < 2 else 0) for c in range(6)]
        words = rnd.randint(1000, 9000)
        sentences = rnd.randint(50, 800)
        rows.append(("b", i, f"t{i}", *counts, words, sentences, words / sentences, y))
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


def test_split_is_repeatable_and_sized(spark):
    df = sheet(spark, 2000)
    one = {(r.chapter_id, r.split) for r in forest.split_rows(df.coalesce(1)).collect()}
    many = {(r.chapter_id, r.split) for r in forest.split_rows(df.repartition(7).orderBy(F.rand(1))).collect()}
    assert one == many
    shares = {s: sum(1 for _, x in one if x == s) / 2000 for s in forest.SPLITS}
    for name, p in zip(forest.SPLITS, (0.7, 0.1, 0.2)):
        assert abs(shares[name] - p) <= 0.01 + 3 * (p * (1 - p) / 2000) ** 0.5


def test_split_ignores_the_label(spark):
    df = sheet(spark, 300)
    flipped = df.withColumn("importance", 1 - F.col("importance"))
    a = {(r.chapter_id, r.split) for r in forest.split_rows(df).collect()}
    b = {(r.chapter_id, r.split) for r in forest.split_rows(flipped).collect()}
    assert a == b


def test_forest_is_repeatable_across_partitionings(spark):
    df = sheet(spark)
    m1 = forest.train_forest(df.coalesce(1))
    m2 = forest.train_forest(df.repartition(5).orderBy(F.rand(5)))
    t1 = [tuple(r) for r in forest.forest_trees(m1, spark).collect()]
    t2 = [tuple(r) for r in forest.forest_trees(m2, spark).collect()]
    assert t1 == t2
    assert len(t1) == 8 and all(0 <= d <= 3 and n % 2 == 1 and 1 <= n <= 15 for _, d, n in t1)


def test_forest_scores_separable_data_well(spark):
    df = forest.split_rows(sheet(spark, 600))
    model = forest.train_forest(df.filter("split = 'train'"))
    scored = forest.predict(model, df.filter("split <> 'train'"))
    probs = [r.probability for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert scored.filter((F.col("prediction") == 1.0) != (F.col("probability") > 0.5)).count() == 0
    assert forest.auc(scored, "probability").first().auc > 0.9


def test_assemble_drops_incomplete_rows(spark):
    df = sheet(spark, 5).withColumn("maren", F.when(F.col("chapter_id") == 0, None).otherwise(F.col("maren")))
    out = forest.assemble(df).collect()
    assert len(out) == 4 and all(len(r.features) == 9 for r in out)


def test_random_method_keeps_every_row_once(spark):
    df = sheet(spark, 500)
    out = forest.split_rows(df, method="random")
    assert out.count() == 500
    assert out.select("chapter_id").distinct().count() == 500
    assert {r.split for r in out.select("split").distinct().collect()} <= set(forest.SPLITS)


def test_forest_with_one_class_gives_probability_zero(spark):
    rows = spark.createDataFrame([(float(i), 0) for i in range(20)], "x double, importance int")
    model = forest.train_forest(rows, features=["x"])
    assert {(r.probability, r.prediction) for r in forest.predict(model, rows, features=["x"]).collect()} == {(0.0, 0.0)}


def test_unlabelled_rows_without_features_or_training_rows(spark):
    df = sheet(spark, 60).withColumn("importance", F.when(F.col("chapter_id") >= 20, F.col("importance")))
    df = df.withColumn("maren", F.when(F.col("chapter_id") != 3, F.col("maren")))
    got = {r.chapter_id: (r.probability, r.prediction) for r in forest.score_unlabelled(df).collect()}
    assert got.keys() == set(range(20)) and got[3] == (None, None)
    assert all(0 <= p <= 1 and q == float(p > 0.5) for i, (p, q) in got.items() if i != 3)
    for label, expected in ((1, (1.0, 1.0)), (0, (0.0, 0.0)), (None, (None, None))):
        same = df.withColumn("importance", F.when(F.col("chapter_id") >= 20, F.lit(label)))
        rows = forest.score_unlabelled(same).filter("chapter_id < 20 and chapter_id <> 3").collect()
        assert {(r.probability, r.prediction) for r in rows} == {expected}


def test_unlabelled_chapters_are_ranked_by_their_hidden_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    chapters, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("chapter_texts", "chapter_labels"))
    hidden = F.pmod(F.xxhash64("book", "chapter_id"), F.lit(5)) == 0
    rows = features.features_with_labels(chapters, labels.filter(~hidden)).persist()
    truth = features.agreed_labels(labels.filter(hidden)).withColumnRenamed("importance", "truth")
    scored = forest.score_unlabelled(rows).join(truth, ["book", "chapter_id"])
    assert forest.auc(scored, "probability", "truth").first().auc >= 0.7


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_chapter_without_an_agreed_label_is_scored(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    got = model_jobs.unlabelled_chapter_scores(spark, folder).collect()
    texts = {(r.book, r.row_no): r.text for r in spark.read.parquet(f"{folder}/chapter_texts.parquet").collect()}
    labels = spark.read.parquet(f"{folder}/chapter_labels.parquet")
    labelled = features.labelled_chapter_features(spark.read.parquet(f"{folder}/chapter_texts.parquet"), labels).collect()
    assert {(r.book, r.row_no) for r in got} == texts.keys() - {(r.book, r.row_no) for r in labelled}
    assert all((r.probability is None) == (texts[r.book, r.row_no] is None) for r in got)


def test_doubts_come_from_other_books_and_find_swapped_labels(spark, data_dir):
    rows = forest.complete_rows(spark.read.parquet(os.path.join(data_dir, "sf0.1", "labelled_features.parquet")))
    swapped = F.pmod(F.xxhash64("book", "chapter_id", "word_count"), F.lit(20)) == 0
    changed = rows.withColumn("importance", F.when(swapped, 1 - F.col("importance")).otherwise(F.col("importance")))
    judged = forest.doubts(changed).withColumn("swapped", swapped.cast("int")).persist()
    assert judged.count() == rows.count()
    assert forest.auc(judged, "doubt", "swapped").first().auc >= 0.75


def test_doubts_with_one_and_two_books(spark):
    one = sheet(spark, 30)
    assert {r.doubt for r in forest.doubts(one).collect()} == {None}
    two = one.withColumn("importance", F.lit(1)).unionAll(one.withColumn("book", F.lit("c")))
    assert {(r.importance, r.doubt) for r in forest.doubts(two).filter("book = 'c'").collect()} == {(1, 0.0), (0, 1.0)}


def test_selection_keeps_and_reports_the_best_forest(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.1")
    rows = model_jobs.forest_selection(spark, folder, trees=(8, 16), depths=(3, 5), out_dir=scratch).collect()
    best = max(rows, key=lambda r: (r.validation_auc, -r.trees, -r.depth))
    assert [r for r in rows if r.chosen] == [best] and best.test_auc >= 0.75
    assert all(r.test_auc is None for r in rows if r is not best)
    run = {r.split: r.auc for r in model_jobs.forest_training_run(spark, folder).collect()}
    assert rows[0].validation_auc == pytest.approx(run["validation"]) and os.path.isdir(f"{scratch}/model")
