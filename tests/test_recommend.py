"""Recommendations: complete lists of unopened articles that beat the most popular ones."""

import collections
import os

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from quire.operators import recommend
from quire.plans import event_jobs


def test_removed_articles_come_back_more_often_than_by_popularity(spark, data_dir):
    events = event_jobs.parse_events(spark, os.path.join(data_dir, "sf0.1")).filter("user_id is not null and article_id is not null")
    group = F.pmod(F.xxhash64("user_id"), F.lit(4)).cast("string")
    pairs = events.select("user_id", F.concat(group, F.lit("-"), "article_id").alias("article_id")).distinct()
    mine = Window.partitionBy("user_id")
    ranked = pairs.withColumn("n", F.count("*").over(mine)).withColumn(
        "turn", F.row_number().over(mine.orderBy(F.xxhash64("article_id", "user_id")))).persist()
    removed = {r.user_id: r.article_id for r in ranked.filter("n >= 5 and turn = 1").collect()}
    kept = ranked.filter("n < 5 or turn > 1").select("user_id", "article_id")
    opened, popular = collections.defaultdict(set), collections.Counter()
    for user, article in kept.collect():
        opened[user].add(article)
        popular[article] += 1
    order = [a for a, _ in popular.most_common()]
    by_popularity = sum(removed[u] in [a for a in order[: 10 + len(opened[u])] if a not in opened[u]][:10] for u in removed)
    got = recommend.recommend_articles(kept).collect()
    found = sum(removed.get(r.user_id) == r.article_id for r in got)
    print(found, by_popularity, len(removed))
    assert found >= 1.5 * by_popularity
    lists = collections.defaultdict(dict)
    for r in got:
        lists[r.user_id][r.place] = r.article_id
    for user, own in opened.items():
        expected = min(10, len(popular) - len(own))
        assert len(set(lists[user].values())) == expected and lists[user].keys() == set(range(1, expected + 1))
        assert not own & set(lists[user].values())


def test_readers_who_know_nearly_everything(spark):
    rows = [("all", f"a{i}") for i in range(300)] + [("most", f"a{i}") for i in range(297)] + [("new", "a1"), ("new", "a1"), (None, "a2"), ("x", None)]
    got = collections.defaultdict(set)
    for r in recommend.recommend_articles(spark.createDataFrame(rows, "user_id string, article_id string")).collect():
        got[r.user_id].add((r.place, r.article_id))
    assert got.keys() == {"most", "new"} and {a for _, a in got["most"]} == {"a297", "a298", "a299"}
    assert {p for p, _ in got["new"]} == set(range(1, 11)) and "a1" not in {a for _, a in got["new"]}
    assert recommend.recommend_articles(spark.createDataFrame([], "user_id string, article_id string")).count() == 0


def test_best_articles_are_found_without_trying_those_out_of_reach():
    draw = np.random.default_rng(1)
    factors = draw.normal(size=(3000, 4)).astype(np.float32)
    factors[600:] *= 1e-4
    readers = draw.normal(size=(40, 4)).astype(np.float32)
    who, opened = np.repeat(np.arange(40), 20), draw.integers(0, 600, 800)
    scores = readers @ factors.T
    scores[who, opened] = -np.inf
    shelf = recommend.Shelf(np.arange(3000), factors)
    shelf.factors[2000:] = np.nan  # scores from here on would spoil the lists
    row, place, article = shelf.best(readers, who, opened, 10)
    assert np.array_equal(row, np.repeat(np.arange(40), 10)) and np.array_equal(place, np.tile(np.arange(1, 11), 40))
    assert np.array_equal(article.reshape(40, 10), np.argsort(-scores, axis=1)[:, :10])
