"""Articles for readers, judged by what readers with similar reading have opened."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.positions import running_total
from quire.session import materialize


def recommend_articles(opened: DataFrame, k: int = 10, rank: int = 8, rounds: int = 8, strength: float = 10.0,
                       seed: int = 42) -> DataFrame:
    """(user_id, place, article_id): the ``k`` best articles that each reader has not opened, or all of those if fewer.

    ``opened`` has user_id and article_id; opening an article again changes nothing, and rows with a NULL do not count.
    Readers and articles get ``rank`` factors each by alternating least squares on what was opened, and an article's
    score for a reader is the product of theirs.

    Articles are tried from the longest factors to the shortest, and a reader is done as soon as no later article can
    reach their list. Every task holds the factors of all articles, 36 bytes each at rank 8.
    """
    pairs = opened.filter("user_id is not null and article_id is not null").select("user_id", "article_id").distinct()
    pairs = materialize(pairs)
    readers, articles = _numbered(pairs, "user_id", "reader"), _numbered(pairs, "article_id", "article")
    known = materialize(pairs.join(readers, "user_id").join(articles, "article_id").select("reader", "article", F.lit(1.0).alias("weight")))
    if known.isEmpty():
        found = known.select("reader", F.lit(0).alias("place"), "article")
    else:
        model = ALS(userCol="reader", itemCol="article", ratingCol="weight", implicitPrefs=True, rank=rank, maxIter=rounds,
                    alpha=strength, seed=seed).fit(known)
        context = known.sparkSession.sparkContext
        table = model.itemFactors.toArrow().sort_by("id").combine_chunks()
        shelf = context.broadcast(Shelf(table["id"].to_numpy(), _matrix(table["features"].combine_chunks(), rank)))
        parts = 4 * context.defaultParallelism  # by number, as small rows mean much work here
        own = known.repartition(parts, "reader").groupBy("reader").agg(F.collect_list("article").alias("opened"))
        wishes = own.join(model.userFactors.withColumnRenamed("id", "reader").repartition(parts, "reader"), "reader")

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 512):
                    some = batch.slice(start, 512)
                    lists = some.column("opened")
                    who = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                    row, place, article = shelf.value.best(_matrix(some.column("features"), rank), who, lists.flatten().to_numpy(), k)
                    yield pa.RecordBatch.from_arrays(
                        [some.column("reader").take(pa.array(row)), pa.array(place.astype(np.int32)), pa.array(article)], ["reader", "place", "article"])

        found = materialize(wishes.mapInArrow(choose, "reader int, place int, article int"))
    return found.join(readers, "reader").join(articles, "article").select("user_id", "place", "article_id")


class Shelf:
    """Articles in the order of their factors' length, longest first."""

    def __init__(self, articles: np.ndarray, factors: np.ndarray):
        lengths = np.sqrt((factors.astype(np.float64) ** 2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.articles, self.factors, self.lengths = articles[order].astype(np.int32), factors[order], lengths[order]
        self.spots = np.empty(articles.max() + 1, np.int32)
        self.spots[self.articles] = np.arange(len(order))

    def best(self, readers: np.ndarray, who: np.ndarray, opened: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, place, article) of the ``k`` articles with the highest scores for each row of ``readers``' factors.

        Reader ``who[i]`` has opened article ``opened[i]``, which is not for them. Equal scores go by article number.
        """
        spots = self.spots[opened]
        order = np.argsort(spots, kind="stable")
        who, spots = who[order], spots[order]
        # A little more than the true length, as scores are rounded.
        reach = np.sqrt((readers.astype(np.float64) ** 2).sum(axis=1)) * (1 + 1e-5)
        scores, found = np.full((len(readers), k), -np.inf, np.float32), np.zeros((len(readers), k), np.int32)
        start, width = 0, 512
        rows = np.arange(len(readers))
        while start < len(self.articles) and len(rows):
            end = min(start + width, len(self.articles))
            fresh = readers[rows] @ self.factors[start:end].T
            at = np.full(len(readers), -1)
            at[rows] = np.arange(len(rows))
            mine = slice(*np.searchsorted(spots, (start, end)))
            left = at[who[mine]] >= 0
            fresh[at[who[mine]][left], spots[mine][left] - start] = -np.inf
            better = fresh.max(axis=1) >= scores[rows].min(axis=1)
            hit = rows[better]
            both = np.hstack([scores[hit], fresh[better]])
            names = np.hstack([found[hit], np.broadcast_to(self.articles[start:end], (len(hit), end - start))])
            top = np.argpartition(-both, k - 1, axis=1)[:, :k]
            scores[hit], found[hit] = np.take_along_axis(both, top, axis=1), np.take_along_axis(names, top, axis=1)
            if end < len(self.articles):
                rows = rows[reach[rows] * self.lengths[end] > scores[rows].min(axis=1)]
            start, width = end, min(2 * width, 8192)
        order = np.lexsort((found, -scores), axis=1)
        scores, found = np.take_along_axis(scores, order, axis=1), np.take_along_axis(found, order, axis=1)
        row, place = np.nonzero(scores > -np.inf)
        return row, place + 1, found[row, place]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _numbered(pairs: DataFrame, column: str, name: str) -> DataFrame:
    """The distinct values of a column with a number each, as the factor model needs."""
    values = running_total(pairs.select(column).distinct().withColumn("_one", F.lit(1)), [column], "_one", name)
    return materialize(values.select(column, F.col(name).cast("int").alias(name)))
