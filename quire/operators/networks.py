"""Ranking the nodes of weighted networks, many networks at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import materialize, save_compact

_ROUNDS_AT_ONCE = 3  # between two checkpoints


def name_links(pairs: DataFrame) -> DataFrame:
    """(book, name, other, weight): the links of each name from ordered pair counts, both orders added up.

    ``pairs`` has book, char1, char2 and count. A name is not linked with itself.
    """
    apart = pairs.filter(F.col("char1") != F.col("char2"))
    ends = F.array(F.struct(F.col("char1").alias("name"), F.col("char2").alias("other")),
                   F.struct(F.col("char2").alias("name"), F.col("char1").alias("other")))
    both = apart.select("book", F.inline(ends), "count")
    return both.groupBy("book", "name", "other").agg(F.sum("count").alias("weight"))


def rank_nodes(links: DataFrame, network: str = "book", damping: float = 0.85, accuracy: float = 5e-4,
               at_once: int = 5_000_000) -> DataFrame:
    """(network, name, score): how much of a random walk over each network is spent at each node.

    ``links`` has each link from both sides, as (network, name, other, weight). The walk follows links by their
    weight and restarts at any node with probability ``1 - damping``; the scores of a network sum to 1. What a round
    changes bounds what all later ones can change, so the search ends when every score is known to be within
    ``accuracy`` of the exact one, relative to its size.

    A network of up to ``at_once`` links is ranked within one task, so its links move once and not in every round.
    Larger ones are spread over the cluster and advance together, a round being one join and one aggregation.
    """
    links = save_compact(links.filter(F.col(network).isNotNull()).select(network, "name", "other", "weight"), "links")
    large = materialize(links.groupBy(network).count().filter(F.col("count") > at_once).select(network))
    schema = links.select(network, "name", F.lit(0.0).alias("score")).schema
    if large.isEmpty():
        return links.groupBy(network).applyInArrow(_ranks(damping, accuracy), schema)
    small = links.join(large, network, "left_anti").groupBy(network).applyInArrow(_ranks(damping, accuracy), schema)
    return small.unionByName(_rank_in_rounds(links.join(large, network, "left_semi"), network, damping, accuracy))


def _ranks(damping: float, accuracy: float):
    """A function that ranks the nodes of one network."""

    def rank(links: pa.Table) -> pa.Table:
        names = pc.unique(links["name"])
        start, end = (pc.index_in(links[side], value_set=names).to_numpy() for side in ("name", "other"))
        weight = links["weight"].to_numpy().astype(float)
        strength = np.bincount(start, weight, len(names))
        share, restart = damping * weight / strength[start], (1 - damping) / len(names)
        # Without restarts the walk would be at each node in proportion to its links: a start near the result.
        scores, left = strength / strength.sum(), np.inf
        while left * damping / (1 - damping) > accuracy:
            then = restart + np.bincount(end, share * scores[start], len(names))
            scores, left = then, np.abs(then - scores).sum() / restart
        network = pa.chunked_array([pa.repeat(links[0][0], len(names))])
        return pa.table([network, names, pa.array(scores)], names=[links.column_names[0], "name", "score"])

    return rank


def _rank_in_rounds(links: DataFrame, network: str, damping: float, accuracy: float) -> DataFrame:
    """The scores of networks of any size, all links taking part in every round."""
    links = materialize(links)
    nodes = links.groupBy(network, "name").agg(F.sum("weight").alias("strength"))
    networks = nodes.groupBy(network).agg(F.count("*").alias("nodes"), F.sum("strength").alias("total"))
    nodes = materialize(nodes.join(networks, network).withColumn("restart", (1 - damping) / F.col("nodes")))
    shares = materialize(links.join(nodes, [network, "name"]).select(
        network, "name", "other", (damping * F.col("weight") / F.col("strength")).alias("share")))

    # Without restarts the walk would be at each node in proportion to its links: a start near the result.
    scores = nodes.select(network, "name", "restart", (F.col("strength") / F.col("total")).alias("score"))
    while True:
        for _ in range(_ROUNDS_AT_ONCE):
            arriving = shares.join(scores, [network, "name"]).groupBy(network, F.col("other").alias("name")).agg(
                F.sum(F.col("share") * F.col("score")).alias("arriving"))
            then = F.col("restart") + F.col("arriving")
            scores = scores.join(arriving, [network, "name"]).select(
                network, "name", "restart", then.alias("score"), F.abs(then - F.col("score")).alias("change"))
        scores = materialize(scores)
        # No score is below its restart share, and each round shrinks the sum of errors by the damping factor.
        left = scores.groupBy(network).agg((F.sum("change") / F.min("restart")).alias("left")).agg(F.max("left")).first()[0]
        if left is None or left * damping / (1 - damping) <= accuracy:
            return scores.select(network, "name", "score")
