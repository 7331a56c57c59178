"""Ordered pairs of name mentions close to each other within one chapter row.

Tokens are numbered by position (empty pieces included) before the vocabulary filter, so distance is
measured over the raw text. A mention at p pairs with every later mention at q with q - p <= distance.
Instead of a quadratic self-join per chapter, each mention collects the words of the following
mentions through a ``rangeBetween(1, distance)`` window frame: one sort per chapter row and at most
``distance`` partners per mention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import is_name_token, tokens
from quire.operators.names import CHAPTER_KEYS, vocabulary


def name_positions(
    chapters: DataFrame, names: DataFrame, keys: tuple[str, ...] = CHAPTER_KEYS, names_only: bool = True
) -> DataFrame:
    """(keys..., pos, word): positions of tokens equal to a vocabulary word.

    Only name tokens become rows, unless the vocabulary holds other words (``names_only=False``).
    """
    placed = F.transform(tokens("text"), lambda word, pos: F.struct(pos.alias("pos"), word.alias("word")))
    if names_only:
        placed = F.filter(placed, lambda t: is_name_token(t["word"], ()))
    positioned = chapters.select(*keys, F.inline(placed))
    return positioned.join(vocabulary(names), "word", "left_semi")


def proximity_pairs(
    chapters: DataFrame,
    names: DataFrame,
    distance: int = 50,
    keys: tuple[str, ...] = CHAPTER_KEYS,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """(by..., char1, char2, count): ordered mention pairs at most ``distance`` tokens apart.

    ``keys`` identify one chapter row (pairs never cross rows); ``by`` are extra output groups.
    """
    mentions = name_positions(chapters, names, tuple(dict.fromkeys((*keys, *by))))
    ahead = Window.partitionBy(*keys).orderBy("pos").rangeBetween(1, distance)
    partners = mentions.select(*by, F.col("word").alias("char1"), F.collect_list("word").over(ahead).alias("_next"))
    pairs = partners.select(*by, "char1", F.explode("_next").alias("char2"))
    return pairs.groupBy(*by, "char1", "char2").agg(F.count(F.lit(1)).alias("count"))


def _label(df: DataFrame) -> DataFrame:
    return df.withColumn("pair", F.concat_ws(" - ", "char1", "char2"))


def top_pairs(pairs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent pairs, labelled 'A - B'; ties broken by the pair names."""
    return _label(pairs.orderBy(F.col("count").desc(), "char1", "char2").limit(n))


def top_pairs_per_book(pairs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent pairs within each book (input has a book column)."""
    ranked = Window.partitionBy("book").orderBy(F.col("count").desc(), "char1", "char2")
    return _label(pairs.withColumn("_r", F.row_number().over(ranked)).filter(F.col("_r") <= n).drop("_r"))
