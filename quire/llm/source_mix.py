"""Mixing sources to target weights by weighted fair queueing.

Every source gets a target number of words. Its documents, shuffled by hash and repeated up to a fixed
number of times, queue up; each copy finishes at the source's words so far divided by the target. The mix
takes copies in order of finish, over all sources, until the budget is used up. Running totals are taken
in ranges whose sums are added up first, so no source and no stretch of the queue meets in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.storage import save

WORD = r"[^\x20\x09-\x0D]+"
_RANGES = 4096


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple = (1, 2, 3), most: int = 3, seed: int = 7) -> DataFrame:
    """The mix as one row per document: doc_id, source, size, source_size, target and taken.

    Sizes count words (NULL text: 0). Sources in code-point order, NULL last, weigh ``weights`` in turn and
    share as many words as there are; no source gets more than ``most`` times its size, and what is cut
    off goes to the others by weight. ``taken`` counts a document's words once per copy in the mix, at most
    ``most`` times. The order depends on ids, texts and ``seed`` only, so a rerun takes the same copies;
    equal rows finish together and are taken alike.
    """
    sized = save(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(doc_id), F.col(text), F.lit(seed)).alias("turn")), "source-sizes")
    sized = sized.withColumn("range", F.pmod("turn", F.lit(_RANGES)))

    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    before = ranges.select("source", "range", (F.sum("words").over(
        Window.partitionBy("source").orderBy("range")) - F.col("words")).alias("before"))
    queue = save(
        sized.withColumn("within", F.sum("size").over(Window.partitionBy("source", "range").orderBy("turn")))
        .join(before.withColumnsRenamed({"source": "_source", "range": "_range"}),
              F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
        .join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
        .select("doc_id", "source", "size", "source_size", "target", (F.col("before") + F.col("within")).alias("through")),
        "source-queue")

    def finish(copy: Column) -> Column:
        return F.try_divide(F.col("through") + copy * F.col("source_size"), "target")

    copies = queue.filter("size > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(most - 1)))).select(
        "size", finish(F.col("copy")).alias("finish"))
    last = _last_within_budget(copies, queue.agg(F.sum("size")).first()[0] or 0)
    taken = sum(F.when(finish(F.lit(copy)) <= F.lit(last), 1).otherwise(0)
                for copy in range(most))
    return queue.select("doc_id", "source", "size", "source_size", "target",
                        F.when(F.col("size") > 0, taken * F.col("size")).otherwise(0).cast("long").alias("taken"))


def source_targets(sources: DataFrame, weights: tuple, most: int) -> DataFrame:
    """Add ``target`` to (source, source_size): the shares by weight, with those above the limit cut and shared anew.

    Sources reach their limit in order of limit per weight. The level at which the rest is shared follows
    from running totals in that order, so one pass settles who is cut.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    weighed = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    everyone = Window.partitionBy()
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    shared = weighed.withColumn("level", level)
    # The first source that stays below its limit has the level that holds for all that follow.
    shared = shared.withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(
        F.col("limit") / F.col("weight"), F.col("level").alias("level")))).over(everyone)["level"])
    return shared.select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def _last_within_budget(copies: DataFrame, budget: int) -> float:
    """The latest finish up to which all copies together hold at most ``budget`` words.

    Each pass adds up ranges of finishes and keeps the one in which the budget runs out, until few are left.
    """
    low, step, left = 0.0, 1 / _RANGES, budget
    while True:
        place = F.floor((F.col("finish") - low) / step)
        ranges = copies.groupBy(place.alias("range")).agg(F.sum("size").alias("words"), F.count("*").alias("n"))
        through = ranges.withColumn("through", F.sum("words").over(Window.orderBy("range")))
        over = through.filter(F.col("through") > left).orderBy("range").first()
        if over is None:
            return float("inf")
        copies, left = copies.filter(place == over["range"]), left - (over["through"] - over["words"])
        low, step = low + over["range"] * step, step / _RANGES
        if over["n"] <= 100_000 or step < 1e-13:
            break
    ends = copies.groupBy("finish").agg(F.sum("size").alias("words"))
    ends = ends.withColumn("through", F.sum("words").over(Window.orderBy("finish")))
    found = ends.agg(F.max(F.when(F.col("through") <= left, F.col("finish"))), F.min("finish")).first()
    return found[0] if found[0] is not None else math.nextafter(found[1], 0.0)
