"""Scoring texts with an interpolated modified Kneser-Ney bigram model counted over the whole corpus.

Words are runs of non-space characters with A-Z in lower case, and every text closes with one end
token. Tasks count words and pairs in numpy, Spark shuffles the counts to shards, and the shards become
sorted arrays (:mod:`quire.llm.hash_arrays`) that the scoring tasks memory-map. Words are told apart by
64-bit hashes; in pairs by 32 bits each, so that two rare words may share their pair counts.

A NULL or empty text is one end token. Other columns are carried through, unless a result
column has their name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm import textbytes
from quire.llm.hash_arrays import ArrayTable, shard_count, sum_by_key, write_arrays
from quire.session import work_path

_END = np.uint64(0xE4D0E4D0E4D0E4D1)
_BEGIN = np.uint64(0xBE61BE61)
_HALF = np.uint64(32)
_FOLLOWED = np.dtype([("total", "i8"), ("once", "i4"), ("twice", "i4"), ("more", "i4")])
_COUNTS_KEPT = 3_000_000
_FIGURES = "level long, keys long, total long, n1 long, n2 long, n3 long, n4 long"


def train(docs: DataFrame, text: str = "text") -> dict:
    """Count a model over all texts of ``docs``; returns what :func:`score` needs to find and use it."""
    spark = docs.sparkSession
    folder, shards = work_path(spark, "language-model"), shard_count(spark)
    counts = docs.select(text).mapInArrow(_counter(text, shards), "shard int, key long, n int")
    levels = {r["level"]: r for r in _figures(write_arrays(counts, folder, 2 * shards, _build_counts(shards), _FIGURES))}
    ends = spark.range(0, shards, 1, shards).mapInArrow(_word_contexts(folder, shards), "shard int, key long, n int")
    levels |= {r["level"]: r for r in _figures(write_arrays(ends, folder, shards, _build_contexts, _FIGURES))}
    empty = dict.fromkeys(("keys", "total", "n1", "n2", "n3", "n4"), 0)
    words, pairs, before = (levels[k].asDict() if k in levels else empty for k in (1, 2, 3))
    return {"folder": folder, "shards": shards, "tokens": words["total"], "words": words["keys"],
            "pairs": pairs["keys"], "pair_discounts": discounts(pairs), "word_discounts": discounts(before),
            "spare": [before["n1"], before["n2"], before["keys"] - before["n1"] - before["n2"]]}


def score(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Replace the text by n_tokens, n_known, unigram_score and score (both log10 of the probability).

    ``unigram_score`` is the add-one estimate from word counts alone, ``score`` the model's. Perplexity is
    ``10 ** (-score / n_tokens)``.
    """
    made = {"n_tokens": "long", "n_known": "long", "unigram_score": "double", "score": "double"}
    schema, others = textbytes.carried(docs, made, drop=(text,))
    return docs.mapInArrow(_scorer(text, others, model), schema)


def discounts(figures: dict) -> list[float]:
    """Absolute discounts for counts of 1, 2 and 3 or more, from how many keys occur 1 to 4 times."""
    n1, n2, n3, n4 = (figures[k] for k in ("n1", "n2", "n3", "n4"))
    share = n1 / (n1 + 2 * n2) if n1 else 0.5
    raw = [1 - 2 * share * n2 / n1 if n1 else 0.5, 2 - 3 * share * n3 / n2 if n2 else 1.0,
           3 - 4 * share * n4 / n3 if n3 else 1.5]
    return [min(max(d, 0.05), k + 0.95) for k, d in enumerate(raw)]


def _figures(stats: DataFrame) -> list:
    """The figures of all shards added up by level: three rows at most."""
    return stats.groupBy("level").agg(*(F.sum(c).alias(c) for c in stats.columns[1:])).collect()


def _tokens(batch: pa.RecordBatch, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes with the end tokens in place, the token before each, and where each text begins."""
    data, offsets = textbytes.text_bytes(batch.column(text))
    data = textbytes.lower_ascii(data)
    starts, ends, first = textbytes.find_words(data, offsets)
    begins = first + np.arange(len(first))
    tokens = np.full(begins[-1], _END)
    place = np.ones(len(tokens), bool)
    place[begins[1:] - 1] = False
    tokens[place] = textbytes.hash_ranges(data, starts, ends)
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1] >> _HALF
    before[begins[:-1]] = _BEGIN
    return tokens, before, begins[:-1]


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return (textbytes.mix(keys) % np.uint64(shards)).astype(np.int32)


def _counter(text: str, shards: int):
    def rows(shard: np.ndarray, keys: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(shard, kind="stable")
        for at in range(0, len(order), 100_000):
            some = order[at : at + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard[some]), pa.array(keys[some].view(np.int64)), pa.array(n[some].astype(np.int32))],
                ["shard", "key", "n"])

    def flush(words: list, pairs: list) -> Iterator[pa.RecordBatch]:
        if words:
            keys, n = sum_by_key(np.concatenate(words))
            yield from rows(_shard(keys, shards), keys, n)
            keys, n = sum_by_key(np.concatenate(pairs))
            yield from rows(_shard(keys >> _HALF, shards) + np.int32(shards), keys, n)
        words.clear()
        pairs.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, held = [], [], 0
        for batch in textbytes.row_slices(batches, text):
            tokens, before, _ = _tokens(batch, text)
            words.append(tokens)
            pairs.append((before << _HALF) | (tokens >> _HALF))
            held += len(tokens)
            if held > _COUNTS_KEPT:
                yield from flush(words, pairs)
                held = 0
        yield from flush(words, pairs)

    return count


def _summary(level: int, n: np.ndarray) -> dict:
    often = np.bincount(np.minimum(n, 5), minlength=6)
    return {"level": level, "keys": len(n), "total": int(n.sum())} | {f"n{k}": int(often[k]) for k in (1, 2, 3, 4)}


def _build_counts(shards: int):
    """Shards of word counts, then as many of pair counts with what follows each first word."""

    def build(shard: int, rows: dict) -> tuple[dict, dict]:
        keys, n = sum_by_key(rows["key"].view(np.uint64), rows["n"].astype(np.int64))
        if shard < shards:
            return {"words": (keys, n)}, _summary(1, n)
        heads = keys >> _HALF
        first = np.flatnonzero(np.concatenate(([True], heads[1:] != heads[:-1])))
        followed = np.zeros(len(first), _FOLLOWED)
        followed["total"] = np.add.reduceat(n, first)
        for name, those in (("once", n == 1), ("twice", n == 2), ("more", n > 2)):
            followed[name] = np.add.reduceat(those.astype(np.int32), first)
        return {"pairs": (keys, n.astype(np.int32)), "heads": (heads[first], followed)}, _summary(2, n)

    return build


def _word_contexts(folder: str, shards: int):
    """From each shard of pairs: how many different words come before each word."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                keys, _ = ArrayTable(folder, "pairs", np.int32).shard(shards + shard)
                tails, n = sum_by_key(keys & np.uint64(0xFFFFFFFF))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_shard(tails, shards)), pa.array(tails.view(np.int64)), pa.array(n.astype(np.int32))],
                    ["shard", "key", "n"])

    return read


def _build_contexts(shard: int, rows: dict) -> tuple[dict, dict]:
    keys, n = sum_by_key(rows["key"].view(np.uint64), rows["n"].astype(np.int64))
    return {"before": (keys, n.astype(np.int32))}, _summary(3, n)


def _scorer(text: str, others: list[str], model: dict):
    shards = model["shards"]

    def less(counts: np.ndarray, by: list[float]) -> np.ndarray:
        return np.maximum(counts - np.array([0.0, *by])[np.minimum(counts, 3)], 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lambda name, kind: ArrayTable(model["folder"], name, kind)
        words, pairs, heads, before = (table("words", np.int64), table("pairs", np.int32),
                                       table("heads", _FOLLOWED), table("before", np.int32))
        spread = max(model["pairs"], 1)
        unseen = np.dot(model["word_discounts"], model["spare"]) / spread if model["pairs"] else 1.0
        for batch in textbytes.row_slices(batches, text):
            tokens, previous, begins = _tokens(batch, text)
            distinct, which = np.unique(tokens, return_inverse=True)
            count = words.find(distinct, _shard(distinct, shards))
            tails = distinct >> _HALF
            contexts = before.find(tails, _shard(tails, shards))
            alone = less(contexts, model["word_discounts"]) / spread + unseen / (model["words"] + 1)
            head, of = np.unique(previous, return_inverse=True)
            where = _shard(head, shards) + np.int32(shards)
            follows = heads.find(head, where)
            pair = pairs.find((previous << _HALF) | (tokens >> _HALF), where[of])
            total = np.maximum(follows["total"], 1)
            left = sum(d * follows[k] for d, k in zip(model["pair_discounts"], ("once", "twice", "more"))) / total
            left = np.where(follows["total"] > 0, left, 1.0)
            chance = less(pair, model["pair_discounts"]) / total[of] + left[of] * alone[which]
            base = np.log10((count + 1) / (model["tokens"] + model["words"] + 1))[which]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in others]
                + [pa.array(np.diff(begins, append=len(tokens))),
                   pa.array(np.add.reduceat((count > 0)[which].astype(np.int64), begins)),
                   pa.array(np.add.reduceat(base, begins)),
                   pa.array(np.add.reduceat(np.log10(chance), begins))],
                [*others, "n_tokens", "n_known", "unigram_score", "score"])

    return run
