"""Finding benchmark items in documents, as whole passages or with small changes.

Documents are compared with items of a benchmark in windows of each item's own number of words, by their
five-word shingles; a document with fewer words is one window. Windows and items have SimHash fingerprints of 128
bits, each the majority of its shingles' hash bits. Fingerprints that differ in at most 31 bits have one of 16 blocks
in which at most one bit differs, so a table of items by block, which lists each item under all such values, finds
every item within that radius. Its shingles then decide: a shingle weighs the less the more distinct items of the
whole benchmark have it, and what a window has besides weighs as much as the item's shingles do on average.

Only windows with enough weight of shingles that occur in the benchmark get a fingerprint; no other window can reach
the threshold. At a similarity of 0.8, about one fingerprint in 500 lies beyond the radius.

The benchmark is the query set: it goes to the tasks in blocks of bounded size, and documents are never
shuffled. A NULL text is empty. Items of fewer than five words are found where they occur word for word; they are too
short to make a document contaminated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm import textbytes
from quire.llm.storage import save

SHINGLE = 5
_BLOCKS = 16  # of 8 bits
RADIUS = 2 * _BLOCKS - 1
_PIECE = 1 << 14
_WEIGHT = 1 << 10  # whole numbers keep the sums of a window the same wherever it lies


class BenchmarkIndex:
    """The shingles of one block of items with their weights, and the items that have them.

    ``shared`` has the shingles that several distinct items of the benchmark have, and how many do.
    """

    def __init__(self, items: pa.Table, shared: pa.Table, item_id: str, text: str, threshold: float):
        self.threshold = threshold
        self.ids = items.column(item_id).combine_chunks()
        shingles, owner, self.words = _shingles(items.column(text).combine_chunks())
        long = self.words[owner] >= SHINGLE
        self.known, of = np.unique(shingles[long], return_inverse=True)
        pairs = np.unique(of * len(self.words) + owner[long])
        of, self.items = np.divmod(pairs, max(1, len(self.words)))
        self.first = np.searchsorted(of, np.arange(len(self.known) + 1))
        self.weights = np.ones(len(self.known))  # what many items share tells little
        often, times = shared["shingle"].to_numpy().view(np.uint64), shared["n"].to_numpy()
        _, at, other = np.intersect1d(self.known, often, assume_unique=True, return_indices=True)
        self.weights[at] = 1 / times[other]
        self.total = np.bincount(self.items, self.weights[of], len(self.words))
        self.mean = self.total / np.maximum(np.bincount(self.items, minlength=len(self.words)), 1)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[_low(self.known)] = True
        self._index_fingerprints(shingles, owner)
        self.short = _short_items(items.column(text).combine_chunks(), self.words)

    def _index_fingerprints(self, shingles: np.ndarray, owner: np.ndarray) -> None:
        """Fingerprints of the items, and a table of items by window width, block and block value."""
        item = np.flatnonzero(self.words >= SHINGLE)
        sizes = self.words[item] - SHINGLE + 1
        self.widths, rank = np.unique(sizes, return_inverse=True)
        self.least = np.full(len(self.widths), np.inf)  # weight that a window needs for the lightest item of its width
        np.minimum.at(self.least, rank, self.threshold * self.total[item])
        self.prints = np.zeros((len(self.words), _BLOCKS), np.uint8)
        first = np.searchsorted(owner, item)
        for at, begin, size in zip(item, first, sizes):
            own = shingles[begin : begin + size]
            self.prints[at] = _fingerprints(_votes(own, self.places(own), self.weights), np.array([0]), size)[0]
        near = self.prints[item][:, :, None] ^ np.array([0, *(1 << np.arange(8))], np.uint8)
        keys = ((rank[:, None] * _BLOCKS + np.arange(_BLOCKS))[:, :, None] * 256 + near).ravel()
        order = np.argsort(keys, kind="stable")
        self.keys, self.first_listed = np.unique(keys[order], return_index=True)
        self.first_listed = np.append(self.first_listed, len(keys))
        self.listed = np.repeat(item, near[0].size if len(item) else 0)[order]

    def places(self, shingles: np.ndarray) -> np.ndarray:
        """Where each shingle is among the known ones, -1 for those that no item has."""
        maybe = np.flatnonzero(self.seen[_low(shingles)])
        places = np.full(len(shingles), -1)
        if len(maybe):
            at = np.minimum(np.searchsorted(self.known, shingles[maybe]), len(self.known) - 1)
            places[maybe] = np.where(self.known[at] == shingles[maybe], at, -1)
        return places

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, int, float]]:
        """(row, item, first word, words, similarity) of the best window for each item found in a text."""
        shingles, owner, words = _shingles(texts)
        places = self.places(shingles)
        ends = np.searchsorted(owner, np.arange(len(words) + 1))
        found = []
        for row in np.unique(owner[places >= 0]):
            own = slice(ends[row], ends[row + 1])
            for item in self._candidates(shingles[own], places[own]):
                if match := self._best_window(shingles[own], places[own], item):
                    found.append((int(row), int(item), *match))
        return found

    def _candidates(self, shingles: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Items with a fingerprint near that of a window of their own width."""
        sums = np.concatenate(([0.0], np.cumsum(np.where(places >= 0, self.weights[places], 0))))
        starts = []
        for width, least in zip(np.minimum(self.widths, len(shingles)), self.least):
            starts.append(np.flatnonzero(sums[width:] - sums[:-width] >= least - 1e-9))
        found = [np.zeros(0, int)]
        reach = int(self.widths[-1]) if len(self.widths) else 0
        for piece in np.unique(np.concatenate([np.zeros(0, int), *starts]) // _PIECE) * _PIECE:
            here = slice(piece, piece + _PIECE + reach)
            votes = _votes(shingles[here], places[here], self.weights)
            for rank, every in enumerate(starts):
                some = every[(every >= piece) & (every < piece + _PIECE)]
                if len(some):
                    found.append(self._near(rank, _fingerprints(votes, some - piece, min(int(self.widths[rank]), len(shingles)))))
        return np.unique(np.concatenate(found))

    def _near(self, rank: int, prints: np.ndarray) -> np.ndarray:
        """Items of one width whose fingerprint lies within the radius of one of ``prints``."""
        keys = (rank * _BLOCKS + np.arange(_BLOCKS)) * 256 + prints
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        window, block = np.nonzero(self.keys[at] == keys)
        at = at[window, block]
        counts = self.first_listed[at + 1] - self.first_listed[at]
        places = np.repeat(self.first_listed[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        pairs = np.unique(np.repeat(window, counts) * len(self.words) + self.listed[places])
        window, item = np.divmod(pairs, len(self.words))
        return item[np.bitwise_count(prints[window] ^ self.prints[item]).sum(axis=1) <= RADIUS]

    def search_short(self, texts: pa.Array) -> list[tuple[int, int, int, int, float]]:
        """The first place in each text at which an item of fewer than five words occurs word for word."""
        found = []
        for size, (known, items) in self.short.items():
            hashes, owner, words = _shingles(texts, size)
            first = np.cumsum(np.maximum(words - size + 1, np.minimum(words, 1)))
            at = np.flatnonzero(np.isin(hashes, known) & (words[owner] >= size))
            place = at - np.concatenate(([0], first))[owner[at]]
            for begin, row, value in zip(place, owner[at], hashes[at]):
                found += [(int(row), int(item), int(begin), size, 1.0) for item in items[known == value]]
        return [match for i, match in enumerate(sorted(found)) if not i or sorted(found)[i - 1][:2] != match[:2]]

    def _best_window(self, shingles: np.ndarray, places: np.ndarray, item: int) -> tuple[int, int, float] | None:
        width = min(int(self.words[item]) - SHINGLE + 1, len(shingles))
        common = np.zeros(len(places), bool)
        known = np.flatnonzero(places >= 0)
        for at in known:
            of = self.items[self.first[places[at]] : self.first[places[at] + 1]]
            common[at] = of[min(np.searchsorted(of, item), len(of) - 1)] == item
        weights = np.where(common, self.weights[places], 0)
        sums = np.concatenate(([0.0], np.cumsum(weights)))
        best = None
        # A repeated shingle counts once in the similarity, so these sums are never too small.
        for start in np.flatnonzero(sums[width:] - sums[:-width] >= self.threshold * self.total[item] - 1e-9):
            _, at = np.unique(shingles[start : start + width], return_index=True)
            shared = weights[start + at].sum()
            alike = float(shared / (self.total[item] + self.mean[item] * np.sum(~common[start + at])))
            if alike >= self.threshold - 1e-9 and (best is None or alike > best[2] + 1e-9):
                best = int(start), width + SHINGLE - 1, alike
        return best


def _votes(shingles: np.ndarray, places: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Running sums of the shingles' hash bits, weight for ones and against zeros; those not in the benchmark weigh 1."""
    weight = np.where(places >= 0, weights[places], 1.0) if len(weights) else np.ones(len(places))
    bits = np.stack([shingles, textbytes.mix(shingles)], axis=1).view(np.uint8)
    signs = np.unpackbits(bits, axis=1).astype(np.int32) * 2 - 1
    sums = np.zeros((len(shingles) + 1, signs.shape[1]), np.int32)
    np.cumsum(signs * np.rint(weight * _WEIGHT).astype(np.int32)[:, None], axis=0, dtype=np.int32, out=sums[1:])
    return sums


def _fingerprints(votes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The majority of each bit over ``width`` shingles from each start, as bytes."""
    return np.packbits(votes[starts + width] > votes[starts], axis=1)


def _short_items(texts: pa.Array, words: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By number of words below a shingle's: the hashes of whole items and the items."""
    short = {}
    for size in range(1, SHINGLE):
        items = np.flatnonzero(words == size)
        if len(items):
            short[size] = _shingles(texts.take(pa.array(items)), size)[0], items
    return short


def _shingles(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = textbytes.text_bytes(texts)
    data = textbytes.lower_ascii(data)
    starts, ends, first = textbytes.find_words(data, offsets)
    shingles, owner = textbytes.shingle_hashes(textbytes.hash_ranges(data, starts, ends), first, size)
    return shingles, owner, np.diff(first)


def _low(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64((1 << 20) - 1)).astype(np.int64)


def shared_shingles(items: DataFrame, text: str) -> DataFrame:
    """(shingle, n, blocks): shingles that ``n`` > 1 distinct items have, and the blocks of those items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textbytes.row_slices(batches, text):
            shingles, owner, words = _shingles(batch.column(text))
            whole = np.zeros(len(words), np.uint64)  # equal for items of the same words
            np.add.at(whole, owner, textbytes.mix(shingles))
            yield pa.RecordBatch.from_arrays([batch.column("_block").take(pa.array(owner)), pa.array(whole[owner].view(np.int64)),
                                              pa.array(shingles.view(np.int64))], ["block", "item", "shingle"])

    rows = items.select("_block", text).mapInArrow(run, "block long, item long, shingle long").distinct()
    return rows.groupBy("shingle").agg(F.countDistinct("item").alias("n"), F.collect_set("block").alias("blocks")).filter("n > 1")


def indexes(benchmark: DataFrame, item_id: str, text: str, threshold: float, size: int) -> Iterator[BenchmarkIndex]:
    """Indexes of the benchmark in blocks of about ``size`` items, all with the weights of the whole benchmark."""
    blocks = max(1, -(-benchmark.count() // size))
    items = benchmark.select(item_id, text, F.pmod(F.xxhash64(item_id, text), F.lit(blocks)).alias("_block"))
    shared = save(shared_shingles(items, text), "shared-shingles")
    for block in range(blocks):
        yield BenchmarkIndex(items.filter(F.col("_block") == block).toArrow(),
                             shared.filter(F.array_contains("blocks", F.lit(block).cast("long"))).select("shingle", "n").toArrow(),
                             item_id, text, threshold)


def find_items(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", threshold: float = 0.8,
               block: int = 20_000) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, first_word, n_words and similarity.

    The place is that of the most similar window, the first of equals, in words from 0.
    """
    spark = docs.sparkSession
    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType),
                           T.StructField("item_id", benchmark.schema[item_id].dataType)])
    for name, kind in (("first_word", "long"), ("n_words", "long"), ("similarity", "double")):
        schema = schema.add(name, kind)
    found = spark.createDataFrame([], schema)
    for items in indexes(benchmark, item_id, item_text, threshold, block):
        index = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in textbytes.row_slices(batches, text):
                if matches := index.value.search(batch.column(text)) + index.value.search_short(batch.column(text)):
                    row, item, first, words, alike = zip(*matches)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(doc_id).take(pa.array(row)), index.value.ids.take(pa.array(item)),
                         pa.array(first), pa.array(words), pa.array(alike)], schema.names)

        found = found.unionAll(docs.select(doc_id, text).mapInArrow(run, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", threshold: float = 0.8, block: int = 20_000) -> DataFrame:
    """``docs`` without the rows in whose text an item of five words or more is found."""
    for items in indexes(benchmark, item_id, item_text, threshold, block):
        index = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in textbytes.row_slices(batches, text):
                clean = np.ones(batch.num_rows, bool)
                clean[[match[0] for match in index.value.search(batch.column(text))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
