"""Grouping near-duplicate texts with DartMinHash signatures.

A text is a weighted set of five-word shingles; a shingle found ``c`` times weighs ``1 + ln(c)``. Hashed darts
fall on the plane of shingles and weights in a fixed order of time. A text keeps, for each coordinate of
its signature, the first dart that hits one of its shingles within its weight, so two texts agree in a
coordinate as often as their weighted similarity. Darts are thrown only up to the time by which every
coordinate is likely to be hit, which makes long texts no dearer than short ones.

Texts that agree in all coordinates of a band meet. In a small band all are compared. In a large one each text is
first compared with three leaders, among them the text with most company over all bands, which joins large groups
of copies at a cost that follows the number of texts. Where a band then still holds texts of several classes, every
text outside its largest class is compared with all others, in blocks that go to separate tasks. So any two
texts that meet are compared, unless they are in one class already. Every comparison is exact, on whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm import textbytes
from quire.llm.storage import save

SHINGLE = 5
BANDS, ROWS = 25, 6  # of texts with a similarity of 0.8, 9995 in 10000 pairs share a band
SMALL = 8  # texts in a band that are all compared with each other at once
BLOCK = 512  # texts on either side of a block of comparisons
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes, their weights and the text each belongs to, ordered by text and hash."""
    data, offsets = textbytes.text_bytes(texts)
    data = textbytes.lower_ascii(data)
    starts, ends, first = textbytes.find_words(data, offsets)
    shingles, owner = textbytes.shingle_hashes(textbytes.hash_ranges(data, starts, ends), first, SHINGLE)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return shingles[at], 1 + np.log(np.diff(at, append=len(shingles))), owner[at]


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int, size: int) -> np.ndarray:
    """Signatures of weighted sets, one row of ``size`` darts for each; an empty set has a row of zeros.

    The weight of an element is cut into cells of width 1. Each cell has its own stream of darts at random
    times; a dart in the last, partly filled cell counts only if it falls within the weight.
    """
    total = np.bincount(owner, weights, sets)
    until = np.where(total > 0, (size * np.log(size) + 2 * size) / np.maximum(total, 1e-12), 0)
    earliest, winner = np.full(sets * size, np.inf), np.zeros(sets * size, np.uint64)
    cells = np.ceil(weights).astype(np.int64)
    of = np.repeat(np.arange(len(elements)), cells)
    cell = np.arange(len(of)) - np.repeat(np.cumsum(cells) - cells, cells)
    seeds = textbytes.mix(elements[of] ^ (cell.astype(np.uint64) * _SPREAD))
    filled, owner = (weights[of] - cell), owner[of]
    open_sets = total > 0
    while open_sets.any():
        live = np.flatnonzero(open_sets[owner])
        octave = np.ceil(np.log2(until[owner[live]] + 0.5) * 2).astype(int)
        for step in np.unique(octave):  # cells with about as many darts to come are handled together
            at, thrown = live[octave == step], 0
            expected = 2.0 ** (step / 2)
            width = max(1, int(expected + 1.5 * np.sqrt(expected) + 0.5))
            clock = np.zeros(len(at))
            while len(at):
                darts = textbytes.mix(seeds[at][:, None] + _STEP * np.arange(thrown + 1, thrown + width + 1, dtype=np.uint64))
                thrown += width
                waits = np.log(((darts >> np.uint64(32)).astype(np.float64) + 0.5) * 2.0**-32)
                times = clock[:, None] - np.cumsum(waits, axis=1)
                row, column = np.nonzero(times < until[owner[at]][:, None])
                dart, time = darts[row, column], times[row, column]
                place = dart * _SPREAD
                hit = (place & np.uint64(0xFFFFFF)).astype(np.float64) * 2.0**-24 < filled[at[row]]
                slot = owner[at[row]] * size + ((place >> np.uint64(40)) * np.uint64(size) >> np.uint64(24)).astype(np.int64)
                dart, time, slot = dart[hit], time[hit], slot[hit]
                np.minimum.at(earliest, slot, time)
                first = earliest[slot] == time
                winner[slot[first]] = dart[first]
                more = times[:, -1] < until[owner[at]]
                at, clock, width = at[more], times[more, -1], max(1, width // 4)
        open_sets &= np.isinf(earliest.reshape(sets, size)).any(axis=1)  # rarely a coordinate needs more time
        until = until * 2
    return winner.reshape(sets, size)


def band_keys(texts: pa.Array) -> np.ndarray:
    """One key per band for each text, equal where all coordinates of the band are; zeros without words."""
    signatures = dart_signatures(*weighted_shingles(texts), len(texts), BANDS * ROWS)
    keys = np.zeros((len(texts), BANDS), np.uint64)
    for row in range(ROWS):
        keys = textbytes.mix(keys + signatures[:, row::ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64))
    return np.where(signatures.any(axis=1)[:, None], keys, np.uint64(0))


def similarities(one: pa.Array, other: pa.Array) -> np.ndarray:
    """Exact weighted similarity of each pair of texts: common weight over joint weight."""
    (a, wa, oa), (b, wb, ob) = weighted_shingles(one), weighted_shingles(other)
    shingles, weights, owner = np.concatenate([a, b]), np.concatenate([wa, wb]), np.concatenate([oa, ob])
    order = np.lexsort((shingles, owner))
    shingles, weights, owner = shingles[order], weights[order], owner[order]
    twice = np.flatnonzero((shingles[1:] == shingles[:-1]) & (owner[1:] == owner[:-1]))
    common = np.bincount(owner[twice], np.minimum(weights[twice], weights[twice + 1]), len(one))
    joint = np.bincount(owner, weights, len(one)) - common
    return common / np.maximum(joint, 1e-12)


def all_similar(one: pa.Array, other: pa.Array, threshold: float) -> np.ndarray:
    """(row in ``one``, row in ``other``) of all pairs that are similar enough, each text compared with each.

    A shingle found ``c`` times counts as ``c`` steps that add up to its weight, so the common weight of all
    pairs is a product of two matrices that tell which text has which step.
    """
    sides = []
    for texts in (one, other):
        shingles, weights, owner = weighted_shingles(texts)
        times = np.rint(np.exp(weights - 1)).astype(np.int64)
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        keys = np.repeat(shingles, times) + step.astype(np.uint64) * _SPREAD
        sides.append((keys, np.repeat(owner, times), step, np.bincount(owner, weights, len(texts))))
    (a, of_a, step, total_a), (b, of_b, _, total_b) = sides
    shared, first = np.unique(a, return_index=True)
    both = np.isin(shared, b)
    shared, step = shared[both], step[first[both]]
    gain = np.where(step > 0, np.log1p(1 / np.maximum(step, 1)), 1.0)
    common = np.zeros((len(one), len(other)))
    places = []
    for keys, owner in ((a, of_a), (b, of_b)):
        at = np.searchsorted(shared, keys)
        known = np.flatnonzero(np.append(shared, 0)[at] == keys) if len(shared) else np.zeros(0, int)
        known = known[np.argsort(at[known], kind="stable")]
        places.append((at[known], owner[known]))
    for low in range(0, len(shared), 2048):
        parts = []
        for at, owner in places:
            own = slice(*np.searchsorted(at, (low, low + 2048)))
            part = np.zeros((len(one) if not parts else len(other), min(2048, len(shared) - low)), np.float32)
            part[owner[own], at[own] - low] = 1
            parts.append(part)
        common += (parts[0] * gain[low : low + 2048].astype(np.float32)) @ parts[1].T
    joint = total_a[:, None] + total_b - common
    row, column = np.nonzero(common >= (threshold - 1e-4) * np.maximum(joint, 1e-12))
    # The products are rounded, so pairs next to the threshold are decided by the exact measure.
    alike = common[row, column] / joint[row, column] >= threshold + 1e-4
    close = np.flatnonzero(~alike)
    for at in np.array_split(close, len(close) // 64 + 1):
        alike[at] = similarities(one.take(pa.array(row[at])), other.take(pa.array(column[at]))) >= threshold - 1e-9
    return np.stack([row[alike], column[alike]], axis=1)


def _texts(docs: DataFrame, text: str) -> DataFrame:
    """(node, text): texts are known by a 64-bit hash, so equal texts are one node."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.xxhash64(whole).alias("node"), whole.alias("text"))


def _bands(docs: DataFrame, text: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textbytes.row_slices(batches, "text"):
            keys = band_keys(batch.column("text"))
            used = np.flatnonzero(keys[:, 0])
            offsets = pa.array(np.arange(len(used) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(pa.array(used)),
                 pa.ListArray.from_arrays(offsets, pa.array(keys[used].view(np.int64).ravel()))], ["node", "bands"])

    return _texts(docs, text).mapInArrow(run, "node long, bands array<long>")


def _alike(pairs: DataFrame, docs: DataFrame, text: str, threshold: float) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar enough."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = save(_texts(docs, text).join(nodes, "node", "left_semi").dropDuplicates(["node"]), "compared-texts")
    both = (pairs.join(texts.withColumnsRenamed({"node": "a", "text": "one"}), "a")
            .join(texts.withColumnsRenamed({"node": "b", "text": "other"}), "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textbytes.row_slices(batches, "one"):
            alike = similarities(batch.column("one"), batch.column("other")) >= threshold - 1e-9
            yield batch.select(["a", "b"]).filter(pa.array(alike))

    return both.mapInArrow(run, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): the root is the smallest node that it is connected with.

    Alternates between hanging larger neighbours and smaller neighbours on each node's smallest one until
    nothing changes, which takes a few rounds even for long chains. Minima are taken before any shuffle.
    """
    links = save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    state = None
    while True:
        ways = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        hung = ways.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("root"))
        rest = hung.join(least, "a").filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = save(rest.unionAll(least.select("a", F.col("root").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def _first_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) to compare first: all within small bands, in large ones each text with three leaders."""
    small = members.filter(F.col("size") <= SMALL).select("band", "node")
    small = small.join(small.withColumnRenamed("node", "b"), "band").filter("node < b").select(F.col("node").alias("a"), "b")
    large = members.filter(F.col("size") > SMALL)
    ranks = [F.col("company"), *(F.xxhash64("node", "band", F.lit(k)) for k in (0, 1))]
    leaders = large.groupBy("band").agg(F.array(*(F.max(F.struct(rank.alias("rank"), "node")) for rank in ranks)).alias("leaders"))
    led = large.join(leaders, "band").withColumn("leader", F.explode("leaders.node")).filter("node <> leader")
    return small.unionAll(led.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))).distinct()


def _links_between(members: DataFrame, classes: DataFrame, docs: DataFrame, text: str, threshold: float) -> DataFrame:
    """Links (a, b) between the classes, by their roots, from comparing all texts of different classes in large bands."""
    placed = members.filter(F.col("size") > SMALL).join(classes, "node", "left").select(
        "band", "node", F.coalesce("root", "node").alias("root"))
    placed = save(placed, "band-members")
    by_class = placed.groupBy("band", "root").agg(F.count("*").alias("n"))
    mixed = by_class.groupBy("band").agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("all")).filter("all > main.n")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    placed = placed.join(mixed.select("band", F.col("main.root").alias("main"), blocks(F.col("all") - F.col("main.n")).alias("rows"),
                                      blocks(F.col("all")).alias("columns")), "band")
    block = lambda n: F.pmod(F.xxhash64("node", "band"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = placed.filter("root <> main").select("band", "node", "root", F.lit(True).alias("outside"), block("rows").alias("row"), "columns") \
        .withColumn("column", every("columns")).drop("columns")
    sides = save(sides.unionByName(placed.select("band", "node", "root", F.lit(False).alias("outside"), block("columns").alias("column"), "rows")
                                   .withColumn("row", every("rows")).drop("rows")), "blocks")
    texts = _texts(docs, text).join(sides.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        one, other = block.filter(block["outside"]), block.filter(pc.invert(block["outside"]))
        pairs = all_similar(one["text"].combine_chunks(), other["text"].combine_chunks(), threshold)
        roots = np.stack([one["root"].to_numpy()[pairs[:, 0]], other["root"].to_numpy()[pairs[:, 1]]], axis=1)
        roots = np.unique(np.sort(roots[roots[:, 0] != roots[:, 1]], axis=1), axis=0)
        return pa.table({"a": roots[:, 0], "b": roots[:, 1]})

    return sides.join(texts, "node").groupBy("band", "row", "column").applyInArrow(run, "a long, b long")


def text_classes(docs: DataFrame, text: str, threshold: float) -> DataFrame:
    """(node, root) for every text that has near-duplicates other than equal texts."""
    bands = save(_bands(docs, text).dropDuplicates(["node"]), "bands").select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = save(bands.join(shared, "band"), "band-members")
    company = members.groupBy("node").agg(F.sum("size").alias("company"))
    links = save(_alike(_first_pairs(members.join(company, "node")), docs, text, threshold), "links")
    classes = connected(links)
    more = save(_links_between(members, classes, docs, text, threshold), "links")
    return connected(links.unionAll(more)) if more.head(1) else classes


def find_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest id in its class) and class_size, in documents.

    Documents are in one class if a chain of texts, each with a similarity of ``threshold`` or more to the
    next, connects them. Equal texts always are, among them NULL and empty ones; texts without near-duplicates
    are alone. Ids may repeat or be NULL; a class of NULL ids only has a NULL class_id.
    """
    classed = _classed(docs.select(F.col(doc_id).alias("doc_id"), text), "doc_id", text, threshold)
    return classed.select("doc_id", F.col("_least").alias("class_id"), F.col("_size").alias("class_size"))


def _classed(docs: DataFrame, doc_id: str, text: str, threshold: float) -> DataFrame:
    """``docs`` without the text, with _node, _root, and the class's smallest id and size."""
    classes = text_classes(docs, text, threshold)
    nodes = docs.select(F.col(doc_id), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("_node"))
    nodes = save(nodes.join(classes.withColumnRenamed("node", "_node"), "_node", "left").select(
        doc_id, "_node", F.coalesce("root", "_node").alias("_root")), "classed")
    sizes = nodes.groupBy("_root").agg(F.min(doc_id).alias("_least"), F.count("*").alias("_size"))
    return nodes.join(sizes, "_root")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class: that with the smallest id, and of equal ids the smallest text hash."""
    classed = _classed(docs, doc_id, text, threshold)
    first = F.min(F.struct(F.col(doc_id).isNull(), F.col(doc_id), F.col("_node")))
    chosen = save(classed.groupBy("_root").agg(first.alias("_first")).select(
        F.col("_first")[doc_id].alias("_id"), F.col("_first._node").alias("_text")), "chosen")
    twice = save(classed.groupBy(F.col(doc_id).alias("_id"), F.col("_node").alias("_text")).count()
                 .filter("count > 1").drop("count"), "repeated-rows")
    node = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    same = node.eqNullSafe(F.col("_text")) & F.col(doc_id).eqNullSafe(F.col("_id"))
    kept = docs.join(chosen, same, "left_semi")
    # Rows that equal another in id and text need one more step, so that only one of them stays.
    return kept.join(twice, same, "left_anti").unionAll(
        kept.join(twice, same, "left_semi").withColumn("_text", node).dropDuplicates([doc_id, "_text"]).drop("_text"))
