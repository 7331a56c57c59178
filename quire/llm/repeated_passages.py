"""Removing passages that occur more than once, byte for byte, anywhere in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts elsewhere. Comparing all such strings
would shuffle many times the corpus, so they are narrowed down first. Every string contains the 40 bytes
with the smallest hash among its own, its anchor. Equal strings have equal anchors, hence strings whose
anchor occurs once are unique. Neighbouring strings mostly share their anchor: they form a stretch, and if
a whole stretch is found again, so are all strings in it. Only where an anchor lies in different
stretches are the strings compared one by one, once for each different stretch.

Counts are kept in sharded arrays (:mod:`quire.llm.hash_arrays`); texts are read three times and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quire.llm import textbytes
from quire.llm.hash_arrays import ArrayTable, shard_count, sum_by_key, write_arrays
from quire.session import work_path

ANCHOR = 40
_STATE = np.dtype([("place", "u8"), ("again", "?"), ("differs", "?")])


class Stretches:
    """Runs of strings of ``length`` bytes with a common anchor, in all texts of a batch."""

    def __init__(self, texts: pa.Array, length: int):
        self.length = length
        self.data, self.offsets = textbytes.text_bytes(texts)
        grams = textbytes.hash_windows(self.data, ANCHOR)
        span = length - ANCHOR + 1
        least = _sliding_minimum(grams, span)
        sizes = np.diff(self.offsets)
        whole = np.zeros(len(least) + 1, np.int32)  # strings that end within their text
        long = np.flatnonzero(sizes >= length)
        np.add.at(whole, self.offsets[long], 1)
        np.add.at(whole, self.offsets[long] + sizes[long] - length + 1, -1)
        valid = np.cumsum(whole[:-1]) > 0
        begins = valid.copy()
        begins[1:] &= ~valid[:-1] | (least[1:] != least[:-1])
        begins[self.offsets[long]] = True
        stops = valid.copy()
        stops[:-1] &= ~valid[1:] | begins[1:]
        self.first, self.last = np.flatnonzero(begins), np.flatnonzero(stops)
        self.anchor = least[self.first]
        self.hash = textbytes.hash_ranges(self.data, self.first, self.last + length)
        self._grams, self._span = grams, span

    def places(self) -> np.ndarray:
        """A number for each stretch by its text and its position there, the same in every scan."""
        text = np.searchsorted(self.offsets, self.first, side="right") - 1
        known = np.flatnonzero(np.diff(self.offsets))
        hashes = np.zeros(len(self.offsets), np.uint64)
        hashes[known] = textbytes.hash_ranges(self.data, self.offsets[known], self.offsets[known + 1])
        return textbytes.mix(hashes[text] + (self.first - self.offsets[text]).astype(np.uint64))

    def repeats_itself(self) -> np.ndarray:
        """Whether the anchor occurs more than once within the stretch, as in periodic text."""
        widths = self.last - self.first + self._span
        at = np.repeat(self.first - (np.cumsum(widths) - widths), widths) + np.arange(widths.sum())
        same = self._grams[at] == np.repeat(self.anchor, widths)
        return np.add.reduceat(same.astype(np.int32), np.cumsum(widths) - widths) > 1 if len(widths) else same

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every string in the chosen stretches."""
        counts = (self.last - self.first + 1)[chosen]
        starts = np.repeat(self.first[chosen] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return starts, textbytes.hash_ranges(self.data, starts, starts + self.length)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, from minima towards both ends of blocks that wide."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, values.dtype)
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return (textbytes.mix(keys) % np.uint64(shards)).astype(np.int32)


def _build_stretches(shard: int, rows: dict) -> tuple[dict, dict]:
    anchor, stretch, place = (rows[c].view(np.uint64) for c in ("anchor", "stretch", "place"))
    order = np.lexsort((place, stretch, anchor))
    anchor, stretch, place, periodic = anchor[order], stretch[order], place[order], rows["periodic"][order] > 0
    first = np.ones(len(order), bool)
    first[1:] = (stretch[1:] != stretch[:-1]) | (anchor[1:] != anchor[:-1])
    at = np.flatnonzero(first)
    state = np.zeros(len(at), _STATE)
    state["place"], state["again"] = place[at], np.diff(at, append=len(order)) > 1
    heads = anchor[at]
    group = np.cumsum(np.append(True, heads[1:] != heads[:-1])) - 1
    state["differs"] = (np.bincount(group) > 1)[group] | np.logical_or.reduceat(periodic, at)
    kept = state["again"] | state["differs"]
    keys, state = stretch[at][kept], state[kept]
    order = np.argsort(keys, kind="stable")
    return {"stretches": (keys[order], state[order])}, {"keys": len(order)}


def _build_strings(shard: int, rows: dict) -> tuple[dict, dict]:
    keys, n = sum_by_key(rows["key"].view(np.uint64), rows["n"].astype(np.int64))
    return {"strings": (keys[n > 1], np.ones((n > 1).sum(), bool))}, {"keys": int((n > 1).sum())}


def remove_repeated(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """Replace the text by what is left of it: kept (UTF-8 bytes), n_bytes, n_removed and n_spans.

    All strings are judged on the texts as they are given, never across two texts; a string may be repeated in
    its own text. The first occurrence goes as well. Cuts can fall inside a character, hence the bytes. A NULL
    text is empty. Other columns are kept, unless a result column has their name.
    """
    spark = docs.sparkSession
    folder, shards = work_path(spark, "repeated-passages"), shard_count(spark)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textbytes.row_slices(batches, text):
            found = Stretches(batch.column(text), length)
            if len(found.first):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_shard(found.anchor, shards)), pa.array(found.anchor.view(np.int64)),
                     pa.array(found.hash.view(np.int64)), pa.array(found.places().view(np.int64)),
                     pa.array(found.repeats_itself().astype(np.int32))], ["shard", "anchor", "stretch", "place", "periodic"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ArrayTable(folder, "stretches", _STATE)
        for batch in textbytes.row_slices(batches, text):
            found = Stretches(batch.column(text), length)
            state = table.find(found.hash, _shard(found.anchor, shards))
            chosen = np.flatnonzero(state["differs"] & (state["place"] == found.places()))
            if len(chosen):
                keys, n = sum_by_key(found.strings(chosen)[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_shard(keys, shards)), pa.array(keys.view(np.int64)), pa.array(n.astype(np.int32))],
                    ["shard", "key", "n"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, single = ArrayTable(folder, "stretches", _STATE), ArrayTable(folder, "strings", bool)
        for batch in textbytes.row_slices(batches, text):
            found = Stretches(batch.column(text), length)
            state = table.find(found.hash, _shard(found.anchor, shards))
            starts, keys = found.strings(np.flatnonzero(state["differs"] & ~state["again"]))
            starts = starts[single.find(keys, _shard(keys, shards))]
            edges = np.zeros(len(found.data) + 1, np.int32)
            np.add.at(edges, np.concatenate([found.first[state["again"]], starts]), 1)
            np.add.at(edges, np.concatenate([found.last[state["again"]], starts]) + length, -1)
            gone = np.cumsum(edges[:-1]) > 0
            left = np.concatenate(([0], np.cumsum(~gone)))[found.offsets]
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            at = found.offsets[:-1][np.diff(found.offsets) > 0]
            begins[at] = gone[at]
            spans = np.concatenate(([0], np.cumsum(begins)))[found.offsets]
            sizes = np.diff(found.offsets)
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [
                None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(found.data[~gone])]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in others]
                + [kept, pa.array(sizes), pa.array(sizes - np.diff(left)), pa.array(np.diff(spans))], schema.names)

    texts = docs.select(text)
    columns = "shard int, anchor long, stretch long, place long, periodic int"
    write_arrays(texts.mapInArrow(stretches, columns), folder, shards, _build_stretches, "keys long").count()
    write_arrays(texts.mapInArrow(strings, "shard int, key long, n int"), folder, shards, _build_strings, "keys long").count()
    made = {"kept": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    schema, others = textbytes.carried(docs, made, drop=(text,))
    return docs.mapInArrow(cut, schema)
