"""Large lookup tables as sorted arrays of 64-bit keys, written by Spark tasks and memory-mapped by others.

Each table lies in one folder that all machines reach, cut into shards. Rows are shuffled to the task
of their shard, which sorts and writes them; a task that looks keys up maps the shards it needs, so no
machine ever holds a whole table in memory. A shard has to fit one task: the number of shards follows
``spark.sql.shuffle.partitions``, which is set in proportion to the data.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

Arrays = dict[str, tuple[np.ndarray, np.ndarray]]


def shard_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_arrays(rows: DataFrame, folder: str, shards: int, build: Callable[[int, dict], tuple[Arrays, dict]],
                 stats: str) -> DataFrame:
    """Write the tables that ``build`` makes of each shard's rows; returns its figures, one row per shard.

    ``rows`` has an int column ``shard`` (0 to ``shards`` - 1) and numeric columns. ``build`` gets the
    shard and these columns as numpy arrays, and returns tables by name, each as (sorted keys, values), and a dict of figures
    with the columns of the schema ``stats``. The files are written when the result is computed; a
    repeated task replaces its files with equal ones.
    """
    names = [c for c in rows.columns if c != "shard"]
    columns = [part.split()[0] for part in stats.split(",")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [b for b in batches if b.num_rows]
        if not kept:
            return
        table = pa.Table.from_batches(kept)
        shard = table.column("shard")[0].as_py()
        tables, figures = build(shard, {c: table.column(c).to_numpy() for c in names})
        for name, (keys, values) in tables.items():
            _write(f"{folder}/{name}-{shard}.keys", keys)
            _write(f"{folder}/{name}-{shard}.values", values)
        yield pa.RecordBatch.from_pydict({c: [figures[c]] for c in columns})

    return rows.repartitionById(shards, "shard").mapInArrow(write, stats)


def _write(uri: str, values: np.ndarray) -> None:
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(os.path.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).view(np.uint8).data)
    store.move(part, path)


def _map(uri: str, kind: np.dtype) -> np.ndarray | None:
    store, path = fs.FileSystem.from_uri(uri)
    info = store.get_file_info(path)
    if info.type != fs.FileType.File:
        return None
    if not info.size:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, mode="r")
    with tempfile.NamedTemporaryFile() as copy:  # the mapping outlives the name of the file
        with store.open_input_stream(path) as source:
            while block := source.read(1 << 24):
                copy.write(block)
        copy.flush()
        return np.memmap(copy.name, kind, mode="r")


class ArrayTable:
    """One table of a folder, looked up by key and shard."""

    def __init__(self, folder: str, name: str, kind):
        self._at, self._kind, self._open = f"{folder}/{name}", np.dtype(kind), {}

    def shard(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        if shard not in self._open:
            keys = _map(f"{self._at}-{shard}.keys", np.dtype(np.uint64))
            self._open[shard] = (
                (np.zeros(0, np.uint64), np.zeros(0, self._kind))
                if keys is None else (keys, _map(f"{self._at}-{shard}.values", self._kind))
            )
        return self._open[shard]

    def find(self, keys: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """The value of each key in its shard; zero for keys that the table lacks."""
        found = np.zeros(len(keys), self._kind)
        order = np.lexsort((keys, shards))  # sorted lookups touch each part of a file once
        ends = np.flatnonzero(np.diff(shards[order], append=-1)) + 1
        begin = 0
        for end in ends:
            here = order[begin:end]
            begin = end
            have, values = self.shard(int(shards[here[0]]))
            if len(have):
                at = np.minimum(np.searchsorted(have, keys[here]), len(have) - 1)
                hit = have[at] == keys[here]
                found[here[hit]] = values[at[hit]]
        return found


def sum_by_key(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sum of their counts (1 each unless given)."""
    if not len(keys):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    order = np.argsort(keys, kind="stable") if counts is not None else None
    keys = np.sort(keys) if order is None else keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    if counts is None:
        return keys[first], np.diff(first, append=len(keys))
    return keys[first], np.add.reduceat(counts[order], first)
