"""Whole texts as flat byte arrays, so that words, shingles and windows are handled by numpy.

Spark hands text columns to Python as Arrow arrays, whose UTF-8 bytes already lie side by side. The
functions here find words in those bytes and hash them without making one Python object per word.
White space is the space character and the ASCII control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 16

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.Generator(np.random.PCG64(20240607))
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def carried(df: DataFrame, made: dict[str, str | T.DataType], drop: tuple = ()) -> tuple[T.StructType, list[str]]:
    """The schema of a result that keeps the columns of ``df`` beside those made, and the names of those kept."""
    fields = [f for f in df.schema.fields if f.name not in drop and f.name not in made]
    schema = T.StructType(list(fields))
    for name, kind in made.items():
        schema = schema.add(name, kind)
    return schema, [f.name for f in fields]


def row_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows holding about ``limit`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty) and the offsets at which each text begins and ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and per text the index of its first word (with the total at the end)."""
    solid = ~_SPACE[data]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]  # a word never runs over from one text into the next
    begins[cuts] = solid[cuts]
    stops[cuts - 1] = solid[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, end), the same in every batch and on every machine."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    low, high = int(starts.min()), int(ends.max())
    powers, inverses = _powers(high - low + 1)
    sums = np.zeros(high - low + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data[low:high]] * powers[: high - low], out=sums[1:])
    # Undoing the power at the start of a range makes its value independent of its position.
    ranged = (sums[ends - low] - sums[starts - low]) * inverses[starts - low]
    return mix(ranged + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` bytes from every position that has as many."""
    n = len(data) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers, inverses = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * inverses[:n])


def _powers(n: int, kept: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of the base and of its inverse modulo 2**64, kept up to 4 million."""
    if len(kept.get("powers", ((), ()))[0]) >= n:
        return kept["powers"]
    size = max(n, SLICE_BYTES + 1)
    both = []
    for base in (int(_BASE), pow(int(_BASE), -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    if size <= 1 << 22:
        kept["powers"] = tuple(both)
    return both[0], both[1]


def shingle_hashes(word_hashes: np.ndarray, first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and the text each run belongs to.

    A text with fewer words, but at least one, has a single shingle of all its words.
    """
    counts = np.diff(first_word)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), n)
    at = first_word[:-1][owner] + np.arange(len(owner)) - (np.cumsum(n) - n)[owner]
    padded = np.append(word_hashes, np.zeros(size, np.uint64))
    total = np.zeros(len(word_hashes), np.uint64)
    for j in range(size):
        total += padded[j : j + len(total)] * _BYTE_CODES[j]
    total = total[at]
    for i in np.flatnonzero(counts[owner] < size):  # the words of the next text do not count
        own = word_hashes[at[i] : at[i] + counts[owner[i]]]
        total[i] = (own * _BYTE_CODES[: len(own)]).sum(dtype=np.uint64)
    total = mix(total)
    return total, owner
