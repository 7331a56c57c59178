"""Byte-pair encoding of whole texts with a SentencePiece model, by a table of prefixes.

Every prefix of a word has exactly one piece that its encoding can end with: a piece that ends there and is
compatible with the last piece of the shorter prefix before it. An automaton over the vocabulary finds all
pieces that end at each place, a test of the two neighbours picks the one that fits, and the ids are read
backwards from the end of the table. Work grows with the length of the text, also for very long words.

Two pieces are compatible if merging the characters of both together gives just these two again. The answer
is kept for each pair, as are the ids of frequent words.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from quire.llm import textbytes

SPACE = "▁"  # the character that stands for a space in pieces
_WORD = re.compile(" +[^ ]*")
_NEVER = float("-inf")
# Words and pairs that a task keeps. A full store is emptied, which costs time only.
_KEPT = 3 << 17


def _pack(piece_id: int) -> bytes:
    return piece_id.to_bytes(4, "little")


class PieceEncoder:
    """The ids of texts under a merge model with byte fallback, no normalisation and a space before each text."""

    def __init__(self, model: bytes):
        self.library = _library(model)
        ids = range(self.library.get_piece_size())
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i)}
        of_bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special.update(of_bytes)
        self.ids = {self.library.id_to_piece(i): i for i in ids if i not in special}
        self._scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("pieces of this model run over the start of a word")
        if self.library.normalize("ﬁ  x") != f"{SPACE}ﬁ{SPACE * 2}x":
            raise ValueError("this model changes texts before it encodes them")
        self._ends = ahocorasick.Automaton()
        # Which pieces can follow a piece, the start of a word, or a character outside the vocabulary.
        self._follow: dict[str, dict[str, bool]] = {piece: {} for piece in self.ids}
        self._start: dict[str, bool] = {}
        self._outside: dict[str, dict[str, bool]] = {}
        self._tested = 0
        for piece, follow in self._follow.items():
            self._ends.add_word(piece, (piece, len(piece), follow))
        self._ends.make_automaton()
        self._packed = {piece: _pack(i) for piece, i in self.ids.items()}
        self._bytes = [_pack(i) for i in of_bytes]
        self._begin, self._end = _pack(self.library.bos_id()), _pack(self.library.eos_id())
        self._words: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Merge neighbours of a short text, best score first and leftmost among equals, until none is a piece."""
        parts, scores = list(text), self._scores
        ranks = [scores.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (best := max(ranks)) > _NEVER:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = scores.get(parts[at - 1] + parts[at], _NEVER)
            if at < len(ranks):
                ranks[at] = scores.get(parts[at] + parts[at + 1], _NEVER)
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether the two pieces can follow each other; an empty ``left`` stands for the start of a word."""
        return self.merge(left + right) == ([left, right] if left else [right])

    def split(self, word: str) -> list[str]:
        """The pieces of a word; a character outside the vocabulary is a piece of its own."""
        if self._tested > _KEPT:
            self._forget()
        # For each prefix its last piece, and what is known of the pieces that can follow it.
        last, after, done = ["", *word], [self._start, *[None] * len(word)], -1
        for end, (piece, size, follow) in self._ends.iter(word):  # all pieces that end here
            if end == done:
                continue
            begin = end + 1 - size
            known = after[begin]
            if known is None:
                known = after[begin] = self._outside.setdefault(last[begin], {})
            fits = known.get(piece)
            if fits is None:
                fits = known[piece] = self.compatible(last[begin], piece)
                self._tested += 1
            if fits:
                done = end
                last[end + 1], after[end + 1] = piece, follow
        pieces, end = [], len(word)
        while end:
            piece = last[end]
            pieces.append(piece)
            end -= len(piece)
        pieces.reverse()
        return pieces

    def _forget(self) -> None:
        for known in (self._start, self._outside, *self._follow.values()):
            known.clear()
        self._tested = 0

    def _word_ids(self, word: str) -> bytes:
        packed = self._packed
        ids = b"".join([packed.get(piece) or self._fallback(piece) for piece in self.split(word.replace(" ", SPACE))])
        if len(word) <= 64:
            if len(self._words) >= _KEPT:
                self._words.clear()
            self._words[word] = ids
        return ids

    def _fallback(self, char: str) -> bytes:
        return b"".join(self._bytes[b] for b in char.encode())

    def encode(self, text: str | None) -> bytes:
        """All ids of a text as little-endian 32-bit integers, between the ids of begin and end."""
        words = _WORD.findall(" " + text.replace(SPACE, " ")) if text else []
        known, make = self._words.get, self._word_ids
        return b"".join([self._begin, *[known(word) or make(word) for word in words], self._end])


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file, by default the 32,000-piece model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def _library(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Replace the text by ``ids``: the ids of its pieces between those of begin and end, as the library gives them.

    NULL and empty texts have only these two. All other columns are kept, except one named ``ids``. The model,
    about half a megabyte whatever the data, travels with the tasks.
    """
    schema, others = textbytes.carried(docs, {"ids": T.ArrayType(T.IntegerType())}, drop=(text,))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in textbytes.row_slices(batches, text, 1 << 20):
            rows = [encoder.encode(value) for value in batch.column(text).to_pylist()]
            offsets = np.cumsum([0, *map(len, rows)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.frombuffer(b"".join(rows), "<i4"))
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), ids], schema.names)

    return docs.mapInArrow(run, schema)


def decode_ids(ids: Column | str, model: bytes) -> Column:
    """The text that ids stand for; NULL ids give NULL, bytes that are no UTF-8 give U+FFFD."""

    @F.arrow_udf(T.StringType())
    def decode(rows: pa.Array) -> pa.Array:
        library, values, ends = _library(model), rows.values.to_numpy(), rows.offsets.to_numpy()
        # One row at a time: a list of ids takes ten times the memory of the array.
        texts = (library.decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:]))
        return pa.array([text if known else None for text, known in zip(texts, rows.is_valid().to_pylist())], pa.string())

    return decode(ids)


@F.arrow_udf(T.StringType())
def ids_sha256(rows: pa.Array) -> pa.Array:
    """Lowercase hexadecimal SHA-256 of arrays of ids, written as little-endian 32-bit integers."""
    values, ends = rows.values.to_numpy(), rows.offsets.to_numpy()
    return pa.array([hashlib.sha256(values[a:b].astype("<u4")).hexdigest() for a, b in zip(ends, ends[1:])])
