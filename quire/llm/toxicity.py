"""Toxicity of whole texts by a support vector machine over gapped letter subsequences.

Two words are alike if they have the same runs of three letters in order, with gaps allowed at a discount
(the subsequence string kernel). Digits, punctuation and spaces between single letters are skipped, so
"i.d.i.o.t", "idiiot" and "i d i o t" stay close to the plain word, and a stem is known under any ending.

Labels are given per text, so the words at fault are learnt as well: the machine is fitted to likely insults
against words of clean texts, picks the worst words of every toxic text anew, and repeats. The kernel is
taken against a set of landmark words (Nyström). As the fitted function is a weighted sum over
subsequences, it folds into one small table, with which texts are scored in time linear in their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm import textbytes

REACH = 5  # letters from the first to the last of a subsequence, at most, less one
DISCOUNT = 0.75  # for each letter that a subsequence spans
LANDMARKS = 240
_EDGE = 31

_CODES = np.zeros(256, np.int32)
_CODES[np.arange(97, 123)] = np.arange(1, 27)
_CODES[np.arange(65, 91)] = np.arange(1, 27)
_CODES[np.arange(128, 192)] = 27 + np.arange(64) % 4  # letters beyond a-z, by the last byte of each
_CODES[[9, 10, 11, 12, 13, 32]] = _EDGE


class Letters:
    """Texts as letter codes: one edge before each word, its letters, and nothing else."""

    def __init__(self, texts: pa.Array):
        data, offsets = textbytes.text_bytes(texts)
        data = np.insert(data, offsets[:-1], 32)
        codes = _CODES[data]
        used = codes > 0
        owner = np.concatenate(([0], np.cumsum(used)))[offsets[:-1] + np.arange(len(texts))]
        codes = codes[used]
        edge = codes == _EDGE
        first = np.zeros(len(codes), bool)
        first[owner] = True
        keep = ~edge | np.append(~edge[1:], True) | first  # one edge between words
        # Single letters in a row are read as one word.
        single = edge & np.append(~edge[1:], False) & np.append(edge[2:], [True, True])[: len(edge)]
        places = np.flatnonzero(edge & keep)
        alone = single[places]
        joined = alone & np.append(False, alone[:-1]) & ~first[places]
        keep[places[joined]] = False
        self.codes = codes[keep]
        self.starts = np.flatnonzero(self.codes == _EDGE)
        self.lengths = np.diff(self.starts, append=len(self.codes))
        self.first_word = np.append(np.searchsorted(self.starts, np.concatenate(([0], np.cumsum(keep)))[owner]), len(self.starts))

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each pattern of gaps: the positions it starts from, the subsequences there, and their discount."""
        left = np.repeat(self.starts + self.lengths, self.lengths) - np.arange(len(self.codes))
        for last in range(2, REACH + 1):
            at = np.flatnonzero(left > last)
            ends = (self.codes[at] << 10) + self.codes[at + last]
            for middle in range(1, last):
                yield at, ends + (self.codes[at + middle] << 5), DISCOUNT ** (last - 2)

    def word_scores(self, table: np.ndarray) -> np.ndarray:
        """The sum of ``table`` over each word's subsequences, divided by the word's own norm."""
        sums = np.zeros(len(self.codes), np.float32)
        for at, found, discount in self.subsequences():
            sums[at] += table[found] * np.float32(discount)
        return np.add.reduceat(sums, self.starts) / _norms(self.lengths)

    def words(self) -> list[bytes]:
        raw = self.codes.astype(np.uint8).tobytes()
        return [raw[s : s + n] for s, n in zip(self.starts.tolist(), self.lengths.tolist())]


def _norms(lengths: np.ndarray) -> np.ndarray:
    """The norm of a word with as many different letters: its kernel with itself, but for repeats."""
    n = np.maximum(lengths, 3).astype(float)
    squares = sum((last - 1) * DISCOUNT ** (2 * (last - 2)) * np.maximum(n - last, 0) for last in range(2, REACH + 1))
    return np.sqrt(squares)


def _features(words: list[bytes], columns: np.ndarray) -> np.ndarray:
    """Dense subsequence weights of each word, over the given subsequences."""
    letters = _letters_of(words)
    of = np.repeat(np.arange(len(words)), letters.lengths)
    place = np.full(1 << 15, -1)
    place[columns] = np.arange(len(columns))
    out = np.zeros(len(words) * len(columns), np.float32)
    for at, found, discount in letters.subsequences():
        known = place[found] >= 0
        out += np.bincount(of[at[known]] * len(columns) + place[found[known]], minlength=len(out)).astype(np.float32) * np.float32(discount)
    return out.reshape(len(words), -1) / _norms(letters.lengths)[:, None].astype(np.float32)


def _letters_of(words: list[bytes]) -> Letters:
    letters = Letters.__new__(Letters)
    letters.codes = np.frombuffer(b"".join(words), np.uint8).astype(np.int32)
    letters.lengths = np.array([len(w) for w in words])
    letters.starts = np.cumsum(letters.lengths) - letters.lengths
    return letters


class ToxicityModel:
    """The folded table of a fitted machine, and how its scores turn into probabilities."""

    def __init__(self, texts: list[str], toxic: list[int], rounds: int = 6, seed: int = 3):
        self.table = np.zeros(1 << 15, np.float32)
        self.slope, self.offset = 0.0, -10.0
        labels = np.array(toxic, bool)
        if labels.any() and not labels.all():
            random = np.random.default_rng(seed)
            # Scores of texts whose words were fitted are too good, so a third is kept for the probabilities.
            apart = random.permutation(len(labels)) % 3 == 0
            if len(np.unique(labels[apart])) < 2 or len(np.unique(labels[~apart])) < 2:
                apart[:] = True
            texts = pa.array(texts, pa.string())
            fitted = ~apart if not apart.all() else apart
            self._fit(texts.filter(pa.array(fitted)), labels[fitted], Letters(texts.filter(pa.array(apart))), labels[apart], rounds, random)

    def _fit(self, texts: pa.Array, labels: np.ndarray, others: Letters, other_labels: np.ndarray, rounds: int,
             random: np.random.Generator) -> None:
        letters = Letters(texts)
        of = np.repeat(np.arange(len(texts)), np.diff(letters.first_word))
        vocabulary, word = np.unique(np.array(letters.words(), dtype=object), return_inverse=True)
        pairs = np.unique(np.stack([word, of]), axis=1)
        bad = np.bincount(pairs[0][labels[pairs[1]]], minlength=len(vocabulary))
        good = np.bincount(pairs[0][~labels[pairs[1]]], minlength=len(vocabulary))
        long = np.array([len(w) > 3 for w in vocabulary])
        odds = np.log((bad + 0.1) / labels.sum()) - np.log((good + 0.1) / (~labels).sum())
        suspects = np.flatnonzero((odds > 1) & (bad > 1) & long)
        suspects = suspects[np.argsort(-(odds * np.sqrt(bad))[suspects], kind="stable")]
        clean = np.flatnonzero((good > 0) & long)
        landmarks = np.concatenate([suspects[: LANDMARKS // 2], random.permutation(clean)[: LANDMARKS // 2]])
        # Words so often in toxic texts alone that chance would give less than one such word in a hundred trials.
        often = np.log(100 * len(vocabulary)) / -np.log(labels.mean())
        sure = suspects[(bad[suspects] >= often) & (good[suspects] <= 0.01 * bad[suspects])]
        sure = insults = sure if len(sure) else suspects[:10]
        best = (np.inf, self.table)
        hard = clean[:0]
        for _ in range(rounds):
            harmless = np.unique(np.concatenate([random.permutation(clean)[:6000], hard]))
            self.table = self._machine(*([vocabulary[i] for i in some] for some in (landmarks, insults, harmless)))
            scores = _letters_of(list(vocabulary)).word_scores(self.table)
            scores[~long] = -np.inf
            ranked = clean[np.argsort(-scores[clean], kind="stable")]
            hard = np.union1d(hard, ranked[:2000])
            # The worst words of each toxic text are its insults, if no clean text has them.
            worst = np.lexsort((-scores[pairs[0]], pairs[1]))
            rank = np.arange(len(worst)) - np.searchsorted(pairs[1][worst], pairs[1][worst])
            chosen = pairs[0][worst[(rank < 3) & labels[pairs[1][worst]]]]
            insults = np.union1d(sure, chosen[(good[chosen] == 0) & (scores[chosen] > 0)])
            landmarks = np.concatenate([insults[np.argsort(-bad[insults], kind="stable")][: LANDMARKS // 4],
                                        random.permutation(insults)[: LANDMARKS // 4], random.permutation(hard)[: LANDMARKS // 2]])
            landmarks = np.unique(landmarks)
            loss = self._calibrate(self.worst_words(others), other_labels)
            best = min(best, (loss, self.table), key=lambda x: x[0])
        self.table = best[1]
        self._calibrate(self.worst_words(others), other_labels)

    @staticmethod
    def _machine(landmarks: list[bytes], insults: list[bytes], others: list[bytes]) -> np.ndarray:
        """Fit a linear machine (squared hinge loss) in the space of the landmarks and fold it into a table."""
        letters = _letters_of(landmarks)
        columns = np.unique(np.concatenate([found for _, found, _ in letters.subsequences()]))
        marks = _features(landmarks, columns)
        values, vectors = np.linalg.eigh(marks @ marks.T + 1e-3 * np.eye(len(marks)))
        project = marks.T @ (vectors / np.sqrt(np.maximum(values, 1e-3)))
        words = insults + others
        points = np.concatenate([_features(words[i : i + 500], columns) @ project for i in range(0, len(words), 500)])
        points = np.hstack([points, np.ones((len(points), 1))])
        side = np.where(np.arange(len(words)) < len(insults), 1.0, -1.0)
        cost = np.where(side > 0, len(others) / len(insults) / 4, 1.0).clip(0.25, 50)
        weights = np.zeros(points.shape[1])
        ridge = np.eye(len(weights))
        ridge[-1, -1] = 1e-3
        for _ in range(15):  # Newton steps on the points inside the margin
            inside = side * (points @ weights) < 1
            near = points[inside] * cost[inside, None]
            weights = np.linalg.solve(ridge + near.T @ points[inside], near.T @ side[inside])
        table = np.zeros(1 << 15, np.float32)
        table[columns] = project @ weights[:-1]
        return table

    def worst_words(self, letters: Letters) -> np.ndarray:
        """The highest word score of each text; texts without words score as the most harmless."""
        scores = np.where(letters.lengths > 3, letters.word_scores(self.table), -5)
        return np.maximum.reduceat(scores, letters.first_word[:-1]).clip(-5, 5)

    def _calibrate(self, scores: np.ndarray, labels: np.ndarray) -> float:
        """Fit a logistic curve to the scores by Newton steps, with slightly softened labels; returns its loss."""
        target = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
        points, weights = np.stack([scores, np.ones(len(scores))], axis=1), np.zeros(2)
        for _ in range(30):
            chance = 1 / (1 + np.exp(-(points @ weights).clip(-30, 30)))
            curve = (points * (chance * (1 - chance))[:, None]).T @ points + 1e-3 * np.eye(2)
            weights += np.linalg.solve(curve, points.T @ (target - chance) - 1e-3 * weights).clip(-2, 2)
        self.slope, self.offset = weights
        chance = 1 / (1 + np.exp(-(points @ weights).clip(-30, 30)))
        return float(-(target * np.log(chance) + (1 - target) * np.log(1 - chance)).mean())

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        if not len(texts):
            return np.zeros(0)
        return 1 / (1 + np.exp(-(self.worst_words(Letters(texts)) * self.slope + self.offset).clip(-30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, per_label: int,
                    longest: int) -> DataFrame:
    """At most ``per_label`` different texts of each label, chosen by hash from texts of up to ``longest`` characters.

    Only ids and hashes are shuffled; the few chosen ids then go to the texts.
    """
    hashes = docs.filter(F.length(text) <= longest).select(doc_id, F.xxhash64(text).alias("_hash"))
    usable = hashes.join(labels.select(doc_id, (F.col(label) > 0).cast("int").alias("label")), doc_id).filter("label is not null")
    usable = usable.dropDuplicates(["_hash"])
    some = [usable.filter(F.col("label") == value).orderBy("_hash").limit(per_label) for value in (0, 1)]
    chosen = F.broadcast(some[0].unionAll(some[1]))
    return docs.withColumn("_hash", F.xxhash64(text)).join(chosen, [doc_id, "_hash"]).select(F.col(text).alias("text"), "label").distinct()


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
          per_label: int = 1500, longest: int = 20_000) -> ToxicityModel:
    """Fit a model to labelled texts: a bounded sample of ``per_label`` whole texts each, toxic (1) and clean (0).

    ``labels`` has one row per ``doc_id``. Texts over ``longest`` characters are left out of the sample, never
    cut. Without texts of both labels the model finds nothing toxic.
    """
    rows = sorted(map(tuple, labelled_sample(docs, labels, doc_id, text, label, per_label, longest).collect()))
    model = ToxicityModel([r[0] for r in rows], [r[1] for r in rows])
    share, sampled = labels.agg(F.avg((F.col(label) > 0).cast("int"))).first()[0], np.mean([r[1] for r in rows] or [0])
    if share and 0 < share < 1 and 0 < sampled < 1:  # the sample has more toxic texts than the corpus
        model.offset += np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
    return model


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Replace the text by ``score``, the probability that the whole text is toxic (NULL and empty: near 0)."""
    schema, others = textbytes.carried(docs, {"score": "double"}, drop=(text,))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textbytes.row_slices(batches, text):
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in others] + [pa.array(model.score(batch.column(text)))], schema.names)

    return docs.mapInArrow(run, schema)
