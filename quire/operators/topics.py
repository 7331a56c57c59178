"""Topics that run through all chapters, learned from their word counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import STOPWORDS
from quire.operators.keywords import WORD_PATTERN
from quire.session import save_compact

_WORD_PRIOR = 0.1  # added to a word's count in each topic


def chapter_topics(chapters: DataFrame, k: int = 10, rounds: int = 20, vocabulary: int = 1 << 18, top_words: int = 10,
                   stopwords=STOPWORDS, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The share of each topic in every chapter, and the words that mark each topic.

    The first result has book, row_no, topic and share, ``k`` rows for each chapter row with a word that is no
    stopword; shares sum to 1. The second has topic, place, word and probability for the ``top_words`` most probable
    words. Words are runs of letters in lower case. The model (latent Dirichlet allocation, by expectation
    maximisation) learns from the ``vocabulary`` words that most rows have; a row with none of them belongs to all topics alike.
    """
    words = F.transform(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), F.lower)
    ignored = [word.lower() for word in stopwords]
    rows = save_compact(chapters.select("book", "row_no", F.filter(words, lambda word: ~word.isin(ignored)).alias("words")).filter(
        F.size("words") > 0), "chapter_words")
    if rows.isEmpty():
        return (rows.select("book", "row_no", F.lit(0).alias("topic"), F.lit(0.0).alias("share")),
                chapters.sparkSession.createDataFrame([], "topic int, place int, word string, probability double"))
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocabulary).fit(rows)
    features = F.unwrap_udt("features")
    counted = save_compact(counter.transform(rows).select(
        "book", "row_no", features["indices"].alias("terms"), features["values"].cast("array<float>").alias("counts")), "chapter_counts")
    topics = learn_topics(counted, len(counter.vocabulary), k, rounds, seed)

    model = chapters.sparkSession.sparkContext.broadcast(topics.astype(np.float32))

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mixed = [_mix(model.value[terms], counts) for terms, counts in _chapters(batch)]
            ends = pa.array(np.arange(len(mixed) + 1, dtype=np.int32) * k)
            shares = pa.ListArray.from_arrays(ends, np.array(mixed, np.float64).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("book"), batch.column("row_no"), shares], ["book", "row_no", "shares"])

    keys = ", ".join(f"{name} {counted.schema[name].dataType.simpleString()}" for name in ("book", "row_no"))
    shares = counted.mapInArrow(mix, f"{keys}, shares array<double>").select("book", "row_no", F.posexplode("shares").alias("topic", "share"))
    marks = [(topic, place + 1, counter.vocabulary[term], float(topics[term, topic]))
             for topic in range(k) for place, term in enumerate(np.argsort(-topics[:, topic], kind="stable")[:top_words])]
    return shares, chapters.sparkSession.createDataFrame(marks, "topic int, place int, word string, probability double")


def learn_topics(counted: DataFrame, size: int, k: int, rounds: int, seed: int) -> np.ndarray:
    """The probability of each of ``size`` words (rows) in each of ``k`` topics (columns), from terms and counts per chapter.

    In each round every task spreads its chapters' words over the topics and adds them up by word, so that only these
    sums are shuffled, however many chapters there are. The first topics lean towards chapters that are unlike each other.
    """
    common = _words_by_topic(counted, np.full((size, 1), 1 / size))
    turn = F.xxhash64("book", "row_no", "terms", "counts", F.lit(seed))
    some = counted.orderBy(turn).select("terms", "counts").limit(16 * k).toArrow()
    topics = _first_topics([c for batch in some.to_batches() for c in _chapters(batch)], common[:, 0] / max(common.sum(), 1), k, seed)
    for _ in range(rounds):
        topics = _words_by_topic(counted, topics) + _WORD_PRIOR
        topics /= topics.sum(axis=0)
    return topics


def _first_topics(chapters: list[tuple[np.ndarray, np.ndarray]], common: np.ndarray, k: int, seed: int) -> np.ndarray:
    draw = np.random.default_rng(seed)
    lengths = np.array([counts.sum() for _, counts in chapters], np.float64)
    unlike = np.ones(len(chapters))
    topics = np.repeat(common[:, None], k, axis=1)
    for topic in range(k):
        chance = lengths * unlike + 1e-9
        terms, counts = chapters[draw.choice(len(chapters), p=chance / chance.sum())]
        own = np.zeros(len(common))
        own[terms] = counts / max(counts.sum(), 1)
        topics[:, topic] += own
        alike = [np.sqrt(own[t] * c / max(c.sum(), 1)).sum() for t, c in chapters]
        unlike = np.minimum(unlike, np.clip(1 - np.array(alike), 0, 1))
    topics *= draw.uniform(0.9, 1.1, topics.shape)  # tells topics apart that began with equal chapters
    return topics / topics.sum(axis=0)


def _words_by_topic(counted: DataFrame, topics: np.ndarray) -> np.ndarray:
    """How often each word is expected to stand for each topic, over all chapters."""
    size, k = topics.shape
    model = counted.sparkSession.sparkContext.broadcast(topics.astype(np.float32))
    names = [f"topic{topic}" for topic in range(k)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, k))
        for batch in batches:
            for terms, counts in _chapters(batch):
                given = model.value[terms]
                mix = _mix(given, counts)
                total[terms] += given * mix * (counts / (given @ mix))[:, None]
        seen = total.any(axis=1).nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *(pa.array(column) for column in total[seen].T)], ["term", *names])

    sums = counted.mapInArrow(add_up, ", ".join(["term int", *(f"{name} double" for name in names)])).groupBy("term").agg(
        *(F.sum(name).alias(name) for name in names)).toArrow()
    model.unpersist()
    result = np.zeros((size, k))
    result[sums["term"].to_numpy()] = np.column_stack([sums[name].to_numpy() for name in names])
    return result


def _mix(given: np.ndarray, counts: np.ndarray, steps: int = 20) -> np.ndarray:
    """The share of each topic in a chapter, from its words' counts and their probabilities in each topic."""
    k = given.shape[1]
    mix = np.full(k, 1 / k, np.float32)
    for _ in range(steps):
        before, mix = mix, mix * ((counts / (given @ mix)) @ given) + np.float32(50 / k)
        mix /= mix.sum()
        if np.abs(mix - before).max() < 1e-3:
            break
    return mix


def _chapters(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each chapter's terms and their counts."""
    terms, counts = batch.column("terms"), batch.column("counts")
    ends = np.cumsum(terms.value_lengths().to_numpy())[:-1]
    return zip(np.split(terms.flatten().to_numpy(), ends), np.split(counts.flatten().to_numpy(), ends)) if len(terms) else iter(())
