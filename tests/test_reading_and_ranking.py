"""Steps between articles, audiences, keywords and character ranks against plain computations."""

import collections
import math
import os
import random
import re
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from quire.operators import keywords, networks, reading
from quire.plans import chapter_jobs, event_jobs

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def plain_next_articles(rows):
    sessions = collections.defaultdict(set)
    for session, article, at in rows:
        if session is not None and article is not None and at is not None:
            sessions[session].add((at, article.encode()))
    steps = collections.Counter()
    for events in sessions.values():
        path = [a.decode() for _, a in sorted(events)]
        steps.update({(a, b) for a, b in zip(path, path[1:]) if a != b})
    return dict(steps)


def test_next_articles_of_odd_and_long_sessions(spark):
    pick = random.Random(2)
    rows = [("long", f"a{pick.randrange(6)}", START + timedelta(seconds=pick.randrange(4000))) for _ in range(1500)]
    rows += [(f"s{pick.randrange(40)}", pick.choice(["a1", "a2", "é", None]), START + timedelta(seconds=30 * pick.randrange(9)))
             for _ in range(600)]
    rows += rows[:50] + [(None, "a1", START), ("s1", "a1", None), ("x", "a1", START), ("x", "a9", START + timedelta(days=3))]
    pick.shuffle(rows)
    events = spark.createDataFrame(rows, "session_id string, article_id string, timestamp timestamp")
    expected = plain_next_articles(rows)
    for seconds in (60, 10_000):
        got = reading.next_articles(events, seconds).collect()
        assert {(r.article_id, r.next_article_id): r.sessions for r in got} == expected and len(got) == len(expected)
    assert reading.next_articles(events.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_next_articles_of_messages(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    rows = event_jobs.parse_events(spark, folder).select("session_id", "article_id", "timestamp").collect()
    got = event_jobs.next_articles(spark, folder).collect()
    assert {(r.article_id, r.next_article_id): r.sessions for r in got} == plain_next_articles(map(tuple, rows))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audience_on_four_levels(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    parsed = event_jobs.parse_events(spark, folder).selectExpr(
        "partition", "offset", "article_id", "date_format(timestamp, 'yyyy-MM-dd') as day", "category", "user_id", "session_id")
    messages = spark.read.parquet(f"{folder}/event_messages.parquet").select("partition", "offset", "key", "value")
    once = {(r.key and bytes(r.key), r.value and bytes(r.value)): r for r in messages.join(parsed, ["partition", "offset"]).collect()}
    groups = collections.defaultdict(list)
    for r in once.values():
        if r.day is not None and r.article_id is not None:
            for group in (("day_category", r.day, r.category), ("day", r.day, None), ("category", None, r.category), ("all", None, None)):
                groups[group].append(r)
    got = event_jobs.audience_report(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        rows = groups[r.level, r.day and str(r.day), r.category]
        assert (r.views, r.readers, r.sessions) == (
            len(rows), len({x.user_id for x in rows} - {None}), len({x.session_id for x in rows} - {None}))


def test_audience_keeps_empty_and_missing_keys_apart(spark):
    # Invented messages: one twice, and the same value under an empty, a missing and another key.
    value = b'{"user_id":"u","article_id":"a","timestamp":"2026-03-02T23:30:00Z","category":null}'
    messages = spark.createDataFrame([(k, value) for k in (b"u", b"u", b"", None, None, b"v")] + [(b"u", None)], "key binary, value binary")
    got = {(r.level, r.category): (r.views, r.readers, r.sessions) for r in reading.audience(messages).collect()}
    assert got == {(level, None): (4, 1, 0) for level in ("day_category", "day", "category", "all")}
    assert reading.audience(messages.limit(0)).count() == 0


def test_audience_shuffles_each_reader_once_for_all_levels(spark):
    # Invented messages: one reader and one session on two days in two categories, and a category that is missing.
    values = [f'{{"user_id":"u","session_id":"s","article_id":"a","timestamp":"2026-03-0{day}T10:00:00Z","category":{category}}}'.encode()
              for day, category in ((2, '"x"'), (2, '"y"'), (3, '"x"'), (3, "null"))]
    report = reading.audience(spark.createDataFrame([(b"k", v) for v in values * 2], "key binary, value binary"))
    # For telling events apart, for the readers and sessions, and for the sums.
    assert report._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
    got = collections.Counter((r.level, r.views, r.readers, r.sessions) for r in report.collect())
    assert got == {("day_category", 1, 1, 1): 4, ("day", 2, 1, 1): 2, ("category", 2, 1, 1): 1, ("category", 1, 1, 1): 2, ("all", 4, 1, 1): 1}


def plain_keywords(rows):
    words = {(b, n): collections.Counter(w.lower() for w in re.findall(r"[^\W\d_]+", t)) for b, n, t in rows if t is not None}
    found, total = collections.Counter(), collections.Counter(b for b, _ in words)
    for (book, _), counts in words.items():
        found.update((book, w) for w in counts)
    return {(b, n): {w: (c, c * math.log(total[b] / found[b, w])) for w, c in counts.items() if found[b, w] < total[b]}
            for (b, n), counts in words.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keywords_have_the_best_scores_of_their_row(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    rows = spark.read.parquet(f"{folder}/chapter_texts.parquet").select("book", "row_no", "text").collect()
    expected, got = plain_keywords(map(tuple, rows)), collections.defaultdict(list)
    for r in chapter_jobs.chapter_keywords(spark, folder).collect():
        count, score = expected[r.book, r.row_no][r.word]
        assert r["count"] == count and r.score == pytest.approx(score)
        got[r.book, r.row_no].append(r.score)
    for row, words in expected.items():
        assert sorted(got[row], reverse=True) == pytest.approx(sorted((s for _, s in words.values()), reverse=True)[:10])


def test_keywords_of_short_and_missing_texts(spark):
    rows = [("b", 1, "Maren's ship. MAREN İs"), ("b", 2, ""), ("b", 3, None), ("b", 4, "ship 12 ship"), ("c", 1, "alone")]
    got = keywords.chapter_keywords(spark.createDataFrame(rows, "book string, row_no int, text string"), 2).collect()
    assert {(r.row_no, r.word, r["count"]) for r in got} == {(1, "maren", 2), (1, "i̇s", 1), (4, "ship", 2)}


def exact_ranks(links):
    """Scores of one network by solving its equations."""
    names = sorted({a for a, _ in links})
    place = {n: i for i, n in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    for (a, b), w in links.items():
        weights[place[a], place[b]] = w
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * weights / weights.sum(axis=0), np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, scores))


def test_ranks_of_chains_pairs_and_stars(spark):
    pairs = [("chain", f"n{i:02}", f"n{i + 1:02}", 1 + i % 3) for i in range(12)]
    pairs += [("pair", "A", "B", 5), ("pair", "A", "A", 99)] + [("star", "A", f"B{i}", i + 1) for i in range(30)]
    links = collections.defaultdict(lambda: collections.defaultdict(int))
    for book, a, b, n in pairs:
        if a != b:
            links[book][a, b] += n
            links[book][b, a] += n
    got = networks.rank_nodes(networks.name_links(spark.createDataFrame(pairs, "book string, char1 string, char2 string, count long")))
    got = {(r.book, r.name): r.score for r in got.collect()}
    expected = {(book, name): s for book, found in links.items() for name, s in exact_ranks(found).items()}
    assert got == pytest.approx(expected, rel=1e-3)


def test_large_networks_are_ranked_like_small_ones(spark):
    pairs = [("small", "A", "B", 5), ("small", "B", "C", 2)] + [("large", f"n{i}", f"n{i * i % 30}", i + 1) for i in range(30)]
    links = networks.name_links(spark.createDataFrame(pairs, "book string, char1 string, char2 string, count long"))
    whole, mixed = ({(r.book, r.name): r.score for r in networks.rank_nodes(links, at_once=n).collect()} for n in (1000, 10))
    assert len(whole) > 20 and mixed == pytest.approx(whole, rel=1e-3)


def test_character_ranks_of_books(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = chapter_jobs.chapters(spark, folder)
    vocabulary = {r.word for r in chapter_jobs.frequent_names(spark, folder).collect()}
    links = collections.defaultdict(collections.Counter)
    for row in rows.filter("text is not null").collect():
        placed = [(i, w) for i, w in enumerate(re.split(r"[ \t\n\x0b\f\r]+", row.text)) if w in vocabulary]
        for at, (i, a) in enumerate(placed):
            for j, b in placed[at + 1 :]:
                if j - i > 50:
                    break
                if a != b:
                    links[row.book].update([(a, b), (b, a)])
    got = {(r.book, r.name): r.score for r in chapter_jobs.character_rank(spark, folder).collect()}
    assert got == pytest.approx({(b, n): s for b, found in links.items() for n, s in exact_ranks(found).items()}, rel=1e-3)
