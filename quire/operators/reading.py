"""What readers do with articles: audiences, the way from one article to the next, reading times and return visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.events import decode_messages, suspicious_users
from quire.session import materialize

_DAY_MICROS = 86_400_000_000


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(_DAY_MICROS)).cast("int"))


def message_digest() -> Column:
    """What tells one event from another: a digest of a message's key, NULL or not, and value."""
    return F.unhex(F.sha2(F.concat(F.coalesce(F.sha2("key", 256), F.lit("")).cast("binary"), F.col("value")), 256))


def next_articles(events: DataFrame, block_seconds: int = 60) -> DataFrame:
    """(article_id, next_article_id, sessions): in how many sessions readers went from one article to another.

    Events without session, article or time are left out, and those equal in all three count once. A session's
    events follow each other by time, then by article id; views of one article in a row are no step.

    A session is cut into blocks of ``block_seconds``, so that no task has to order a whole session. Steps within a
    block come from its events alone, and each block's last article leads to the first one of the next block.
    """
    seen = events.filter("session_id is not null and article_id is not null and timestamp is not null").select(
        "session_id", F.unix_micros("timestamp").alias("at"), "article_id")
    block = F.floor(F.col("at") / F.lit(block_seconds * 1_000_000)).alias("block")
    blocks = seen.groupBy("session_id", block).agg(F.array_sort(F.collect_set(F.struct("at", "article_id"))).alias("seen"))
    articles = F.col("seen.article_id")
    moves = F.zip_with(articles, F.slice(articles, 2, F.size(articles)), lambda a, b: F.struct(a.alias("article_id"), b.alias("next_article_id")))
    blocks = materialize(blocks.select(
        "session_id", "block", F.element_at(articles, 1).alias("first"), F.element_at(articles, -1).alias("last"),
        F.array_distinct(F.filter(moves, lambda m: m["article_id"] != m["next_article_id"])).alias("moves")))

    onwards = F.lead("first").over(Window.partitionBy("session_id").orderBy("block"))
    between = blocks.select("session_id", F.col("last").alias("article_id"), onwards.alias("next_article_id"))
    steps = blocks.select("session_id", F.inline("moves")).unionByName(between.filter("article_id != next_article_id"))
    return steps.distinct().groupBy("article_id", "next_article_id").agg(F.count("*").alias("sessions"))


def audience(messages: DataFrame) -> DataFrame:
    """(level, day, category, views, readers, sessions): article events with their distinct readers and sessions.

    ``level`` is 'day_category', 'day', 'category' or 'all' and names what a row covers; day (UTC) and category are
    NULL where it does not name them, and NULL is also a category of its own. Messages equal in key and value count
    once; those without an event time or an article do not count.

    Messages are compared by digest. Then each reader and each session shrinks to the set of days and categories where it
    was seen. Such a set has at most as many entries as the report has rows, however many events one user sends, and it
    tells in which rows of all four levels the reader or session counts.
    """
    # The event fields follow from the value, so telling events apart by them as well adds none.
    events = decode_messages(messages.withColumn("digest", message_digest()), keep=("digest",)).filter(
        "timestamp is not null and article_id is not null")
    fields = ("day", "category", "user_id", "session_id")
    once = events.select("digest", utc_day("timestamp").alias("day"), *fields[1:]).distinct()
    day, category, user, session = map(F.col, fields)
    # One row for each day and category, with its views, one for each reader and one for each session.
    seen = once.groupingSets([[day, category], [user], [session]], day, category, user, session).agg(
        F.when(F.grouping("day") == 0, F.count("*")).alias("views"), F.collect_set(F.struct("day", "category")).alias("places"))
    rows = F.concat(
        F.transform("places", lambda place: _audience_row("day_category", place["day"], place["category"])),
        F.transform(F.array_distinct("places.day"), lambda day: _audience_row("day", day=day)),
        F.transform(F.array_distinct("places.category"), lambda category: _audience_row("category", category=category)),
        F.array(_audience_row("all")))
    return seen.select("views", "user_id", "session_id", F.inline(rows)).groupBy("level", "day", "category").agg(
        F.sum("views").alias("views"), F.count("user_id").alias("readers"), F.count("session_id").alias("sessions"))


def _audience_row(level: str, day: Column | None = None, category: Column | None = None) -> Column:
    """What names a row of the audience report."""
    day = F.lit(None).cast("date") if day is None else day
    category = F.lit(None).cast("string") if category is None else category
    return F.struct(F.lit(level).alias("level"), day.alias("day"), category.alias("category"))


def reading_times(events: DataFrame, block_seconds: int = 60) -> DataFrame:
    """(article_id, views, timed_views, median_seconds): how long readers stay before the next event of their session.

    Events without session or time are left out, as are all events of the users that :func:`suspicious_users` lists.
    Views equal in session, article and time count once. A view lasts until the next later time at which its session
    has any event; the last ones of a session are not timed. The median is exact up to a hundredth of a percent in rank.

    Like the steps between articles, times are put in line within blocks of a session and then from block to block.
    """
    crawlers = suspicious_users(events).select("user_id").distinct()
    kept = events.filter("session_id is not null and timestamp is not null").join(crawlers, "user_id", "left_anti")
    at = F.unix_micros("timestamp").alias("at")
    block = F.floor(F.col("at") / F.lit(block_seconds * 1_000_000)).alias("block")
    moments = materialize(kept.select("session_id", at, "article_id").groupBy("session_id", block, "at").agg(
        F.collect_set("article_id").alias("articles")))
    onwards = F.lead("first").over(Window.partitionBy("session_id").orderBy("block"))
    blocks = moments.groupBy("session_id", "block").agg(F.min("at").alias("first")).select("session_id", "block", onwards.alias("then"))
    later = F.lead("at").over(Window.partitionBy("session_id", "block").orderBy("at"))
    timed = moments.withColumn("later", later).join(blocks, ["session_id", "block"])
    seconds = (F.coalesce("later", "then") - F.col("at")) / F.lit(1_000_000.0)
    views = timed.select(F.explode("articles").alias("article_id"), seconds.alias("seconds"))
    return views.groupBy("article_id").agg(
        F.count("*").alias("views"), F.count("seconds").alias("timed_views"),
        F.percentile_approx("seconds", 0.5, 10_000).alias("median_seconds"))


def retention(events: DataFrame) -> DataFrame:
    """(first_day, days_later, readers, share): how many of the readers first seen on a day have events on later days.

    Days are UTC dates; only events with user, article and time count. ``share`` is relative to all readers first seen
    on ``first_day``. Each reader shrinks to the set of their days before anything else, so no reader is too active.
    """
    seen = events.filter("user_id is not null and article_id is not null").select("user_id", utc_day("timestamp").alias("day"))
    readers = seen.filter("day is not null").groupBy("user_id").agg(F.collect_set("day").alias("days"))
    visits = readers.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = visits.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("readers"))
    # Everybody is there on the first day, and there is one row per pair of days.
    everybody = F.max("readers").over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("readers") / everybody)
