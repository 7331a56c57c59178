"""Quality rules on whole texts, with verdicts on the hosts they come from.

Each text is measured by Spark SQL functions alone. Some rules reject a text by themselves. Others only
count against it where its host often breaks them: failures are added up per host, and the host's rate is
shrunk towards the corpus by a beta prior fitted to all hosts, so that small hosts are not judged on chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.storage import save

SPACES = " \t\n\x0b\f\r"
_SPLIT = r"[\x20\x09-\x0D]+"


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text (NULL: no words).

    Words are runs of non-space characters. ``n_symbols`` counts the characters ``#*$%&|<>``, ``n_dup_lines``
    the lines with a word that equal an earlier line, and ``n_repeat_words`` the words inside a run of three
    words that the text has twice or more, the first one included.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    words = F.btrim(whole, F.lit(SPACES))
    words = F.when(words == "", F.array().cast("array<string>")).otherwise(F.split(words, _SPLIT))
    return (
        docs.withColumns({"_words": words, "_lines": lines, "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long")})
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeated_words("_words"),
        })
        .drop("_words", "_lines")
    )


def repeated_words(words: str, run: int = 3) -> Column:
    """Words of the array column ``words`` that lie in a run of ``run`` words found twice or more in it."""
    hashes = F.transform(F.col(words), lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, run))))
    hashes = F.slice(hashes, 1, F.greatest(F.size(words) - (run - 1), F.lit(0)))

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return _with(placed, lambda p: _with(F.sort_array(F.transform(F.filter(
            F.transform(p, lambda x, i: F.struct(x["i"].alias("i"), (
                F.coalesce(x["h"] == F.get(p, i + 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get(p, i - 1)["h"], F.lit(False))).alias("twice"))),
            lambda x: x["twice"]), lambda x: x["i"])), lambda at: F.aggregate(
                F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(run)), F.lit(run))),
                F.lit(0), lambda total, x: total + x)))

    return _with(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
        covered(h))).cast("long")


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def too_short_or_repeated() -> Column:
    """Fewer than 50 words, or more than half of them in repeated runs: rejected whatever the host."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def suspicious() -> Column:
    """A symbol per ten words, a repeated line per twenty, or words of unusual mean length."""
    return ((F.col("n_symbols") * 10 > F.col("n_words")) | (F.col("n_dup_lines") * 20 > F.col("n_words"))
            | ~(F.col("word_chars") / F.greatest("n_words", F.lit(1))).between(2.5, 12))


def host_verdicts(measured: DataFrame, host: str, tolerated: float) -> DataFrame:
    """Per host: texts, suspicious texts, their shrunk rate, and whether it exceeds ``tolerated``.

    The beta prior has the mean and variance of the hosts' own rates; if hosts do not differ beyond chance,
    it weighs as much as an average host.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("texts"), F.sum(suspicious().cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("texts")
    total = hosts.agg(F.sum("failed") / F.sum("texts"), F.avg("texts"), F.var_pop(rate),
                      F.avg(1 / F.col("texts"))).first()
    mean, texts, spread, chance = (float(x or 0.0) for x in total)
    beyond = spread - mean * (1 - mean) * chance
    weight = max(mean * (1 - mean) / beyond - 1, 1.0) if beyond > 0 else max(texts, 1.0)
    shrunk = (F.col("failed") + weight * mean) / (F.col("texts") + weight)
    return hosts.select("host", "texts", "failed", shrunk.alias("rate"), (shrunk > tolerated).alias("poor"))


def judge(docs: DataFrame, text: str = "text", host: str = "source", tolerated: float = 0.05,
          keep_text: bool = False) -> DataFrame:
    """Add the measures, base_failed and kept to every row of ``docs``; the text is dropped unless asked for.

    A text is kept unless it fails by itself, or looks suspicious and comes from a poor host. Texts
    without a host count as one host. Columns named like the results are replaced.
    """
    measured = measure(docs, text)
    measured = save(measured if keep_text else measured.drop(text), "text-measures")
    verdicts = host_verdicts(measured, host, tolerated).select(F.col("host").alias("_host"), F.col("poor").alias("_poor"))
    judged = measured.join(verdicts, F.col(host).eqNullSafe(F.col("_host")), "left")
    return judged.withColumns({
        "base_failed": too_short_or_repeated(),
        "kept": ~too_short_or_repeated() & ~(suspicious() & F.coalesce("_poor", F.lit(False))),
    }).drop("_host", "_poor")


def drop_poor(docs: DataFrame, text: str = "text", host: str = "source", tolerated: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with their columns as they were, whatever their names."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), F.col(text).alias("text"), F.col(host).alias("host"))
    return judge(rows, "text", "host", tolerated).filter("kept").select("_row.*")
