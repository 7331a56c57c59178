"""Jobs whose result SQL cannot state: held-out accuracy, estimate bounds and split shares."""

import math
import os

from pyspark.sql import functions as F

from quire.plans import event_jobs, model_jobs, stream_jobs


def test_forest_holdout_auc_at_scale(spark, data_dir):
    got = {r.split: (r.rows, r.auc) for r in model_jobs.forest_holdout_auc(spark, os.path.join(data_dir, "sf0.1")).collect()}
    assert set(got) == {"validation", "test"}
    assert got["test"][0] > 0 and got["test"][1] >= 0.75


def test_labelled_chapter_training_at_scale(spark, data_dir):
    got = {r.split: r.auc for r in model_jobs.labelled_chapter_training(spark, os.path.join(data_dir, "sf0.1")).collect()}
    assert got["test"] >= 0.7


def test_predictions_are_held_out_probabilities(spark, data_dir):
    scored = model_jobs.predict_chapters(spark, os.path.join(data_dir, "sf0.01"))
    assert scored.filter(~F.col("split").isin("validation", "test")).count() == 0
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert scored.filter((F.col("prediction") == 1.0) != (F.col("probability") > 0.5)).count() == 0


def test_split_shares_within_bound(spark, data_dir):
    for scale in ("sf0.01", "sf0.1"):
        split = model_jobs.split_rows(spark, os.path.join(data_dir, scale))
        counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
        n = sum(counts.values())
        for name, p in (("train", 0.7), ("validation", 0.1), ("test", 0.2)):
            assert abs(counts[name] / n - p) <= 0.01 + 3 * math.sqrt(p * (1 - p) / n)


def test_session_estimates_within_bound(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = event_jobs.active_sessions_exact(spark, folder).alias("e")
    for estimate in (event_jobs.active_sessions(spark, folder), stream_jobs.active_sessions_stream(spark, folder)):
        joined = estimate.alias("a").join(
            exact,
            (F.col("a.window_start") == F.col("e.window_start")) & F.col("a.location").eqNullSafe(F.col("e.location")),
            "full_outer",
        )
        assert joined.filter(F.col("a.active_sessions").isNull() | F.col("e.active_sessions").isNull()).count() == 0
        off = F.abs(F.col("a.active_sessions") - F.col("e.active_sessions"))
        assert joined.filter(off > F.greatest(F.lit(1.0), 0.15 * F.col("e.active_sessions"))).count() == 0


def test_landing_puts_every_message_in_exactly_one_table(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    out = str(tmp_path / "landed")
    events = event_jobs.event_ingest_table(spark, folder, out_dir=out).count()
    quarantine = event_jobs.read_landed(spark, out, "quarantine")
    total = spark.read.parquet(os.path.join(folder, "event_messages.parquet")).count()
    assert events + quarantine.count() == total
    undecodable = event_jobs.undecodable_messages(spark, folder)
    assert sorted(map(tuple, quarantine.collect())) == sorted(map(tuple, undecodable.collect()))
    assert event_jobs.event_ingest_table(spark, folder, out_dir=out).count() == events
