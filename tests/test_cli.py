"""The command-line job runner."""

import os

from quire.__main__ import jobs, main


def test_jobs_are_plan_functions_of_spark_and_a_folder():
    found = jobs()
    assert {"frequent_names", "segment_chapters", "forest_training_run", "parse_events", "user_sessions"} <= set(found)
    assert not {"chapters", "messages", "parsed", "segmented", "labelled_features"} & set(found)


def test_runs_a_job_and_saves_parquet(spark, data_dir, scratch):
    out = os.path.join(scratch, "long_words")
    assert main(["long_word_counts", os.path.join(data_dir, "sf0.01"), out]) == 0
    saved = spark.read.parquet(out)
    assert saved.columns == ["book", "chapter_id", "chapter_title", "count"]
    assert saved.count() > 0
