"""Session helpers: kept intermediate tables, and job folders."""

import contextlib
import io

from quire.session import checkpoint_dir, materialize, work_path


def plan(df, mode="simple"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice").filter("id % 3 = 0")
    kept = materialize(df)
    assert sorted(r.id for r in kept.collect()) == list(range(0, 100, 3))
    assert "Filter" not in plan(kept, "extended").split("== Optimized Logical Plan ==")[1]


def test_work_paths_are_fresh_folders_under_the_checkpoint_folder(spark):
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a != b
    assert a.startswith(checkpoint_dir(spark) + "/quire-work/job-")
