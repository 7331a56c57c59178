"""Run one job over a folder of tables and save its result as Parquet.

    python -m quire <job> <table_folder> <output_folder>
    python -m quire --list

Jobs are the public functions of ``quire.plans`` modules that take (spark, base_dir). The session is
the one spark-submit or the environment provides; set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from quire.plans import book_jobs, chapter_jobs, event_jobs, file_jobs, model_jobs, stream_jobs

MODULES = (chapter_jobs, book_jobs, model_jobs, event_jobs, stream_jobs, file_jobs)

# Functions of (spark, base_dir) that only read or prepare input for the jobs.
READERS = {"chapters", "labelled_features", "messages", "parsed", "segmented"}


def jobs() -> dict:
    """Job name -> function of (spark, base_dir, ...), found by signature in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            is_job = params[:2] == ["spark", "base_dir"] and fn.__module__ == module.__name__
            if is_job and name not in READERS and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quire", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables or not args.output:
        parser.error("give a job from --list, a table folder and an output folder")
    spark = SparkSession.builder.appName(f"quire-{args.job}").getOrCreate()
    available[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
