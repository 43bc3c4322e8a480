"""Run one job from the command line, for example with spark-submit:

    spark-submit --py-files revscope.zip revscope/cli.py reviewer_report s3a://bucket/tables
    python -m revscope.cli top_reviewers /data/tables --show 10
    python -m revscope.cli enriched_reviews /data/tables --out /data/out/enriched
    python -m revscope.cli --list

A job is any public function ``(spark, source_dir)`` of the ``revscope.plans`` modules or of
``revscope.streaming.reviews``. Without ``--out`` the result is shown; with it, written as
Parquet (replacing earlier output).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = (
    "revscope.plans.reviewers",
    "revscope.plans.catalog",
    "revscope.plans.ratings",
    "revscope.plans.quality",
    "revscope.plans.graph",
    "revscope.plans.text",
    "revscope.plans.encoding",
    "revscope.plans.models",
    "revscope.plans.steps",
    "revscope.streaming.reviews",
)


def find_job(name: str):
    """The job function called ``name``, searched in the job modules."""
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module_name:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                return fn
    raise SystemExit(f"unknown job: {name}")


def job_names() -> list[str]:
    """Names of all jobs, in module order."""
    names = []
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module_name:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
                names.append(name)
    return names


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    if argv and argv[0] == "--list":
        print("\n".join(job_names()))
        return
    parser = argparse.ArgumentParser(prog="revscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. reviewer_report (--list shows all)")
    parser.add_argument("source_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"revscope-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
