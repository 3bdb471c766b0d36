"""Run one named query and write its result: the entry point for ``spark-submit``.

    zip -r postlens.zip postlens
    spark-submit --py-files postlens.zip --conf spark.checkpoint.dir=hdfs:///shared/scratch \\
        postlens/cli.py merge_releases s3://bucket/archive s3://bucket/out/combined

(``python -m postlens.cli ...`` does the same in a local session). Every public function of
``postlens.plans.queries`` and the stream entry points of
``postlens.streaming.jobs`` is a query; ``--list`` prints their names. The
result is written to a new folder (an existing one is an error), as Parquet or
as CSV with a header and ``NA`` for missing values.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postlens.plans import queries as Q
from postlens.sources import stages
from postlens.streaming import jobs as STREAM


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Query name -> function ``(spark, data_dir) -> DataFrame``."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    modules = ((Q, None), (STREAM, "stream_"))
    for module, prefix in modules:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if prefix and not name.startswith(prefix):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postlens", description="Run one named query and write its result.")
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("out", nargs="?", help="new folder for the result")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--languages", help="comma-separated post languages, for the cleaning jobs")
    parser.add_argument("--list", action="store_true", help="print the query names and stop")
    args = parser.parse_args(argv)
    registry = available_queries()
    if args.list:
        print("\n".join(registry))
        return 0
    if not (args.query and args.data_dir and args.out):
        parser.error("query, data_dir and out are required")
    if args.query not in registry:
        parser.error(f"unknown query {args.query!r}; see --list")
    options = {"languages": args.languages.split(",")} if args.languages else {}
    if not set(options) <= set(inspect.signature(registry[args.query]).parameters):
        parser.error(f"{args.query} takes no languages")
    spark = SparkSession.builder.appName(f"postlens {args.query}").getOrCreate()
    stages.checkpoint_base(spark)  # fails early when no shared scratch folder is configured
    result = registry[args.query](spark, args.data_dir, **options)
    if args.format == "csv":
        stages.write_csv_folder(result, args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
