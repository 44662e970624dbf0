"""Run one named query over a data folder and write its result.

    python -m shockwatch --list
    python -m shockwatch label_anomalies /data/landing /data/out/labelled [--format parquet]

The output folder must not exist yet.  The Spark session comes from the
environment (``spark-submit`` settings or ``spark-defaults.conf``); a cluster
session must name a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shockwatch.config import configure_session
from shockwatch.plans import catalog, streams

# Helpers in the query modules that are inputs of other queries, not queries.
_HELPERS = {"messages", "decoded", "ingested_root", "accepted", "labelled", "compacted", "docs",
            "event_time_detector", "arrival_detector", "status_follower", "topic_resumption", "resume_offsets",
            "dataset_key"}


def named_queries() -> dict:
    """Every query function of ``(spark, data_dir)`` in the catalog and stream modules."""
    found = {}
    for module in (catalog, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in _HELPERS:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shockwatch", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the landed tables")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    args = parser.parse_args(argv)
    queries = named_queries()
    if args.list:
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return
    if not (args.query and args.data_dir and args.output):
        parser.error("query, data_dir and output are required")
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see --list")
    spark = configure_session(SparkSession.builder.appName(f"shockwatch-{args.query}").getOrCreate())
    queries[args.query](spark, args.data_dir).write.format(args.format).save(args.output)


if __name__ == "__main__":
    main()
