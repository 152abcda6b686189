"""Run one catalog query from the command line.

    python -m tidemark error_counts_backfill /data/tables --show 20
    python -m tidemark word_count /data/tables --output /data/out/word_count
    python -m tidemark --list
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _queries():
    from tidemark.plans import catalog
    return {n: f for n, f in inspect.getmembers(catalog, inspect.isfunction)
            if not n.startswith("_") and f.__module__ == catalog.__name__}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <name>.parquet tables")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master; default from the environment")
    args = parser.parse_args(argv)
    queries = _queries()
    if args.list:
        for name, fn in sorted(queries.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.query not in queries or not args.tables:
        parser.error("give a query name from --list and a tables folder")
    from pyspark.sql import SparkSession

    from tidemark.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName(f"tidemark-{args.query}")
    if args.master:
        builder = builder.master(args.master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    df = queries[args.query](spark, args.tables)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
