"""Run one named query and write its result.

    spark-submit --py-files tiffin.zip -m tiffin <query> <data_folder> <output> [--format parquet]
    python -m tiffin recommend <data_folder> <output> --set mood="Sweet Craving" --set limit=10
    python -m tiffin --list

The session comes from the submitting environment (master, memory and
``spark.checkpoint.dir`` are set there); the job's result is written to a new
folder at ``<output>``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from tiffin.plans import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def job_options(job: Callable, settings: list[str]) -> dict[str, str | int]:
    """Parse ``name=value`` settings by the optional parameters of a job."""
    known = {n: p for n, p in inspect.signature(job).parameters.items()
             if p.default is not inspect.Parameter.empty}
    found = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known:
            raise ValueError(f"unknown setting {name!r}; known: {', '.join(known) or 'none'}")
        found[name] = int(value) if "int" in str(known[name].annotation) else value
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tiffin", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("data_folder", nargs="?", help="folder of <table>.parquet datasets")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="set a parameter of the query, such as mood or limit")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.query and args.data_folder and args.output):
        parser.error("query, data_folder and output are required")
    if args.query not in job_names():
        parser.error(f"unknown query {args.query!r}")
    job = getattr(jobs, args.query)
    try:
        options = job_options(job, args.set)
    except ValueError as error:
        parser.error(str(error))

    from tiffin.session import build_session
    spark = build_session(app_name=f"tiffin-{args.query}")
    result = job(spark, args.data_folder, **options)
    writer = result.write.format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
