"""Run one job from the command line and write its result.

    python -m keyledger.cli <job> <root> <output> [--format parquet|json|csv]
    python -m keyledger.cli --stream [--once] <job> <root> <state_and_output_root>
    python -m keyledger.cli --list

``root`` is the folder holding the topic tables (``<table>.parquet``);
``output`` receives the job's result and must not exist yet.  With ``--stream`` the job's named
continuous queries are started over ``root`` and keep their checkpoints and
outputs below the last argument; ``--once`` processes what is there and stops.  Under ``spark-submit`` the session
comes from the submit settings; run directly, a local session is created.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyledger.plans import accounts, bank, bulk, colors, customers, drivers, posts, profiles, search, topics, words
from keyledger.session import temporary_tables
from keyledger.streaming import jobs as stream_jobs, locations, stored
from keyledger.streaming.runner import drain, start

STREAM_MODULES = (stream_jobs, stored, locations)
MODULES = (accounts, bank, words, colors, posts, profiles, drivers, customers, bulk, search, topics, stream_jobs, stored)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``name(spark, root)`` function of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def streaming_jobs() -> dict[str, Callable]:
    """Every ``<name>_job(spark, source_root, out_root)`` builder of the streaming modules, by name.

    Builders that need further arguments (such as ``latest_table_job``) are
    called from Python instead.
    """
    found = {}
    builders = [(name, fn) for module in STREAM_MODULES for name, fn in vars(module).items()
                if name.endswith("_job") and inspect.isfunction(fn) and fn.__module__ == module.__name__]
    for name, fn in builders:
        params = list(inspect.signature(fn).parameters.values())
        rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[3:])
        if [p.name for p in params[:3:2]] == ["spark", "out_root"] and params[1].annotation == "str" and rest_defaulted:
            found[name[: -len("_job")]] = fn
    return found


def run_stream(spark: SparkSession, job: str, root: str, out_root: str, once: bool) -> None:
    """Start the job's named queries; with ``once``, process what is available and return."""
    writers = streaming_jobs()[job](spark, root, out_root)
    if once:
        for writer in writers:
            drain(writer)
        return
    for writer in writers:
        start(writer)
    spark.streams.awaitAnyTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keyledger", description="Run a keyledger job and write its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--stream", action="store_true", help="run the job's continuous queries")
    parser.add_argument("--once", action="store_true", help="with --stream: process what is available, then stop")
    args = parser.parse_args(argv)
    jobs = streaming_jobs() if args.stream else available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.root and args.output):
        parser.error("job, root and output are required")
    if args.stream:
        if args.job not in jobs:
            parser.error(f"unknown streaming job {args.job!r}; use --stream --list")
        spark = SparkSession.builder.appName(f"keyledger-{args.job}").getOrCreate()
        run_stream(spark, args.job, args.root, args.output, args.once)
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; use --list")
    spark = SparkSession.builder.appName(f"keyledger-{args.job}").getOrCreate()
    with temporary_tables(spark):
        jobs[args.job](spark, args.root).write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
