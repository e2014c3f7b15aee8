"""The command line: list the jobs, run one, or find a warehouse's unused folders."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession

from tillbook.catalog import Job, find_jobs, get_job_summary
from tillbook.config import DEFAULT_CONFIG, Mode
from tillbook.functions.dates import today
from tillbook.session import build_session
from tillbook.sources import Sources, Warehouse
from tillbook.streaming.runner import TriggerConfig

TODAY = "today"


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in `argv`, which defaults to the command-line arguments."""
    jobs = find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:34}{get_job_summary(job)}")
    elif args.command == "unused":
        for folder in Warehouse(build_session(), args.warehouse).unused_folders():
            print(folder)
    else:
        _run(jobs[args.job], args, parser)


def _run(job: Job, args: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    job_params = inspect.signature(job).parameters.keys()
    if "warehouse" in job_params and not args.warehouse:
        parser.error(f"{args.job} stores tables, so it needs --warehouse")
    spark = build_session(f"tillbook {args.job}")
    job_kwargs = _build_job_kwargs(spark, args)
    if "run_dates" in job_params and args.run_date:
        job_kwargs["run_dates"] = [job_kwargs["config"].run_date]
    if unsupported := job_kwargs.keys() - job_params:
        parser.error(f"{args.job} takes no {' or '.join(sorted(unsupported))} options")
    source = args.source or Sources.from_catalog(spark, args.database)
    result = job(spark, source, **job_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=30)


def _build_job_kwargs(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    """Build a job's keyword arguments from the parsed CLI arguments."""
    overrides = _drop_none_values(
        run_date=today(spark) if args.run_date == TODAY else args.run_date,
        start_date=args.start_date,
        stores=args.stores and tuple(args.stores),
        mode=args.mode,
    )
    return _drop_none_values(
        config=replace(DEFAULT_CONFIG, **overrides) if overrides else None,
        warehouse=args.warehouse,
        cutoffs=args.cutoffs,
        pace=args.every and TriggerConfig(interval=args.every),
    )


def _drop_none_values(**values: Any) -> dict[str, Any]:
    return {name: value for name, value in values.items() if value is not None}


def _parse_run_date(text: str) -> date | str:
    return text if text == TODAY else date.fromisoformat(text)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and its purpose")

    unused_parser = subparsers.add_parser(
        "unused", help="print the folders that no table needs any more"
    )
    unused_parser.add_argument("warehouse")

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="job")
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder that holds <table>.parquet for each source"
    )
    source_group.add_argument(
        "--database", help="catalog database that holds the source tables"
    )
    run_parser.add_argument(
        "--warehouse", help="folder of the tables that the job stores"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result; without it, some rows are shown"
    )
    run_parser.add_argument(
        "--run-date", type=_parse_run_date, help=f"YYYY-MM-DD or '{TODAY}'"
    )
    run_parser.add_argument("--start-date", type=date.fromisoformat, help="YYYY-MM-DD")
    run_parser.add_argument(
        "--stores", type=int, nargs="+", help="public numbers of the reported stores"
    )
    run_parser.add_argument(
        "--mode", type=Mode, choices=list(Mode), help="counting rules"
    )
    run_parser.add_argument(
        "--cutoffs", type=datetime.fromisoformat, nargs="+", help="ends of the loads"
    )
    run_parser.add_argument(
        "--every", help="keep a stream running at this interval, e.g. '5 minutes'"
    )
    return parser
