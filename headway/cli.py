"""Commands for ``spark-submit``: ingest an archive, run the daily batch, or keep the live table.

    spark-submit --py-files headway.zip headway/cli.py daily --landing URI --lake URI --date 2026-01-15
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from headway.plans import daily, ingest
from headway.session import build_session, ship_package
from headway.sinks.landing import mark_finished_days
from headway.sources.landing import list_landing_files, read_landing_lines, read_markers
from headway.sources.snapshots import read_snapshots
from headway.streaming import live


def run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land every archived snapshot, and mark the days that are finished."""
    ingest.ingest_snapshots(read_snapshots(spark, args.archive), args.landing)
    mark_finished_days(spark, args.landing)


def run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate, clean, aggregate and publish the given dates, or all that have landed; print one line per date."""
    lake = args.lake.rstrip("/")
    daily.run_days(spark, list_landing_files(spark, args.landing),
                   read_landing_lines(spark, args.landing, dates=args.date), read_markers(spark, args.landing),
                   f"{lake}/silver", f"{lake}/gold", f"{lake}/serving", f"{lake}/problems", args.date).show(1000, False)


def run_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the live delay table up to date until stopped, or with ``--once`` take what is there."""
    lake = args.lake.rstrip("/")
    live.start_live_route_delay(spark, args.landing, f"{lake}/live", args.checkpoint,
                                trigger_seconds=None if args.once else args.seconds,
                                max_files_per_trigger=args.files).awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="headway")
    commands = parser.add_subparsers(required=True)

    def command(name: str, run, *folders: str) -> argparse.ArgumentParser:
        found = commands.add_parser(name, help=run.__doc__)
        found.set_defaults(run=run)
        for folder in folders:
            found.add_argument(f"--{folder}", required=True)
        return found

    command("ingest", run_ingest, "archive", "landing")
    command("daily", run_daily, "landing", "lake").add_argument(
        "--date", type=dt.date.fromisoformat, action="append", help="may be repeated")
    stream = command("live", run_live, "landing", "lake", "checkpoint")
    stream.add_argument("--once", action="store_true")
    stream.add_argument("--seconds", type=int, default=30, help="time between micro-batches")
    stream.add_argument("--files", type=int, default=1, help="landing files per micro-batch; late rows are judged by batch")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(master=None)
    ship_package(spark)
    args.run(spark, args)


if __name__ == "__main__":
    main()
