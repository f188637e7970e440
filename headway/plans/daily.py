"""The daily batch steps as Spark jobs over explicit paths and any number of dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway import schemas
from headway.functions.time import parse_day
from headway.operators import quality
from headway.operators.clean import clean_trip_updates
from headway.operators.metrics import route_daily_metrics
from headway.plans.ingest import ingest_snapshots
from headway.sinks.landing import mark_finished_days
from headway.sinks.partitions import overwrite_days
from headway.sinks.warehouse import publish_days, read_serving
from headway.sources.days import read_days
from headway.sources.landing import (list_landing_files, parse_trip_updates, read_landing_lines, read_markers,
                                     trip_update_lines)


def landing_dates(lines: DataFrame) -> list[dt.date]:
    """Distinct landing dates of all landed lines (a one-column scan and a small aggregate)."""
    rows = (lines.select(F.try_to_date("landing_date", "yyyy-MM-dd").alias("d"))
            .where(F.col("d").isNotNull()).distinct().collect())
    return sorted(r.d for r in rows)


def silver_frame(lines: DataFrame) -> DataFrame:
    """Silver rows of landing lines, as a plan (nothing written)."""
    return clean_trip_updates(parse_trip_updates(lines))


def bronze_to_silver(lines: DataFrame, silver_path: str, dates=None) -> list[dt.date]:
    """Clean landed trip-update lines into silver, replacing exactly ``dates``; returns them.

    ``dates`` defaults to every landing date of ``lines`` (any feed). A requested
    date without rows ends empty; other dates of the table are left alone.
    """
    if dates is None:
        dates = landing_dates(lines)
    wanted = [d.isoformat() if isinstance(d, dt.date) else str(d) for d in dates]
    day_lines = lines.where(F.col("landing_date").isin(wanted))
    overwrite_days(silver_frame(day_lines), silver_path, dates)
    return sorted(dt.date.fromisoformat(w) for w in wanted)


def silver_to_gold(spark: SparkSession, silver_path: str, gold_path: str, dates, exact: bool = False
                   ) -> list[dt.date]:
    """Daily metrics per route from stored silver, replacing exactly ``dates`` of gold.

    ``service_date`` is the requested date the silver rows are filed under,
    never derived from event times.
    """
    silver = read_days(spark, silver_path, schemas.SILVER, dates)
    return overwrite_days(route_daily_metrics(silver, exact=exact), gold_path, dates)


# ---- the whole daily run -------------------------------------------------------------------

PROBLEM_TYPES = {"service_date": "date", "check_name": "string", "file_name": "string", "line_no": "int",
                 "column_name": "string", "missing_keys": "array<string>", "observed": "bigint", "expected": "bigint"}


def _count_by_date(df: DataFrame) -> dict[dt.date, int]:
    """Small per-date counts, collected (one row per date)."""
    return {r.service_date: r.n for r in df.groupBy("service_date").agg(F.count("*").alias("n")).collect()}


def _of_days(days):
    """Rows of the landing folders of ``days``; the scan can skip the others before any line is parsed."""
    return F.col("landing_date").isin([d.isoformat() for d in days])


def run_days(spark: SparkSession, files: DataFrame, lines: DataFrame, markers: DataFrame, silver_path: str,
             gold_path: str, serving_path: str, problems_path: str, dates=None, min_files: int = 1,
             min_rows: int = 1) -> DataFrame:
    """Gate, validate, clean, aggregate, publish and reconcile many dates in one application.

    Each date stops at its first failed step. Every step works on all dates that
    are still going at once (one Spark job per step, not per date), and the
    only driver-side data are per-date counts. Problems of every step are kept
    as rows under ``problems_path`` (partitioned by step and date); silver and
    gold are written only for dates that pass validation, and the serving
    table changes only for dates that reach publish. Returns one row per date:
    ``failed_step``, ``n_problems`` and ``n_gold_rows`` (NULL unless published).
    """
    if dates is None:
        span = quality.requested_dates(files.select(parse_day("landing_date").alias("service_date")))
        dates = sorted(r.service_date for r in span.collect())
    dates = sorted(dates)
    if not dates:
        return spark.createDataFrame([], "service_date date, failed_step string, n_problems bigint, "
                                         "n_gold_rows bigint")
    dates_df = spark.createDataFrame([(d,) for d in dates], "service_date date")
    outcome: dict[dt.date, tuple[str | None, int, int | None]] = {}

    def keep_problems(df: DataFrame, step: str, days: list[dt.date]) -> None:
        rows = df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
                           for c, t in PROBLEM_TYPES.items()])
        overwrite_days(rows, f"{problems_path.rstrip('/')}/step={step}", days)

    def keep_failed(check: str, step: str, days: list[dt.date]) -> None:
        """One problem for each of ``days`` that failed ``step``."""
        failed = [(d, check) for d in days if d in outcome]
        keep_problems(spark.createDataFrame(failed, "service_date date, check_name string"), step, days)

    # gate: a completion marker must exist
    marked = {r.service_date for r in quality.marked_days(markers).join(dates_df, "service_date", "left_semi")
              .collect()}
    for d in dates:
        if d not in marked:
            outcome[d] = ("gate", 1, None)
    keep_failed("marker_missing", "gate", dates)
    going = [d for d in dates if d not in outcome]

    # validate
    if going:
        going_df = spark.createDataFrame([(d,) for d in going], "service_date date")
        problems = quality.validate_landing(going_df, files, lines.where(_of_days(going)), markers, min_files, min_rows)
        problems = problems.checkpoint(eager=True)
        keep_problems(problems, "validate", going)
        for d, n in _count_by_date(problems).items():
            outcome[d] = ("validate", n, None)
    going = [d for d in going if d not in outcome]

    # clean and aggregate
    if going:
        bronze_to_silver(lines, silver_path, going)
        silver_to_gold(spark, silver_path, gold_path, going)

    # publish: refuse dates whose gold is empty
    if going:
        gold = read_days(spark, gold_path, schemas.GOLD, going)
        report = publish_days(gold, serving_path, going)
        for r in report.where(F.col("status") == "refused").collect():
            outcome[r.service_date] = ("publish", 1, None)
        keep_failed("empty_gold", "publish", going)
    published = [d for d in going if d not in outcome]

    # reconcile the serving table with gold
    gold_rows: dict[dt.date, int] = {}
    if published:
        pub_df = spark.createDataFrame([(d,) for d in published], "service_date date")
        gold = read_days(spark, gold_path, schemas.GOLD, published)
        gold_rows = _count_by_date(gold)
        expected = gold.groupBy("service_date").agg(F.count("*").alias("expected_rows"))
        profile = quality.null_profile(read_serving(spark, serving_path), pub_df)
        problems = quality.reconcile_load(profile, expected).checkpoint(eager=True)
        keep_problems(problems, "reconcile", published)
        for d, n in _count_by_date(problems).items():
            outcome[d] = ("reconcile", n, None)

    rows = []
    for d in dates:
        step, n, _ = outcome.get(d, (None, 0, None))
        n_gold = gold_rows.get(d, 0) if d in published else None
        rows.append((d, step, n, n_gold))
    return spark.createDataFrame(rows, "service_date date, failed_step string, n_problems bigint, "
                                       "n_gold_rows bigint")


# ---- everything again from the archive -----------------------------------------------------

def rebuild_from_archive(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Land, mark, validate, clean and aggregate all archived ``snapshots`` under ``root``.

    Only finished days go on from the landing folder. Their problems are kept as rows under
    ``root/problems`` and do not stop them. Returns gold with ``n_snapshots``, the number of
    trip-update snapshots of the date.
    """
    landing, silver, gold = (f"{root.rstrip('/')}/{name}" for name in ("landing", "silver", "gold"))
    ingest_snapshots(snapshots, landing)
    days = mark_finished_days(spark, landing)
    files, lines = list_landing_files(spark, landing), read_landing_lines(spark, landing, dates=days)
    dates = spark.createDataFrame([(d,) for d in days], "service_date date")
    overwrite_days(quality.validate_landing(dates, files, lines, read_markers(spark, landing)),
                   f"{root.rstrip('/')}/problems", days)
    bronze_to_silver(lines, silver, days)
    silver_to_gold(spark, silver, gold, days)
    counts = (trip_update_lines(files).groupBy(parse_day("landing_date").alias("service_date"))
              .agg(F.count("*").alias("n_snapshots")))
    return read_days(spark, gold, schemas.GOLD, days).join(counts, "service_date")
