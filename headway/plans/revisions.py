"""Versions of the daily measures: what a rerun after late files added, removed or changed.

``<root>/gold/run=N`` holds the days that run N built and ``<root>/runs`` one row per day and run,
written last. A day's current version is that of its latest run; earlier ones stay. A run that is
interrupted leaves no row and is repeated under the same number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from headway import schemas
from headway.functions.names import is_feed_file
from headway.functions.time import parse_day
from headway.operators.metrics import GOLD_COLUMNS, route_daily_metrics
from headway.plans.daily import silver_frame
from headway.sinks.partitions import overwrite_days
from headway.sources.days import read_days
from headway.sources.landing import trip_update_lines

MEASURES = [c for c in GOLD_COLUMNS if c not in ("service_date", "route_id")]
SHOWN = ("avg_delay_sec", "p90_delay_sec", "n_predictions")


def _by_day(lines: DataFrame, at: F.Column) -> DataFrame:
    return lines.groupBy(parse_day("landing_date").alias("service_date")).agg(at.alias("landed_until"))


def finished_days(lines: DataFrame) -> DataFrame:
    """Each landing date that a later one has followed, and when the first file of a later date landed."""
    # One row per date: a window over them is small whatever the data size.
    later = Window.orderBy("service_date").rowsBetween(1, Window.unboundedFollowing)
    first = _by_day(lines.where(is_feed_file("file_name")), F.min("landed_at"))
    return first.withColumn("landed_until", F.min("landed_until").over(later)).dropna()


def _latest_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_days(spark, f"{root}/runs", schemas.RUNS).groupBy("service_date").agg(
        F.max("run").alias("run"), F.max("landed_until").alias("built_until"))


def _build(lines: DataFrame, root: str, due: DataFrame) -> dict:
    """Build the ``due`` days from what had landed by their ``landed_until``; returns each one's run before this."""
    spark = lines.sparkSession
    days = {r.service_date: r for r in due.collect()}
    if not days:
        return {}
    run = 1 + (read_days(spark, f"{root}/runs", schemas.RUNS).agg(F.max("run")).first()[0] or 0)
    log = spark.createDataFrame([(d, run, r.landed_until) for d, r in days.items()], schemas.RUNS)
    # One row per day, so it is small enough to broadcast.
    of_days = (lines.where(F.col("landing_date").isin([d.isoformat() for d in days]))
               .join(F.broadcast(log.select(F.col("service_date").cast("string").alias("landing_date"), "landed_until")),
                     "landing_date").where(F.col("landed_at") <= F.col("landed_until")))
    gold = route_daily_metrics(silver_frame(of_days), exact=True)
    overwrite_days(gold, f"{root}/gold/run={run}", days)
    log.coalesce(1).write.mode("append").parquet(f"{root}/runs")
    return {d: (r.run, run) for d, r in days.items()}


def close_days(lines: DataFrame, root: str) -> list:
    """Write the measures of finished days that have none yet, as they stood when the day was finished."""
    known = _latest_runs(lines.sparkSession, root)
    due = finished_days(lines).join(known, "service_date", "left").where(F.col("run").isNull())
    return sorted(_build(lines, root, due))


def rebuild_late_days(lines: DataFrame, root: str) -> DataFrame:
    """Rebuild the days with files that landed after their latest version, and return what that changed.

    One row per date and route that only one version has (``added``, ``removed``) or whose measures
    differ (``changed``). Means are made from whole-number sums, so equal data gives equal values.
    """
    landed = _by_day(trip_update_lines(lines), F.max("landed_at"))
    due = landed.join(_latest_runs(lines.sparkSession, root), "service_date").where(
        F.col("landed_until") > F.col("built_until"))
    return version_changes(lines.sparkSession, root, _build(lines, root, due))


def version_changes(spark: SparkSession, root: str, runs: dict) -> DataFrame:
    """Differences per date and route between two runs of a day: ``runs`` maps dates to (earlier, later)."""
    sides = []
    for side, name in enumerate(("old", "new")):
        wanted = spark.createDataFrame([(d, pair[side]) for d, pair in runs.items()], "service_date date, run int")
        gold = read_days(spark, f"{root}/gold", schemas.GOLD_RUNS, list(runs)).join(
            F.broadcast(wanted), ["service_date", "run"])
        sides.append(gold.select("service_date", "route_id", F.struct(*MEASURES).alias(name)))
    both = sides[0].join(sides[1], ["service_date", "route_id"], "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select("service_date", "route_id", change.alias("change"),
                       *[F.col(f"{name}.{m}").alias(f"{name}_{m}") for m in SHOWN for name in ("old", "new")])
