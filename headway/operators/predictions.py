"""How far the feed's delay predictions can be trusted, from silver.

Silver has one prediction per date, trip, stop and snapshot time, so the groups
compared here are the snapshots of one trip at one stop on one day, or the stops
of one trip in one snapshot. Neither grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRIP_AND_STOP = ("service_date", "trip_id", "stop_id")
TRIP_IN_SNAPSHOT = ("service_date", "trip_id", "feed_timestamp")


def timed(silver: DataFrame, *named: str) -> DataFrame:
    """Rows with a snapshot time (as ``feed_timestamp``, epoch seconds) and no '' in the ``named`` columns."""
    rows = silver.where(F.col("event_time").isNotNull()).withColumn("feed_timestamp", F.unix_seconds("event_time"))
    for column in named:
        rows = rows.where(F.col(column) != "")
    return rows


def _change(later: str, earlier: str | Column) -> Column:
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.col(later).cast("bigint") - earlier


def served_predictions(silver: DataFrame) -> DataFrame:
    """Predictions before the last one for a trip at a stop, with that one's ``final_time`` and ``final_delay``.

    The last prediction stands for what happened. Stops that are still predicted in the last snapshot of
    their date may lie ahead and are left out. ``silver`` is read twice and should be a stored table.
    """
    rows = timed(silver, "trip_id", "stop_id")
    ends = rows.groupBy("service_date").agg(F.max("feed_timestamp").alias("last_snapshot"))
    stop = Window.partitionBy(*TRIP_AND_STOP)
    return (rows.withColumn("final_time", F.max("feed_timestamp").over(stop))
            .withColumn("final_delay", F.max_by("delay_sec", "feed_timestamp").over(stop))
            .where(F.col("feed_timestamp") < F.col("final_time"))
            .join(ends, "service_date").where(F.col("final_time") < F.col("last_snapshot")))


def prediction_accuracy(silver: DataFrame, step_minutes: int = 5) -> DataFrame:
    """Mean error of ``served_predictions`` per date, route and lead time, in steps of ``step_minutes``."""
    lead = F.expr(f"(final_time - feed_timestamp) div {60 * step_minutes} * {step_minutes}")
    error = _change("delay_sec", "final_delay")
    return served_predictions(silver).groupBy("service_date", "route_id", lead.alias("lead_minutes")).agg(
        F.count("*").alias("n_predictions"), F.avg(error).alias("avg_error_sec"),
        F.avg(F.abs(error)).alias("avg_abs_error_sec"))


def prediction_stability(silver: DataFrame) -> DataFrame:
    """How much the predicted delay of a trip at a stop moves from one snapshot to the next, per date and route."""
    in_time = Window.partitionBy(*TRIP_AND_STOP).orderBy("feed_timestamp")
    moved = (timed(silver, "trip_id", "stop_id")
             .withColumn("change", F.abs(_change("delay_sec", F.lag("delay_sec").over(in_time))))
             .where(F.col("change").isNotNull()))
    return moved.groupBy("service_date", "route_id").agg(
        F.count("*").alias("n_changes"), F.avg("change").alias("avg_abs_change_sec"),
        F.max("change").alias("max_abs_change_sec"),
        F.avg((F.col("change") == 0).cast("double")).alias("pct_unchanged"))


def trip_delay_progression(silver: DataFrame) -> DataFrame:
    """Delay at the first and last stop of each trip in each snapshot, and the largest rise and drop between stops."""
    rows = timed(silver, "trip_id").where(F.col("stop_sequence").isNotNull())
    along = Window.partitionBy(*TRIP_IN_SNAPSHOT).orderBy("stop_sequence", "stop_id")
    stepped = rows.withColumn("step", _change("delay_sec", F.lag("delay_sec").over(along)))
    place = F.struct("stop_sequence", "stop_id")

    def largest(step: Column) -> Column:
        return F.greatest(F.coalesce(F.max(step), F.lit(0)), F.lit(0)).cast("bigint")

    return stepped.groupBy(*TRIP_IN_SNAPSHOT).agg(
        F.count("*").alias("n_stops"), F.min_by("delay_sec", place).alias("first_delay_sec"),
        F.max_by("delay_sec", place).alias("last_delay_sec"), largest(F.col("step")).alias("max_rise_sec"),
        largest(-F.col("step")).alias("max_drop_sec"))
