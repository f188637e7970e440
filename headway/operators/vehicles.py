"""Vehicle positions next to trip updates, and the time between vehicles at a stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.session import shared_root

POLL_SECONDS = 30
STOPPED = 1


def vehicle_coverage(trip_updates: DataFrame, positions: DataFrame, poll_seconds: int = POLL_SECONDS) -> DataFrame:
    """Share of trip updates per date and route whose trip has a vehicle position in the same polling round.

    Takes typed records of both feeds. A position belongs to the round of the latest trip-update
    snapshot at or before it, if that is less than ``poll_seconds`` earlier.
    """
    shared_root(trip_updates.sparkSession)
    key = ["service_date", "route_id", "trip_id", "feed_timestamp"]
    # Far smaller than the records, and read twice below.
    updates = trip_updates.select(*key).dropna().where(F.col("trip_id") != "").distinct().checkpoint()

    def slot(column: str) -> F.Column:
        return F.expr(f"{column} div {poll_seconds}")

    rounds = updates.select(F.col("feed_timestamp").alias("round")).distinct().withColumn("slot", slot("round"))
    seen = positions.select("trip_id", F.col("feed_timestamp").alias("seen_at")).dropna().distinct()
    # A round that is near enough starts in the position's own slot of time or in the one before.
    near = (seen.withColumn("slot", F.explode(F.array(slot("seen_at"), slot("seen_at") - 1)))
            .join(rounds, "slot")
            .where((F.col("round") <= F.col("seen_at")) & (F.col("seen_at") - F.col("round") < poll_seconds)))
    covered = (near.groupBy("trip_id", "seen_at").agg(F.max("round").alias("feed_timestamp"))
               .select("trip_id", "feed_timestamp").distinct().withColumn("covered", F.lit(1)))
    return (updates.join(covered, ["trip_id", "feed_timestamp"], "left").groupBy("service_date", "route_id")
            .agg(F.count("*").alias("n_trip_updates"), F.count("covered").alias("n_covered"))
            .withColumn("coverage", F.col("n_covered") / F.col("n_trip_updates")))


def vehicle_headways(positions: DataFrame) -> DataFrame:
    """Mean, shortest and longest time between successive vehicles per date, route and stop.

    A trip passes a stop when it is first reported as stopped there.
    """
    stop = ["service_date", "route_id", "stop_id"]
    stopped = (positions.where(F.col("current_status") == STOPPED).where((F.col("trip_id") != "") & (F.col("stop_id") != ""))
               .dropna(subset=["feed_timestamp", "route_id"]))
    passages = stopped.groupBy(*stop, "trip_id").agg(F.min("feed_timestamp").alias("passed_at"))
    before = F.lag("passed_at").over(Window.partitionBy(*stop).orderBy("passed_at"))
    headways = passages.withColumn("headway", F.col("passed_at") - before).where(F.col("headway").isNotNull())
    return headways.groupBy(*stop).agg(
        F.count("*").alias("n_headways"), F.avg("headway").alias("avg_headway_sec"),
        F.min("headway").alias("min_headway_sec"), F.max("headway").alias("max_headway_sec"))
