"""How late routes run: by level of the network, over the past hour, in spells, and by stops served."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.metrics import LATE_AFTER_SEC
from headway.operators.predictions import TRIP_AND_STOP, timed
from headway.operators.vehicles import STOPPED


def _totals(late_after: int = LATE_AFTER_SEC) -> list[F.Column]:
    """Whole-number totals of a group of silver rows. Totals of totals are exact, means of means aren't."""
    return [F.sum("delay_sec").alias("delay"), F.count_if(F.col("delay_sec") > late_after).alias("late"),
            F.count("*").alias("rows")]


def delay_by_level(silver: DataFrame) -> DataFrame:
    """Daily measures of the whole network, each route and each stop, from one pass.

    ``level`` tells a route or stop named '' from a level that isn't split by it, where the column is
    NULL. Silver is first summed up per trip at a stop, so the copy that each level takes is small.
    """
    per_trip = silver.groupBy("service_date", "route_id", "stop_id", "trip_id").agg(
        *_totals(), F.max("delay_sec").alias("longest"))
    levels = {"network": [], "route": ["route_id"], "stop": ["stop_id"]}
    # Bits of grouping_id, from the right: not split by stop, not split by route.
    name = F.element_at(F.array(*map(F.lit, ("route", "stop", "network"))), F.grouping_id().cast("int"))
    rows = F.sum("rows")
    return per_trip.groupingSets([["service_date", *split] for split in levels.values()],
                                 "service_date", "route_id", "stop_id").agg(
        name.alias("level"), (F.sum("delay") / rows).alias("avg_delay_sec"), F.max("longest").alias("max_delay_sec"),
        (F.sum("late") / rows).alias("pct_late"), F.count_distinct("trip_id").alias("n_trips"),
        rows.alias("n_predictions")).select(
        "service_date", "level", "route_id", "stop_id", "avg_delay_sec", "max_delay_sec", "pct_late", "n_trips",
        "n_predictions")


def rolling_punctuality(silver: DataFrame, long_seconds: int = 3600, recent_seconds: int = 300) -> DataFrame:
    """Delay of each route at each snapshot, over the last ``long_seconds`` and ``recent_seconds``.

    The moving frames run over one row of totals per route and snapshot, so a busy route costs no
    more to sort than a quiet one.
    """
    per_snapshot = silver.where(F.col("event_time").isNotNull()).groupBy("route_id", "event_time").agg(*_totals())
    by_time = Window.partitionBy("route_id").orderBy(F.unix_seconds("event_time"))

    def over_last(seconds: int, total: str) -> F.Column:
        return F.sum(total).over(by_time.rangeBetween(1 - seconds, 0))

    hour, recent = (over_last(seconds, "rows") for seconds in (long_seconds, recent_seconds))
    return per_snapshot.select(
        "route_id", "event_time", (over_last(long_seconds, "delay") / hour).alias("hour_avg_delay_sec"),
        (over_last(long_seconds, "late") / hour).alias("hour_pct_late"), hour.alias("hour_n_predictions"),
        (over_last(recent_seconds, "delay") / recent).alias("recent_avg_delay_sec"),
        recent.alias("recent_n_predictions"))


def route_disruptions(windows: DataFrame, late_after: int = LATE_AFTER_SEC) -> DataFrame:
    """Spells of neighbouring windows in which a route's mean delay was above ``late_after`` seconds.

    Takes ``windowed_avg_delay`` or the live table's current rows.
    """
    late = windows.where(F.col("avg_delay_sec") > late_after)
    in_time = Window.partitionBy("route_id").orderBy("window_start")
    apart = F.coalesce(F.lag("window_end").over(in_time) != F.col("window_start"), F.lit(True))
    spells = late.withColumn("apart", apart.cast("int")).withColumn("spell", F.sum("apart").over(in_time))
    # A window's mean times its rows is the whole number of seconds that it was made from.
    delay = F.sum(F.round(F.col("avg_delay_sec") * F.col("n_predictions")))
    return spells.groupBy("route_id", "spell").agg(
        F.min("window_start").alias("spell_start"), F.max("window_end").alias("spell_end"),
        F.count("*").alias("n_windows"), F.sum("n_predictions").alias("n_predictions"),
        (delay / F.sum("n_predictions")).alias("avg_delay_sec"), F.max("avg_delay_sec").alias("peak_delay_sec"),
    ).drop("spell")


def stop_calls(silver: DataFrame) -> DataFrame:
    """The stops that each trip has served on a date, with its route and actual delay there.

    The last prediction for a trip at a stop stands for what happened. Stops that are still predicted
    in the last snapshot of their date may lie ahead and are left out. ``silver`` is read twice and
    should be a stored table.
    """
    rows = timed(silver, "trip_id", "stop_id")
    last = F.struct("feed_timestamp", "route_id", "delay_sec")
    calls = rows.groupBy(*TRIP_AND_STOP).agg(F.max(last).alias("last"))
    ends = rows.groupBy("service_date").agg(F.max("feed_timestamp").alias("end"))
    return (calls.join(ends, "service_date").where(F.col("last.feed_timestamp") < F.col("end"))
            .select(*TRIP_AND_STOP, "last.route_id", "last.delay_sec"))


def observed_punctuality(calls: DataFrame, positions: DataFrame, late_after: int = LATE_AFTER_SEC) -> DataFrame:
    """Punctuality per date and route by ``stop_calls``, and the share of them where a vehicle was seen standing."""
    seen = (positions.where(F.col("current_status") == STOPPED).select(*TRIP_AND_STOP).distinct()
            .withColumn("seen", F.lit(1)))
    return calls.join(seen, list(TRIP_AND_STOP), "left").groupBy("service_date", "route_id").agg(
        F.count_distinct("trip_id").alias("n_trips"), F.count("*").alias("n_calls"),
        F.avg("delay_sec").alias("avg_delay_sec"),
        F.avg((F.col("delay_sec") > late_after).cast("double")).alias("pct_late"),
        (F.count("seen") / F.count("*")).alias("pct_seen"))
