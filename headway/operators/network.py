"""The stop network that the feed implies: the patterns trips follow, and which stop comes after which."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE = ("route_id", "direction_id")


def stop_patterns(trip_updates: DataFrame) -> DataFrame:
    """Every list of stops that trips of a route and direction follow, and how many do.

    A snapshot names only the stops still ahead, so a trip's pattern is gathered from all of them.
    Takes typed trip-update records; delays don't matter.
    """
    known = trip_updates.dropna(subset=["trip_id", "route_id", "stop_id", "stop_sequence"]).where(
        (F.col("trip_id") != "") & (F.col("stop_id") != ""))
    places = F.array_sort(F.collect_set(F.struct("stop_sequence", "stop_id")))
    trips = known.groupBy("service_date", *LINE, "trip_id").agg(places["stop_id"].alias("stops"))
    return trips.groupBy(*LINE, "stops").agg(F.count("*").alias("n_trips"))


def main_patterns(patterns: DataFrame) -> DataFrame:
    """The pattern that most trips of a route and direction follow (ties: the longest, then the lowest).

    Patterns that are the tail of a longer one belong to trips first seen under way and don't compete.
    """
    after_first = F.when(F.size("stops") > 1, F.sequence(F.lit(2), F.size("stops"))).otherwise(F.array().cast("array<int>"))
    tails = patterns.select(*LINE, F.explode(F.transform(after_first, lambda i: F.slice("stops", i, F.size("stops"))))
                            .alias("stops"), F.lit(True).alias("tail")).distinct()
    p, t = patterns.alias("p"), tails.alias("t")
    same = F.col("p.route_id").eqNullSafe(F.col("t.route_id")) & F.col("p.direction_id").eqNullSafe(
        F.col("t.direction_id")) & (F.col("p.stops") == F.col("t.stops"))
    best = F.min(F.struct((-F.col("n_trips")).alias("fewest"), (-F.size("stops")).alias("shortest"), "stops"))
    return p.join(t, same, "left_anti").groupBy(*LINE).agg(best["stops"].alias("main"))


def route_graph(patterns: DataFrame) -> DataFrame:
    """Which stop follows which on each route and direction, on how many trips, and whether on the main pattern.

    ``share`` is taken of the trips in which any stop follows ``from_stop_id``. ``patterns`` is read
    twice and should be a stored table; it holds one row per pattern, not per trip.
    """
    p, m = patterns.alias("p"), main_patterns(patterns).alias("m")
    lines = p.join(m, F.col("p.route_id").eqNullSafe(F.col("m.route_id"))
                   & F.col("p.direction_id").eqNullSafe(F.col("m.direction_id")))
    steps = F.array_distinct(F.arrays_zip(F.slice("stops", 1, F.size("stops") - 1).alias("from_stop_id"),
                                          F.slice("stops", 2, F.size("stops")).alias("to_stop_id")))
    # Each pattern's steps, with those of one stop numbered: the first counts the trips that leave it.
    followed = lines.select("p.route_id", "p.direction_id", "n_trips", (F.col("stops") == F.col("main")).alias("is_main"),
                            F.posexplode(steps).alias("place", "step"), steps.alias("steps"))
    leaves = F.array_position(F.col("steps.from_stop_id"), F.col("step.from_stop_id")) == F.col("place") + 1
    edges = followed.groupBy(*LINE, "step").agg(
        F.sum("n_trips").alias("n_trips"), F.sum(F.when(leaves, F.col("n_trips")).otherwise(0)).alias("leaving"),
        F.bool_or("is_main").alias("in_main_pattern"))
    from_stop = Window.partitionBy(*LINE, "step.from_stop_id")
    return edges.select(*LINE, "step.from_stop_id", "step.to_stop_id", "n_trips",
                        (F.col("n_trips") / F.sum("leaving").over(from_stop)).alias("share"), "in_main_pattern")
