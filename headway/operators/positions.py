"""Where vehicles were over time: last known positions, unbroken runs, and stops that several of them share.

Reports are first reduced to one row per vehicle (or trip, or stop) and second, by
aggregations that combine before the shuffle. So what a window sorts for one key is
bounded by the seconds it covers, not by the number of lines that landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.clean import with_event_time
from headway.operators.vehicles import STOPPED

REPORT = ("vehicle_id", "stop_id", "current_status", "latitude", "longitude")
RUN_GAP_SECONDS = 120


def _named(column: str) -> Column:
    return F.col(column) != ""


def _up_to_now(key: str, time: str):
    return Window.partitionBy(key).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def position_at_prediction(trip_updates: DataFrame, positions: DataFrame) -> DataFrame:
    """Each trip update's last vehicle position at or before it, however old.

    Takes typed records of both feeds. Updates and positions are merged by trip and time, and the
    last position is carried forward, so no pair is built that isn't returned. Of several positions
    at one second, the lowest by ``REPORT`` counts (NULLs last). Without one, its columns are NULL.
    """
    key = ["trip_id", "feed_timestamp"]
    nulls_last = [part for c in REPORT for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    report = F.struct(*nulls_last, F.col("feed_timestamp").alias("position_timestamp"))
    both = trip_updates.select(*key, F.lit(True).alias("asked")).unionByName(
        positions.select(*key, report.alias("report")), allowMissingColumns=True)
    moments = both.dropna(subset=key).where(_named("trip_id")).groupBy(*key).agg(
        F.max("asked").alias("asked"), F.min("report").alias("report"))
    known = moments.withColumn("report", F.last("report", ignorenulls=True).over(_up_to_now(*key))).where("asked")
    return known.select(
        *key, "report.position_timestamp",
        (F.col("feed_timestamp") - F.col("report.position_timestamp")).alias("age_sec"),
        *[f"report.{c}" for c in ("vehicle_id", "latitude", "longitude", "current_status", "stop_id")])


def vehicle_runs(positions: DataFrame, gap_seconds: int = RUN_GAP_SECONDS) -> DataFrame:
    """Runs of each vehicle's reports, parted by silences of ``gap_seconds`` or more.

    Works on stored records and on a stream with a watermark on ``event_time``, where a run comes
    out once it has ended for good. Its state holds the distinct times and trips of open runs.
    """
    reports = positions if "event_time" in positions.columns else with_event_time(positions)
    reports = reports.where(_named("vehicle_id") & F.col("event_time").isNotNull())
    # A session takes in what starts at its very end, and feed times are whole seconds.
    run = F.session_window("event_time", f"{gap_seconds * 1000 - 1} milliseconds").alias("run")
    trip = F.when(_named("trip_id"), F.col("trip_id"))
    return reports.groupBy("vehicle_id", run).agg(
        F.min("event_time").alias("run_start"), F.max("event_time").alias("run_end"),
        F.size(F.collect_set("event_time")).cast("bigint").alias("n_reports"),
        F.size(F.collect_set(trip)).cast("bigint").alias("n_trips")).drop("run")


def stays(positions: DataFrame, longest_seconds: int = RUN_GAP_SECONDS) -> DataFrame:
    """When each vehicle stood at a stop: ``vehicle_id, stop_id, since, until`` in epoch seconds.

    A report of standing holds until the vehicle's next later report, for ``longest_seconds`` at most.
    """
    at_stop = F.when((F.col("current_status") == STOPPED) & _named("stop_id"), F.col("stop_id"))
    reports = (positions.where(_named("vehicle_id") & F.col("feed_timestamp").isNotNull())
               .groupBy("vehicle_id", "feed_timestamp").agg(F.collect_set(at_stop).alias("stops")))
    following = F.lead("feed_timestamp").over(Window.partitionBy("vehicle_id").orderBy("feed_timestamp"))
    until = F.least(following, F.col("feed_timestamp") + longest_seconds)
    return reports.withColumn("until", until).select(
        "vehicle_id", F.explode("stops").alias("stop_id"), F.col("feed_timestamp").alias("since"), "until")


def crowded_stops(stays: DataFrame, crowd: int = 2) -> DataFrame:
    """Unbroken times when at least ``crowd`` vehicles stood at one stop, and the most that stood there at once.

    Arrivals and departures are summed per stop and second and swept in order of time. The work
    grows with the number of stays, never with pairs of vehicles.
    """
    moves = [stays.select("stop_id", F.col(at).alias("at"), F.lit(step).alias("step"))
             for at, step in (("since", 1), ("until", -1))]
    changes = moves[0].unionAll(moves[1]).groupBy("stop_id", "at").agg(F.sum("step").alias("step"))
    in_time = Window.partitionBy("stop_id").orderBy("at")
    so_far = _up_to_now("stop_id", "at")
    levels = (changes.withColumn("standing", F.sum("step").over(so_far))
              .withColumn("until", F.lead("at").over(in_time))
              .withColumn("begins", F.lag("standing", 1, 0).over(in_time) < crowd)
              .where(F.col("standing") >= crowd)
              .withColumn("spell", F.sum(F.col("begins").cast("int")).over(so_far)))
    return levels.groupBy("stop_id", "spell").agg(
        F.timestamp_seconds(F.min("at")).alias("crowded_from"), F.timestamp_seconds(F.max("until")).alias("crowded_until"),
        F.max("standing").alias("max_vehicles")).drop("spell")
