"""Named jobs over a folder of the pipeline's tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
Parquet tables ``landing_files``, ``landing_lines``, ``round_lines`` (landed in
unbroken polling rounds), ``feed_snapshots``, ``day_markers`` and ``published_route_metrics``, and returns a DataFrame.
Jobs that write (silver, gold, landing, staging) write under the session's
shared work folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway import schemas
from pyspark.sql import functions as F

from headway.operators import (corrections, feeds, inventory, lateness, metrics, network, positions, predictions,
                               punctuality, quality, status, vehicles)
from headway.plans import daily, ingest, revisions, summaries
from headway.session import shared_root, work_path
from headway.sinks import warehouse
from headway.sinks.partitions import overwrite_days
from headway.sinks.landing import read_landed
from headway.sources.days import read_days
from headway.sources.landing import parse_trip_updates, parse_vehicle_positions
from headway.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def read_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trip-update records of every landed trip-update line."""
    return parse_trip_updates(_lines(spark, tables_dir))


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver for every landing date and return it as stored."""
    silver_path = work_path(spark, "silver")
    daily.bronze_to_silver(_lines(spark, tables_dir), silver_path)
    return read_days(spark, silver_path, schemas.SILVER).select(
        "service_date", "event_time", "trip_id", "route_id", "direction_id", "vehicle_id", "stop_id",
        "stop_sequence", "delay_sec")


def _silver_and_gold(spark: SparkSession, tables_dir: str, exact: bool = False) -> tuple[str, str, list]:
    lines = _lines(spark, tables_dir)
    silver_path, gold_path = work_path(spark, "silver"), work_path(spark, "gold")
    dates = daily.bronze_to_silver(lines, silver_path)
    daily.silver_to_gold(spark, silver_path, gold_path, dates, exact=exact)
    return silver_path, gold_path, dates


def silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver, then gold, for every landing date; return gold as stored."""
    _, gold_path, _ = _silver_and_gold(spark, tables_dir)
    return read_days(spark, gold_path, schemas.GOLD).select(
        "service_date", "route_id", "avg_delay_sec", "max_delay_sec", "p90_delay_sec", "pct_late", "n_trips",
        "n_predictions")


def route_daily_metrics_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics per route with an exact 90th percentile, from the silver plan."""
    silver = daily.silver_frame(_lines(spark, tables_dir))
    return metrics.route_daily_metrics(silver, exact=True).select(
        "service_date", "route_id", "avg_delay_sec", "max_delay_sec", "p90_delay_sec", "pct_late", "n_trips",
        "n_predictions")


def route_metrics_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six measures per route over the whole period of silver."""
    return metrics.route_period_metrics(daily.silver_frame(_lines(spark, tables_dir)))


def route_window_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch backfill of the 5-minute route delay table over all landed trip updates."""
    rows = metrics.live_rows(parse_trip_updates(_lines(spark, tables_dir)))
    return metrics.windowed_avg_delay(rows)


# ---- landing checks and reports ------------------------------------------------------------

def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def _markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "day_markers")


def _published(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "published_route_metrics")


def _landing_span(files_or_lines: DataFrame, extra_days: int = 0) -> DataFrame:
    from headway.functions.time import parse_day
    days = files_or_lines.select(parse_day("landing_date").alias("service_date"))
    return quality.requested_dates(days, extra_days=extra_days)


def check_day_ready(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate every date from the first landing date to the day after the last."""
    files = _files(spark, tables_dir)
    return quality.check_day_ready(_landing_span(files, 1), files, _markers(spark, tables_dir))


def check_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_json_lines(_lines(spark, tables_dir))


def check_required_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_required_keys(_lines(spark, tables_dir))


def check_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_volume(_files(spark, tables_dir), _lines(spark, tables_dir), 1, 1)


def validate_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every date from the first landing date to the day after the last."""
    files = _files(spark, tables_dir)
    return quality.validate_landing(_landing_span(files, 1), files, _lines(spark, tables_dir),
                                    _markers(spark, tables_dir), 1, 1)


def day_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.day_status(_files(spark, tables_dir))


def marker_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.marker_gaps(_files(spark, tables_dir), _markers(spark, tables_dir))


def landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.landing_inventory(_files(spark, tables_dir), _lines(spark, tables_dir))


def late_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.late_files_report(_files(spark, tables_dir))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.cleaning_audit(_lines(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the serving table for every date from the first to the last landing date."""
    return quality.null_profile(_published(spark, tables_dir), _landing_span(_files(spark, tables_dir)))


def gold_row_counts(silver: DataFrame) -> DataFrame:
    """Rows gold holds per date: one per distinct route of that date's silver ('' included)."""
    return silver.groupBy("service_date").agg(F.count_distinct("route_id").alias("expected_rows"))


def reconcile_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the serving table with gold for every date from the first to the last landing date."""
    lines = _lines(spark, tables_dir)
    dates = _landing_span(lines)
    profile = quality.null_profile(_published(spark, tables_dir), dates)
    return quality.reconcile_load(profile, gold_row_counts(daily.silver_frame(lines)))


# ---- snapshot archive and ingest -----------------------------------------------------------

def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_snapshots")


def decode_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every archived payload and summarise it."""
    return feeds.decode_summary(feeds.decode_snapshots(_snapshots(spark, tables_dir)))


def snapshot_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots archived more than once."""
    return feeds.snapshot_duplicates(feeds.decode_snapshots(_snapshots(spark, tables_dir), keep_content=True))


def _ingest_one(spark: SparkSession, tables_dir: str, feed_type: str) -> DataFrame:
    shared_root(spark)
    root = work_path(spark, "landing")
    ingest.ingest_snapshots(_snapshots(spark, tables_dir), root, (feed_type,))
    return read_landed(spark, root, feed_type)


def ingest_trip_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every archived trip-update snapshot once and return the landed records."""
    return _ingest_one(spark, tables_dir, "trip_updates")


def ingest_vehicle_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every archived vehicle-position snapshot once and return the landed records."""
    return _ingest_one(spark, tables_dir, "vehicle_positions")


def rebuild_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily measures per route of every finished day, from nothing but the archived snapshots."""
    return daily.rebuild_from_archive(spark, _snapshots(spark, tables_dir), work_path(spark, "rebuilt")).select(
        "service_date", "route_id", "avg_delay_sec", "max_delay_sec", "p90_delay_sec", "pct_late", "n_trips",
        "n_predictions", "n_snapshots")


# ---- handing results to the warehouse ------------------------------------------------------

def stage_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver and gold for every landing date, stage gold by date, return the manifest."""
    _, gold_path, dates = _silver_and_gold(spark, tables_dir)
    gold = read_days(spark, gold_path, schemas.GOLD, dates)
    return warehouse.stage_days(gold, work_path(spark, "staging"), dates)


def late_rows_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the live stream drops as late, per window and route, recomputed in batch."""
    return lateness.late_rows_dropped(_files(spark, tables_dir), _lines(spark, tables_dir))


# ---- further reports -----------------------------------------------------------------------

def read_vehicle_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed vehicle-position records of every landed vehicle-position line."""
    return parse_vehicle_positions(_lines(spark, tables_dir))


def stop_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily delay measures per route and stop, with an exact 90th percentile, from silver."""
    silver = daily.silver_frame(_lines(spark, tables_dir))
    out = metrics.route_metrics(silver, ("service_date", "route_id", "stop_id"), exact=True)
    return out.select("service_date", "route_id", "stop_id", "avg_delay_sec", "max_delay_sec", "p90_delay_sec",
                      "pct_late", "n_trips", "n_predictions")


# ---- how good the feed is ------------------------------------------------------------------

def _round_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "round_lines")


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of predicted delays by date, route and lead time, from stored silver."""
    silver_path = work_path(spark, "silver")
    daily.bronze_to_silver(_round_lines(spark, tables_dir), silver_path)
    return predictions.prediction_accuracy(read_days(spark, silver_path, schemas.SILVER))


def corrected_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions corrected by what was known from other trips at the time, from stored silver and evidence."""
    silver_path, evidence_path = work_path(spark, "silver"), work_path(spark, "evidence")
    dates = daily.bronze_to_silver(_round_lines(spark, tables_dir), silver_path)
    silver = read_days(spark, silver_path, schemas.SILVER)
    overwrite_days(corrections.evidence(silver), evidence_path, dates)
    return corrections.corrected_delays(silver, read_days(spark, evidence_path, schemas.EVIDENCE))


def prediction_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much predictions move between snapshots, by date and route."""
    return predictions.prediction_stability(daily.silver_frame(_round_lines(spark, tables_dir)))


def trip_delay_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the predicted delay changes along each trip in each snapshot."""
    return predictions.trip_delay_progression(daily.silver_frame(_lines(spark, tables_dir)))


def vehicle_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of trip updates whose trip also reports a vehicle position in the same round."""
    lines = _round_lines(spark, tables_dir)
    return vehicles.vehicle_coverage(parse_trip_updates(lines), parse_vehicle_positions(lines))


def vehicle_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time between successive vehicles at each stop."""
    return vehicles.vehicle_headways(parse_vehicle_positions(_round_lines(spark, tables_dir)))


# ---- where vehicles were -------------------------------------------------------------------

def _positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_vehicle_positions(_round_lines(spark, tables_dir))


def position_at_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last known vehicle position of each trip update."""
    updates = parse_trip_updates(_round_lines(spark, tables_dir))
    return positions.position_at_prediction(updates, _positions(spark, tables_dir))


def vehicle_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of each vehicle's position reports."""
    return positions.vehicle_runs(_positions(spark, tables_dir))


def crowded_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times when two or more vehicles stood at one stop."""
    return positions.crowded_stops(positions.stays(_positions(spark, tables_dir)))


# ---- how late routes run -------------------------------------------------------------------

def delay_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily delay of the whole network, each route and each stop."""
    return punctuality.delay_by_level(daily.silver_frame(_lines(spark, tables_dir)))


def rolling_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay of each route over the past hour and the past five minutes, at each snapshot."""
    return punctuality.rolling_punctuality(daily.silver_frame(_round_lines(spark, tables_dir)))


def route_disruptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of 5-minute windows in which a route ran late without a break."""
    rows = metrics.live_rows(parse_trip_updates(_round_lines(spark, tables_dir)))
    return punctuality.route_disruptions(metrics.windowed_avg_delay(rows))


def observed_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punctuality by stops served, from a stored table of stop calls by date."""
    silver_path, calls_path = work_path(spark, "silver"), work_path(spark, "stop-calls")
    dates = daily.bronze_to_silver(_round_lines(spark, tables_dir), silver_path)
    overwrite_days(punctuality.stop_calls(read_days(spark, silver_path, schemas.SILVER)), calls_path, dates)
    calls = read_days(spark, calls_path, schemas.STOP_CALLS)
    return punctuality.observed_punctuality(calls, _positions(spark, tables_dir))


def route_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stop follows which on each route, from a stored table of stop patterns."""
    path = work_path(spark, "stop-patterns")
    network.stop_patterns(parse_trip_updates(_round_lines(spark, tables_dir))).write.parquet(path)
    return network.route_graph(spark.read.parquet(path))


def route_metrics_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six measures per route over the week up to each day, from stored daily summaries."""
    lines, path = _lines(spark, tables_dir), work_path(spark, "summaries")
    summaries.store_summaries(daily.silver_frame(lines), path, daily.landing_dates(lines))
    stored = summaries.read_summaries(spark, path)
    return summaries.period_metrics(stored, summaries.weeks_up_to_each_day(stored))


def gold_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late files changed in the measures of days that were already finished."""
    lines, root = _round_lines(spark, tables_dir), work_path(spark, "revisions")
    revisions.close_days(lines, root)
    return revisions.rebuild_late_days(lines, root)
