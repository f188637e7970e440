"""Every batch job against its DuckDB reference SQL, on the given tables and their odd copy."""

import datetime as dt

import pytest

from headway.plans import jobs
from headway.plans import reference_sql as sql
from tests.conftest import tables_dir
from tests.reference import compare

CASES = [
    ("read_landing", jobs.read_landing, sql.READ_LANDING),
    ("bronze_to_silver", jobs.bronze_to_silver, sql.BRONZE_TO_SILVER),
    ("silver_to_gold", jobs.silver_to_gold, sql.SILVER_TO_GOLD),
    ("route_daily_metrics_exact", jobs.route_daily_metrics_exact, sql.ROUTE_DAILY_METRICS_EXACT),
    ("route_metrics_all_days", jobs.route_metrics_all_days, sql.ROUTE_METRICS_ALL_DAYS),
    ("route_window_delay", jobs.route_window_delay, sql.ROUTE_WINDOW_DELAY),
    ("late_rows_dropped", jobs.late_rows_dropped, sql.LATE_ROWS_DROPPED),
    ("check_day_ready", jobs.check_day_ready, sql.CHECK_DAY_READY),
    ("check_json_lines", jobs.check_json_lines, sql.CHECK_JSON_LINES),
    ("check_required_keys", jobs.check_required_keys, sql.CHECK_REQUIRED_KEYS),
    ("check_volume", jobs.check_volume, sql.CHECK_VOLUME),
    ("validate_landing", jobs.validate_landing, sql.VALIDATE_LANDING),
    ("day_status", jobs.day_status, sql.DAY_STATUS),
    ("marker_gaps", jobs.marker_gaps, sql.MARKER_GAPS),
    ("landing_inventory", jobs.landing_inventory, sql.LANDING_INVENTORY),
    ("late_files_report", jobs.late_files_report, sql.LATE_FILES_REPORT),
    ("cleaning_audit", jobs.cleaning_audit, sql.CLEANING_AUDIT),
    ("null_profile", jobs.null_profile, sql.NULL_PROFILE),
    ("reconcile_load", jobs.reconcile_load, sql.RECONCILE_LOAD),
    ("read_vehicle_positions", jobs.read_vehicle_positions, sql.READ_VEHICLE_POSITIONS),
    ("stop_delay_profile", jobs.stop_delay_profile, sql.STOP_DELAY_PROFILE),
    ("prediction_accuracy", jobs.prediction_accuracy, sql.PREDICTION_ACCURACY),
    ("prediction_stability", jobs.prediction_stability, sql.PREDICTION_STABILITY),
    ("trip_delay_progression", jobs.trip_delay_progression, sql.TRIP_DELAY_PROGRESSION),
    ("vehicle_coverage", jobs.vehicle_coverage, sql.VEHICLE_COVERAGE),
    ("vehicle_headways", jobs.vehicle_headways, sql.VEHICLE_HEADWAYS),
    ("position_at_prediction", jobs.position_at_prediction, sql.POSITION_AT_PREDICTION),
    ("vehicle_runs", jobs.vehicle_runs, sql.VEHICLE_RUNS),
    ("crowded_stops", jobs.crowded_stops, sql.CROWDED_STOPS),
    ("delay_by_level", jobs.delay_by_level, sql.DELAY_BY_LEVEL),
    ("rolling_punctuality", jobs.rolling_punctuality, sql.ROLLING_PUNCTUALITY),
    ("route_disruptions", jobs.route_disruptions, sql.ROUTE_DISRUPTIONS),
    ("observed_punctuality", jobs.observed_punctuality, sql.OBSERVED_PUNCTUALITY),
    ("gold_changes", jobs.gold_changes, sql.GOLD_CHANGES),
    ("route_graph", jobs.route_graph, sql.ROUTE_GRAPH),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf, name, job, reference):
    folder = tables_dir(sf)
    ok, msg = compare(job(spark, folder), folder, reference)
    assert ok, msg


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_cleaning_audit_laws(spark, sf):
    for r in jobs.cleaning_audit(spark, tables_dir(sf)).collect():
        assert r.n_lines == r.n_blank + r.n_unparsed + r.n_records
        assert r.n_records == r.n_missing_required + r.n_duplicates + r.n_silver


def test_stage_days_manifest_counts_gold_rows(spark):
    folder = tables_dir("sf0.01")
    manifest = {r.service_date: (r.n_rows, r.n_files) for r in jobs.stage_days(spark, folder).collect()}
    gold = {}
    for r in jobs.silver_to_gold(spark, folder).collect():
        gold[r.service_date] = gold.get(r.service_date, 0) + 1
    assert {d: n for d, (n, _) in manifest.items() if n} == gold
    assert all(f >= 1 for n, f in manifest.values() if n > 0)
    import pyarrow.parquet as pq
    days = {dt.date.fromisoformat(d) for d in pq.read_table(f"{folder}/landing_lines.parquet",
                                                              columns=["landing_date"]).column(0).to_pylist()}
    assert set(manifest) == days
    assert all(manifest[d] == (0, 0) for d in days - set(gold))


def test_decode_feed_counts(spark):
    rows = jobs.decode_feed(spark, tables_dir("sf0.01")).collect()
    for r in rows:
        if r.decoded:
            assert r.n_entities >= r.n_trip_updates + r.n_vehicles
        else:
            assert r.header_timestamp is None and r.n_entities is None
    dups = jobs.snapshot_duplicates(spark, tables_dir("sf0.01")).collect()
    by_id = {}
    for r in rows:
        if r.decoded:
            by_id.setdefault((r.feed_type, r.header_timestamp), []).append(r)
    assert {(d.feed_type, d.header_timestamp): d.n_copies for d in dups} == \
        {k: len(v) for k, v in by_id.items() if len(v) > 1}
