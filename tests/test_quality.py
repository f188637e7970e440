"""Landing validation and load reconciliation, on hand-made landing folders."""

import datetime as dt


from headway.operators import quality
from tests.helpers import T0, as_set, files_frame, json_line, lines_frame, markers_frame

D = "2026-01-15"
DAY = dt.date(2026, 1, 15)
LANDED = dt.datetime(2026, 1, 15, 13, tzinfo=dt.timezone.utc)


def good(trip):
    return json_line(feed_timestamp=T0, trip_id=trip, route_id="Red", stop_id="s1")


def _dates(spark, *days):
    return spark.createDataFrame([(d,) for d in days], "service_date date")


def _validate(spark, files, lines, markers, days, min_files=1, min_rows=1):
    out = quality.validate_landing(_dates(spark, *days), files_frame(spark, files), lines_frame(spark, lines),
                                   markers_frame(spark, markers), min_files, min_rows)
    return as_set(out, ["service_date", "check_name", "file_name", "line_no", "missing_keys", "observed", "expected"])


def test_valid_day_has_no_problems(spark):
    name = f"trip_updates_{T0}.json"
    lines = [(D, name, i + 1, good(f"t{i}")) for i in range(3)]
    assert _validate(spark, [(D, name, 100, LANDED)], lines, [D], [DAY], min_rows=3) == []


def test_missing_day_reports_only_that(spark):
    other = dt.date(2026, 1, 16)
    got = _validate(spark, [(D, f"trip_updates_{T0}.json", 0, LANDED)], [], [D], [other])
    assert got == [(other, "day_missing", None, None, None, None, None)]


def test_bad_lines_marker_and_rows(spark):
    # Made up for the test: a line cut short and an object without route_id.
    name = f"trip_updates_{T0}.json"
    lines = [(D, name, 1, '{"feed_timestamp": 17'), (D, name, 2, json_line(feed_timestamp=T0, trip_id="b", stop_id="s4"))]
    got = _validate(spark, [(D, name, 50, LANDED)], lines, [], [DAY], min_rows=5)
    assert got == sorted([
        (DAY, "marker_missing", None, None, None, None, None),
        (DAY, "invalid_json", name, 1, None, None, None),
        (DAY, "missing_keys", name, 2, ["route_id"], None, None),
        (DAY, "too_few_rows", None, None, None, 1, 5),
    ], key=repr)


def test_only_vehicle_file_is_too_few_files_and_rows(spark):
    name = f"vehicle_positions_{T0}.json"
    got = _validate(spark, [(D, name, 10, LANDED)], [(D, name, 1, json_line(feed_timestamp=T0))], [D], [DAY])
    assert got == sorted([(DAY, "too_few_files", None, None, None, 0, 1),
                          (DAY, "too_few_rows", None, None, None, 0, 1)], key=repr)


def test_blank_nonobject_trailing_null_key_and_empty_file(spark):
    # Made up for the test: a blank line, a JSON array, an object with trailing text, a null key.
    name, empty = f"trip_updates_{T0}.json", f"trip_updates_{T0 + 30}.json"
    lines = [(D, name, 1, ""), (D, name, 2, "[1]"), (D, name, 3, good("t") + " x"),
             (D, name, 4, json_line(feed_timestamp=T0, trip_id=None, route_id="R", stop_id="s"))]
    files = [(D, name, 80, LANDED), (D, empty, 0, LANDED)]
    got = _validate(spark, files, lines, [D], [DAY])
    assert got == sorted([(DAY, "not_object", name, 2, None, None, None),
                          (DAY, "invalid_json", name, 3, None, None, None)], key=repr)
    vol = quality.check_volume(files_frame(spark, files), lines_frame(spark, lines)).collect()
    assert [(r.n_files, r.n_rows) for r in vol] == [(2, 1)]


def test_day_ready_gate(spark):
    files = files_frame(spark, [(D, f"trip_updates_{T0}.json", 1, LANDED),
                                ("2026-01-16", f"trip_updates_{T0 + 86400}.json", 1, LANDED)])
    got = quality.check_day_ready(_dates(spark, DAY, dt.date(2026, 1, 16), dt.date(2026, 1, 17)), files,
                                  markers_frame(spark, [D]))
    assert as_set(got) == [(dt.date(2026, 1, 16), "marker_missing"), (dt.date(2026, 1, 17), "day_missing")]


def _stats(spark, rows, null_routes=0):
    published = spark.createDataFrame(
        [(None if i < null_routes else f"r{i}", 1.0, 1, DAY) for i in range(rows)],
        "route_id string, avg_delay_sec double, n_predictions bigint, service_date date")
    profile = quality.null_profile(published, _dates(spark, DAY))
    expected = spark.createDataFrame([(DAY, 10)], "service_date date, expected_rows bigint")
    return as_set(quality.reconcile_load(profile, expected),
                  ["check_name", "column_name", "observed", "expected"])


def test_reconcile_cases(spark):
    assert _stats(spark, 10) == []
    assert _stats(spark, 0) == [("empty_load", None, None, None)]
    assert _stats(spark, 9) == [("count_mismatch", None, 9, 10)]
    assert _stats(spark, 10, null_routes=2) == [("nulls", "route_id", 2, None)]


def test_empty_load_wins_even_when_gold_is_empty(spark):
    published = spark.createDataFrame([], "route_id string, avg_delay_sec double, n_predictions bigint, "
                                          "service_date date")
    profile = quality.null_profile(published, _dates(spark, DAY))
    expected = spark.createDataFrame([(DAY, 0)], "service_date date, expected_rows bigint")
    got = as_set(quality.reconcile_load(profile, expected), ["check_name"])
    assert got == [("empty_load",)]
    (row,) = profile.collect()
    assert (row.row_count, row.null_service_date) == (0, 0)
