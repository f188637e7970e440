"""Strict JSON-object lines: classification and typed fields, against Python's json module."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from headway import schemas
from headway.functions.json_lines import parsed_kind, records, with_parses
from tests.conftest import tables_dir

# Made up for the test: well-formed and deliberately broken JSON lines.
EDGE_LINES = [
    '{"a":1}', '{"a":1} x', "{'a':1}", '{"a":1},', "[1]", "null", "42", '"s"', '  {"a":1}  ', '{"a":1}]x',
    '{"a":01}', '{"a":1.0}', '{"a":"x\ty"}', '{"a":1}}', '{"a":1} {"b":2}', "", " ", "\t", '{"a":[1,2]}',
    '{"a": {"b": [1, {"c": null}]}}', '{"note": "\\u00e9quipe \\u2014"}', '{"a":1', "{", "}",
    '{"a":1,"a":2}', '{"a":1},0]', '{"a":1},0] junk', '{"a":1},{"b":2}', '{"a":1}],[0',
]


def python_kind(line: str) -> str:
    if not line.strip():
        return "blank"
    try:
        value = json.loads(line)
    except ValueError:
        return "invalid_json"
    return "object" if isinstance(value, dict) else "not_object"


def _kinds(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    parsed = with_parses(df, ["i"]).select("i", parsed_kind().alias("kind"))
    return {r.i: r.kind for r in parsed.collect()}


def test_edge_lines_match_python_json(spark):
    kinds = _kinds(spark, EDGE_LINES)
    for i, line in enumerate(EDGE_LINES):
        assert kinds[i] == python_kind(line), line


def python_value(obj, key, kind):
    v = obj.get(key)
    if kind == "str":
        return v if isinstance(v, str) else None
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    lo, hi = (-(2 ** 63), 2 ** 63 - 1) if kind == "long" else (-(2 ** 31), 2 ** 31 - 1)
    return v if lo <= v <= hi else None


def test_typed_fields_on_odd_values(spark):
    # Made-up records: strings, fractions, booleans and overflow where numbers belong, and the reverse.
    lines = [
        '{"feed_timestamp": 1, "trip_id": 7, "route_id": "", "direction_id": "1", "stop_sequence": 2.5}',
        '{"feed_timestamp": 99999999999999999999, "trip_id": "t", "arrival_delay": 2147483648}',
        '{"feed_timestamp": 5, "route_id": "01 ", "arrival_delay": true, "departure_delay": -0, "vehicle_id": null}',
        '{"Feed_Timestamp": 5, "stop_id": {"x": 1}, "arrival_delay": 1e2, "departure_delay": -7}',
        '{"trip_id": 1, "trip_id": "t9", "arrival_delay": "5", "arrival_delay": 6}',
    ]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r for r in records(df, ["i"], schemas.TRIP_UPDATE_FIELDS).collect()}
    kinds = {"feed_timestamp": "long", "direction_id": "int", "stop_sequence": "int", "arrival_delay": "int",
             "departure_delay": "int", "trip_id": "str", "route_id": "str", "vehicle_id": "str", "stop_id": "str"}
    for i, line in enumerate(lines):
        obj = json.loads(line)
        for key, kind in kinds.items():
            assert got[i][key] == python_value(obj, key, kind), (line, key)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_every_landed_line_matches_python(spark, sf):
    """Brute force: classify and type every trip-update line in Python and compare."""
    folder = tables_dir(sf)
    table = pq.read_table(f"{folder}/landing_lines.parquet",
                          columns=["landing_date", "file_name", "line_no", "line"]).to_pylist()
    expected = {}
    kinds = {"feed_timestamp": "long", "direction_id": "int", "stop_sequence": "int", "arrival_delay": "int",
             "departure_delay": "int", "trip_id": "str", "route_id": "str", "vehicle_id": "str", "stop_id": "str"}
    import re
    for r in table:
        if not re.fullmatch(r"trip_updates_[0-9]+\.json", r["file_name"]):
            continue
        if python_kind(r["line"]) != "object":
            continue
        obj = json.loads(r["line"])
        expected[(r["landing_date"], r["file_name"], r["line_no"])] = tuple(
            python_value(obj, k, kinds[k]) for k, _ in schemas.TRIP_UPDATE_FIELDS)
    from headway.sources.landing import parse_trip_updates
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    got = parse_trip_updates(lines).select(
        F.date_format("service_date", "yyyy-MM-dd").alias("d"), "file_name", "line_no",
        *[k for k, _ in schemas.TRIP_UPDATE_FIELDS]).collect()
    got_map = {(r.d, r.file_name, r.line_no): tuple(r[k] for k, _ in schemas.TRIP_UPDATE_FIELDS) for r in got}
    assert len(got) == len(got_map)
    assert got_map == expected
