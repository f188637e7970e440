"""Vehicle streams over small landing folders, with a restart after every file, against plain loops."""

import os
import random

from pyspark.sql import functions as F

from headway.operators import positions
from headway.sources.landing import parse_vehicle_positions, read_landing_lines
from headway.streaming import vehicles
from tests.helpers import T0, json_line


def land(root, feed, number, records, landed_at):
    """One file of ``records``, named by ``number`` and landed ``landed_at`` seconds after T0."""
    os.makedirs(f"{root}/2026-01-15", exist_ok=True)
    path = f"{root}/2026-01-15/{feed}_{number}.json"
    with open(path, "w") as fh:
        fh.write("\n".join(json_line(**r) for r in records))
    os.utime(path, (T0 + landed_at, T0 + landed_at))


def report(at, vehicle="v", stop="a", trip="t"):
    return {"feed_timestamp": T0 + at, "vehicle_id": vehicle, "trip_id": trip, "stop_id": stop, "current_status": 1}


def run(spark, start, scratch):
    start(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint", trigger_seconds=None).awaitTermination()
    table = spark.read.parquet(f"{scratch}/table")
    times = [F.unix_seconds(c).alias(c) if t == "timestamp" else c for c, t in table.dtypes]
    return sorted((tuple(r) for r in table.select(*times).collect()), key=repr)


def stalled(reports, stall=600):
    """Stays that a plain loop finds, given (vehicle, time, stop) of everything on time."""
    lowest, latest = {}, max(at for _, at, _ in reports)
    for vehicle, at, stop in reports:
        lowest.setdefault(vehicle, {}).setdefault(at, []).append(stop)
    for vehicle, stops in lowest.items():
        times, before = sorted(stops), None
        for at in times:
            stop = min(stops[at])
            ahead = [t for t in times if at <= t < at + stall]
            if stop != before and all(min(stops[t]) == stop for t in ahead) and latest >= at + 720:
                yield vehicle, T0 + at, stop, T0 + ahead[-1]
            before = stop


def test_stalled_vehicles_come_out_though_silent(spark, scratch):
    # Other vehicles go on; "v" reports once and "w" moves on after exactly ten minutes.
    reports = [("v", 0, "a"), ("w", 0, "a"), ("w", 600, "b"), ("x", 0, "a"), ("x", 599, "b")]
    land(f"{scratch}/landing", "vehicle_positions", 1, [report(at, v, s) for v, at, s in reports if at == 0], 1)
    land(f"{scratch}/landing", "vehicle_positions", 2, [report(at, v, s) for v, at, s in reports if at], 601)
    assert run(spark, vehicles.start_stalled_vehicles, scratch) == []
    land(f"{scratch}/landing", "vehicle_positions", 3, [report(719, "y", "c")], 720)
    assert run(spark, vehicles.start_stalled_vehicles, scratch) == []
    land(f"{scratch}/landing", "vehicle_positions", 4, [report(720, "y", "c")], 721)
    assert run(spark, vehicles.start_stalled_vehicles, scratch) == [("v", T0, "a", T0), ("w", T0, "a", T0)]


def test_stalled_vehicles_equal_a_plain_loop(spark, scratch):
    rng = random.Random(4)
    reports = [(vehicle, at, rng.choice("aaaaaaaaaab")) for at in range(0, 2800, 35) for vehicle in "vwxyz"
               if rng.random() < 0.8]
    for at in sorted({at for _, at, _ in reports}):
        records = [report(at, vehicle, stop) for vehicle, t, stop in reports if t == at]
        land(f"{scratch}/landing", "vehicle_positions", at, records, at + rng.randint(0, 120))
    got = run(spark, vehicles.start_stalled_vehicles, scratch)
    assert got == sorted(stalled(reports), key=repr) and len(got) > 3


def test_trips_match_vehicles_or_come_out_alone(spark, scratch):
    root = f"{scratch}/landing"
    land(root, "trip_updates", 1, [{"feed_timestamp": T0, "trip_id": t} for t in ("t", "t", "u", "", "w")], 1)
    land(root, "vehicle_positions", 1, [report(0), report(29), report(29), report(30), report(30, trip="u"),
                                        report(-1, trip="w")], 31)
    pairs = [("t", T0, "v", T0), ("t", T0, "v", T0 + 29)]
    assert run(spark, vehicles.start_vehicle_match, scratch) == pairs
    land(root, "trip_updates", 2, [{"feed_timestamp": T0 + 150, "trip_id": "x"}], 151)
    land(root, "vehicle_positions", 2, [report(149, trip="x")], 150)
    assert run(spark, vehicles.start_vehicle_match, scratch) == pairs
    land(root, "trip_updates", 3, [{"feed_timestamp": T0 + 150, "trip_id": "x"}], 152)
    land(root, "vehicle_positions", 3, [report(150, trip="y")], 152)
    alone = [("u", T0, None, None), ("w", T0, None, None)]
    assert run(spark, vehicles.start_vehicle_match, scratch) == pairs + alone


def test_runs_are_equal_in_batch_and_stream(spark, scratch):
    root, offsets = f"{scratch}/landing", [0, 30, 149, 269, 270, 390]
    for k, at in enumerate(offsets):
        land(root, "vehicle_positions", k, [report(at, trip=f"t{k // 2}"), report(at, trip=""), report(at, "")], at + 5)
    batch = positions.vehicle_runs(parse_vehicle_positions(read_landing_lines(spark, root)))
    expected = [("v", T0, T0 + 149, 3, 2), ("v", T0 + 269, T0 + 270, 2, 2), ("v", T0 + 390, T0 + 390, 1, 1)]
    seconds = [F.unix_seconds(c).alias(c) if t == "timestamp" else c for c, t in batch.dtypes]
    assert sorted(tuple(r) for r in batch.select(*seconds).collect()) == expected
    assert run(spark, vehicles.start_vehicle_runs, scratch) == expected[:1]
    land(root, "vehicle_positions", 9, [report(2000, "other")], 2001)
    assert run(spark, vehicles.start_vehicle_runs, scratch) == expected


def test_records_that_land_too_late_take_no_part(spark, scratch):
    land(f"{scratch}/landing", "vehicle_positions", 1, [report(0), report(-119), report(200, "early")], 1)
    land(f"{scratch}/landing", "vehicle_positions", 2, [report(2000, "other")], 2001)
    runs = run(spark, vehicles.start_vehicle_runs, scratch)
    assert runs == [("v", T0 - 119, T0, 2, 1)]
