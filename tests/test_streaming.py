"""Real streams over scratch folders, one file per micro-batch, including restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from headway.operators.lateness import late_rows_dropped
from headway.streaming import day_status as status_stream
from headway.streaming import live
from tests.helpers import T0, files_frame, json_line, lines_frame

BASE = 1_700_000_000


def land(root, day, name, lines, order):
    os.makedirs(f"{root}/{day}", exist_ok=True)
    path = f"{root}/{day}/{name}"
    with open(path, "w") as fh:
        fh.write("\n".join(lines))
    os.utime(path, (BASE + order, BASE + order))


def rec(ts, route="Red", delay=60):
    return json_line(feed_timestamp=ts, trip_id="t", route_id=route, stop_id="s", arrival_delay=delay)


# Micro-batches of the late-data case: feed times relative to T0.
LATE_CASE = [[10], [400], [20], [430], [440], [30, 310]]


def _late_case_files(root):
    layout = []
    for i, offsets in enumerate(LATE_CASE):
        name = f"trip_updates_{T0 + i}.json"
        land(root, "2026-01-15", name, [rec(T0 + o) for o in offsets], i)
        layout.append(("2026-01-15", name, [rec(T0 + o) for o in offsets], i))
    return layout


def test_late_rows_are_dropped_per_window(spark, scratch):
    landing = f"{scratch}/landing"
    layout = _late_case_files(landing)
    run = live.live_route_delay(spark, landing, f"{scratch}/hot", f"{scratch}/ck")
    hot = live.read_hot(spark, f"{scratch}/hot")
    got = sorted((r.window_start, r.n_predictions) for r in hot.select(
        F.unix_seconds("window_start").alias("window_start"), "n_predictions").collect())
    assert got == [(T0, 2), (T0 + 300, 4)]
    assert run.rows_dropped_late == 1
    # The batch recomputation of dropped rows agrees with the stream.
    files = files_frame(spark, [(d, n, 1, dt.datetime.fromtimestamp(BASE + o, dt.timezone.utc))
                                for d, n, _, o in layout])
    lines = lines_frame(spark, [(d, n, i + 1, line) for d, n, ls, _ in layout for i, line in enumerate(ls)])
    dropped = late_rows_dropped(files, lines).select(F.unix_seconds("window_start").alias("w"), "route_id",
                                                     "n_dropped").collect()
    assert [tuple(r) for r in dropped] == [(T0, "Red", 1)]


def test_restart_gives_the_same_hot_table(spark, scratch):
    full, part = f"{scratch}/full", f"{scratch}/part"
    _late_case_files(f"{full}/landing")
    live.live_route_delay(spark, f"{full}/landing", f"{full}/hot", f"{full}/ck")
    for i, offsets in enumerate(LATE_CASE):
        land(f"{part}/landing", "2026-01-15", f"trip_updates_{T0 + i}.json", [rec(T0 + o) for o in offsets], i)
        if i == len(LATE_CASE) // 2 - 1:
            live.live_route_delay(spark, f"{part}/landing", f"{part}/hot", f"{part}/ck")
    live.live_route_delay(spark, f"{part}/landing", f"{part}/hot", f"{part}/ck")

    def table(p):
        return sorted(tuple(r) for r in live.read_hot(spark, p).collect())

    assert table(f"{full}/hot") == table(f"{part}/hot")


def test_all_cores_parse_a_single_file(spark, scratch):
    landing = f"{scratch}/landing"
    land(landing, "2026-01-15", f"trip_updates_{T0}.json", [rec(T0, str(i % 7)) for i in range(6000)], 0)
    run = live.live_route_delay(spark, landing, f"{scratch}/hot", f"{scratch}/ck")
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(str(run.progress[0].runId))
              for stage in tracker.getJobInfo(job).stageIds]
    assert tracker.getStageInfo(min(stages)).numTasks >= 4
    assert live.read_hot(spark, f"{scratch}/hot").agg(F.sum("n_predictions")).first()[0] == 6000


def test_hot_table_keys_read_back_unchanged(spark, scratch):
    landing = f"{scratch}/landing"
    # Both windows start at 01:30 in New York, on either side of the clock change on 2026-11-01.
    first, second = 1793511000, 1793514600
    lines = [rec(first + 10, "01"), rec(first + 20, "39"), rec(first + 30, ""), rec(second + 5, "01")]
    land(landing, "2026-11-01", f"trip_updates_{second}.json", lines, 0)
    live.live_route_delay(spark, landing, f"{scratch}/hot", f"{scratch}/ck")
    got = sorted((r.w, r.route_id, r.n_predictions) for r in live.read_hot(spark, f"{scratch}/hot").select(
        F.unix_seconds("window_start").alias("w"), "route_id", "n_predictions").collect())
    assert got == [(first, "", 1), (first, "01", 1), (first, "39", 1), (second, "01", 1)]


def test_day_status_stream_counts_empty_files_and_resumes(spark, scratch):
    landing = f"{scratch}/landing"
    land(landing, "2026-01-01", "trip_updates_1.json", [], 0)
    land(landing, "2026-01-02", "vehicle_positions_2.json", ["{}"], 1)
    land(landing, "2026-01-02", ".trip_updates_3.tmp", ["{}"], 2)
    first = status_stream.day_status_stream(spark, landing, f"{scratch}/log", f"{scratch}/ck")
    assert sorted(tuple(r) for r in first.collect()) == [(dt.date(2026, 1, 1), True, 1),
                                                          (dt.date(2026, 1, 2), False, 1)]
    land(landing, "2026-01-04", "trip_updates_4.json", ["{}"], 3)
    second = status_stream.day_status_stream(spark, landing, f"{scratch}/log", f"{scratch}/ck")
    assert sorted(tuple(r) for r in second.collect()) == [(dt.date(2026, 1, 1), True, 1),
                                                           (dt.date(2026, 1, 2), True, 1),
                                                           (dt.date(2026, 1, 4), False, 1)]


def test_day_status_stream_counts_a_file_with_an_earlier_time(spark, scratch):
    landing, log, ck = (f"{scratch}/{n}" for n in ("landing", "log", "ck"))
    land(landing, "2026-01-01", "trip_updates_1.json", ["{}"], 50)
    status_stream.day_status_stream(spark, landing, log, ck)
    land(landing, "2026-01-01", "trip_updates_2.json", ["{}"], 10)
    (day,) = status_stream.day_status_stream(spark, landing, log, ck).collect()
    assert day.n_files == 2


def test_live_trigger_of_one_file_keeps_state_and_hot_rows_in_one_task(spark, scratch):
    os.makedirs(f"{scratch}/landing/2026-01-15")
    with open(f"{scratch}/landing/2026-01-15/trip_updates_{T0}.json", "w") as out:
        out.write("\n".join(json_line(feed_timestamp=T0, route_id=f"N{i}", arrival_delay=i) for i in range(40)))
    hot = f"{scratch}/hot"
    run = live.live_route_delay(spark, f"{scratch}/landing", hot, f"{scratch}/ck")
    assert [op.numShufflePartitions for op in run.progress[0].stateOperators] == [1]
    assert live.read_hot(spark, hot).count() == 40
    (hour,) = [name for name in os.listdir(hot) if name.startswith("hour_epoch=")]
    assert len([name for name in os.listdir(f"{hot}/{hour}") if name.endswith(".parquet")]) == 1


def test_lateness_uses_the_watermark_of_all_earlier_batches(spark, scratch):
    # After feed times T0+1000 and T0+2000 the watermark is T0+1880, so the window of a
    # row at T0+1300 (ending T0+1500) has closed, although it was open one batch earlier.
    landing = f"{scratch}/landing"
    layout = []
    for i, offset in enumerate([1000, 2000, 1300]):
        name = f"trip_updates_{T0 + offset}.json"
        land(landing, "2026-01-15", name, [rec(T0 + offset)], i)
        layout.append(("2026-01-15", name, [rec(T0 + offset)], i))
    run = live.live_route_delay(spark, landing, f"{scratch}/hot", f"{scratch}/ck")
    starts = sorted(r.w for r in live.read_hot(spark, f"{scratch}/hot").select(
        F.unix_seconds("window_start").alias("w")).collect())
    assert starts == [T0 + 900, T0 + 1800]
    assert run.rows_dropped_late == 1
    files = files_frame(spark, [(d, n, 1, dt.datetime.fromtimestamp(BASE + o, dt.timezone.utc))
                                for d, n, _, o in layout])
    lines = lines_frame(spark, [(d, n, i + 1, line) for d, n, ls, _ in layout for i, line in enumerate(ls)])
    dropped = late_rows_dropped(files, lines).select(F.unix_seconds("window_start").alias("w"), "n_dropped")
    assert [tuple(r) for r in dropped.collect()] == [(T0 + 1200, 1)]
