"""Corrected delays against a plain recount, and what they may know."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from headway import schemas
from headway.operators import corrections
from headway.plans import daily
from headway.sources.tables import read_table
from tests.conftest import tables_dir
from tests.helpers import T0


def plain_corrections(rows):
    """{(date, trip, stop, time): corrected delay}, with one pass over all outcomes for each prediction."""
    snapshots, in_snapshot, at_stop = defaultdict(set), defaultdict(list), defaultdict(dict)
    for r in rows:
        snapshots[r.service_date].add(r.t)
        in_snapshot[r.service_date, r.trip_id, r.t].append(
            ((r.stop_sequence is None, r.stop_sequence or 0, r.stop_id), r.delay_sec))
        at_stop[r.service_date, r.trip_id, r.stop_id][r.t] = r
    following = {(d, a): b for d, times in snapshots.items() for a, b in zip(sorted(times), sorted(times)[1:])}
    gap = {(r.service_date, r.trip_id, r.stop_id, r.t):
           min(in_snapshot[r.service_date, r.trip_id, r.t])[1] - r.delay_sec for r in rows}
    learned = []
    for (day, trip, stop), seen in at_stop.items():
        waiting = []
        for t in sorted(seen):
            after = following.get((day, t))
            if after is None or after in seen:
                waiting.append(t)
                continue
            for w in waiting:
                if g := gap[day, trip, stop, w]:
                    stayed = min(1.0, max(0.0, (seen[t].delay_sec - seen[w].delay_sec) / g))
                    learned.append((after, seen[w].trip_group, int(10 * stayed + 0.5), abs(g)))
            waiting = []
    out = {}
    for key, g in gap.items():
        day, trip, stop, t = key
        group, weights = at_stop[day, trip, stop][t].trip_group, [0] * 11
        for known_at, other, tenth, weight in learned:
            if known_at <= t - t % 60 and other != group:
                weights[tenth] += weight
        share = next((k for k in range(11) if 2 * sum(weights[:k + 1]) >= sum(weights)), 0) if any(weights) else 0
        out[key] = at_stop[day, trip, stop][t].delay_sec + share / 10 * g
    return out


def corrected(silver):
    rows = corrections.corrected_delays(silver, corrections.evidence(silver)).collect()
    return {(r.service_date, r.trip_id, r.stop_id, r.feed_timestamp): r for r in rows}


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_corrections_match_a_plain_recount_and_help(spark, scratch, sf):
    daily.bronze_to_silver(read_table(spark, tables_dir(sf), "round_lines"), scratch)
    silver = spark.read.schema(schemas.SILVER).parquet(scratch)
    got = corrected(silver)
    expected = plain_corrections(corrections.timed(silver, "trip_id", "stop_id").select(
        "*", F.col("feed_timestamp").alias("t"), corrections.trip_group().alias("trip_group")).collect())
    assert got and all(r.corrected_delay_sec == pytest.approx(expected[k]) for k, r in got.items())
    error = sum(abs(r.corrected_delay_sec - r.actual_delay_sec) for r in got.values())
    assert error < sum(abs(r.delay_sec - r.actual_delay_sec) for r in got.values())
    # Nothing that came later changes a forecast.
    times = sorted(k[3] for k in got)
    early = corrected(silver.where(F.unix_seconds("event_time") <= times[len(times) // 2]))
    assert early and all(r.corrected_delay_sec == got[k].corrected_delay_sec for k, r in early.items() if k in got)


def test_a_trip_teaches_only_others(spark):
    """Made-up trips that keep their delay of 100 although the feed expects them to be on time at stop b."""
    def silver(trips):
        rows = []
        for i, trip in enumerate(trips):
            start = T0 + 600 * i
            for at, stops in ((0, [("a", 100), ("b", 0)]), (60, [("b", 100)]), (120, [("c", 0)]), (180, [("c", 0)])):
                rows += [(dt.datetime.fromtimestamp(start + at, dt.timezone.utc), trip, "r", 0, None, stop, None, delay,
                          dt.date(2026, 1, 15)) for stop, delay in stops]
        return spark.createDataFrame(rows, schemas.SILVER)

    first, second = sorted({r.g: r.t for r in spark.range(50).select(F.col("id").cast("string").alias("t")).select(
        "t", corrections.trip_group("t").alias("g")).collect()}.values())[:2]
    at_b = {k[1]: r.corrected_delay_sec for k, r in corrected(silver([first, second])).items() if k[2] == "b"}
    assert at_b == {first: 0, second: 100}
    assert corrected(silver([])) == {}
