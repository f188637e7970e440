"""Measures of any period from daily summaries, and what reruns after late files change."""

import datetime as dt
import math

import pytest

from headway import schemas
from headway.plans import revisions
from tests.helpers import json_line
from headway.plans import daily
from headway.sources.tables import read_table


def test_only_days_with_late_files_are_rebuilt(spark, scratch):
    def line(day, file, hour, route, delay):
        text = json_line(feed_timestamp=file, trip_id=route, route_id=route, stop_id="s", arrival_delay=delay)
        return (f"2026-01-{day}", f"trip_updates_{file}.json", 1, text,
                dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour))
    lines = [line(10, 1, 1, "a", 60), line(11, 2, 25, "a", 60), line(12, 3, 49, "a", 60)]
    landed = lambda: spark.createDataFrame(lines, schemas.LANDING_LINES)
    assert revisions.close_days(landed(), scratch) == [dt.date(2026, 1, 10), dt.date(2026, 1, 11)]
    assert revisions.rebuild_late_days(landed(), scratch).collect() == []
    lines += [line(10, 4, 30, "a", 120), line(10, 4, 30, "b", 0), line(12, 5, 50, "a", 0)]
    changed = {r.route_id: r for r in revisions.rebuild_late_days(landed(), scratch).collect()}
    assert {k: (r.service_date.day, r.change, r.old_n_predictions, r.new_n_predictions) for k, r in changed.items()} == \
        {"a": (10, "changed", 1, 2), "b": (10, "added", None, 1)}
    assert revisions.close_days(landed(), scratch) == []
    assert revisions.rebuild_late_days(landed(), scratch).collect() == []
    runs = spark.read.parquet(f"{scratch}/runs").groupBy("service_date").count().collect()
    assert {r.service_date.day: r["count"] for r in runs} == {10: 2, 11: 1}
