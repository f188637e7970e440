"""Small builders shared by the tests."""

import datetime as dt

from headway import schemas

# 2026-01-15 12:00:00 UTC, 07:00 in New York, on a 5-minute boundary.
T0 = 1768478400


def trip_rows(spark, rows):
    """A trip-update record frame from tuples in the nine-field order."""
    return spark.createDataFrame(rows, schemas.TRIP_UPDATES)


def lines_frame(spark, rows):
    """landing_lines-shaped frame from (landing_date, file_name, line_no, line) tuples."""
    ts = dt.datetime(2026, 1, 16, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(d, f, n, line, ts) for d, f, n, line in rows], schemas.LANDING_LINES)


def files_frame(spark, rows):
    """landing_files-shaped frame from (landing_date, file_name, size_bytes, landed_at) tuples."""
    return spark.createDataFrame([(f"{d}/{f}", d, f, s, t) for d, f, s, t in rows], schemas.LANDING_FILES)


def markers_frame(spark, days):
    ts = dt.datetime(2026, 1, 20, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(d, ts) for d in days], "landing_date string, marked_at timestamp")


def json_line(**kw) -> str:
    import json
    return json.dumps(kw)


def as_set(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
