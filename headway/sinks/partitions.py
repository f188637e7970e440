"""Whole-date rewrites of date-partitioned Parquet tables (silver, gold, serving)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _observed_dates(obs: Observation, out: DataFrame, partition_col: str) -> set[dt.date]:
    try:
        return {_as_date(d) for d in (obs.get.get("dates") or [])}
    except Exception:
        # The optimizer drops the observation when the input is provably empty;
        # asking the (then empty) frame directly is cheap.
        return {_as_date(r[0]) for r in out.select(partition_col).distinct().collect()}


def clear_days(spark, path: str, dates, schema, partition_col: str = "service_date") -> None:
    """Overwrite each of ``dates`` that the table has with an empty result (the date ends with no rows)."""
    for d in sorted({_as_date(x) for x in dates}):
        folder = f"{path.rstrip('/')}/{partition_col}={d.isoformat()}"
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)


def overwrite_days(df: DataFrame, path: str, dates, partition_col: str = "service_date",
                   max_records_per_file: int = 5_000_000, clear_empty: bool = True) -> list[dt.date]:
    """Replace exactly the requested ``dates`` of the table at ``path`` with ``df``'s rows.

    With ``dates=None`` every date present in ``df`` is written.
    Rows of other dates in ``df`` are ignored and other dates in the table stay as
    they are, so reruns and backfills are idempotent. Dates present in ``df`` are
    written with dynamic partition overwrite in one job; the set of dates that got
    rows is observed during that same write, and every requested date without
    rows is then overwritten with an empty result, so it ends empty instead of
    keeping stale rows (unless ``clear_empty`` is false, which keeps their old
    rows). Returns the dates that received rows.
    """
    col = F.col(partition_col)
    obs = Observation("written_dates")
    if dates is None:
        # Every date of ``df``: nothing to clear beyond what the caller knows.
        requested = None
        out = df.observe(obs, F.collect_set(col).alias("dates"))
    else:
        requested = sorted({_as_date(d) for d in dates})
        out = df.where(col.isin(requested)).observe(obs, F.collect_set(col).alias("dates"))
    # Group rows of a date into few files; adaptive execution splits a large date across tasks.
    (out.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(partition_col)
        .parquet(path))
    written = _observed_dates(obs, out, partition_col)
    if clear_empty and requested is not None:
        clear_days(df.sparkSession, path, [d for d in requested if d not in written], df.drop(partition_col).schema,
                   partition_col)
    return sorted(written)
