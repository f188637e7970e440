"""Bronze to silver: typed, filtered and deduplicated predictions per local date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.time import DEFAULT_TZ, epoch_to_instant, local_date

# Columns a prediction needs before it reaches silver (daily) or the live table.
REQUIRED_DAILY = ("trip_id", "route_id", "stop_id", "delay_sec")
REQUIRED_LIVE = ("route_id", "delay_sec", "event_time")

# One prediction per trip, stop and snapshot within a date.
DEDUPE_KEYS = ("service_date", "trip_id", "stop_id", "feed_timestamp")

SILVER_COLUMNS = ("service_date", "event_time", "trip_id", "route_id", "direction_id", "vehicle_id", "stop_id",
                  "stop_sequence", "delay_sec")


def with_service_date(df: DataFrame, col: str = "feed_timestamp", tz: str = DEFAULT_TZ) -> DataFrame:
    """``service_date``: the calendar date in ``tz`` of the snapshot's epoch seconds, the same
    in every session time zone and across daylight-saving changes."""
    return df.withColumn("service_date", local_date(col, tz))


def with_event_time(df: DataFrame, col: str = "feed_timestamp") -> DataFrame:
    """``event_time``: the snapshot's epoch seconds as an instant."""
    return df.withColumn("event_time", epoch_to_instant(col))


def with_delay(df: DataFrame) -> DataFrame:
    """``delay_sec``: the arrival delay, else the departure delay (zero and negative kept)."""
    return df.withColumn("delay_sec", F.coalesce("arrival_delay", "departure_delay"))


def has_required(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def require_columns(df: DataFrame, cols=REQUIRED_DAILY) -> DataFrame:
    """Drop rows with a NULL in any of ``cols`` ('' counts as present)."""
    return df.where(has_required(cols))


def survivor_order() -> list[F.Column]:
    """Which duplicate survives: highest delay, then lowest route, stop sequence, direction,
    vehicle (code-point order, NULLs last). Ties left after that are identical rows."""
    return [F.col("delay_sec").desc_nulls_last(), F.col("route_id").asc_nulls_last(),
            F.col("stop_sequence").asc_nulls_last(), F.col("direction_id").asc_nulls_last(),
            F.col("vehicle_id").asc_nulls_last()]


def dedupe_predictions(df: DataFrame, keys=DEDUPE_KEYS, order=None) -> DataFrame:
    """Keep one row per ``keys`` (NULLs equal), the first in ``order``.

    Plans as one shuffle on the keys with a per-group limit; the keys include
    the snapshot time, so no single group can grow with the data.
    """
    w = Window.partitionBy(*keys).orderBy(*(order or survivor_order()))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def clean_trip_updates(records: DataFrame) -> DataFrame:
    """Typed trip-update records (with ``service_date``) to silver rows."""
    df = with_delay(with_event_time(records))
    df = require_columns(df, REQUIRED_DAILY)
    df = dedupe_predictions(df)
    return df.select(*SILVER_COLUMNS)
