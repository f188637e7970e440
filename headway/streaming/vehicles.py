"""Vehicles while their positions arrive: stalled ones, trips that run without one, and unbroken runs.

A record takes part if it landed within ``DISORDER_SECONDS`` of its feed time. The
watermark trails the latest feed time by a millisecond more, so none of these records
comes after it, and results don't depend on how files are dealt to micro-batches.
Each stream adds rows to a Parquet folder whose commit log belongs to the checkpoint:
a restart loses and repeats nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from headway.operators import positions
from headway.operators.clean import with_event_time
from headway.session import shared_root, start_with
from headway.streaming.live import STATE_PARTITIONS, read_feed_stream

DISORDER_SECONDS = 120
STALL_SECONDS = 600
MATCH_SECONDS = 30

# Batches without new files run too: they bring out what a watermark has just decided.
STREAM_CONF = {
    "spark.sql.shuffle.partitions": str(STATE_PARTITIONS),
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def on_time(records: DataFrame, within_seconds: int = DISORDER_SECONDS) -> DataFrame:
    """Records that landed 0 to ``within_seconds`` after their feed time, with a watermark on ``event_time``."""
    lag = F.unix_micros("landed_at") - F.unix_micros("event_time")
    return (with_event_time(records).where(lag.between(0, within_seconds * 1_000_000))
            .withWatermark("event_time", f"{within_seconds * 1000 + 1} milliseconds"))


# ---- stalled vehicles ----------------------------------------------------------------------

class StallDetector(StatefulProcessor):
    """Reports each stay at a stop from which a vehicle hasn't moved on in time, once that time is over.

    The state holds a vehicle's reports that are still undecided, in order of time, and the one
    before them: some ten minutes of reports, and a single one for a vehicle that is silent.
    """

    def __init__(self, stall_seconds: int = STALL_SECONDS):
        self.stall_seconds = stall_seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.reports = handle.getValueState("reports", "times array<long>, stops array<string>, decided_until long")

    def _state(self) -> tuple[dict[int, str], int]:
        if not self.reports.exists():
            return {}, -2 ** 62
        times, stops, decided_until = self.reports.get()
        return dict(zip(times, stops)), decided_until

    def _due(self, time: int) -> int:
        """When the watermark (epoch milliseconds) has decided a stay begun at ``time``.

        Feed times are whole seconds, so half a second before its end no report can be missing.
        """
        return (time + self.stall_seconds) * 1000 - 500

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        reports, decided_until = self._state()
        for row in rows:
            reports[row.feed_timestamp] = min(row.stop_id, reports.get(row.feed_timestamp, row.stop_id))
        self._keep(reports, decided_until)
        return iter(())

    def _keep(self, reports: dict[int, str], decided_until: int) -> None:
        times = sorted(reports)
        self.reports.update((times, [reports[t] for t in times], decided_until))
        open_since = next((t for t in times if t > decided_until), None)
        if open_since is not None:
            self.handle.registerTimer(self._due(open_since))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        reports, decided_until = self._state()
        times = sorted(reports)
        for i, time in enumerate(times):
            if time <= decided_until or self._due(time) >= timerValues.getCurrentWatermarkInMs():
                continue
            decided_until = time
            stop = reports[time]
            ahead = [t for t in times[i:] if t < time + self.stall_seconds]
            if (i == 0 or reports[times[i - 1]] != stop) and all(reports[t] == stop for t in ahead):
                yield Row(vehicle_id=key[0], stalled_since=time, stop_id=stop, last_seen=ahead[-1])
        previous = max((t for t in times if t <= decided_until), default=None)
        self._keep({t: s for t, s in reports.items() if previous is None or t >= previous}, decided_until)


def stalled_vehicles(vehicle_records: DataFrame, stall_seconds: int = STALL_SECONDS) -> DataFrame:
    """Stays at a stop that lasted ``stall_seconds`` without a report from another stop; silence doesn't end a stay."""
    known = on_time(vehicle_records).where((F.col("vehicle_id") != "") & (F.col("stop_id") != ""))
    found = known.select("vehicle_id", "feed_timestamp", "stop_id", "event_time").groupBy("vehicle_id").transformWithState(
        StallDetector(stall_seconds), "vehicle_id string, stalled_since long, stop_id string, last_seen long",
        "Append", "EventTime")
    return found.select("vehicle_id", F.timestamp_seconds("stalled_since").alias("stalled_since"), "stop_id",
                        F.timestamp_seconds("last_seen").alias("last_seen"))


# ---- trips next to vehicles ----------------------------------------------------------------

def match_vehicles(trip_records: DataFrame, vehicle_records: DataFrame, within_seconds: int = MATCH_SECONDS) -> DataFrame:
    """Each trip update with every vehicle position of its trip less than ``within_seconds`` later.

    An update without one comes out alone, as soon as both feeds are past the time in which one could come.
    After a restart, that takes a new record of each feed.
    """
    def distinct(records: DataFrame, *columns: str) -> DataFrame:
        named = on_time(records).select("event_time", *columns).dropna().where(F.col("trip_id") != "")
        return named.dropDuplicates(["event_time", *columns])

    updates = distinct(trip_records, "trip_id").alias("u")
    seen = distinct(vehicle_records, "trip_id", "vehicle_id").alias("v")
    # Feed times are whole seconds.
    in_time = F.expr("v.event_time >= u.event_time AND "
                     f"v.event_time <= u.event_time + INTERVAL {within_seconds - 1} SECONDS")
    return updates.join(seen, (F.col("u.trip_id") == F.col("v.trip_id")) & in_time, "leftOuter").select(
        "u.trip_id", F.unix_seconds("u.event_time").alias("feed_timestamp"), "v.vehicle_id",
        F.unix_seconds("v.event_time").alias("vehicle_timestamp"))


# ---- running them --------------------------------------------------------------------------

def _vehicles(spark: SparkSession, landing_root: str, files: int | None) -> DataFrame:
    return read_feed_stream(spark, landing_root, "vehicle_positions", files)


def _start(spark: SparkSession, rows: DataFrame, table: str, checkpoint: str, trigger_seconds: int | None
           ) -> StreamingQuery:
    shared_root(spark)
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", table).option(
        "checkpointLocation", checkpoint)
    trigger = {"processingTime": f"{trigger_seconds} seconds"} if trigger_seconds else {"availableNow": True}
    return start_with(spark, STREAM_CONF, writer.trigger(**trigger).start)


def start_stalled_vehicles(spark: SparkSession, landing_root: str, table: str, checkpoint: str,
                           trigger_seconds: int | None = 30, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add stalled vehicles to ``table`` as they are found (``trigger_seconds=None``: do what is there and stop)."""
    rows = stalled_vehicles(_vehicles(spark, landing_root, max_files_per_trigger))
    return _start(spark, rows, table, checkpoint, trigger_seconds)


def start_vehicle_match(spark: SparkSession, landing_root: str, table: str, checkpoint: str,
                        trigger_seconds: int | None = 30, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add trip updates with their vehicles, or alone, to ``table`` as both feeds land."""
    trips = read_feed_stream(spark, landing_root, "trip_updates", max_files_per_trigger)
    rows = match_vehicles(trips, _vehicles(spark, landing_root, max_files_per_trigger))
    return _start(spark, rows, table, checkpoint, trigger_seconds)


def start_vehicle_runs(spark: SparkSession, landing_root: str, table: str, checkpoint: str,
                       trigger_seconds: int | None = 30, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add each vehicle's run to ``table`` once it has ended; the batch job ``vehicle_runs`` gives the same rows."""
    rows = positions.vehicle_runs(on_time(_vehicles(spark, landing_root, max_files_per_trigger)))
    return _start(spark, rows, table, checkpoint, trigger_seconds)
