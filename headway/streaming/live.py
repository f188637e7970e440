"""Live average delay per route per 5-minute window, from landing files as they arrive.

readStream (text, one or more files per trigger) -> strict JSON records ->
watermark -> tumbling window aggregate (update mode) -> foreachBatch upsert into
the hot table. A restart resumes from the checkpoint: file offsets, window
state and the watermark all carry over.

Hot table layout: partitioned by the epoch hour of the window start, with the
real ``window_start``, ``window_end`` and ``route_id`` kept as data columns. Keys
never pass through directory names, so '' and '01' stay strings and the
repeated hour when clocks go back maps to two distinct windows. Rows are only
ever added. A window's count only grows, so its current row is the one with the
largest count, and a batch that is interrupted or replayed loses and doubles
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway import schemas
from headway.functions.json_lines import records
from headway.functions.names import feed_type_of
from headway.operators.metrics import live_rows, windowed_avg_delay
from headway.session import shared_root, start_with
from headway.sources.days import read_days
from headway.sources.snapshots import ANY_AGE

WINDOW = "5 minutes"
WATERMARK = "2 minutes"
HOT_COLUMNS = [f.name for f in schemas.HOT.fields]
# The live state is routes x the one or two windows the watermark keeps open, and input is
# combined per window and route before the state shuffle, so a few partitions suffice at any size.
STATE_PARTITIONS = 4
PLAIN_RENAMES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def read_feed_stream(spark: SparkSession, landing_root: str, feed_type: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """Typed records of one feed's files as they land under ``<root>/<date>/``, with ``landed_at``."""
    # Lines end as in the batch reader; a carriage return before the end is white space to JSON.
    reader = spark.readStream.option("maxFileAge", ANY_AGE).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(f"{landing_root.rstrip('/')}/*/{feed_type}_*.json")
    lines = raw.select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file_name"),
                       F.col("_metadata.file_modification_time").alias("landed_at"))
    lines = lines.where(feed_type_of("file_name") == feed_type)
    return records(lines, ["landed_at"], schemas.FEED_FIELDS[feed_type])


def read_trip_update_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = 1
                            ) -> DataFrame:
    """Typed trip-update records of files as they land."""
    return read_feed_stream(spark, landing_root, "trip_updates", max_files_per_trigger)


def add_windows(rows: DataFrame, hot_path: str, gathered: bool = False) -> None:
    """Add current values of some (window, route) rows to the hot table, in one file per hour.

    Rows that are ``gathered`` in one partition already are written from there, without another shuffle.
    """
    s = F.unix_seconds("window_start")
    rows = rows.select(*HOT_COLUMNS, (s - F.pmod(s, F.lit(3600))).alias("hour_epoch"))
    if not gathered:
        rows = rows.repartition("hour_epoch")
    rows.write.mode("append").partitionBy("hour_epoch").parquet(hot_path)


def upsert_windows(hot_path: str, gathered: bool = False):
    """foreachBatch writer: update mode hands it the full current value of every changed (window, route)."""
    return lambda batch, _batch_id: add_windows(batch, hot_path, gathered)


def read_hot(spark: SparkSession, hot_path: str) -> DataFrame:
    """The current row of every window and route."""
    rows = read_days(spark, hot_path, schemas.HOT)
    return rows.groupBy("window_start", "window_end", "route_id").agg(
        F.max_by("avg_delay_sec", "n_predictions").alias("avg_delay_sec"),
        F.max("n_predictions").alias("n_predictions")).select(*HOT_COLUMNS)


def restate_windows(hot_path: str, recount: DataFrame) -> DataFrame:
    """Correct the hot table's windows that count fewer rows than ``recount`` does, and return them.

    ``recount`` is ``windowed_avg_delay`` over everything that landed. Rows come back with the values
    before (``live_avg_delay_sec`` NULL and ``live_n_predictions`` 0 if there was no row) and after.
    """
    spark = recount.sparkSession
    shared_root(spark)
    live = read_hot(spark, hot_path).drop("window_end").withColumnsRenamed(
        {"avg_delay_sec": "live_avg_delay_sec", "n_predictions": "live_n_predictions"})
    short = (recount.join(live, ["window_start", "route_id"], "left").fillna(0, ["live_n_predictions"])
             .where(F.col("live_n_predictions") < F.col("n_predictions")).checkpoint())
    add_windows(short, hot_path)
    return short.select("window_start", "route_id", "live_avg_delay_sec", "live_n_predictions", "avg_delay_sec",
                        "n_predictions")


@dataclass
class LiveRun:
    """Outcome of one run of the live stream until its input was exhausted."""

    batches: int = 0
    rows_dropped_late: int = 0
    progress: list = field(default_factory=list)


# Settings a stream takes at its start: progress kept for the dropped-row report, state
# partitions (fixed by the first run's checkpoint), and no extra batches that only evict
# state (update mode emits nothing for them; lateness depends only on data batches).
# With a single stateful operator, late rows are judged against the watermark of all
# earlier micro-batches; the multi-operator mode would judge them against the watermark
# one batch older and so keep rows that arrive after their window has closed.
STREAM_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.numRecentProgressUpdates": "1000000",
    "spark.sql.shuffle.partitions": str(STATE_PARTITIONS),
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def checkpoint_conf(spark: SparkSession, checkpoint: str) -> dict:
    """Settings for writing to ``checkpoint``, which a stream does several times in each trigger.

    On a file system mounted on every machine, Spark's usual way starts a process for each file it
    creates or renames. Plain renames are just as atomic there and need none.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint)
    scheme = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme()
    return {"spark.sql.streaming.checkpointFileManagerClass": PLAIN_RENAMES} if scheme == "file" else {}


# A trigger often has a single file, so files are cut into pieces that all cores parse together. A stream's
# reader looks this up in each trigger, in the session that the stream was started from.
READ_CONF = {"spark.sql.files.openCostInBytes": str(128 * 1024)}


def start_live_route_delay(spark: SparkSession, landing_root: str, hot_path: str, checkpoint: str,
                           trigger_seconds: int | None = 30, max_files_per_trigger: int | None = None,
                           window: str = WINDOW, watermark: str = WATERMARK) -> StreamingQuery:
    """Start the continuous live job (``trigger_seconds=None`` processes what is there and stops)."""
    shared_root(spark)
    rows = live_rows(read_trip_update_stream(spark, landing_root, max_files_per_trigger))
    agg = windowed_avg_delay(rows, window, watermark)
    # No more state partitions than files in a trigger: one file changes a few windows of each route.
    partitions = min(max_files_per_trigger or STATE_PARTITIONS, STATE_PARTITIONS)
    writer = (agg.writeStream.outputMode("update").foreachBatch(upsert_windows(hot_path, gathered=partitions == 1))
              .option("checkpointLocation", checkpoint))
    if trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    conf = STREAM_CONF | {"spark.sql.shuffle.partitions": str(partitions)}
    return start_with(spark, conf | checkpoint_conf(spark, checkpoint), writer.start)


def run_available(query: StreamingQuery) -> LiveRun:
    """Wait for an ``availableNow`` run to finish and report rows dropped as late."""
    query.awaitTermination()
    progress = list(query.recentProgress)
    run = LiveRun(progress=progress)
    for p in progress:
        if p.numInputRows is None:
            continue
        run.batches += 1
        for op in p.stateOperators or []:
            run.rows_dropped_late += int(op.numRowsDroppedByWatermark or 0)
    return run


def live_route_delay(spark: SparkSession, landing_root: str, hot_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = 1) -> LiveRun:
    """Process every landed file not yet seen by ``checkpoint``, then stop."""
    return start_with(spark, READ_CONF, lambda: run_available(start_live_route_delay(
        spark, landing_root, hot_path, checkpoint, trigger_seconds=None, max_files_per_trigger=max_files_per_trigger)))
