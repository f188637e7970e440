"""Which rows the live stream drops as late, recomputed in batch.

The live job reads one landing file per micro-batch in arrival order. Before a
micro-batch, its watermark is the greatest event time among the counted rows
of all earlier micro-batches, minus the allowed delay; a row is dropped when
its window ends at or before that watermark. Here the same rule is applied to
all landed files at once.

Arrival order is global, so the "greatest among earlier files" is a prefix
maximum over all files. It is computed without sending every file through one
task: files are range-partitioned in arrival order, each range reports its own
maximum, a prefix over the (few) ranges gives each range its starting value,
and a running maximum inside each range finishes the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.names import is_trip_file
from headway.functions.time import parse_day
from headway.session import shared_root
from headway.operators.metrics import delay_window, live_rows
from headway.sources.landing import parse_trip_updates

WATERMARK_SEC = 120
ARRIVAL_ORDER = ("landed_at", "landing_date", "file_name")


def prefix_max_before(df: DataFrame, order_cols, value_col: str, out_col: str, n_ranges: int | None = None
                      ) -> DataFrame:
    """Add ``out_col``: the maximum of ``value_col`` over all rows strictly before each row in
    ``order_cols`` order (NULL when there is none), computed across ranges in parallel."""
    spark = df.sparkSession
    shared_root(spark)
    n = n_ranges or max(1, spark.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_range", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    per_range = ranged.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
    # One row per range: a window over it is tiny whatever the data size.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_range.select("_range", F.max("_range_max").over(before).alias("_start"))
    inside = (Window.partitionBy("_range").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_local", F.max(value_col).over(inside))
    joined = local.join(F.broadcast(starts), "_range")
    return joined.withColumn(out_col, F.greatest("_start", "_local")).drop("_range", "_start", "_local")


def file_watermarks(files: DataFrame, per_file_max: DataFrame, watermark_sec: int = WATERMARK_SEC) -> DataFrame:
    """Per trip-update file: the watermark in force when its micro-batch ran (epoch seconds).

    ``per_file_max`` holds ``service_date``, ``file_name`` and ``_max_ts``, the latest
    feed time among the file's counted rows.
    """
    trip_files = files.where(is_trip_file("file_name")).select(
        *ARRIVAL_ORDER, parse_day("landing_date").alias("service_date"))
    ordered = trip_files.join(per_file_max, ["service_date", "file_name"], "left")
    prior = prefix_max_before(ordered, ARRIVAL_ORDER, "_max_ts", "_prior_max")
    return prior.select("service_date", "file_name",
                        (F.col("_prior_max") - watermark_sec).alias("watermark_sec"))


def late_rows_dropped(files: DataFrame, lines: DataFrame, watermark_sec: int = WATERMARK_SEC) -> DataFrame:
    """Per (window_start, route_id): rows the live stream discards as late.

    The lines are parsed once, into counts per file, window and route with the latest feed time
    of each. That small table is kept, and both the files' watermarks and the dropped rows come from it.
    """
    shared_root(lines.sparkSession)
    per_window = (live_rows(parse_trip_updates(lines))
                  .groupBy("service_date", "file_name", "route_id", delay_window())
                  .agg(F.count("*").alias("n_rows"), F.max("feed_timestamp").alias("_max_ts")).checkpoint())
    per_file = per_window.groupBy("service_date", "file_name").agg(F.max("_max_ts").alias("_max_ts"))
    tagged = per_window.join(file_watermarks(files, per_file, watermark_sec), ["service_date", "file_name"])
    closed = F.unix_seconds("span.end") <= F.col("watermark_sec")
    return (tagged.where(closed).groupBy(F.col("span.start").alias("window_start"), "route_id")
            .agg(F.sum("n_rows").alias("n_dropped")))
