"""Continuous completion status of landing dates, as files land.

readStream (``landing_days``: each date's number of finished files whenever it grows, zero-byte files included,
contents never read) -> largest count per date (complete mode; the state is one row per date) ->
foreachBatch: a date is complete once a later date has a file. Each micro-batch
appends only the dates whose status changed to a change log partitioned by
batch id, so a replayed batch rewrites its own partition and nothing else. The
current status is the latest change per date, and a restart resumes from the
checkpoint with the counts and the log intact. Dates only ever gain files, so
a complete date never becomes incomplete again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql.streaming import StreamingQuery

from headway.functions.time import parse_day
from headway.sources.listing import register

CHANGE_LOG = "service_date date, is_complete boolean, n_files bigint, batch_id bigint"


def read_status_log(spark: SparkSession, log_path: str, before_batch: int | None = None) -> DataFrame:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(log_path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return spark.createDataFrame([], CHANGE_LOG)
    log = spark.read.schema(CHANGE_LOG).parquet(log_path)
    if before_batch is not None:
        log = log.where(F.col("batch_id") < before_batch)
    return log


def current_status(spark: SparkSession, log_path: str) -> DataFrame:
    """The latest status of every date: ``service_date, is_complete, n_files``."""
    log = read_status_log(spark, log_path)
    latest = Window.partitionBy("service_date").orderBy(F.col("batch_id").desc())
    return (log.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1)
            .select("service_date", "is_complete", "n_files"))


def record_changes(log_path: str):
    """foreachBatch writer: append the dates whose status differs from the log's latest."""

    def write_batch(counts: DataFrame, batch_id: int) -> None:
        spark = counts.sparkSession
        latest_date = counts.agg(F.max("service_date")).scalar()
        now = counts.select("service_date", (F.col("service_date") < latest_date).alias("is_complete"),
                            "n_files")
        prev = read_status_log(spark, log_path, before_batch=batch_id)
        w = Window.partitionBy("service_date").orderBy(F.col("batch_id").desc())
        prev = (prev.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
                .select("service_date", "is_complete", "n_files"))
        changed = now.exceptAll(prev).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(log_path))

    return write_batch


def file_counts_stream(spark: SparkSession, landing_root: str) -> DataFrame:
    register(spark)
    days = spark.readStream.format("landing_days").load(landing_root)
    return (days.select(parse_day("landing_date").alias("service_date"), "n_files").where("service_date is not null")
            .groupBy("service_date").agg(F.max("n_files").alias("n_files")))


def start_day_status_stream(spark: SparkSession, landing_root: str, log_path: str, checkpoint: str,
                            trigger_seconds: int | None = 60) -> StreamingQuery:
    """Start the status stream (``trigger_seconds=None`` processes what is there and stops)."""
    counts = file_counts_stream(spark, landing_root)
    writer = (counts.writeStream.outputMode("complete").foreachBatch(record_changes(log_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds else \
        writer.trigger(availableNow=True)
    return writer.start()


def day_status_stream(spark: SparkSession, landing_root: str, log_path: str, checkpoint: str) -> DataFrame:
    """Process every landed file not yet seen by ``checkpoint``, then return the current status."""
    q = start_day_status_stream(spark, landing_root, log_path, checkpoint, None)
    q.awaitTermination()
    return current_status(spark, log_path)
