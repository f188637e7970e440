"""Handing daily results to the serving warehouse: staging exports and day publishing."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.sinks.partitions import overwrite_days

SERVING_COLUMNS = ("route_id", "avg_delay_sec", "max_delay_sec", "p90_delay_sec", "pct_late", "n_trips",
                   "n_predictions", "service_date")


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _dates_frame(spark: SparkSession, dates) -> DataFrame:
    return spark.createDataFrame([(d,) for d in sorted({_as_date(x) for x in dates})], "service_date date")


def stage_days(gold: DataFrame, staging_uri: str, dates, run_id: str | None = None) -> DataFrame:
    """Export the requested dates of ``gold`` under ``<uri>/service_date=<d>/run=<run id>/``.

    Only data files are written (no success marker). Each run writes under its
    own run id, so files staged by earlier runs are never part of this run's
    manifest and are not loaded again. Returns the manifest: per requested date,
    the rows and data files staged (0 and 0 for a date whose gold is empty).
    """
    spark = gold.sparkSession
    run_id = run_id or uuid.uuid4().hex
    wanted = sorted({_as_date(d) for d in dates})
    out = gold.where(F.col("service_date").isin(wanted)).withColumn("run", F.lit(run_id))
    (out.hint("rebalance", "service_date")
        .write.mode("append")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .partitionBy("service_date", "run")
        .parquet(staging_uri))
    _drop_checksums(spark, staging_uri, run_id)
    staged = staged_files(spark, staging_uri, run_id)
    per_day = staged.groupBy("service_date").agg(F.count("*").alias("n_rows"),
                                                 F.count_distinct("file_path").alias("n_files"))
    return (_dates_frame(spark, wanted).join(per_day, "service_date", "left")
            .select("service_date", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files")))


def _drop_checksums(spark: SparkSession, staging_uri: str, run_id: str) -> None:
    """Delete the checksum files that a local or mounted file system put beside this run's data files."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        f"{staging_uri.rstrip('/')}/service_date=*/run={run_id}/.*.crc")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getScheme() == "file":
        raw = fs.getRawFileSystem()
        for found in raw.globStatus(hpath) or []:
            raw.delete(found.getPath(), False)


def staged_files(spark: SparkSession, staging_uri: str, run_id: str) -> DataFrame:
    """Rows staged by one run, with the data file each came from."""
    jvm = spark.sparkContext._jvm
    glob = f"{staging_uri.rstrip('/')}/service_date=*/run={run_id}"
    hpath = jvm.org.apache.hadoop.fs.Path(glob)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    matches = fs.globStatus(hpath)
    if matches is None or len(matches) == 0:
        return spark.createDataFrame([], "service_date date, file_path string")
    df = spark.read.option("basePath", staging_uri).parquet(glob)
    return df.select(F.col("service_date").cast("date").alias("service_date"),
                     F.col("_metadata.file_path").alias("file_path"))


def publish_days(gold: DataFrame, table_path: str, dates, allow_empty: bool = False) -> DataFrame:
    """Replace each requested day of the serving table with that day's gold rows.

    Whole day partitions only. A requested day whose gold is empty is refused
    and keeps its old rows, unless ``allow_empty``, which clears it. Publishing
    the same gold twice gives the same table. Returns per requested date its
    ``status`` ('published', 'refused' or 'cleared') and the rows published.
    """
    spark = gold.sparkSession
    wanted = sorted({_as_date(d) for d in dates})
    rows = gold.select(*SERVING_COLUMNS)
    written = set(overwrite_days(rows, table_path, wanted, clear_empty=allow_empty))
    counts = spark.createDataFrame(
        [(d, "published" if d in written else ("cleared" if allow_empty else "refused")) for d in wanted],
        "service_date date, status string")
    return counts


def read_serving(spark: SparkSession, table_path: str) -> DataFrame:
    """The serving table, in its column order."""
    from headway import schemas
    from headway.sources.days import read_days
    return read_days(spark, table_path, schemas.GOLD).select(*SERVING_COLUMNS)
