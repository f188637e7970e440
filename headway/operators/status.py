"""Completion of landing days, derived from the landed files themselves.

A date is complete once a finished file of a later date has landed; that is how
the poller seals a day on rollover, but derived from data it survives restarts.
Markers written by the poller are compared with it to expose gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.names import is_feed_file
from headway.functions.time import parse_day


def feed_files(files: DataFrame) -> DataFrame:
    """Finished feed files (zero-byte included, temp files not) with their ``service_date``."""
    return files.where(is_feed_file("file_name")).withColumn("service_date", parse_day("landing_date")).where(
        F.col("service_date").isNotNull())


def day_status(files: DataFrame) -> DataFrame:
    """One row per date with a finished feed file: ``is_complete`` and ``n_files``.

    The latest date is one scalar computed once (a scalar subquery), so this
    needs one aggregation and no join.
    """
    ff = feed_files(files)
    per_day = ff.groupBy("service_date").agg(F.count("*").alias("n_files"))
    latest = ff.agg(F.max("service_date")).scalar()
    return per_day.select("service_date", (F.col("service_date") < latest).alias("is_complete"), "n_files")


def marker_gaps(files: DataFrame, markers: DataFrame) -> DataFrame:
    """Derived completion next to the poller's markers, for every date with either.

    ``files_after_marker`` counts finished files that landed after the marker was
    written (NULL without a marker); ``is_complete`` is NULL for a date without files.
    """
    ff = feed_files(files)
    status = day_status(files).select("service_date", "is_complete")
    marks = (markers.select(parse_day("landing_date").alias("service_date"), "marked_at")
             .where(F.col("service_date").isNotNull())
             .groupBy("service_date").agg(F.min("marked_at").alias("marked_at")))
    after = (ff.select("service_date", "landed_at").join(marks, "service_date")
             .groupBy("service_date").agg(F.count_if(F.col("landed_at") > F.col("marked_at")).alias("n_after")))
    both = status.join(marks, "service_date", "full_outer").join(after, "service_date", "left")
    return both.select(
        "service_date",
        F.col("is_complete").isNotNull().alias("has_files"),
        "is_complete",
        F.col("marked_at").isNotNull().alias("has_marker"),
        F.when(F.col("marked_at").isNotNull(), F.coalesce("n_after", F.lit(0))).cast("bigint")
         .alias("files_after_marker"),
    )
