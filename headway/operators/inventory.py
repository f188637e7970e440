"""What landed, how late, and where every landed trip-update line went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.names import feed_epoch, feed_type_of, is_feed_file
from headway.functions.time import parse_day
from headway.operators.clean import DEDUPE_KEYS, REQUIRED_DAILY, has_required
from headway.operators.quality import classified_lines
from headway.functions.json_lines import parsed_fields
from headway import schemas

# The live stream tolerates this much disorder before it drops rows (its watermark delay).
ALLOWED_LAG_SEC = 120


def _named_files(files: DataFrame) -> DataFrame:
    return files.where(is_feed_file("file_name")).select(
        parse_day("landing_date").alias("service_date"), "landing_date", "file_name",
        feed_type_of("file_name").alias("feed_type"), feed_epoch("file_name").alias("feed_epoch"),
        "size_bytes", "landed_at")


def landing_inventory(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (date, feed type): files, empty files, bytes, lines and the feed-time span of file names.

    Lines are counted per file first (a map-side combined aggregate), so only one
    row per file meets the file listing.
    """
    per_file_lines = (lines.groupBy("landing_date", "file_name").agg(F.count("*").alias("n_lines")))
    f = _named_files(files).join(per_file_lines, ["landing_date", "file_name"], "left")
    return f.groupBy("service_date", "feed_type").agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("size_bytes") == 0).alias("n_empty_files"),
        F.sum("size_bytes").cast("bigint").alias("n_bytes"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.min("feed_epoch").alias("first_feed_timestamp"),
        F.max("feed_epoch").alias("last_feed_timestamp"),
    )


def late_files_report(files: DataFrame, allowed_lag_sec: int = ALLOWED_LAG_SEC) -> DataFrame:
    """Per (date, feed type): files, files visible more than ``allowed_lag_sec`` after their
    feed time, and the largest lag in whole seconds (rounded down)."""
    f = _named_files(files)
    lag = F.floor((F.unix_micros("landed_at") - F.col("feed_epoch") * 1_000_000) / 1_000_000).cast("bigint")
    return f.withColumn("lag", lag).groupBy("service_date", "feed_type").agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("lag") > allowed_lag_sec).alias("n_late"),
        F.max("lag").alias("max_lag_sec"),
    )


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """Per landing date, where every trip-update line went on its way to silver.

    n_lines = n_blank + n_unparsed + n_records, and
    n_records = n_missing_required + n_duplicates + n_silver.

    One pass over the lines: rows are first counted per date and silver key
    (a line that does not reach the de-duplication step has no key), so the
    number of keys per date is the number of silver rows.
    """
    kinds = classified_lines(lines, schemas.TRIP_UPDATE_FIELDS)
    typed = kinds.select("service_date", "kind", *parsed_fields(schemas.TRIP_UPDATE_FIELDS))
    typed = typed.withColumn("delay_sec", F.coalesce("arrival_delay", "departure_delay"))
    is_obj = F.col("kind") == "object"
    kept = is_obj & has_required(REQUIRED_DAILY)
    key = F.when(kept, F.struct(*[F.col(k) for k in DEDUPE_KEYS if k != "service_date"]))
    per_key = typed.groupBy("service_date", key.alias("_key")).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("kind") == "blank").alias("blank"),
        F.count_if(F.col("kind").isin("invalid_json", "not_object")).alias("unparsed"),
        F.count_if(is_obj).alias("objects"),
        F.count_if(is_obj & ~kept).alias("missing"),
    )
    per_day = per_key.groupBy("service_date").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.sum("blank").cast("bigint").alias("n_blank"),
        F.sum("unparsed").cast("bigint").alias("n_unparsed"),
        F.sum("objects").cast("bigint").alias("n_records"),
        F.sum("missing").cast("bigint").alias("n_missing_required"),
        F.count_if(F.col("_key").isNotNull()).cast("bigint").alias("n_silver"),
    )
    return per_day.select("service_date", "n_lines", "n_blank", "n_unparsed", "n_records", "n_missing_required",
                          (F.col("n_records") - F.col("n_missing_required") - F.col("n_silver")).alias("n_duplicates"),
                          "n_silver")
