"""The landing folder: ``<root>/<YYYY-MM-DD>/<feed_type>_<epoch>.json`` files of JSON lines.

Every consumer sees landing data in two shapes, whichever way it is stored:

* files: ``path, landing_date, file_name, size_bytes, landed_at`` (one row per file)
* lines: ``landing_date, file_name, line_no, line, landed_at`` (one row per line, 1-based,
  blank lines numbered too)

``parse_trip_updates`` turns lines into typed records with the fixed nine-field
schema. The date always comes from the folder, never from the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway import schemas
from headway.functions.json_lines import records
from headway.functions.names import is_trip_file
from headway.functions.time import parse_day

DAY_FOLDERS = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
DAY_DIR = r"([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$"


def list_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """List the landing folder without reading file contents (zero-byte and temp files included)."""
    from headway.sources.listing import register
    register(spark)
    return spark.read.format("landing_listing").load(root)


def _found(spark: SparkSession, pattern: str) -> list:
    """Status of each file or folder that matches a path pattern."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return list(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or [])


def marker_paths(spark: SparkSession, root: str) -> list[tuple]:
    """Path and modification time (epoch milliseconds) of each day's completion marker."""
    return [(s.getPath(), s.getModificationTime()) for s in _found(spark, f"{root.rstrip('/')}/{DAY_FOLDERS}/_SUCCESS")]


def read_markers(spark: SparkSession, root: str) -> DataFrame:
    """``landing_date`` and ``marked_at`` of the days that are marked complete (one small row per day)."""
    rows = [(path.getParent().getName(), at) for path, at in marker_paths(spark, root)]
    return spark.createDataFrame(rows, "landing_date string, at long").select(
        "landing_date", F.timestamp_millis("at").alias("marked_at"))


def read_landing_lines(spark: SparkSession, root: str, pattern: str = "*", dates=None) -> DataFrame:
    """Every line of every finished landing file, numbered from 1.

    Each file is read whole (landing files are one snapshot each, so they are
    small) and split on line breaks; a final line break does not start a line.
    Given ``dates``, only their folders are listed and read.
    """
    days = DAY_FOLDERS if dates is None else "{" + ",".join(map(str, dates)) + "}"
    folders = f"{root.rstrip('/')}/{days}"
    if dates == [] or not _found(spark, folders):
        return spark.createDataFrame([], schemas.LANDING_LINES)
    raw = (spark.read.option("pathGlobFilter", pattern).text(folders, wholetext=True)
           .select("value", F.col("_metadata.file_path").alias("fp"),
                   F.col("_metadata.file_modification_time").alias("landed_at")))
    parts = F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")
    exploded = raw.select(
        F.regexp_extract("fp", DAY_DIR, 1).alias("landing_date"),
        F.regexp_extract("fp", DAY_DIR, 2).alias("file_name"),
        F.posexplode(F.when(F.length("value") > 0, parts).otherwise(F.array())).alias("pos", "line"),
        "landed_at",
    )
    return exploded.select("landing_date", "file_name", (F.col("pos") + 1).cast("int").alias("line_no"),
                           "line", "landed_at")


def trip_update_lines(lines: DataFrame) -> DataFrame:
    """Lines of finished trip-update files only (temp and vehicle files excluded)."""
    # The prefix test is pushed to the Parquet scan; the exact name test follows.
    return lines.where(F.col("file_name").startswith("trip_updates_") & is_trip_file("file_name"))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer splits than cores.

    Large landing tables arrive in many splits and are left as they are; a table
    stored as one or two big row groups would otherwise be parsed by one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _parse(lines: DataFrame, fields) -> DataFrame:
    dated = spread(lines).select(parse_day("landing_date").alias("service_date"), "file_name", "line_no", "line")
    return records(dated, ["service_date", "file_name", "line_no"], fields)


def parse_trip_updates(lines: DataFrame) -> DataFrame:
    """Typed trip-update records from strict JSON-object lines of trip-update files.

    Columns: service_date, file_name, line_no and the nine trip-update fields.
    Absent keys, nulls and values of the wrong JSON type give NULL; extra keys are ignored.
    """
    return _parse(trip_update_lines(lines), schemas.TRIP_UPDATE_FIELDS)


def parse_vehicle_positions(lines: DataFrame) -> DataFrame:
    """Typed vehicle-position records from strict JSON-object lines of vehicle files."""
    vehicle_lines = lines.where(F.col("file_name").rlike(r"^vehicle_positions_[0-9]+\.json$"))
    return _parse(vehicle_lines, schemas.VEHICLE_POSITION_FIELDS)


def read_landing(spark: SparkSession, root: str, dates: list[str] | None = None) -> DataFrame:
    """Typed trip-update records of a landing folder, optionally for some dates only."""
    return parse_trip_updates(read_landing_lines(spark, root, "trip_updates_*.json", dates))
