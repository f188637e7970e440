"""Fixed schemas of every table the pipeline reads or writes. Nothing is inferred."""

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)

# Landed trip-update record: one prediction for one trip and stop at one snapshot time.
TRIP_UPDATE_FIELDS = [
    ("feed_timestamp", LongType()),
    ("trip_id", StringType()),
    ("route_id", StringType()),
    ("direction_id", IntegerType()),
    ("vehicle_id", StringType()),
    ("stop_id", StringType()),
    ("stop_sequence", IntegerType()),
    ("arrival_delay", IntegerType()),
    ("departure_delay", IntegerType()),
]
TRIP_UPDATES = StructType([StructField(n, t) for n, t in TRIP_UPDATE_FIELDS])

# Landed vehicle-position record: one vehicle at one snapshot time.
VEHICLE_POSITION_FIELDS = [
    ("feed_timestamp", LongType()),
    ("vehicle_id", StringType()),
    ("trip_id", StringType()),
    ("route_id", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("current_status", IntegerType()),
    ("stop_id", StringType()),
]
VEHICLE_POSITIONS = StructType([StructField(n, t) for n, t in VEHICLE_POSITION_FIELDS])

FEED_FIELDS = {"trip_updates": TRIP_UPDATE_FIELDS, "vehicle_positions": VEHICLE_POSITION_FIELDS}

# Listing of the landing folder and its lines (the shape a folder scan produces).
LANDING_FILES = StructType([
    StructField("path", StringType()),
    StructField("landing_date", StringType()),
    StructField("file_name", StringType()),
    StructField("size_bytes", LongType()),
    StructField("landed_at", TimestampType()),
])
LANDING_LINES = StructType([
    StructField("landing_date", StringType()),
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
    StructField("landed_at", TimestampType()),
])

SILVER = StructType([
    StructField("event_time", TimestampType()),
    StructField("trip_id", StringType()),
    StructField("route_id", StringType()),
    StructField("direction_id", IntegerType()),
    StructField("vehicle_id", StringType()),
    StructField("stop_id", StringType()),
    StructField("stop_sequence", IntegerType()),
    StructField("delay_sec", IntegerType()),
    StructField("service_date", DateType()),
])

# Silver as stored in a date partition (the date is the folder).
SILVER_DATA = StructType([f for f in SILVER.fields if f.name != "service_date"])

# The last prediction of each trip at a stop that it has served.
STOP_CALLS = StructType([
    StructField("trip_id", StringType()),
    StructField("stop_id", StringType()),
    StructField("route_id", StringType()),
    StructField("delay_sec", IntegerType()),
    StructField("service_date", DateType()),
])

GOLD = StructType([
    StructField("route_id", StringType()),
    StructField("avg_delay_sec", DoubleType()),
    StructField("max_delay_sec", IntegerType()),
    StructField("p90_delay_sec", IntegerType()),
    StructField("pct_late", DoubleType()),
    StructField("n_trips", LongType()),
    StructField("n_predictions", LongType()),
    StructField("service_date", DateType()),
])

# Gold with the run that built it, and the runs of each day.
GOLD_RUNS = StructType([StructField("run", IntegerType()), *GOLD.fields])
RUNS = StructType([
    StructField("service_date", DateType()),
    StructField("run", IntegerType()),
    StructField("landed_until", TimestampType()),
])

# Totals and mergeable sketches of one route's silver rows of a date.
SUMMARIES = StructType([
    StructField("route_id", StringType()),
    StructField("total_delay_sec", LongType()),
    StructField("max_delay_sec", IntegerType()),
    StructField("n_late", LongType()),
    StructField("n_predictions", LongType()),
    StructField("delays", BinaryType()),
    StructField("trips", BinaryType()),
    StructField("service_date", DateType()),
])

# What served stops teach about predictions: the seconds between a vehicle's delay and the one predicted further on,
# by how many tenths of them stayed.
EVIDENCE = StructType([
    StructField("known_from", LongType()),
    StructField("trip_group", IntegerType()),
    *[StructField(f"gap_sec_{tenth}", LongType()) for tenth in range(11)],
    StructField("service_date", DateType()),
])

HOT = StructType([
    StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()),
    StructField("route_id", StringType()),
    StructField("avg_delay_sec", DoubleType()),
    StructField("n_predictions", LongType()),
])

FEED_SNAPSHOTS = StructType([
    StructField("archive_path", StringType()),
    StructField("feed_type", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("content", BinaryType()),
])

# One problem found by a landing or load check; unused columns are NULL.
VIOLATIONS = StructType([
    StructField("service_date", DateType()),
    StructField("check_name", StringType()),
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("missing_keys", ArrayType(StringType())),
    StructField("observed", LongType()),
    StructField("expected", LongType()),
])

DAY_STATUS = StructType([
    StructField("service_date", DateType()),
    StructField("is_complete", BooleanType()),
    StructField("n_files", LongType()),
])
