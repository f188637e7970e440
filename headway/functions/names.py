"""Landing file names: ``<feed_type>_<epoch seconds>.json``; writers leave ``.<name>.tmp`` behind on a crash."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_TYPES = ("trip_updates", "vehicle_positions")
FEED_FILE_PATTERN = r"^(trip_updates|vehicle_positions)_([0-9]+)\.json$"
TRIP_FILE_PATTERN = r"^trip_updates_[0-9]+\.json$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_trip_file(file_name="file_name") -> Column:
    """True for finished trip-update files; temp and vehicle files are excluded."""
    return _col(file_name).rlike(TRIP_FILE_PATTERN)


def is_feed_file(file_name="file_name") -> Column:
    """True for finished files of either feed type."""
    return _col(file_name).rlike(FEED_FILE_PATTERN)


def feed_type_of(file_name="file_name") -> Column:
    """Feed type named by a finished landing file, else NULL."""
    c = _col(file_name)
    return F.when(c.rlike(FEED_FILE_PATTERN), F.regexp_extract(c, FEED_FILE_PATTERN, 1))


def feed_epoch(file_name="file_name") -> Column:
    """Feed time (epoch seconds) carried in a finished landing file's name, else NULL."""
    c = _col(file_name)
    return F.when(c.rlike(FEED_FILE_PATTERN), F.regexp_extract(c, FEED_FILE_PATTERN, 2).try_cast("bigint"))
