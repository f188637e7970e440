"""Time expressions that never depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "America/New_York"
# Epoch seconds of the years 1 to 9999, which timestamps can hold.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_range(epoch_seconds) -> Column:
    c = _col(epoch_seconds)
    return F.when(c.between(FIRST_SECOND, LAST_SECOND), c)


def epoch_to_instant(epoch_seconds) -> Column:
    """Epoch seconds to a TIMESTAMP instant. NULL, and a number beyond the years 1 to 9999, gives NULL."""
    return F.timestamp_seconds(_in_range(epoch_seconds))


def local_date(epoch_seconds, tz: str = DEFAULT_TZ) -> Column:
    """Calendar date in ``tz`` of an epoch-seconds column.

    Goes through TIMESTAMP_NTZ so the result is the same in every session time zone,
    including across daylight-saving changes. Numbers out of range give NULL.
    """
    wall_utc = F.timestamp_add("SECOND", _in_range(epoch_seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), wall_utc))


def parse_day(day) -> Column:
    """A ``YYYY-MM-DD`` string to a DATE; anything else gives NULL."""
    c = _col(day)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
