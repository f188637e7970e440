"""Landing and load checks. Problems are rows; no rows means the check passed.

Landing checks read the landing folder's two shapes (files and lines, see
``headway.sources.landing``) plus completion markers (``landing_date, marked_at``).
All of them work on any number of dates in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.json_lines import field_present, parsed_kind, select_where, with_parses
from headway.functions.names import is_trip_file
from headway.functions.time import parse_day
from headway.sources.landing import spread, trip_update_lines

# Keys every landed trip-update object must carry (a null value counts as present), sorted.
REQUIRED_KEYS = ("feed_timestamp", "route_id", "stop_id", "trip_id")
# Columns of the serving table that must hold no NULLs after a load.
NOT_NULL_COLUMNS = ("route_id", "avg_delay_sec", "n_predictions", "service_date")

VIOLATION_COLUMNS = ("service_date", "check_name", "file_name", "line_no", "missing_keys", "observed", "expected")


def _violations(df: DataFrame) -> DataFrame:
    """Pad a partial problem frame to the full violations layout with typed NULLs."""
    types = {"service_date": "date", "check_name": "string", "file_name": "string", "line_no": "int",
             "missing_keys": "array<string>", "observed": "bigint", "expected": "bigint"}
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()])


def classified_lines(lines: DataFrame, fields=None) -> DataFrame:
    """Trip-update lines with ``service_date``, ``kind`` (blank, invalid_json, not_object,
    object) and the parse columns ``_v`` (and ``_r`` when ``fields`` are given).

    Select rows from it with ``select_where`` (or aggregate with ``count_if``):
    a plain filter on ``kind`` would be pushed down and parse the text again.
    """
    dated = spread(trip_update_lines(lines)).select(
        parse_day("landing_date").alias("service_date"), "file_name", "line_no", "line")
    parsed = with_parses(dated, ["service_date", "file_name", "line_no"], fields)
    extra = ["_r"] if fields is not None else []
    return parsed.select("service_date", "file_name", "line_no", "line", parsed_kind().alias("kind"), "_v",
                         *extra)


def requested_dates(days: DataFrame, col: str = "service_date", extra_days: int = 0) -> DataFrame:
    """Every date from the earliest to the latest in ``days[col]``, plus ``extra_days`` after it."""
    bounds = days.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", F.date_add("hi", extra_days))).alias("service_date"))


def landing_days(files: DataFrame) -> DataFrame:
    """Dates that have any landing file (temp files included)."""
    return files.select(parse_day("landing_date").alias("service_date")).where(
        F.col("service_date").isNotNull()).distinct()


def marked_days(markers: DataFrame) -> DataFrame:
    return markers.select(parse_day("landing_date").alias("service_date")).where(
        F.col("service_date").isNotNull()).distinct()


def check_day_ready(dates: DataFrame, files: DataFrame, markers: DataFrame) -> DataFrame:
    """The daily gate: 'day_missing' for a requested date with no landing folder, else
    'marker_missing' when it is not marked complete."""
    present = landing_days(files).withColumn("_present", F.lit(True))
    marked = marked_days(markers).withColumn("_marked", F.lit(True))
    joined = dates.join(present, "service_date", "left").join(marked, "service_date", "left")
    return joined.select(
        "service_date",
        F.when(F.col("_present").isNull(), F.lit("day_missing"))
         .when(F.col("_marked").isNull(), F.lit("marker_missing")).alias("check_name"),
    ).where(F.col("check_name").isNotNull())


def _bad_lines(kinds: DataFrame) -> DataFrame:
    return select_where(kinds, F.col("kind").isin("invalid_json", "not_object"),
                        ["service_date", "file_name", "line_no", F.col("kind").alias("check_name")])


def _line_findings(kinds: DataFrame, required) -> DataFrame:
    """What the lines add up to, in one pass: each distinct problem with its number of lines as ``n``, and under
    'too_few_rows' the number of objects per date."""
    missing = missing_keys("_v", required)
    bad = F.col("kind").isin("invalid_json", "not_object")
    is_object = F.col("kind") == "object"
    no_keys = F.lit(None).cast("array<string>")

    def finding(check, file_name=F.lit(None).cast("string"), line_no=F.lit(None).cast("int"), keys=no_keys):
        return F.struct(check.alias("check_name"), file_name.alias("file_name"), line_no.alias("line_no"),
                        keys.alias("missing_keys"))

    place = F.col("file_name"), F.col("line_no")
    found = F.array_compact(F.array(
        F.when(bad, finding(F.col("kind"), *place)),
        F.when(is_object & (F.size(missing) > 0), finding(F.lit("missing_keys"), *place, missing)),
        F.when(is_object, finding(F.lit("too_few_rows")))))
    return (kinds.select("service_date", F.inline(found))
            .groupBy("service_date", "check_name", "file_name", "line_no", "missing_keys").agg(F.count("*").alias("n")))


def _missing(kinds: DataFrame, required) -> DataFrame:
    keyed = select_where(kinds, F.col("kind") == "object",
                         ["service_date", "file_name", "line_no", missing_keys("_v", required).alias("missing_keys")])
    return keyed.where(F.size("missing_keys") > 0)


def check_json_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank trip-update line that is not strict JSON, or is JSON but not an object."""
    return _bad_lines(classified_lines(lines))


def missing_keys(v, required=REQUIRED_KEYS) -> F.Column:
    """Sorted array of the ``required`` top-level keys that object ``v`` lacks."""
    names = sorted(required)
    return F.array_compact(F.array(*[F.when(~field_present(v, k), F.lit(k)) for k in names]))


def check_required_keys(lines: DataFrame, required=REQUIRED_KEYS) -> DataFrame:
    """Every trip-update object lacking a required key, with the missing names sorted."""
    return _missing(classified_lines(lines), required)


def volume_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landing date of ``files``: trip-update files (zero-byte included) and object lines."""
    per_file = files.groupBy(parse_day("landing_date").alias("service_date")).agg(
        F.count_if(is_trip_file("file_name")).alias("n_files"))
    rows = classified_lines(lines).groupBy("service_date").agg(F.count_if(F.col("kind") == "object").alias("n_rows"))
    return (per_file.where(F.col("service_date").isNotNull())
            .join(rows, "service_date", "left")
            .select("service_date", "n_files", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def check_volume(files: DataFrame, lines: DataFrame, min_files: int = 1, min_rows: int = 1) -> DataFrame:
    """Trip-update files and parsed rows per landing date, flagged below the minimums."""
    counts = volume_counts(files, lines)
    return counts.select("service_date", "n_files", "n_rows",
                         (F.col("n_files") < min_files).alias("too_few_files"),
                         (F.col("n_rows") < min_rows).alias("too_few_rows"))


def validate_landing(dates: DataFrame, files: DataFrame, lines: DataFrame, markers: DataFrame,
                     min_files: int = 1, min_rows: int = 1, required=REQUIRED_KEYS) -> DataFrame:
    """All landing problems of the requested ``dates`` (a ``service_date`` frame) as violation rows.

    A date without landing files gets 'day_missing' and nothing else. Otherwise:
    'marker_missing', 'too_few_files', one 'invalid_json', 'not_object' or
    'missing_keys' row per bad line, and 'too_few_rows'. Each line is parsed once.
    """
    gate = check_day_ready(dates, files, markers)
    present = dates.join(landing_days(files), "service_date", "left_semi")

    per_file = files.groupBy(parse_day("landing_date").alias("service_date")).agg(
        F.count_if(is_trip_file("file_name")).alias("n_files"))
    few_files = (present.join(per_file, "service_date", "left")
                 .select("service_date", F.lit("too_few_files").alias("check_name"),
                         F.coalesce("n_files", F.lit(0)).alias("observed"), F.lit(min_files).alias("expected"))
                 .where(F.col("observed") < F.col("expected")))

    findings = _line_findings(classified_lines(lines), required).join(present, "service_date", "left_semi")
    # A date whose lines hold no object has no count of them yet.
    none_yet = present.select("service_date", F.lit("too_few_rows").alias("check_name"), F.lit(0).alias("n"))
    place = ["file_name", "line_no", "missing_keys"]
    totals = (findings.unionByName(none_yet, allowMissingColumns=True)
              .groupBy("service_date", "check_name", *place).agg(F.sum("n").alias("n")))
    counts_rows = F.col("check_name") == "too_few_rows"
    few_rows_or_bad = totals.where(~counts_rows | (F.col("n") < min_rows)).select(
        "service_date", "check_name", *place, F.when(counts_rows, F.col("n")).alias("observed"),
        F.when(counts_rows, F.lit(min_rows)).alias("expected"),
        # A line that landed twice is reported twice.
        F.explode(F.array_repeat(F.lit(0), F.when(counts_rows, 1).otherwise(F.col("n")).cast("int"))))

    return (_violations(gate).unionByName(_violations(few_files)).unionByName(_violations(few_rows_or_bad)))


def null_profile(published: DataFrame, dates: DataFrame, columns=NOT_NULL_COLUMNS) -> DataFrame:
    """Row count and per-column NULL counts of the serving table per requested date.

    Rows are picked by their ``service_date``, so its NULL count is always 0. A
    date without published rows gets zeros.
    """
    stats = published.where(F.col("service_date").isNotNull()).groupBy("service_date").agg(
        F.count("*").alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns])
    out = dates.join(stats, "service_date", "left")
    return out.select("service_date", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                      *[F.coalesce(f"null_{c}", F.lit(0)).cast("bigint").alias(f"null_{c}") for c in columns])


def reconcile_load(profile: DataFrame, expected_rows: DataFrame, columns=NOT_NULL_COLUMNS) -> DataFrame:
    """Compare the load's ``null_profile`` with the expected (gold) row count per date.

    'empty_load' when nothing was loaded (then no count check, even if gold is
    empty too); otherwise 'count_mismatch' when the counts differ. Then one
    'nulls' row per checked column holding NULLs.
    """
    joined = profile.join(expected_rows, "service_date", "left").withColumn(
        "expected_rows", F.coalesce("expected_rows", F.lit(0)).cast("bigint"))
    null_bigint = F.lit(None).cast("bigint")
    counts = joined.select(
        "service_date",
        F.when(F.col("row_count") == 0, F.lit("empty_load"))
         .when(F.col("row_count") != F.col("expected_rows"), F.lit("count_mismatch")).alias("check_name"),
        F.lit(None).cast("string").alias("column_name"),
        F.when(F.col("row_count") != 0, F.col("row_count")).otherwise(null_bigint).alias("observed"),
        F.when(F.col("row_count") != 0, F.col("expected_rows")).otherwise(null_bigint).alias("expected"),
    ).where(F.col("check_name").isNotNull())
    stacked = joined.select(
        "service_date",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"null_{c}").alias("observed"))
                            for c in columns])).alias("n"))
    nulls = stacked.where(F.col("n.observed") > 0).select(
        "service_date", F.lit("nulls").alias("check_name"), F.col("n.column_name").alias("column_name"),
        F.col("n.observed").cast("bigint").alias("observed"), null_bigint.alias("expected"))
    return counts.unionByName(nulls)
