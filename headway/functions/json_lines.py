"""Strict JSON lines, evaluated inside the JVM.

A landed line counts as a record only when it is exactly one JSON object under
RFC 8259: double-quoted strings, no trailing text, surrounding white space
allowed. Spark's ``try_parse_json`` is strict about the value itself (no single
quotes, NaN, leading zeros or raw control characters) but stops after the first
value, so the line is parsed as the first element of an array whose second one
is the line's own hash: only a line that is one whole value leaves the hash there.

Fields are then read by exact key, and only when the JSON type is right: an
integer field needs an integer literal that fits the target width, a string
field needs a JSON string. Anything else is NULL. ``from_json`` with the typed
schema already rejects strings, fractions, exponents, booleans and overflow for
numeric fields, and is several times cheaper than per-field VARIANT extraction;
it would turn any JSON value into text for a string field, so string fields
are additionally checked against the VARIANT's type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

BLANK_PATTERN = r"(?U)^[\s\x{1c}-\x{1f}]*$"
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
OBJECT_START = r"^[ \t\n\r]*\{"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(line="line") -> Column:
    """Empty or only white space."""
    return _col(line).rlike(BLANK_PATTERN)


def with_parses(df: DataFrame, keep: list[str], fields=None, line: str = "line") -> DataFrame:
    """Select ``keep`` and ``line`` plus the parses every later step reads: ``_v`` (the
    VARIANT), ``_n`` (whether it is one whole value) and, given ``fields``, ``_r`` (typed).

    Keeping them as columns of one projection means each is computed once per
    line: the optimizer does not inline an expensive column that is read
    several times, and it never pushes a projection below an earlier shuffle,
    so the parsing runs wherever the rows were spread to.
    """
    spark = df.sparkSession
    before = spark.conf.get(DUPLICATE_KEYS_CONF, None)
    # RFC 8259 allows repeated keys (the last one counts, as for from_json); the parse
    # takes this setting when it is built, so it is set only while building it.
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")
    try:
        c = F.col(line)
        mark = F.xxhash64(c)
        pair = F.try_parse_json(F.concat(F.lit("["), c, F.lit(","), mark.cast("string"), F.lit("]")))
        df = df.select(*keep, c.alias("line"), pair.alias("_pair"))
        c = F.col("line")
        cols = [*keep, c, F.variant_get("_pair", "$[0]", "variant").alias("_v"),
                (F.try_variant_get("_pair", "$[1]", "bigint") == F.xxhash64(c)).alias("_n")]
        if fields is not None:
            schema = StructType([StructField(n, t) for n, t in fields])
            # An explicit mode keeps one parse for all fields (Spark splits option-less
            # from_json calls into one parse per field read).
            cols.append(F.from_json(c, schema, {"mode": "PERMISSIVE"}).alias("_r"))
        return df.select(*cols)
    finally:
        if before is None:
            spark.conf.unset(DUPLICATE_KEYS_CONF)
        else:
            spark.conf.set(DUPLICATE_KEYS_CONF, before)


def parsed_kind() -> Column:
    """'blank', 'invalid_json', 'not_object' or 'object', from ``with_parses`` columns."""
    line = F.col("line")
    return (F.when(line.isNull() | is_blank(line), F.lit("blank"))
            .when(~F.coalesce("_n", F.lit(False)), F.lit("invalid_json"))
            .when(~line.rlike(OBJECT_START), F.lit("not_object"))
            .otherwise(F.lit("object")))


def parsed_fields(fields) -> list[Column]:
    """Typed columns from ``with_parses`` columns: ``_r`` gives the value, ``_v`` the JSON type
    check for string fields."""
    out = []
    for name, t in fields:
        if isinstance(t, StringType):
            out.append(F.when(F.schema_of_variant(_value("_v", name)) == "STRING", F.col("_r")[name]).alias(name))
        else:
            out.append(F.col("_r")[name].alias(name))
    return out


def select_where(df: DataFrame, cond: Column, cols) -> DataFrame:
    """``cols`` of the rows of ``df`` where ``cond`` holds, as a generator.

    Unlike a filter, this is not pushed below an earlier projection or shuffle,
    so a condition over parsed columns is evaluated on columns already computed,
    in parallel, instead of re-parsing in the scan.
    """
    picked = df.select(*cols)
    struct_type = picked.schema
    empty = F.array().cast(ArrayType(struct_type))
    rows = F.when(cond, F.array(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])))
    return df.select(F.inline(rows.otherwise(empty)))


def records(df: DataFrame, keep: list[str], fields, line: str = "line") -> DataFrame:
    """``keep`` plus the typed ``fields`` of every strict JSON-object line; other lines give no row."""
    parsed = with_parses(df, keep, fields, line)
    return select_where(parsed, parsed_kind() == "object", [*keep, *parsed_fields(fields)])


def _path(key: str) -> str:
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def _value(v, key: str) -> Column:
    return F.variant_get(_col(v), _path(key), "variant")


def field_present(v, key: str) -> Column:
    """The object has ``key`` at top level (a null value counts as present)."""
    return _value(v, key).isNotNull()
