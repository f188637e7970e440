"""Compare a Spark result with DuckDB reference SQL as multisets of normalised rows.

Instants are compared as epoch microseconds and doubles to six decimals."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("landing_files", "landing_lines", "round_lines", "feed_snapshots", "day_markers", "published_route_metrics")


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(cols, rows):
    return sorted((tuple(norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in rows),
                  key=repr)


def spark_rows(df):
    cols = df.columns
    # Collect instants as epoch microseconds so the session time zone cannot matter.
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType
    sel = [F.unix_micros(F.col(c)).alias(c) if isinstance(df.schema[c].dataType, TimestampType) else F.col(c)
           for c in cols]
    return cols, [tuple(r) for r in df.select(*sel).collect()]


def compare(df, tables_dir: str, sql: str) -> tuple[bool, str]:
    cols, srows = spark_rows(df)
    dcols, drows = duck(tables_dir, sql)
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        return False, f"columns differ: {cols} vs {dcols}"
    a, b = rows_of(cols, srows), rows_of(cols, drows)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    return False, f"spark {len(a)} rows, duckdb {len(b)}; only spark {list(sa - sb)[:3]}; only duckdb {list(sb - sa)[:3]}"
