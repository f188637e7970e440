"""Helpers for functions that map Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name (Spark doesn't tell upper and lower case apart)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _slices(batch: pa.RecordBatch, most_rows: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of at most ``most_rows`` rows and ``most_bytes`` of text (or a single longer row)."""
    sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if any(map(lambda same: same(column.type), (pa.types.is_string, pa.types.is_binary, pa.types.is_large_string))):
            sizes += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    upto, at = np.cumsum(sizes), 0
    while at < batch.num_rows:
        before = upto[at] - sizes[at]
        end = max(at + 1, min(at + most_rows, int(np.searchsorted(upto, before + most_bytes, side="right"))))
        yield batch.slice(at, end - at)
        at = end


def map_slices(df: DataFrame, work: Callable[[dict[str, list]], dict], schema: StructType,
               slice_rows: int = 1000, slice_bytes: int = 4_000_000) -> DataFrame:
    """Apply ``work`` to slices of at most ``slice_rows`` rows and ``slice_bytes`` of text of ``df``.

    ``work`` takes the columns as lists and returns columns (lists or arrays)
    for ``schema``. Small slices bound the memory that long texts need.
    """
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, slice_rows, slice_bytes):
                made = work(part.to_pydict())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[field.name], field.type) for field in arrow_schema], schema=arrow_schema)

    return df.mapInArrow(run, schema)


def _short_runs(table: pa.Table, ends: np.ndarray, most: int | None) -> Iterator[tuple[pa.Table, bool]]:
    """Tables of whole runs, which end at ``ends``; one of more than ``most`` rows is cut as in ``whole_runs``."""
    start = done = 0
    for end in ends.tolist():
        if most and end - start > most:
            if start > done:
                yield table.slice(done, start - done), False
            for at in range(start + 1, end, most):
                yield pa.concat_tables([table.slice(start, 1), table.slice(at, min(most, end - at))]), True
            done = end
        start = end
    if start > done:
        yield table.slice(done, start - done), False


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str],
               most: int | None = None) -> Iterator[tuple[pa.Table, bool]]:
    """Tables that each hold one or more whole runs of equal ``keys``, and whether a run was too long to hold.

    A run of more than ``most`` rows comes in parts of its own that all begin with its first row.
    """
    held, cut = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        columns = [held.column(k).to_numpy() for k in keys]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if len(changes):
            if cut:
                yield held.slice(0, changes[0]), True
            first, last = (int(changes[0]) if cut else 0), int(changes[-1])
            yield from _short_runs(held.slice(first, last - first), changes[changes >= first] - first, most)
            held, cut = held.slice(last), False
        if most and held.num_rows > most:
            yield held, True
            held, cut = held.slice(0, 1), True
    if held is not None and held.num_rows:
        yield held, cut
