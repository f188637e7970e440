"""Byte-level BPE encoding and decoding of whole documents by tree reduction.

A text is encoded in halves, recursively. Two neighbours are joined by encoding
a window around their boundary again. The window grows until it starts and ends
at a place where a non-space character is followed by white space: no match of
the split pattern spans such a place and none looks ahead across it, so the
tokens outside the window are those of the whole text. Decoding joins the bytes
of token ranges up the same kind of tree.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space as Unicode defines it. Python's \s also has the separators 1C to 1F.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_CUT = re.compile(f"(?<={_OTHER})(?={_SPACE})")

LEAF_CHARS = 8192


class ByteBpe:
    """Encoder and decoder for one table of ranks. Token ids are little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS):
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token
        self._lengths = np.array([len(t) for t in self._bytes])
        self._leaf_chars = leaf_chars

    def _encode_leaf(self, text: str) -> bytes:
        return np.array(self._bpe.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if len(text) <= self._leaf_chars:
            return self._encode_leaf(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, left_ids: bytes, right: str, right_ids: bytes) -> bytes:
        if _CUT.match(left[-1] + right[0], 1):
            return left_ids + right_ids
        width = 64
        while True:
            start = max(0, len(left) - width)
            cuts = [m.start() for m in _CUT.finditer(left, start)]
            if cuts or not start:
                start = cuts[-1] if cuts else 0
                break
            width *= 2
        cut = _CUT.search(right)
        end = cut.start() if cut else len(right)
        kept_left = len(left_ids) - 4 * self._tokens_at_end(left_ids, len(left[start:].encode()))
        kept_right = 4 * self._tokens_at_start(right_ids, len(right[:end].encode()))
        return left_ids[:kept_left] + self._encode_leaf(left[start:] + right[:end]) + right_ids[kept_right:]

    def _tokens_at_end(self, ids: bytes, n_bytes: int) -> int:
        last = np.frombuffer(ids[-4 * n_bytes:], "<u4")[::-1]
        return int(np.searchsorted(np.cumsum(self._lengths[last]), n_bytes)) + 1

    def _tokens_at_start(self, ids: bytes, n_bytes: int) -> int:
        first = np.frombuffer(ids[:4 * n_bytes], "<u4")
        return int(np.searchsorted(np.cumsum(self._lengths[first]), n_bytes)) + 1

    def decode(self, ids: bytes) -> bytes:
        if len(ids) <= 4 * self._leaf_chars:
            return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        middle = len(ids) // 8 * 4
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_CODECS: dict[int, ByteBpe] = {}


def _codec(ranks) -> ByteBpe:
    """One codec per Python worker and table, as building it takes a while."""
    if ranks.id not in _CODECS:
        _CODECS[ranks.id] = ByteBpe(ranks.value)
    return _CODECS[ranks.id]


class _Shared:
    """A broadcast rank table together with an id that survives pickling."""

    def __init__(self, broadcast):
        self.broadcast, self.id = broadcast, broadcast._jbroadcast.id()

    def __reduce__(self):
        return _shared, (self.broadcast, self.id)

    @property
    def value(self):
        return self.broadcast.value


def _shared(broadcast, number):
    out = _Shared.__new__(_Shared)
    out.broadcast, out.id = broadcast, number
    return out


def _mapped(df: DataFrame, source: str, target: str, ranks: dict[bytes, int], method: str, slice_rows: int = 500):
    shared = _Shared(df.sparkSession.sparkContext.broadcast(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = getattr(_codec(shared), method)
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                part = batch.slice(at, slice_rows)
                values = part.column(part.schema.get_field_index(source)).to_pylist()
                made = pa.array([work(v) if v else b"" for v in values], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=[*part.schema.names, target])

    schema = df.withColumn(target, F.lit(b"")).schema
    return df.mapInArrow(run, schema)


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text as a binary column. A null text has no tokens.

    A column that ``docs`` already has under ``ids_col`` is replaced.
    """
    return _mapped(docs.drop(ids_col), text_col, ids_col, ranks, "encode")


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids",
           bytes_col: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that each row's token ids stand for. A column named ``bytes_col`` is replaced."""
    return _mapped(encoded.drop(bytes_col), ids_col, bytes_col, ranks, "decode")


def count_tokens(ids_col: str = "token_ids"):
    """The number of tokens in a column of token ids."""
    return (F.octet_length(ids_col) / 4).cast("long")
