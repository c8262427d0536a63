"""Shared pieces: stored intermediate tables, and the texts of an Arrow batch
as flat byte arrays with their words and hashes.

Numpy works on a whole batch of documents at once here, so per-word Python is
left to the operators that need it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortkit.session import run_dir

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
# The lowest 0 to 8 bytes of a 64-bit value.
_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh folder under the cluster's
    shared folder and read back: later steps scan the files, so a lost
    executor never recomputes what came before."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def plain(docs: DataFrame) -> DataFrame:
    """``docs`` without columns whose names start with an underscore: those
    names are for what the operators add."""
    return docs.drop(*[c for c in docs.columns if c.startswith("_")])


def from_text(
    docs: DataFrame, text: str, added: str, compute: Callable[[pa.Array], list[np.ndarray]], keep_text: bool = True
) -> DataFrame:
    """All columns and rows of ``docs``, with or without the text, and the
    ``added`` ones that ``compute`` makes from a batch of texts."""
    at = docs.columns.index(text)
    kept = [c for c in docs.columns if keep_text or c != text]
    schema = T.StructType([*docs.select(*kept).schema, *T.StructType.fromDDL(added)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [c for i, c in enumerate(batch.columns) if keep_text or i != at]
            new = [pa.array(c) for c in compute(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*own, *new], names=schema.names)

    return docs.mapInArrow(add, schema)


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offset at which each
    text starts (one more offset closes the last).  A null text is empty."""
    column = column.fill_null("").cast(pa.large_string()).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(offsets: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``most`` bytes; a longer text
    stands alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield i, j
        i = j


def split_words(
    data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (a run without ``blank`` bytes, which are
    ASCII white space), and for each text the index of its first word (one more
    closes the last)."""
    solid = ~blank[data]
    start, end = solid.copy(), solid.copy()
    start[1:] &= ~solid[:-1]
    end[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    start[inner] = solid[inner]
    end[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def bits_from(words: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """The 64 bits of ``words`` from each ``bit`` on.  Numpy reads two whole words
    far quicker than one value that lies across them."""
    word, shift = bit >> 6, (bit & 63).astype(np.uint64)
    return words[word] >> shift | words[word + 1] << np.uint64(1) << (shift ^ np.uint64(63))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, read eight bytes at a time."""
    words = np.concatenate([data, np.zeros(16 - len(data) % 8, np.uint8)]).view("<u8")
    left = ends - starts
    out = (left.astype(np.uint64) + np.uint64(seed + 1)) * _M1
    live = np.flatnonzero(left > 0)
    at, left = starts[live], left[live]
    while len(live):
        h = (out[live] ^ bits_from(words, at << 3) & _BYTES[np.minimum(left, 8)]) * _M2
        h ^= h >> np.uint64(29)
        out[live] = h * _M1
        more = np.flatnonzero(left > 8)
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return mixed(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * _M2
    h = (h ^ (h >> np.uint64(29))) * _M1
    return h ^ (h >> np.uint64(32))


def cut_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The UTF-8 text of each span of ``data``."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data[at]))]
    return pa.Array.from_buffers(pa.string(), len(starts), buffers)
