"""Blocked Bloom filters over 64-bit hashes, built by Spark and broadcast.

A filter is cut into shards, such as one for each word length.  A hash sets
four bits of a single 64-bit block of its shard, so a test reads one block.
All shards together take at most ``MAX_BLOCKS`` blocks: a filter for more hashes
than that lets more of the absent ones pass, but it never misses one it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import mixed

BITS_PER_HASH = 16
MAX_BLOCKS = 1 << 22  # 32 MB


class BlockedFilter:
    """``blocks`` of all shards end to end; shard s has those from
    ``edges[s]`` to ``edges[s + 1]``."""

    def __init__(self, edges: np.ndarray) -> None:
        self.edges = edges
        self.blocks = np.zeros(int(edges[-1]), np.uint64)

    def place(self, shard: int | np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's block and the bits it sets there; ``shard`` is one for all
        or one for each."""
        size = (self.edges[shard + 1] - self.edges[shard]).astype(np.uint64)
        spread = mixed(hashes)
        bits = np.zeros(len(hashes), np.uint64)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << ((spread >> np.uint64(shift)) & np.uint64(63))
        return self.edges[shard] + ((spread >> np.uint64(24)) % np.maximum(size, np.uint64(1))).astype(np.int64), bits

    def may_hold(self, shard: int, hashes: np.ndarray) -> np.ndarray:
        """Which of ``hashes`` the shard may hold; none if there is no such shard."""
        if not 0 <= shard < len(self.edges) - 1 or self.edges[shard] == self.edges[shard + 1]:
            return np.zeros(len(hashes), bool)
        at, bits = self.place(shard, hashes)
        return self.blocks[at] & bits == bits


def blocked_filter(hashes: DataFrame, max_blocks: int = MAX_BLOCKS) -> BlockedFilter:
    """A filter of the rows (shard INT from 0 on, hash LONG); shards must be few."""
    sizes = {r["shard"]: r["count"] for r in hashes.groupBy("shard").count().collect()}
    wanted = np.array([sizes.get(s, 0) for s in range(max(sizes, default=0) + 1)]) * BITS_PER_HASH / 64
    shrink = min(1.0, max_blocks / max(wanted.sum(), 1))
    made = BlockedFilter(np.concatenate([[0], np.cumsum(np.ceil(wanted * shrink).astype(np.int64))]))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, value = (np.asarray(batch.column(i)).astype(np.int64) for i in (0, 1))
            at, bits = made.place(shard, value.view(np.uint64))
            yield pa.RecordBatch.from_pydict({"at": at, "bits": bits.view(np.int64)})

    marked = hashes.select("shard", "hash").mapInArrow(mark, "at long, bits long")
    table = marked.groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    made.blocks[table["at"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return made


def filtered(rows: DataFrame, column: str, held: BlockedFilter) -> DataFrame:
    """The rows whose LONG ``column`` the filter's first shard may hold."""
    shared = rows.sparkSession.sparkContext.broadcast(held)
    at = rows.columns.index(column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.asarray(batch.column(at)).view(np.uint64)
            yield batch.filter(pa.array(shared.value.may_hold(0, hashes)))

    return rows.mapInArrow(keep, rows.schema)
