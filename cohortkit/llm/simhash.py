"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Each text gets a 64-bit fingerprint: bit k is set when it is set in over half
of the hashes of its word shingles.  Fingerprints link when they differ in at
most ``radius`` bits.  Two values whose counts of set bits differ by more than
the radius cannot link, and of ``radius`` + 1 blocks of bits they have at least one
in common.  So only tiles with close bit counts and a common block are compared,
by exclusive-or and a bit count over whole arrays.

Equal fingerprints are one value in the comparison, whatever their number.
Each task returns the links as stars, so a large group of near copies yields
as many links as it has members, not all pairs.
"""

from __future__ import annotations

from itertools import islice, pairwise, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import from_text, plain, stored
from cohortkit.llm.components import component_roots

# Most fingerprints on one side of a comparison task.
GROUP = 1 << 16
TILE = 128
_FLUSH = 1 << 20
_COUNTED = 1 << 14  # hashes whose bits are counted at once
_LOW_BITS = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """The fingerprint of one UTF-8 text.  Upper-case ASCII letters are
    lowered; a text of fewer words than a shingle counts as one shingle, and
    a text without words has fingerprint zero."""
    words = text.lower().split()
    if not words:
        return 0
    starts = range(min(shingle_words, len(words)))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in starts)))
    return majority_bits(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64))


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit value whose bit k is set when over half of ``hashes`` set it."""
    counts = np.zeros((8, 8), np.uint64)
    for start in range(0, len(hashes), _COUNTED):
        # Each byte of a word counts one bit of up to 255 hashes at a time.
        bits = (hashes[start : start + _COUNTED] >> _SHIFTS[:, None]) & _LOW_BITS
        sums = np.add.reduceat(bits, np.arange(0, bits.shape[1], 255), axis=1)
        counts += sums.view(np.uint8).reshape(8, -1, 8).sum(1).T
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, text: str = "text", keep_text: bool = True) -> DataFrame:
    """All columns of ``docs`` and ``_fingerprint`` (LONG, the 64 bits as a
    signed value).  A null text is treated as empty.  Columns named with a leading underscore go."""

    def mark(texts: pa.Array) -> list[np.ndarray]:
        raw = texts.fill_null("").cast(pa.binary())
        return [np.array([fingerprint(t.as_py(), shingle_words) for t in raw], np.uint64).view(np.int64)]

    return from_text(plain(docs), text, "_fingerprint long", mark, keep_text)


def _joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root`` (each node's smallest known fellow) after linking i with j."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]


def _bit_boxes(values: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, ...]:
    """The order that puts equal blocks together, and in them like bit counts;
    for each tile in it the least and most set bits in each quarter of the
    fingerprints, and its first and last block."""
    quarters = np.bitwise_count(values.view(np.uint16).reshape(-1, 4)).astype(np.int16)
    order = np.lexsort((*quarters.T, block))
    edges = np.arange(0, len(values), TILE)
    ends = np.minimum(edges + TILE, len(values)) - 1
    least, most = np.minimum.reduceat(quarters[order], edges), np.maximum.reduceat(quarters[order], edges)
    return order, least, most, block[order[edges]], block[order[ends]]


def close_groups(values: np.ndarray, split: int, radius: int) -> np.ndarray:
    """For each of ``values`` the index of the smallest value it is linked to,
    comparing the first ``split`` values with the others; with ``split`` equal
    to their number, all with all."""
    base = split if split < len(values) else 0
    root = np.arange(len(values))
    for low, high in pairwise(np.linspace(0, 64, radius + 2).astype(np.uint64)):
        block = values << (np.uint64(64) - high) >> (np.uint64(64) - high + low)
        lo, l_min, l_max, l_first, l_last = _bit_boxes(values[:split], block[:split])
        ro, r_min, r_max, r_first, r_last = _bit_boxes(values[base:], block[base:])
        ro = base + ro
        found, held = [], 0
        for t in range(len(l_min)):
            apart = np.maximum(0, np.maximum(r_min - l_max[t], l_min[t] - r_max)).sum(1)
            i = lo[t * TILE : (t + 1) * TILE]
            for u in np.flatnonzero((apart <= radius) & (r_first <= l_last[t]) & (r_last >= l_first[t])):
                if base == 0 and u < t:
                    continue
                j = ro[u * TILE : (u + 1) * TILE]
                near = np.bitwise_count(values[i, None] ^ values[j]) <= radius
                if near.any():
                    # Most links of a large group are known from another block.
                    a, b = np.nonzero(near & (root[i, None] != root[j]))
                    found.append((i[a], j[b]))
                    held += len(a)
                if held > _FLUSH:
                    root = _joined(root, *map(np.concatenate, zip(*found)))
                    found, held = [], 0
        if found:
            root = _joined(root, *map(np.concatenate, zip(*found)))
    return root


def close_links(values: DataFrame, radius: int) -> DataFrame:
    """Links ``node, other`` that connect every two of the distinct LONG
    ``value`` at most ``radius`` bits apart, directly or through others."""
    classed = values.withColumn("_bits", F.bit_count("value"))
    sizes = {r["_bits"]: r["count"] for r in classed.groupBy("_bits").count().collect()}
    groups = F.array(*[F.lit(-(-sizes.get(b, 0) // GROUP)) for b in range(65)])
    own = F.pmod(F.xxhash64("value"), F.greatest(groups[F.col("_bits")], F.lit(1))).cast("int")

    def cells(low: int, high: int, cell) -> F.Column:
        bits = F.sequence(F.greatest(F.col("_bits") + low, F.lit(0)), F.least(F.col("_bits") + high, F.lit(64)))
        # One cell for each group of each bit count within reach.
        per = F.transform(
            bits,
            lambda b: F.when(
                F.get(groups, b) > 0, F.transform(F.sequence(F.lit(0), F.get(groups, b) - 1), lambda g: cell(b, g))
            ).otherwise(F.array().cast("array<struct<a:int,g:int,b:int,h:int,right:boolean>>")),
        )
        return F.flatten(per)

    def cell(a, g, b, h, right: bool) -> F.Column:
        return F.struct(
            a.cast("int").alias("a"), g.cast("int").alias("g"), b.cast("int").alias("b"), h.cast("int").alias("h"),
            F.lit(right).alias("right"),
        )

    bits, group = F.col("_bits"), F.col("_group")
    first = F.filter(
        cells(0, radius, lambda b, h: cell(bits, group, b, h, False)), lambda c: (c["b"] > c["a"]) | (c["h"] >= c["g"])
    )
    second = F.filter(
        cells(-radius, 0, lambda a, g: cell(a, g, bits, group, True)), lambda c: (c["b"] > c["a"]) | (c["h"] > c["g"])
    )
    dealt = classed.withColumn("_group", own).select("value", F.explode(F.concat(first, second)).alias("_cell"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["right", "value"])
        value = rows["value"].to_numpy()
        alone = rows["a"].iat[0] == rows["b"].iat[0] and rows["g"].iat[0] == rows["h"].iat[0]
        split = int((~rows["right"]).sum())
        if not alone and split in (0, len(value)):
            return pd.DataFrame({"node": value[:0], "other": value[:0]})
        root = close_groups(value.view(np.uint64), split, radius)
        moved = root != np.arange(len(root))
        return pd.DataFrame({"node": value[moved], "other": value[root[moved]]})

    return (
        dealt.select("value", "_cell.*").groupBy("a", "g", "b", "h").applyInPandas(compare, "node long, other long")
    )


def simhash_components(marked: DataFrame, radius: int, key: str = "doc_id") -> DataFrame:
    """All columns and rows of ``marked`` with ``_component``: the smallest
    ``key`` among all rows reachable through links.

    Rows with a null key take part; a component without any key has a null id.
    An empty table gives an empty result.
    """
    values = marked.groupBy(F.col("_fingerprint").alias("value")).agg(F.min(key).alias("first"))
    values = stored(values, "fingerprints")
    roots = component_roots(close_links(values.select("value"), radius)).withColumnRenamed("node", "value")
    rooted = values.join(roots, "value", "left").withColumn("root", F.coalesce("root", "value"))
    least = rooted.groupBy("root").agg(F.min("first").alias("_component"))
    named = rooted.join(least, "root").select(F.col("value").alias("_fingerprint"), "_component")
    return marked.join(named, "_fingerprint").select(*marked.columns, "_component")
