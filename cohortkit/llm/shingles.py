"""Joins documents whose sets of word shingles have a Jaccard similarity of at
least a threshold, exactly, and returns the groups they form.

1. Sets that can be linked differ in few shingles.  Cut into one block more than
   that number by hash, they must agree in some block.  Equal sets count once,
   and all sets that agree in a block gather around the smallest of them, so a
   block that very many share yields one row for each, not all pairs.
2. Around each centre, shingles are hashed into groups and a set becomes the
   point of its group counts.  Two sets share at most the sum of the smaller
   counts, so an R-tree over the points skips whole boxes of sets that cannot
   have enough in common.
3. The surviving pairs are compared exactly, by their differences from the centre.
   Sets already joined need no further comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.bloom import blocked_filter, filtered
from cohortkit.llm.common import LOWER, flat_text, from_text, hash_spans, mixed, plain, runs, split_words, stored
from cohortkit.llm.components import with_components

WORDS = 3
THRESHOLD = Fraction(9, 10)
GROUPS = 32  # coordinates of a point
LEAF = 32  # points in a leaf of the tree, and children of a node
MEMBERS = 20_000  # sets compared in one task

_GROWTH = 1.5  # from one size class to the next


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: the distinct shingle hashes of each, ascending, end to
    end, and the offsets between them.  A text of fewer words is one shingle, a
    text without words has none."""
    data, offsets = flat_text(texts)
    for i, j in runs(offsets):
        own, at = LOWER[data[offsets[i] : offsets[j]]], offsets[i : j + 1] - offsets[i]
        starts, ends, first = split_words(own, at)
        word = hash_spans(own, starts, ends)
        # One more word each time, until all shingles are whole or their text ends.
        counts = np.diff(first)
        last = np.repeat(first[1:], counts)
        at = np.arange(len(word))
        hashes = np.zeros(len(word), np.uint64)
        for k in range(words):
            there = at + k < last
            hashes[there] = mixed(hashes[there] * np.uint64(31) + word[at[there] + k])
        text = np.repeat(np.arange(j - i), counts)
        whole = (at + words <= last) | (at == first[:-1][text])
        text, hashes = text[whole], hashes[whole]
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        fresh = np.ones(len(text), bool)
        fresh[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        yield hashes[fresh], np.searchsorted(text[fresh], np.arange(j - i + 1))


class SizeClasses:
    """Ranges of set sizes; linked sets differ in at most ``differ[c]`` shingles
    when c is the class of the larger one."""

    def __init__(self, threshold: Fraction) -> None:
        self.threshold = threshold
        edges = [1]
        while edges[-1] < 1 << 40:
            edges.append(max(edges[-1] + 1, int(edges[-1] * _GROWTH)))
        self.edges = np.array(edges)
        # Similarity s of sets a and b leaves a difference of (1 - s) / (1 + s) (a + b) at most.
        share = (1 - threshold) / (1 + threshold)
        self.differ = np.array([int(share * 2 * (e - 1)) for e in edges[1:]])

    def of(self, sizes: np.ndarray) -> list[np.ndarray]:
        """The classes that the larger set of a linked pair can have: from each
        set's own to that of its largest partner."""
        top = sizes * self.threshold.denominator // self.threshold.numerator
        own = np.searchsorted(self.edges, sizes, "right") - 1
        most = np.searchsorted(self.edges, top, "right") - 1
        return [np.where(own + k <= most, own + k, -1) for k in range(int((most - own).max(initial=0)) + 1)]


def block_keys(hashes: np.ndarray, offsets: np.ndarray, classes: SizeClasses) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the blocks of each set, and the set of each key."""
    sizes = np.diff(offsets)
    spread, keys, owners = mixed(hashes), [], []
    for size_class in classes.of(sizes):
        differ = np.where((size_class >= 0) & (sizes > 0), classes.differ[size_class], 0)
        # Sets that only an equal one can be linked with need no keys.
        blocks = np.where(differ > 0, differ + 1, 0)
        base = np.concatenate([[0], np.cumsum(blocks)])
        used = np.repeat(blocks > 0, sizes)
        owner = np.repeat(np.arange(len(sizes)), sizes)[used]
        at = base[owner] + (spread[used] % blocks[owner].astype(np.uint64)).astype(np.int64)
        order = np.argsort(at, kind="stable")
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(spread[used][order] + np.uint64(1)), dtype=np.uint64)])
        edges = np.searchsorted(at[order], np.arange(base[-1] + 1))
        owner = np.repeat(np.arange(len(sizes)), blocks)
        number = (np.arange(base[-1]) - base[owner]).astype(np.uint64)
        name = mixed(number + (size_class[owner].astype(np.uint64) << np.uint64(40)))
        keys.append(mixed(total[edges[1:]] - total[edges[:-1]] + name))
        owners.append(owner)
    return np.concatenate(keys), np.concatenate(owners)


class CountTree:
    """An R-tree over group counts: each node knows the largest count of its
    points in every group and the size of its smallest set."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray) -> None:
        order, step = np.argsort(sizes, kind="stable"), len(sizes)
        # Cut by size first, then by the groups one after the other.
        for g in range(counts.shape[1]):
            if step <= LEAF:
                break
            step = -(-step // 2)
            piece = np.arange(len(order)) // step
            order = order[np.lexsort((counts[order, g], piece))]
        self.order = order
        self.levels = [(counts[order], sizes[order])]
        while len(self.levels[-1][1]) > 1:
            most, least = self.levels[-1]
            edges = np.arange(0, len(least), LEAF)
            self.levels.append((np.maximum.reduceat(most, edges), np.minimum.reduceat(least, edges)))

    def candidates(self, count: np.ndarray, size: int, share: float) -> np.ndarray:
        """Points whose overlap with a set may reach ``share`` of both sizes."""
        alive = np.zeros(1, np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            most, least = self.levels[depth]
            bound = np.minimum(most[alive], count).sum(1)
            alive = alive[bound >= share * (size + least[alive]) - 1e-6]
            if depth:
                alive = (alive[:, None] * LEAF + np.arange(LEAF)).ravel()
                alive = alive[alive < len(self.levels[depth - 1][1])]
        return self.order[alive]


def joined_sets(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """For each of the ascending ``sets`` the index of one it is joined with,
    the same for all that links connect.  The first is the centre."""
    sizes = np.array([len(s) for s in sets])
    over, under = threshold.denominator, threshold.numerator
    apart = [np.setxor1d(s, sets[0], assume_unique=True) for s in sets]
    far = np.array([len(d) for d in apart])

    def linked(i: int, others: np.ndarray, differ: np.ndarray) -> np.ndarray:
        both = sizes[i] + sizes[others]
        return over * (both - differ) >= under * (both + differ)

    root = np.where(linked(0, np.arange(len(sets)), far), 0, np.arange(len(sets)))
    outside = np.flatnonzero(root)
    if not len(outside) or len(sets) == 2:
        return root
    counts = np.stack([np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets])
    tree = CountTree(counts, sizes)
    share = float(threshold / (1 + threshold))
    for i in outside:
        near = tree.candidates(counts[i], sizes[i], share)
        near = near[root[near] != root[i]]
        if not len(near):
            continue
        edges = np.concatenate([[0], np.cumsum(far[near])])
        common = np.concatenate([[0], np.cumsum(np.isin(np.concatenate([apart[j] for j in near]), apart[i]))])
        differ = far[near] + far[i] - 2 * (common[edges[1:]] - common[edges[:-1]])
        met = np.unique(root[near[linked(i, near, differ)]])
        if len(met):
            root[np.isin(root, [root[i], *met])] = min(root[i], met[0])
    return root


def _centred(keys: DataFrame) -> DataFrame:
    """(centre, member, part, other) of sets (key, member) that agree in a block
    with a smaller one.  A centre with very many members is cut into parts, and
    each two parts meet in a task."""
    shared = keys.groupBy("key").agg(F.min("member").alias("centre"), F.max("member").alias("last"))
    shared = shared.where("centre < last").drop("last")
    around = stored(keys.join(shared, "key").where("centre <> member").select("centre", "member").distinct(), "centres")
    parts = around.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / MEMBERS).cast("int").alias("parts"))
    own = around.join(parts, "centre").withColumn("own", F.expr("cast(pmod(xxhash64(member), parts) AS int)"))
    cells = F.expr("explode(transform(sequence(0, parts - 1), p -> struct(least(p, own) AS part, greatest(p, own) AS other)))")
    cells = own.select("centre", "member", cells.alias("c")).select("centre", "member", "c.*")
    return cells.unionByName(cells.select("centre", F.col("centre").alias("member"), "part", "other").distinct())


def _shared_keys(sets: DataFrame) -> DataFrame:
    """(key, member) of blocks that several rows have.  Most blocks are alone, so
    keys are counted without their sets, and a filter of those that repeat
    leaves few rows to move; it may let some others through."""
    keys = sets.select(F.explode("_keys").alias("hash"))
    repeated = keys.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    held = blocked_filter(stored(repeated.select(F.lit(0).alias("shard"), "hash"), "repeated-keys"))
    return filtered(sets.select(F.explode("_keys").alias("key"), F.col("_set").alias("member")), "key", held)


def similar_links(docs: DataFrame, sets: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Links (node, other) that connect all similar sets.  ``docs`` has _row and
    _text, ``sets`` each row's set and block keys."""
    cells = stored(_centred(_shared_keys(sets)), "centres")
    # One row stands for all with the same set.
    wanted = sets.join(cells.select(F.col("member").alias("_set")).distinct(), "_set", "left_semi")
    wanted = stored(wanted.groupBy(F.col("_set").alias("member")).agg(F.min("_row").alias("_row")), "members")
    held = blocked_filter(wanted.select(F.lit(0).alias("shard"), F.xxhash64("_row").alias("hash")))
    texts = filtered(docs.select("*", F.xxhash64("_row").alias("_hash")), "_hash", held).drop("_hash")
    places = cells.join(wanted, "member").groupBy("_row", "member").agg(
        F.collect_list(F.struct("centre", "part", "other")).alias("cells")
    )
    # Both sides grow with the corpus, so they are always merged, never broadcast.
    placed = texts.join(places.hint("merge"), "_row").select("_text", "member", F.inline("cells"))
    members = placed.repartition("centre", "part", "other")
    members = members.sortWithinPartitions("centre", "part", "other", F.col("member") != F.col("centre"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, names, held = None, [], []

        def solved() -> pa.RecordBatch:
            root = joined_sets(held, threshold)
            moved = np.flatnonzero(root != np.arange(len(root)))
            name = np.array(names, np.int64)
            return pa.RecordBatch.from_pydict({"node": name[moved], "other": name[root[moved]]})

        for batch in batches:
            own = zip(*(batch.column(c).to_pylist() for c in ("centre", "part", "other")))
            sets = (h[a:b] for h, at in shingle_sets(batch.column("_text"), words) for a, b in zip(at[:-1], at[1:]))
            for here, name, hashes in zip(own, batch.column("member").to_pylist(), sets):
                if here != cell and held:
                    yield solved()
                    names, held = [], []
                cell = here
                names.append(name)
                held.append(hashes)
        if held:
            yield solved()

    return members.mapInArrow(compare, "node long, other long")


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, threshold: Fraction = THRESHOLD
) -> DataFrame:
    """All columns of ``docs`` but the text, with ``_n_shingles`` and
    ``_component``, the smallest ``key`` reachable through links, the row's own
    included.

    A null or empty text has no shingles and is linked with nothing.  Repeated
    rows are linked with each other.  A component without any key has none.
    Sets are told apart by 64-bit hashes.
    """
    docs, classes = plain(docs), SizeClasses(threshold)
    docs = docs.withColumn("_row", F.struct(F.col(key), F.xxhash64(text)))

    def describe(texts: pa.Array) -> list:
        sizes, names, keys, counts = [], [], [], []
        for hashes, at in shingle_sets(texts, words):
            n = np.diff(at)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes), dtype=np.uint64)])
            own, owner = block_keys(hashes, at, classes)
            order = np.argsort(owner, kind="stable")
            sizes.append(n)
            names.append(mixed(total[at[1:]] - total[at[:-1]] + n.astype(np.uint64)).view(np.int64))
            keys.append(own[order].view(np.int64))
            counts.append(np.bincount(owner, minlength=len(n)))
        if not sizes:
            return [np.empty(0, np.int64), np.empty(0, np.int64), pa.array([], pa.list_(pa.int64()))]
        edges = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
        return [np.concatenate(sizes), np.concatenate(names), pa.ListArray.from_arrays(edges, np.concatenate(keys))]

    added = "_n_shingles long, _set long, _keys array<long>"
    sets = stored(from_text(docs, text, added, describe, keep_text=False), "sets")
    links = similar_links(docs.select("_row", F.col(text).alias("_text")), sets, words, threshold)
    found = with_components(sets.where("_n_shingles > 0").drop("_keys", "_row"), "_set", links, key)
    alone = sets.where("_n_shingles = 0").drop("_keys", "_row").withColumn("_component", F.col(key))
    return found.unionByName(alone).drop("_set")
