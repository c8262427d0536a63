"""Remove byte strings that occur more than once in the whole corpus.

A byte goes when a string of ``length`` bytes that covers it also starts
anywhere else.  Sorting every suffix of a corpus would move each byte many
times over, so only places that can matter are compared:

1. Each window of ``length`` bytes is anchored at the smallest hash among its
   short grams.  Equal windows have the same anchor, so only windows with equal
   anchor grams can be equal.  Neighbouring windows with one anchor form a
   stretch; stretches repeated whole are found by counting their hashes.
2. The other stretches that share an anchor gram are sorted, as the suffixes
   that start at the anchor and as the reversed prefixes that end there, by a
   merge sort.  Two suffixes compare by binary search over prefix polynomial
   hashes for their common extension; the order is then verified on the bytes.
3. A window is repeated when another stretch agrees with it on both sides of
   the anchor, which the two orders tell for all stretches at once.

An anchor gram with very many different stretches, at the edge of a passage
that much of the corpus repeats, is counted window by window instead of being
sorted in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.common import flat_text, hash_spans, mixed, plain, runs, stored

LENGTH = 400
GRAM = 32
# Stretches sorted together, and the most that one anchor gram may bring.
SORTED = 20_000

_PLACE = np.uint64((1 << 31) - 1)
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    n = len(data) - GRAM + 1
    lanes = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    out = np.zeros(n, np.uint64)
    for i in range(0, GRAM, 8):
        out = (out ^ lanes[i : i + n]) * np.uint64(_BASES[0])
        out ^= out >> np.uint64(31)
    return mixed(out)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For each run of neighbouring windows with one anchor: the text's index,
    the first start and number of the windows, the anchor (places in ``data``)
    and the hash of its gram.  Of equal hashes the leftmost is the anchor."""
    span = length - GRAM + 1  # grams in a window
    owner = np.flatnonzero(np.diff(offsets) >= length)
    if not len(owner):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    hashes = gram_hashes(data)
    keys = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    # Smallest key of every window: a block's suffix joined with the next one's prefix.
    blocks = np.full((-(-len(keys) // span) + 1, span), np.iinfo(np.uint64).max)
    blocks.ravel()[: len(keys)] = keys
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    counts = np.diff(offsets)[owner] - length + 1
    begin = np.cumsum(counts) - counts
    starts = np.arange(counts.sum()) + np.repeat(offsets[owner] - begin, counts)
    anchors = (np.minimum(after[starts], before[starts + span - 1]) & _PLACE).astype(np.int64)
    fresh = np.ones(len(starts), bool)
    fresh[1:] = anchors[1:] != anchors[:-1]
    fresh[begin] = True
    first = np.flatnonzero(fresh)
    n = np.diff(first, append=len(starts))
    text = owner[np.searchsorted(begin, first, "right") - 1]
    return text, starts[first], n, anchors[first], hashes[anchors[first]].view(np.int64)


def _row_type(rows: DataFrame, column: str) -> str:
    return rows.schema[column].dataType.simpleString()


def _stretch_rows(docs: DataFrame, length: int) -> DataFrame:
    names = ["row", "start", "n", "left", "gram", "hash"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_text(batch.column(1))
            for i, j in runs(offsets):
                own, at = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
                text, start, n, anchor, gram = stretches(own, at, length)
                whole = hash_spans(own, start, start + n + length - 1).view(np.int64)
                columns = [pa.array(c, pa.int64()) for c in (start - at[text], n, anchor - start, gram, whole)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(i + text)), *columns], names=names)

    longs = ", ".join(f"{n} long" for n in names[1:])
    return docs.select("_row", "_text").mapInArrow(find, f"row {_row_type(docs, '_row')}, {longs}")


class SuffixOrder:
    """Rows of ``texts`` (one suffix each, padded with zeros) sorted within
    their ``group``, with the common extension of neighbours."""

    def __init__(self, texts: np.ndarray, group: np.ndarray) -> None:
        self.texts, self.width = texts, texts.shape[1]
        for base in _BASES:
            powers = np.cumprod(np.full(self.width, base, np.uint64))
            self.prefix = np.cumsum(texts * powers, axis=1, dtype=np.uint64)
            self.order = self._sorted(group)
            a, b = texts[self.order[:-1]], texts[self.order[1:]]
            same = a == b
            self.common = np.where(same.all(1), self.width, same.argmin(1))
            near = np.arange(len(a)), np.minimum(self.common, self.width - 1)
            apart = group[self.order[:-1]] != group[self.order[1:]]
            if (apart | (a[near] <= b[near])).all():
                break
        else:
            raise RuntimeError("suffix hashes collide under every base")
        self.common[apart] = -1
        del self.prefix

    def _extension(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many leading bytes of rows i and j agree, by binary search."""
        low, high = np.zeros(len(i), int), np.full(len(i), self.width)
        while (low < high).any():
            mid = (low + high + 1) // 2
            same = self.prefix[i, mid - 1] == self.prefix[j, mid - 1]
            low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
        return low

    def _before(self, i: np.ndarray, j: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        at = self._extension(i, j)
        equal, at = at == self.width, np.minimum(at, self.width - 1)
        return np.where(equal, or_equal, self.texts[i, at] < self.texts[j, at])

    def _sorted(self, group: np.ndarray) -> np.ndarray:
        """A merge sort of all groups at once: each row finds its rank in the
        neighbouring run by binary search."""
        order = np.argsort(group, kind="stable")
        edges = np.flatnonzero(np.diff(group[order], prepend=group[order][:1] - 1))
        sizes = np.diff(edges, append=len(order))
        base, size = np.repeat(edges, sizes), np.repeat(sizes, sizes)
        place = np.arange(len(order)) - base
        width = 1
        while width < sizes.max(initial=0):
            run = place // width
            low = np.minimum((run ^ 1) * width, size)
            high = np.minimum(low + width, size)
            first, second = low.copy(), run % 2 == 1
            live = np.flatnonzero(low < high)
            while len(live):
                mid = (low[live] + high[live]) // 2
                less = self._before(order[base[live] + mid], order[live], second[live])
                low[live[less]], high[live[~less]] = mid[less] + 1, mid[~less]
                live = live[low[live] < high[live]]
            merged = np.empty_like(order)
            merged[base + run // 2 * 2 * width + place % width + low - first] = order
            order, width = merged, 2 * width
        return order

    def classes(self, depth: int) -> np.ndarray:
        """A number for each row, equal for rows of a group that agree on their
        first ``depth`` bytes."""
        out = np.empty(len(self.order), np.int64)
        out[self.order] = np.concatenate([[0], np.cumsum(self.common < depth)])
        return out


def _cut(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Bytes of ``data`` from each start on, plus one, padded with zeros (no
    UTF-8 byte is 255)."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    out = np.lib.stride_tricks.sliding_window_view(padded, width)[starts] + np.uint8(1)
    out[np.arange(width) >= sizes[:, None]] = 0
    return out


def repeated_windows(
    data: np.ndarray, offsets: np.ndarray, left: np.ndarray, n: np.ndarray, gram: np.ndarray, length: int
) -> np.ndarray:
    """Whether window w of stretch i equals a window of another stretch with
    the same gram, as a table [i, w].  ``left`` is each anchor's distance from
    the stretch's start."""
    anchor = offsets[:-1] + left
    after = SuffixOrder(_cut(data, anchor, np.minimum(offsets[1:] - anchor, length), length), gram)
    reach = length - GRAM
    before = SuffixOrder(_cut(data[::-1], len(data) - anchor, left, max(reach, 1)), gram)
    found = np.zeros((len(n), int(n.max())), bool)
    for back in range(reach + 1):  # windows that start so far before the anchor
        own = np.flatnonzero((left >= back) & (left - back < n))
        pair = after.classes(length - back)[own] * len(n) + before.classes(back)[own]
        _, which, count = np.unique(pair, return_inverse=True, return_counts=True)
        hit = own[count[which] > 1]
        found[hit, left[hit] - back] = True
    return found


def _ranges(row: pa.Array, start: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
    """Runs of repeated windows as (row, start, n)."""
    edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (i, a), (_, b) = np.nonzero(edge == 1), np.nonzero(edge == -1)
    return pa.RecordBatch.from_pydict({"row": row.take(pa.array(i)), "start": start[i] + a, "n": b - a})


def _sorted_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Repeated windows among stretches (row, start, n, left, gram, bytes),
    for grams with at most ``SORTED`` of them."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def solved(table: pa.Table) -> pa.RecordBatch:
            row = table.column("row").combine_chunks()
            start, n, left, gram = (table.column(c).to_numpy() for c in ("start", "n", "left", "gram"))
            raw = table.column("bytes").combine_chunks().cast(pa.large_binary())
            offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
            data = np.frombuffer(raw.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
            return _ranges(row, start, repeated_windows(data, offsets - offsets[0], left, n, gram, length))

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= SORTED:
                table = pa.Table.from_batches(held)
                grams = table.column("gram").to_numpy()
                whole = int(np.searchsorted(grams, grams[-1]))  # the last gram may go on
                if whole:
                    yield solved(table.slice(0, whole))
                    held = table.slice(whole).combine_chunks().to_batches()
        if sum(map(len, held)):
            yield solved(pa.Table.from_batches(held))

    dealt = texts.repartition("gram").sortWithinPartitions("gram")
    return dealt.mapInArrow(compare, f"row {_row_type(texts, 'row')}, start long, n long")


def _counted_repeats(texts: DataFrame, length: int) -> DataFrame:
    """The same for grams with more stretches: every window is counted."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, n = batch.column("bytes"), np.asarray(batch.column("n"))
            offsets = np.frombuffer(data.buffers()[1], np.int32)[data.offset : data.offset + len(data) + 1].astype(int)
            flat = np.frombuffer(data.buffers()[2], np.uint8)
            i = np.repeat(np.arange(len(n)), n)
            w = np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)
            row, start = batch.column("row").take(pa.array(i)), np.asarray(batch.column("start"))[i] + w
            gram = np.asarray(batch.column("gram"))[i]
            whole = hash_spans(flat, offsets[i] + w, offsets[i] + w + length).view(np.int64)
            yield pa.RecordBatch.from_pydict({"row": row, "start": start, "gram": gram, "hash": whole})

    kinds = f"row {_row_type(texts, 'row')}, start long, gram long, hash long"
    every = stored(texts.mapInArrow(windows, kinds), "windows")
    twice = every.groupBy("gram", "hash").count().where("count > 1").drop("count")
    return every.join(twice, ["gram", "hash"]).select("row", "start", F.lit(1).cast("long").alias("n"))


def _with_bytes(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of each wanted stretch, cut from its text."""
    listed = wanted.groupBy("row").agg(F.collect_list(F.struct("start", "n", "left", "gram", "hot")).alias("s"))
    cut = docs.join(listed, docs["_row"] == listed["row"]).select("row", F.encode("_text", "UTF-8").alias("t"), F.explode("s").alias("s"))
    return cut.select(
        "row", "s.*", F.substring("t", (F.col("s.start") + 1).cast("int"), (F.col("s.n") + length - 1).cast("int")).alias("bytes")
    )


def repeated_ranges(docs: DataFrame, length: int, sorted_most: int = SORTED) -> DataFrame:
    """``row, start, n``: runs of starts of ``length``-byte strings that start
    elsewhere too, in texts (_row, _text)."""
    found = stored(_stretch_rows(docs, length), "stretches")
    kinds = found.groupBy("gram", "hash").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "start", "n", "left")).alias("s")
    )
    kinds = stored(kinds, "stretches")
    copied = kinds.where("copies > 1").select("gram", "hash")
    whole = found.join(copied, ["gram", "hash"]).select("row", "start", "n")
    shared = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("copies").alias("least"))
    shared = shared.where("kinds > 1 and least = 1").select("gram", (F.col("kinds") > sorted_most).alias("hot"))
    texts = stored(_with_bytes(docs, kinds.join(shared, "gram").select("s.*", "gram", "hot"), length), "stretches")
    return whole.unionByName(_sorted_repeats(texts.where("not hot"), length)).unionByName(
        _counted_repeats(texts.where("hot"), length)
    )


def without_repeats(
    docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text", sorted_most: int = SORTED
) -> DataFrame:
    """All rows and columns of ``docs`` with ``_kept`` (BINARY: the bytes that
    stay, end to end), ``_n_bytes`` and ``_removed``, the maximal removed runs
    as (start, end).  Columns named with a leading underscore go.

    All copies go, the first included.  A null text is empty; texts shorter
    than ``length`` stay whole.  Strings are judged on the texts as given and
    never cross from one to the next.
    """
    docs = plain(docs)
    # Rows alike in key and text have the same repeats and need no telling apart.
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")).alias("_row")
    ranges = repeated_ranges(docs.select(row, F.coalesce(text, F.lit("")).alias("_text")), length, sorted_most)
    listed = ranges.groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("start", "n")).alias("_found"))
    joined = docs.withColumn("_row", row).join(listed, "_row", "left").drop("_row")
    added = T.StructType.fromDDL("_kept binary, _n_bytes long, _removed array<struct<start: long, end: long>>")
    schema = T.StructType([*docs.schema, *added])
    at = docs.columns.index(text)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for raw, found in zip(batch.column(at).fill_null("").cast(pa.binary()), batch.column("_found")):
                raw, spans = raw.as_py(), []
                for s in sorted((f["start"], f["start"] + f["n"] + length - 1) for f in found.as_py() or ()):
                    if spans and s[0] <= spans[-1][1]:
                        spans[-1] = spans[-1][0], max(spans[-1][1], s[1])
                    else:
                        spans.append(s)
                edges = [0, *[e for s in spans for e in s], len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(raw))
                removed.append([{"start": a, "end": b} for a, b in spans])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            new = [pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, kind)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=schema.names)

    return joined.mapInArrow(remove, schema)
