"""Delete passages that a document shares, line by line, with an earlier one.

Neighbouring lines that reach the length of a passage together form a run.
Every document is compared with the first holder of each of its runs: patience
diff aligns their lines, and every aligned common block of enough text is
deleted from the later document.  Runs that the alignment leaves out, because
they stand in another order or several times, are deleted as well.  However
many documents hold a run, it makes one pair for each of them.

Any shared passage is covered by the shortest runs that start or end at its
lines, so none is missed, whether its lines are long or short, rare or frequent.

Only line hashes are compared and shuffled; texts are rewritten at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import mixed, plain, stored
from cohortkit.llm.patience import align

# Characters of a shared block that is worth deleting.
BLOCK_CHARS = 100
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _runs(hashes: np.ndarray, chars: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of the shortest runs of lines with ``BLOCK_CHARS``
    that start or end at each line; ``offsets`` part the documents."""
    total = np.concatenate([[0], np.cumsum(chars, dtype=np.int64)])
    at = np.flatnonzero(chars > 0)
    document = np.searchsorted(offsets, at, "right") - 1
    end = np.searchsorted(total, total[at] + BLOCK_CHARS)
    ahead = end <= offsets[document + 1]
    start = np.searchsorted(total, total[at + 1] - BLOCK_CHARS, "right") - 1
    back = start >= offsets[document]
    start, end = np.concatenate([at[ahead], start[back]]), np.concatenate([end[ahead], at[back] + 1])
    # The sum of hash * base ** place, shifted to the start of the run.
    power = np.cumprod(np.full(len(hashes) + 1, _BASE))
    shift = np.cumprod(np.full(len(hashes) + 1, _INVERSE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes.astype(np.uint64) * power[:-1], dtype=np.uint64)])
    return start, end, mixed((sums[end] - sums[start]) * shift[start])


def _held_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every different run of each document."""
    for batch in batches:
        hashes, chars = batch.column("_hashes"), batch.column("_chars")
        offsets = np.concatenate([[0], np.cumsum(hashes.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)])
        start, _, run = _runs(hashes.flatten().to_numpy(), chars.flatten().to_numpy(), offsets)
        document = np.searchsorted(offsets, start, "right") - 1
        order = np.lexsort((run, document))
        run, document = run[order], document[order]
        new = np.ones(len(run), bool)
        new[1:] = (run[1:] != run[:-1]) | (document[1:] != document[:-1])
        held = batch.column("_at").take(pa.array(document[new]))
        yield pa.RecordBatch.from_arrays([held, pa.array(run[new].view(np.int64))], names=["_at", "run"])


def _document_pairs(lines: DataFrame) -> DataFrame:
    """``later, earlier``: rows of ``lines`` (_at: position in the corpus,
    _hashes, _chars) that share a run, the earlier being its first holder."""
    held = lines.mapInArrow(_held_runs, f"_at {lines.schema['_at'].dataType.simpleString()}, run long")
    first = held.groupBy("run").agg(F.min("_at").alias("earlier"), F.count("*").alias("holders")).where("holders > 1")
    pairs = held.withColumnRenamed("_at", "later").join(first, "run")
    return pairs.where("later > earlier").select("later", "earlier").distinct()


def _shared_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cuts = []
        for own, chars, other, other_chars in zip(
            *[batch.column(c).to_pylist() for c in ("_hashes", "_chars", "_other", "_other_chars")]
        ):
            cut = {i for k, _, n in align(own, other) if sum(chars[k : k + n]) >= BLOCK_CHARS for i in range(k, k + n)}
            if len(cut) < len(own):
                ends = np.array([0, len(own), len(own) + len(other)])
                start, end, run = _runs(np.array(own + other), np.array(chars + other_chars), ends)
                mine = start < len(own)
                for i in np.flatnonzero(mine & np.isin(run, run[~mine])):
                    cut.update(range(start[i], end[i]))
            cuts.append(sorted(cut))
        yield pa.RecordBatch.from_arrays([batch.column("_at"), pa.array(cuts, pa.list_(pa.int32()))], names=["_at", "_cut"])


def without_shared_blocks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``text`` rewritten, ``_n_lines``
    and ``_cut_lines`` (the positions, from 0, of the lines taken out).
    Columns named with a leading underscore go.

    The earlier of two documents is the one with the smaller ``key``; null keys
    come last, and rows with one key follow a hash of their texts; rows alike in
    key and text are one document.  Lines
    compare without surrounding blanks.  A null text stays null.  A document
    whose every line is taken out keeps its row with an empty text.
    """
    docs = plain(docs)
    columns = docs.columns
    at = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    lines = stored(
        docs.select(
            at.alias("_at"),
            F.transform(_lines(text), lambda x: F.xxhash64(F.trim(x))).alias("_hashes"),
            F.transform(_lines(text), lambda x: F.length(F.trim(x))).alias("_chars"),
        ),
        "lines",
    )
    pairs = _document_pairs(lines)
    paired = pairs.join(lines.withColumnRenamed("_at", "later"), "later").join(
        lines.select(F.col("_at").alias("earlier"), F.col("_hashes").alias("_other"), F.col("_chars").alias("_other_chars")), "earlier"
    )
    cuts = (
        paired.select(F.col("later").alias("_at"), "_hashes", "_chars", "_other", "_other_chars")
        .mapInArrow(_shared_blocks, f"_at {lines.schema['_at'].dataType.simpleString()}, _cut array<int>")
        .where(F.size("_cut") > 0)
        .select("_at", F.explode("_cut").alias("_line"))
        .groupBy("_at")
        .agg(F.sort_array(F.collect_set("_line")).alias("_cut_lines"))
    )
    joined = docs.withColumn("_at", at).join(cuts, "_at", "left")
    split = _lines(text)
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("_cut_lines"))
    kept = F.array_join(F.transform(left, lambda i: F.get(split, i)), "\n")
    return joined.select(
        *[F.when(F.col("_cut_lines").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text else c for c in columns],
        F.size(split).alias("_n_lines"),
        F.coalesce("_cut_lines", F.array().cast("array<int>")).alias("_cut_lines"),
    )
