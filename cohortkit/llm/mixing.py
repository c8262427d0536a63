"""Interleave sources to target weights by proportionate-fair scheduling.

Each source's documents form blocks.  In an ideal mixture every source is
served continuously in proportion to its weight until it runs out, and the
others then share its part.  A block may start in the slot in which the ideal
mixture begins it and is due by the slot in which that ends it.  One block is
placed per slot, always the released one with the earliest deadline; every
source then stays within one block of its exact share at every point.

Every source has a weight and blocks of its own, however many there are.  The
driver plans the slots, with a few numbers for each block; documents find theirs
by a join.  Every document is placed exactly once.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import plain
from cohortkit.operators.running import hashed_rank

BLOCK_ROWS = 16
# Blocks of a source whose slots are one row of the plan.
_CHUNK = 1000
# Most blocks whose plan is broadcast.
_BROADCAST = 4_000_000


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, np.ndarray]:
    """The slots of each source's blocks, ascending."""
    if not blocks:
        return {}
    n = np.array(list(blocks.values()))
    weight = np.array([weights[s] for s in blocks], float)
    # Slots that the ideal mixture has filled when each source runs out; in
    # between, they grow evenly with the work done for a unit of weight.
    order = np.argsort(n / weight, kind="stable")
    work = np.concatenate([[0], (n / weight)[order]])
    left = np.append(np.cumsum(weight[order][::-1])[::-1], 0)
    filled = np.concatenate([[0], np.cumsum(n[order])]) + work * left
    source = np.repeat(np.arange(len(n)), n)
    i = np.arange(len(source)) - np.repeat(np.cumsum(n) - n, n)
    # Rounding errors must not move a whole slot to its neighbour.
    release = np.floor(np.interp(i / weight[source], work, filled) + 1e-6).astype(np.int64)
    due = np.ceil(np.interp((i + 1) / weight[source], work, filled) - 1e-6).astype(np.int64)
    waiting = np.argsort(release, kind="stable")
    released = np.searchsorted(release[waiting], np.arange(len(source)), "right").tolist()
    queue = list(zip(due[waiting].tolist(), waiting.tolist()))
    ready: list[tuple[int, int]] = []
    slots, pushed = np.empty(len(source), np.int64), 0
    for slot, until in enumerate(released):
        while pushed < until or not ready:
            heapq.heappush(ready, queue[pushed])
            pushed += 1
        slots[heapq.heappop(ready)[1]] = slot
    return dict(zip(blocks, np.split(slots, np.cumsum(n)[:-1])))


def tempered(rows: dict[str, int], power: float = 0.7) -> dict[str, float]:
    """Target weights that follow each source's size to a power below one, so
    large sources lead less and small ones are heard more."""
    return {s: n**power for s, n in rows.items()}


def mixed_order(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    source: str = "source",
    key: tuple[str, ...] = ("doc_id",),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """All columns and rows of ``docs`` with ``_slot`` (LONG: the block's place
    in the mixture) and ``_place`` (LONG: the document's, ascending, unique).
    Columns named with a leading underscore go.

    Without ``weights``, sources follow their size to the power 0.7.  A null
    source is a source of its own.  Sources that ``weights`` leaves out have the
    weight of their rows, compared with the rows of those it names.  Documents
    of a source are taken in the order of a seeded hash of ``key``.
    """
    docs = plain(docs)
    columns = docs.columns
    docs = docs.withColumnRenamed("rank", "_own_rank")  # the ranking below adds that name
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("null"))
    rows = {r["s"]: r["count"] for r in docs.groupBy(name.alias("s")).count().orderBy("s").collect()}
    target = tempered(rows)
    if weights is not None:
        given = {f"={s}" if s is not None else "null": w for s, w in weights.items()}
        given = {s: given[s] for s in rows if given.get(s, 0) > 0}
        each = sum(given.values()) / sum(rows[s] for s in given) if given else 1
        target = {s: given.get(s, each * n) for s, n in rows.items()}
    slots = schedule({s: -(-n // block_rows) for s, n in rows.items()}, target)
    plan = docs.sparkSession.createDataFrame(
        [(s, i // _CHUNK, at[i : i + _CHUNK].tolist()) for s, at in slots.items() for i in range(0, len(at), _CHUNK)],
        "_queue string, _chunk long, _slots array<long>",
    )
    if sum(map(len, slots.values())) <= _BROADCAST:
        plan = F.broadcast(plan)
    buckets = max(64, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranked = hashed_rank(docs.withColumn("_queue", name), ["_queue"], list(key), "mixture", max_groups=len(rows), buckets=buckets)
    block = F.floor(F.col("rank") / block_rows)
    placed = ranked.withColumn("_block", block).withColumn("_chunk", F.floor(F.col("_block") / _CHUNK)).join(plan, ["_queue", "_chunk"])
    return placed.withColumn("_slot", F.get("_slots", (F.col("_block") % _CHUNK).cast("int"))).select(
        *[F.col("_own_rank").alias(c) if c == "rank" else c for c in columns],
        "_slot",
        (F.col("_slot") * block_rows + F.col("rank") % block_rows).alias("_place"),
    )
