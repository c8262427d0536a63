"""What vector searches share: clean vectors, copies as one, blocks of work.

Equal vectors are searched once: a class of copies is known by its smallest
ids, which is all that a top-k list can show of it.  Queries and candidates
meet in blocks of bounded size, each of which returns a short list per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.common import stored

POINT_ROWS = 8192
QUERY_ROWS = 4096

# Search in one block: (queries, candidates, candidates' smallest ids, depth)
# to (query position, candidate position, score) of the best of each query.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def clean_vectors(table: DataFrame, key: str, vector: str, usable: Callable[[Column], Column]) -> DataFrame:
    """``id, v``: one row per non-null key whose vector is not null, holds only
    finite numbers and is ``usable``.  A repeated key keeps its smallest."""
    v = F.col("v")
    whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    rows = rows.where("id is not null and size(v) > 0").where(whole).where(usable(v))
    return rows.groupBy("id").agg(F.min("v").alias("v"))


def copies_as_one(rows: DataFrame, depth: int) -> DataFrame:
    """``first, ids, v``: each distinct vector with its ``depth`` smallest ids."""
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    return (
        rows.withColumn("_n", place)
        .where(F.col("_n") <= depth)
        .groupBy("v")
        .agg(F.min("id").alias("first"), F.sort_array(F.collect_list("id")).alias("ids"))
    )


def search_blocks(points: DataFrame, queries: DataFrame, search: Search, depth: int) -> DataFrame:
    """``query, first, ids, score``: the best ``depth`` candidates of each query
    in each block.  ``points`` (bucket, first, ids, v) meet the ``queries``
    (bucket, first, v) of their bucket; large buckets are split on both sides.
    The number of buckets must be fixed by the caller."""
    sizes = (
        points.groupBy("bucket")
        .agg(F.ceil(F.count("*") / POINT_ROWS).alias("p_blocks"))
        .join(queries.groupBy("bucket").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("q_blocks")), "bucket")
    )
    sizes = F.broadcast(stored(sizes, "sizes"))

    def dealt(side: DataFrame, own: str, other: str, ids: Column) -> DataFrame:
        block = F.pmod(F.xxhash64("first"), F.col(f"{own}_blocks")).alias(own)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)).alias(other)
        return side.join(sizes, "bucket").select("bucket", block, every, "first", ids.alias("ids"), "v")

    no_ids = F.lit(None).cast("array<long>")
    both = dealt(points, "p", "q", F.col("ids")).unionByName(dealt(queries, "q", "p", no_ids))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        asked = rows["ids"].isna().to_numpy()
        first, ids = rows["first"].to_numpy(), rows["ids"].to_numpy()
        if asked.all() or not asked.any():
            return pd.DataFrame({"query": [], "first": [], "ids": [], "score": []})
        vectors = rows["v"].to_numpy()
        width = {len(v) for v in vectors}
        out = []
        for n in width:  # vectors of another length have no score together
            same = np.fromiter((len(v) == n for v in vectors), bool, len(vectors))
            q, p = np.flatnonzero(asked & same), np.flatnonzero(~asked & same)
            if len(q) and len(p):
                i, j, score = search(np.stack(vectors[q]), np.stack(vectors[p]), first[p], depth)
                out.append(pd.DataFrame({"query": first[q[i]], "first": first[p[j]], "ids": ids[p[j]], "score": score}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "first": [], "ids": [], "score": []})

    return both.groupBy("bucket", "p", "q").applyInPandas(run, "query long, first long, ids array<long>, score double")


def best_rows(found: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` best candidates for each row of
    ``queries`` (id, query: the class it belongs to), without itself; equal
    scores go to the smaller id."""
    once = found.groupBy("query", "first").agg(F.max("score").alias("score"), F.min("ids").alias("ids"))
    listed = once.select("query", "score", F.explode("ids").alias("other"))
    order = [F.desc("score"), F.asc("other")]
    listed = listed.withColumn("_n", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
    named = queries.withColumnRenamed("id", "query_id").join(listed.where(F.col("_n") <= k + 1), "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return (
        named.where("other <> query_id")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("other").alias("id"), "score")
    )


def top_of_rows(scores: np.ndarray, first: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``depth`` largest scores of every row, equal ones by smaller
    ``first``."""
    n, m = scores.shape
    keep = min(depth, m)
    least = -np.partition(-scores, keep - 1, axis=1)[:, keep - 1]
    i, j = np.nonzero(scores >= least[:, None])
    order = np.lexsort((first[j], -scores[i, j], i))
    i, j = i[order], j[order]
    place = np.arange(len(i)) - np.searchsorted(i, i)
    chosen = place < keep
    return i[chosen], j[chosen], scores[i, j][chosen]
