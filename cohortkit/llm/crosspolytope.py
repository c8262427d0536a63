"""Approximate nearest neighbours by cross-polytope hashing.

A hash table turns each unit vector by a fast pseudo-random rotation, three
rounds of random signs and a Hadamard transform, and files it under the signed
axis it then lies closest to.  A query looks into the buckets of its few
closest axes in every table; what it meets there is ranked by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import stored
from cohortkit.llm.vectors import best_rows, clean_vectors, copies_as_one, search_blocks, top_of_rows

TABLES = 12
PROBES = 8


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of every row, scaled to keep lengths; the
    number of columns is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(n, -1, 2, half)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], 2).reshape(n, width)
        half *= 2
    return x / np.sqrt(width)


def closest_axes(x: np.ndarray, table: int, count: int, seed: int = 11) -> np.ndarray:
    """The ``count`` signed axes closest to each row of ``x`` after the
    rotation of one table, nearest first.  Axis a points up, a + width down."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    turned = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    signs = np.random.default_rng([seed, table, width]).choice([-1.0, 1.0], (3, width))
    for flip in signs:
        turned = hadamard(turned * flip)
    return np.argsort(-np.concatenate([turned, -turned], 1), axis=1, kind="stable")[:, :count]


def _filed(vectors: DataFrame, tables: int, probes: int | None) -> DataFrame:
    """Every row once per table and probed axis, with its ``bucket``; all axes
    of the first table when ``probes`` is None."""
    schema = f"{', '.join(f'{c} {t}' for c, t in vectors.dtypes)}, buckets array<long>"

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            buckets = np.empty(len(batch), object)
            widths = batch["v"].map(len).to_numpy()
            for n in np.unique(widths):
                at = np.flatnonzero(widths == n)
                x = np.stack(batch["v"].to_numpy()[at])
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                span = 4 * n  # more than twice the padded width
                axes = [t * span + closest_axes(x, t, probes or span) for t in range(tables if probes else 1)]
                for i, row in zip(at, np.concatenate(axes, 1)):
                    buckets[i] = row
            yield batch.assign(buckets=buckets)

    return vectors.mapInPandas(file, schema).withColumn("bucket", F.explode("buckets")).drop("buckets")


def largest_cosines(queries: np.ndarray, points: np.ndarray, first: np.ndarray, depth: int):
    lengths = np.linalg.norm(queries, axis=1)[:, None] * np.linalg.norm(points, axis=1)
    return top_of_rows(queries @ points.T / lengths, first, depth)


def near_neighbours(
    table: DataFrame,
    is_query,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    tables: int = TABLES,
    probes: int = PROBES,
) -> DataFrame:
    """``query_id, rank, id, score``: for each row with ``is_query(key
    column)``, the ``k`` nearest other rows found, by cosine, nearest first.

    Equal scores go to the smaller id.  Vectors that are null, empty or zero,
    or hold null or non-finite components, take no part; of rows with the same
    key one counts.  A query that meets fewer than ``k`` others in its buckets
    is compared with every row.
    """
    rows = clean_vectors(table, key, vector, lambda v: F.exists(v, lambda x: x != 0))
    rows = stored(rows, "vectors")
    classes = stored(copies_as_one(rows, k + 1), "classes")
    asked = rows.where(is_query(F.col("id")))
    asked_once = stored(asked.groupBy("v").agg(F.min("id").alias("first")), "queries")
    filed = stored(_filed(classes, tables, 1), "filed")
    found = stored(search_blocks(filed, _filed(asked_once, tables, probes), largest_cosines, k + 1), "found")
    met = found.groupBy("query", "first").agg(F.max(F.size("ids")).alias("n")).groupBy("query").agg(F.sum("n").alias("n"))
    short = asked_once.join(met.where(F.col("n") > k), F.col("first") == F.col("query"), "left_anti")
    first_table = filed.where(F.col("bucket") < 4 * F.size("v"))
    everywhere = search_blocks(first_table, _filed(short, 1, None), largest_cosines, k + 1)
    queries = asked.join(asked_once, "v").select("id", F.col("first").alias("query"))
    return best_rows(found.unionByName(everywhere), queries, k)
