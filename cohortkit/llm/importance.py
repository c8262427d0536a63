"""Quality selection by importance resampling.

Two generative models give the probability of hashed word n-grams: one learnt
from target text (documents labelled good), one from all raw text.  A
document's log-ratio is the sum, over its n-grams, of the log of target
probability over raw probability.  A Gumbel-perturbed top-k of the log-ratios
draws k documents without replacement, each with a chance that follows its
importance weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import LOWER, flat_text, from_text, hash_spans, mixed, plain, runs, split_words, stored

# Hash buckets of single words, and again of word pairs: in one table the many
# pairs would drown the words that tell.
BUCKETS = 10_000
# Labelled documents that the target model and the kept share are learnt from.
LABELLED = 20_000
# N-grams of raw text that the target model of each table starts from.
PRIOR = 5 * BUCKETS
# Bad documents that it may cost to keep one more good one.
COST = 5


def _teaches(key: str) -> Column:
    """Half of the labelled documents teach the target model; the rest, which
    it has not seen, fix the kept share."""
    return F.xxhash64(F.lit("teach"), key) % 2 == 0
_NEXT = np.uint64(0x9E3779B97F4A7C15)


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair of each text, and the text's
    position in the batch."""
    data = LOWER[data]
    starts, ends, first = split_words(data, offsets)
    words = hash_spans(data, starts, ends)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    same = owner[1:] == owner[:-1]
    pairs = mixed(words[:-1] * _NEXT + words[1:])[same]
    grams = np.concatenate([words % np.uint64(BUCKETS), pairs % np.uint64(BUCKETS) + np.uint64(BUCKETS)])
    return grams.astype(np.int64), np.concatenate([owner, owner[1:][same]])


def _bucket_counts(docs: DataFrame, text: str) -> pd.DataFrame:
    """Counts of each bucket in target text and in all text: a fixed number of
    rows, summed per task before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 2 * BUCKETS), np.int64)
        for batch in batches:
            data, offsets = flat_text(batch.column(0))
            target = np.asarray(batch.column(1).fill_null(False))
            for i, j in runs(offsets):
                grams, owner = _ngrams(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                totals[0] += np.bincount(grams[target[i:j][owner]], minlength=2 * BUCKETS)
                totals[1] += np.bincount(grams, minlength=2 * BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(2 * BUCKETS), "target": totals[0], "raw": totals[1]})

    counted = docs.select(text, "_target").mapInArrow(count, "bucket long, target long, raw long")
    return counted.groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).toPandas()


def _with_log_ratio(docs: DataFrame, text: str, weights: np.ndarray) -> DataFrame:
    def score(texts: pa.Array) -> list[np.ndarray]:
        data, offsets = flat_text(texts)
        scores = [np.empty(0)]
        for i, j in runs(offsets):
            grams, owner = _ngrams(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            scores.append(np.bincount(owner, weights[grams], minlength=j - i))
        return [np.concatenate(scores)]

    return from_text(docs, text, "_log_ratio double", score)


def gumbel(seed: int, *key: str) -> Column:
    """Standard Gumbel noise fixed by the seed and the row's values, so a
    recomputed task draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def top_k_bound(keys: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a DOUBLE column, found by narrowing a
    histogram: each pass sends a fixed number of counts to the driver."""
    low, high, total = keys.agg(F.min(column), F.max(column), F.count(column)).first()
    if k >= total:
        return float("-inf")
    above = 0
    while low < high:
        width = (high - low) / 4096
        cell = F.least(F.floor((F.col(column) - low) / width), F.lit(4095)) if width > 0 else F.lit(0)
        inside = keys.where(F.col(column).between(low, high)).groupBy(cell.alias("cell"))
        rows = inside.agg(F.count("*").alias("n"), F.min(column).alias("a"), F.max(column).alias("b")).collect()
        for row in sorted(rows, key=lambda r: -r["cell"]):
            if above + row["n"] >= k:
                low, high = row["a"], row["b"]
                break
            above += row["n"]
        if len(rows) == 1:
            break
    return low


def _kept_share(scores: np.ndarray, good: np.ndarray) -> float:
    """The log-ratio that best parts good from bad labelled documents, where
    losing a good one weighs as much as keeping ``COST`` bad ones."""
    order = np.argsort(scores, kind="stable")
    lost, caught = np.cumsum(good[order]), np.cumsum(~good[order])
    gain = caught / COST - lost
    best = int(gain.argmax())
    return float(scores[order[best]]) if gain[best] > 0 else float("-inf")



def resampled(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", labelled: int = LABELLED, seed: int = 7
) -> DataFrame:
    """All columns of ``docs`` with ``_log_ratio`` (DOUBLE), ``_draw`` (the
    log-ratio plus Gumbel noise) and ``_kept`` (BOOLEAN).  Columns named with a leading underscore go.

    ``labels`` holds ``key`` and ``good`` (BOOLEAN); at most ``labelled`` of
    its rows, in hash order, are used.  Half teach the target model, half fix
    k: as many documents are drawn as score above the log-ratio that best
    parts the labelled good from the labelled bad.  Ties with the k-th draw are kept.
    Without labels there is nothing to compare with, and all documents stay.
    A null text is empty; an empty text has log-ratio 0.
    """
    docs = plain(docs)
    known = (
        labels.where(F.col("good").isNotNull() & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_label_key"))
        .agg(F.min("good").alias("_good"))
        .orderBy(F.xxhash64("_label_key"), "_label_key")
        .limit(labelled)
    )
    known = F.broadcast(known.cache())
    marked = docs.join(known, docs[key] == known["_label_key"], "left").withColumn("_target", F.col("_good") & _teaches(key))
    counts = _bucket_counts(marked, text)
    weights = np.zeros(2 * BUCKETS)
    if counts["target"].sum():
        counts = counts.sort_values("bucket")
        # A row for words, a row for pairs.
        target, raw = (counts[c].to_numpy(float).reshape(2, BUCKETS) for c in ("target", "raw"))
        raw = (raw + 0.5) / (raw + 0.5).sum(1, keepdims=True)
        # The target model leans on the raw one where it has seen little text.
        model = (target + PRIOR * raw) / (target.sum(1, keepdims=True) + PRIOR)
        weights = np.log(model / raw).ravel()
    scored = _with_log_ratio(marked.drop("_target", "_label_key"), text, weights)
    scored = scored.withColumn("_draw", F.col("_log_ratio") + gumbel(seed, key, text))
    # The bound needs the scores alone; texts are scored again on their way out.
    scores = stored(scored.select(F.col(key), "_log_ratio", "_draw", "_good"), "scores")
    sample = scores.where(F.col("_good").isNotNull() & ~_teaches(key)).select("_log_ratio", "_good").limit(4 * labelled).toPandas()
    least = _kept_share(sample["_log_ratio"].to_numpy(float), sample["_good"].to_numpy(bool)) if len(sample) else None
    if least is None or not weights.any():
        return scored.withColumn("_kept", F.lit(True)).drop("_good")
    k = scores.where(F.col("_log_ratio") > least).count()
    bound = top_k_bound(scores, "_draw", k)
    return scored.withColumn("_kept", F.col("_draw") >= bound).drop("_good")
