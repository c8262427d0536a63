"""Collocations: phrases of two or three words that occur together far more
often than their parts would by chance.

Sorting all suffixes of a corpus at once to count its phrases needs it in one
place.  Here the suffixes that begin with the same words form a group, and each
group is small enough for a task's memory:

1. Words are counted.  A word's count is the number of suffixes it begins, so
   the counts tell how to cut the suffixes into groups of ``budget``.  A word
   with more than its share is split further by the word that follows.
2. Every group sorts its own suffixes, cut off after three words: the leaves of
   a suffix tree of that depth.  A phrase's count is the total of its leaves.
3. Phrases are scored by their weakest cut into two parts.

Words rarer than ``least`` cannot be in a phrase that occurs ``least`` times; a
Bloom filter of the other words ends suffixes before them.  Equal suffixes of a
stretch of text travel as one with their number, so a passage that much of the
corpus repeats does not weigh on its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.bloom import BlockedFilter, blocked_filter
from cohortkit.llm.common import LOWER, cut_spans, flat_text, hash_spans, mixed, runs, split_words, stored

LEAST = 10
BUDGET = 1_000_000  # suffixes in a group
RUN = 1 << 22

_ENDS = np.zeros(256, bool)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_BLANK = _ENDS.copy()
_BLANK[list(b" \t")] = True
_SUFFIX = np.dtype([("first", "<u8"), ("second", "<u8"), ("third", "<u8"), ("n", "<u4")])


def _words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """For runs of texts (lang, text): the lowered bytes, and each word's start,
    end, text, piece and hash, which differs between languages."""
    data, offsets = flat_text(batch.column(1))
    codes = batch.column(0).dictionary_encode()
    names, name_at = flat_text(codes.dictionary)
    lang = hash_spans(names, name_at[:-1], name_at[1:], seed=1)[np.asarray(codes.indices)]
    for i, j in runs(offsets, RUN):
        own, at = LOWER[data[offsets[i] : offsets[j]]], offsets[i : j + 1] - offsets[i]
        starts, ends, first = split_words(own, at, _BLANK)
        text = np.repeat(np.arange(i, j), np.diff(first))
        piece = np.cumsum(_ENDS[own])[starts] + text if len(starts) else starts
        yield own, starts, ends, text, piece, mixed(hash_spans(own, starts, ends) ^ lang[text])


def word_counts(docs: DataFrame) -> DataFrame:
    """(hash, lang, word, n) of texts (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, starts, ends, text, _, hashes in _words(batch):
                _, at, n = np.unique(hashes, return_index=True, return_counts=True)
                lang = batch.column(0).take(pa.array(text[at]))
                columns = [pa.array(hashes[at].view(np.int64)), lang, cut_spans(data, starts[at], ends[at]), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["hash", "lang", "word", "n"])

    found = docs.mapInArrow(count, "hash long, lang string, word string, n long")
    return found.groupBy("hash", "lang", "word").agg(F.sum("n").alias("n"))


def _packed_suffixes(docs: DataFrame, known: BlockedFilter, split: np.ndarray, groups: int) -> DataFrame:
    """(part, suffixes): the suffixes of each run of text by group, as bytes."""
    shared = docs.sparkSession.sparkContext.broadcast((known, split))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, split = shared.value
        for batch in batches:
            for *_, piece, hashes in _words(batch):
                different, which = np.unique(hashes, return_inverse=True)
                hashes[~known.may_hold(0, different)[which]] = 0
                out = np.zeros(len(hashes), _SUFFIX)
                out["first"], out["n"] = hashes, 1
                out["second"][:-1] = np.where(piece[1:] == piece[:-1], hashes[1:], 0)
                out["third"][:-2] = np.where(piece[2:] == piece[:-2], hashes[2:], 0)
                out = out[(out["first"] != 0) & (out["second"] != 0)]
                first, second = out["first"], out["second"]
                part = np.where(np.isin(first, split), mixed(first ^ mixed(second)), first) % np.uint64(groups)
                order = np.lexsort((mixed(second ^ mixed(out["third"])), first, part))
                out, part = _merged(out[order]), part[order][_fresh(out[order])]
                edges = np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1)))
                # Column by column, so that repeated values compress.
                packed = [b"".join(s[c].tobytes() for c in _SUFFIX.names) for s in np.split(out, edges[1:])] if len(out) else []
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.array(part[edges].astype(np.int32)), "suffixes": pa.array(packed, pa.binary())}
                )

    return docs.mapInArrow(suffixes, "part int, suffixes binary")


def _fresh(rows: np.ndarray) -> np.ndarray:
    """Whether each of the sorted suffixes differs from the one before."""
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows["first"][1:] != rows["first"][:-1]) | (rows["second"][1:] != rows["second"][:-1])
    fresh[1:] |= rows["third"][1:] != rows["third"][:-1]
    return fresh


def _merged(rows: np.ndarray) -> np.ndarray:
    """Equal neighbours among sorted suffixes as one, with their total."""
    edges = np.flatnonzero(_fresh(rows))
    out = rows[edges]
    if len(out):
        out["n"] = np.add.reduceat(rows["n"], edges)
    return out


def _unpacked(packed: bytes) -> np.ndarray:
    out = np.empty(len(packed) // _SUFFIX.itemsize, _SUFFIX)
    at = 0
    for name in _SUFFIX.names:
        kind = _SUFFIX[name]
        out[name] = np.frombuffer(packed, kind, len(out), at)
        at += kind.itemsize * len(out)
    return out


def subtree_counts(leaves: np.ndarray, least: int) -> list[np.ndarray]:
    """Phrases (first, second, third or 0, count) of a group's merged leaves, in
    order of their words, that occur at least ``least`` times."""
    if not len(leaves):
        return [np.empty(0, np.uint64)] * 3 + [np.empty(0, np.int64)]
    n = leaves["n"].astype(np.int64)
    edge = np.ones(len(leaves), bool)
    edge[1:] = (leaves["first"][1:] != leaves["first"][:-1]) | (leaves["second"][1:] != leaves["second"][:-1])
    edges = np.flatnonzero(edge)
    totals = np.add.reduceat(n, edges)
    pairs, triples = edges[totals >= least], np.flatnonzero((n >= least) & (leaves["third"] != 0))
    both = np.concatenate([pairs, triples])
    third = np.concatenate([np.zeros(len(pairs), np.uint64), leaves["third"][triples]])
    return [leaves["first"][both], leaves["second"][both], third, np.concatenate([totals[totals >= least], n[triples]])]


def phrase_counts(docs: DataFrame, words: DataFrame, least: int, budget: int) -> DataFrame:
    """(first, second, third, n): hashes of the words of every phrase of texts
    (lang, text) that occurs at least ``least`` times; ``third`` is NULL for two
    words.  ``words`` holds the words that frequent."""
    total = words.agg(F.sum("n")).first()[0] or 0
    groups = -(-total // budget) or 1
    # At most one word in 8 / budget of all is split, so the list is short.
    split = [r["hash"] for r in words.where(F.col("n") > budget // 8).select("hash").collect()]
    known = blocked_filter(words.select(F.lit(0).alias("shard"), "hash"))
    packed = _packed_suffixes(docs, known, np.array(split, np.int64).view(np.uint64), groups)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []

        def joined() -> np.ndarray:
            rows = np.concatenate(held)
            return _merged(rows[np.lexsort((rows["third"], rows["second"], rows["first"]))])

        def solved() -> pa.RecordBatch:
            columns = subtree_counts(joined(), least)
            return pa.RecordBatch.from_arrays(
                [pa.array(c.view(np.int64)) for c in columns], names=["first", "second", "third", "n"]
            )

        for batch in batches:
            for p, suffixes in zip(batch.column(0).to_pylist(), batch.column(1)):
                if p != part and held:
                    yield solved()
                    held = []
                part = p
                held.append(_unpacked(suffixes.as_buffer()))
                if sum(map(len, held)) > 4 * budget:
                    held = [joined()]
        if held:
            yield solved()

    dealt = packed.repartition(groups, "part").sortWithinPartitions("part")
    counted = dealt.mapInArrow(count, "first long, second long, third long, n long")
    return counted.withColumn("third", F.nullif("third", F.lit(0)))


def collocations(
    docs: DataFrame, lang: str = "lang", text: str = "text", least: int = LEAST, top: int = 2000, budget: int = BUDGET
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a (its count),
    l and r (those of the two parts of its weakest cut), n (all words of the
    language) and score, 1,000,000 a a / (l r) rounded down.

    Texts are lowered (A-Z) and cut into pieces at punctuation and line ends;
    phrases do not cross them.  A phrase goes when a longer one holds it and
    has at least half its count.  A null text is empty, a null language ``und``.
    Rows count as often as they occur; other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    every = stored(word_counts(docs), "words")
    sizes = every.groupBy("lang").agg(F.sum("n").alias("n"))
    words = stored(every.where(F.col("n") >= least), "words")
    counts = stored(phrase_counts(docs, words, least, budget), "phrases")
    pairs = counts.where("third IS NULL").select("first", "second", "n")
    triples = counts.where("third IS NOT NULL")

    def named(rows: DataFrame, column: str, with_lang: bool = False) -> DataFrame:
        own = [F.col("hash").alias(column), F.col("word").alias(f"{column}_word"), F.col("n").alias(f"{column}_n")]
        return rows.join(words.select(*own, *(["lang"] if with_lang else [])), column)

    def pair(first: str, second: str, name: str) -> DataFrame:
        return pairs.select(F.col("first").alias(first), F.col("second").alias(second), F.col("n").alias(name))

    def score(left: str, right: str) -> str:
        # Products may have over 18 digits; the quotient never exceeds a million.
        a, l, r = (f"CAST({c} AS DECIMAL(15, 0))" for c in ("a", left, right))
        return f"1000000 * {a} * {a} div ({l} * {r})"

    longer = triples.select("first", "second", "n").unionByName(
        triples.select(F.col("second").alias("first"), F.col("third").alias("second"), "n")
    ).groupBy("first", "second").agg(F.max("n").alias("longest"))
    two = named(named(pairs.withColumnRenamed("n", "a"), "first", True), "second").join(longer, ["first", "second"], "left")
    two = two.where("longest IS NULL OR 2 * longest < a").selectExpr(
        "lang", "concat_ws(' ', first_word, second_word) AS phrase", "a",
        f"struct({score('first_n', 'second_n')} AS score, 1 AS k, first_n AS l, second_n AS r) AS cut",
    )
    three = triples.withColumnRenamed("n", "a").join(pair("first", "second", "left_n"), ["first", "second"])
    three = named(named(named(three.join(pair("second", "third", "right_n"), ["second", "third"]), "first", True), "second"), "third")
    three = three.selectExpr(
        "lang", "concat_ws(' ', first_word, second_word, third_word) AS phrase", "a",
        f"least(struct({score('first_n', 'right_n')} AS score, 1 AS k, first_n AS l, right_n AS r), "
        f"struct({score('left_n', 'third_n')} AS score, 2 AS k, left_n AS l, third_n AS r)) AS cut",
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = two.unionByName(three).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(F.broadcast(sizes), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
