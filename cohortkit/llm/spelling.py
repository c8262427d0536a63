"""Groups spelling variants: words that differ by one inserted, deleted or
replaced character, each led to the far more frequent form near it.

Comparing all words with each other is out of the question, and so is shuffling
every word that one edit could make.  Instead each word's edits are tested
against broadcast Bloom filters of the vocabulary, one for each word length;
only those that pass are joined with the vocabulary, which removes the false
ones.  An edit's hash follows from the word's own in one step, so no edited
word is spelled out before it passes.

Deletions and replacements by a later character are enough: the other edits are
the same pairs seen from the other word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.bloom import BlockedFilter, blocked_filter
from cohortkit.llm.common import mixed, stored

# A form has at least so many times the word's count.
RATIO = 10
_TESTED = 1 << 18  # edits tested at once

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def _letters(words: list[str], length: int) -> np.ndarray:
    """The code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), length)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, _BASE, np.uint64)) if length else np.empty(0, np.uint64)


def word_hashes(letters: np.ndarray) -> np.ndarray:
    """A polynomial of the letters, from which those of edited words follow."""
    return (mixed(letters.astype(np.uint64)) * _powers(letters.shape[1])).sum(1, dtype=np.uint64)


def passing_edits(
    letters: np.ndarray, alphabet: np.ndarray, held: BlockedFilter
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edits of words of one length (not empty) that the filter may hold: the word's index,
    the place, and the new letter or 0 for a deletion.  Of equal letters in a
    row only the first is deleted, and letters are replaced by later ones."""
    length = letters.shape[1]
    powers = _powers(length)
    terms = mixed(letters.astype(np.uint64)) * powers
    whole = terms.sum(1, dtype=np.uint64)
    after = whole[:, None] - np.cumsum(terms, axis=1, dtype=np.uint64)
    shorter = whole[:, None] - after - terms + after * _INVERSE
    first = np.ones(letters.shape, bool)
    first[:, 1:] = letters[:, 1:] != letters[:, :-1]
    i, at = np.nonzero(first)
    passed = held.may_hold(length - 1, shorter[i, at])
    found = [(i[passed], at[passed], np.zeros(passed.sum(), np.uint32))]
    # All words and letters of a place together: few words of a batch have one length.
    new_terms = mixed(alphabet.astype(np.uint64)) * powers[:, None]
    for at in range(length):
        later = letters[:, at, None] < alphabet
        edited = (whole - terms[:, at])[:, None] + new_terms[at]
        i, new = np.divmod(np.flatnonzero(later)[held.may_hold(length, edited[later])], len(alphabet))
        found.append((i, np.full(len(i), at), alphabet[new]))
    i, at, letter = map(np.concatenate, zip(*found))
    return i, at, letter


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for every two of the distinct words (word STRING,
    n LONG) that differ by exactly one character inserted, deleted or replaced;
    each two once."""
    sized = words.select("word", F.char_length("word").alias("length"), "n")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_pylist()
            for length, at in _by_length(batch.column(1)):
                letters = _letters([own[i] for i in at], length)
                yield pa.RecordBatch.from_pydict(
                    {"shard": np.full(len(at), length, np.int32), "hash": word_hashes(letters).view(np.int64)}
                )

    # One shard for each length; a script has few letters beside its words.
    held = blocked_filter(stored(sized.drop("n").mapInArrow(hashed, "shard int, hash long"), "word-hashes"))
    letters = sized.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).where("c <> ''").distinct()
    alphabet = np.array(sorted(ord(r["c"]) for r in letters.collect()), np.uint32)
    shared = words.sparkSession.sparkContext.broadcast((held, alphabet))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, alphabet = shared.value
        for batch in batches:
            own = batch.column(0).to_pylist()
            for length, at in _by_length(batch.column(1)):
                step = max(1, _TESTED // max(1, length * len(alphabet)))
                for start in range(0, len(at), step) if length else ():
                    some = at[start : start + step]
                    i, place, letter = passing_edits(_letters([own[k] for k in some], length), alphabet, held)
                    i = some[i]
                    edited = [
                        own[k][:p] + (chr(c) if c else "") + own[k][p + 1 :]
                        for k, p, c in zip(i.tolist(), place.tolist(), letter.tolist())
                    ]
                    word, n = (batch.column(c).take(pa.array(i)) for c in (0, 2))
                    yield pa.RecordBatch.from_arrays([word, n, pa.array(edited, pa.string())], names=["word", "n", "edited"])

    edits = sized.mapInArrow(edit, "word string, n long, edited string")
    others = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    return edits.join(others, F.col("edited") == F.col("other")).select("word", "n", "other", "other_n")


def _by_length(lengths: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.asarray(lengths)
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def spelling_forms(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """For the distinct words of ``counts`` (word STRING, n LONG): ``n_near``,
    how many others are one edit away; ``form``, the most frequent of them (of
    equals the first in code-point order) if it is at least ``ratio`` times as
    frequent, with its count ``form_n``; and ``root``, where following forms from
    word to word ends.

    Rows without a word are left out, the empty word counts as a word, and other columns are ignored.
    """
    words = stored(counts.where("word IS NOT NULL").select("word", F.col("n").cast("long").alias("n")), "words")
    found = stored(near_words(words), "near-words")
    near = found.union(found.select("other", "other_n", "word", "n"))
    # Most near words are too rare to be a form: they are counted, not compared.
    # One without a count is compared, and leaves the word without a form.
    rare = F.coalesce(F.col("other_n") < F.col("n") * ratio, F.lit(False))
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.when(~rare, F.struct((-F.col("other_n")).alias("less"), "other"))).alias("best"),
    )
    formed = F.col("best.less") * -1 >= F.col("n") * ratio
    table = stored(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(formed, F.col("best.other")).alias("form"), F.when(formed, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    # Counts grow by the ratio at each step, which bounds how far a form can lead.
    most = table.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(max(most, 2), ratio)))
    roots = table.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) + 1):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return table.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
