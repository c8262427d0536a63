"""Word n-gram language model in a compact trie, learnt and queried by Spark.

The first level holds every word of the training text with its count; the
second holds, below each word, the words that followed it; the third holds,
below each pair, the words that followed the pair.  Ascending Elias-Fano
sequences keep the word hashes, the pointers from a context to its followers and
the followers relative to their context; discounted probabilities take one
byte, and what a pair leaves to shorter contexts is a number in a list of
amounts.  What follows a pair also follows the pair's second word, so the third
level names a word by its rank among that word's followers, a small number.
Each level lies in files under the shared folder that tasks map into memory, so
neither the driver nor a task ever holds the model.  The number of files follows
the size of the training text: each is merged in one task.

A word w after the context c has the probability
max(n(cw) - D, 0) / n(c) + D f(c) / n(c) p(w), where n(c) counts what follows c,
f(c) counts it once per different word, and p(w) is the probability of w after
the context without its first word.  Without any context it is the smoothed word
share (n(w) + 1/2) / (N + (V + 1) / 2).  A context that the training text lacks
is left out, and no context reaches back over the start of a text.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row

from cohortkit.llm.common import LOWER, flat_text, from_text, hash_spans, mixed, plain, runs, split_words
from cohortkit.llm.eliasfano import EliasFano, encode
from cohortkit.session import run_dir

DISCOUNT = 0.75
# The end of a text, as a word; it is also the context of a text's first word.
END = np.uint64(0xE9D0F0C5B1A29374)
# Occurrences of a context for which its followers are dealt over one more file.
_SPREAD = 1 << 17
_HASH_BITS = 60
# Training words for which the deeper levels have one more file.
_FILE_WORDS = 1 << 21
# Counted keys that are summed at once, at least.
_LEAST_SUM = 1 << 19
# Bytes of text whose words are looked up together: every lookup visits all files.
_RUN = 1 << 22
# Log-10 probabilities from 0 down are kept in steps of this size.
_STEP = 1 / 28
_CHANCE = 10 ** (-_STEP * np.arange(1 << 8))


def _write(uri: str, parts: dict[str, np.ndarray]) -> None:
    """Parts as one file that can be mapped; a repeated task replaces it whole."""
    store, path = fs.FileSystem.from_uri(uri)
    names = list(parts)
    columns = [pa.array([parts[n].tobytes()], pa.large_binary()) for n in names]
    kinds = {n: str(parts[n].dtype) for n in names}
    batch = pa.RecordBatch.from_arrays(columns, schema=pa.schema([(n, pa.large_binary()) for n in names], metadata=kinds))
    own = f"{path}.{TaskContext.get().taskAttemptId()}"
    with store.open_output_stream(own) as out, pa.ipc.new_file(out, batch.schema) as file:
        file.write_batch(batch)
    store.move(own, path)


def _mapped(uri: str) -> dict[str, np.ndarray]:
    """The parts of a file, mapped; a remote file is copied to a nameless local
    one first."""
    store, path = fs.FileSystem.from_uri(uri)
    if isinstance(store, fs.LocalFileSystem):
        source = pa.memory_map(path)
    else:
        with tempfile.NamedTemporaryFile() as copy:
            with store.open_input_stream(path) as remote:
                while chunk := remote.read(1 << 24):
                    copy.write(chunk)
            copy.flush()
            source = pa.memory_map(copy.name)
    batch = pa.ipc.open_file(source).get_batch(0)
    kinds = {k.decode(): v.decode() for k, v in batch.schema.metadata.items()}

    def part(name: str) -> np.ndarray:
        # Taking the value itself, batch.column(name)[0], would copy it.
        _, offsets, data = batch.column(name).buffers()
        return np.frombuffer(data, np.uint8)[slice(*np.frombuffer(offsets, np.int64)[:2])].view(kinds[name])

    return {n: part(n) for n in batch.schema.names}


def _prefixed(name: str, parts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {f"{name}_{k}": v for k, v in parts.items()}


def _sequence(parts: dict[str, np.ndarray], name: str) -> EliasFano:
    return EliasFano({k: parts[f"{name}_{k}"] for k in ("shape", "low", "high", "rank", "zeros", "listed")})


def _ordered(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys below 2 ** ``bits`` in ascending order, and where each stood.  Numpy
    sorts values far quicker than it finds their order, so each key is sorted with
    its place in the lowest bits."""
    own = len(keys).bit_length()
    less = np.uint64(max(0, bits + own - 64))
    order = np.sort(keys >> less << np.uint64(own) | np.arange(len(keys), dtype=np.uint64))
    order = (order & np.uint64((1 << own) - 1)).view(np.int64)
    ascending = keys[order]
    if less and (ascending[1:] < ascending[:-1]).any():  # some keys differ in their lowest bits only
        order = np.argsort(keys)
        ascending = keys[order]
    return ascending, order


def _distinct(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every key once, ascending; how often it occurs; and which of them each key is."""
    ascending, order = _ordered(keys, bits)
    new = np.ones(len(keys), bool)
    new[1:] = ascending[1:] != ascending[:-1]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    start = np.flatnonzero(new)
    return ascending[start], np.diff(start, append=len(keys)), which


def _planes(values: np.ndarray) -> bytes:
    """The lowest byte of every value, then the next ones: ascending values
    compress far better that way."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(raw: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0]


def _by_file(file: np.ndarray) -> np.ndarray:
    """The order by file that keeps the order within each."""
    return np.argsort(file.astype(np.uint16) if file.max(initial=0) < 1 << 16 else file, kind="stable")


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts, each text closed by ``END``, and
    the index of each text's first word (one more closes the last)."""
    data = LOWER[data]
    starts, ends, first = split_words(data, offsets)
    hashes = hash_spans(data, starts, ends) >> np.uint64(64 - _HASH_BITS)
    first = first + np.arange(len(first))
    out = np.full(first[-1], END >> np.uint64(64 - _HASH_BITS))
    inner = np.ones(len(out), bool)
    inner[first[1:] - 1] = False
    out[inner] = hashes
    return out, first


@dataclass(frozen=True)
class NgramModel:
    """Where the levels lie and what the whole training text counts."""

    folder: str
    shards: int  # files of the first level
    files: int  # files of each deeper level
    offsets: tuple[int, ...]  # id of the first word in each file of the first level
    tokens: int
    # Files that the deeper levels have; one that would be empty is not written.
    pairs: frozenset[int] = frozenset()
    triples: frozenset[int] = frozenset()

    @property
    def words(self) -> int:
        return self.offsets[-1]

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id (-1 if unknown) and count of each of the ascending hashes."""
        ids, counts = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        edges = np.searchsorted(_word_shard(hashes, self.shards), np.arange(self.shards + 1))
        for s in np.flatnonzero(np.diff(edges)):
            if self.offsets[s] == self.offsets[s + 1]:
                continue
            level, count = _first_level(self.folder, int(s))
            at = level.find(hashes[edges[s] : edges[s + 1]])
            known = at >= 0
            ids[edges[s] : edges[s + 1]][known] = at[known] + self.offsets[s]
            counts[edges[s] : edges[s + 1]][known] = count[at[known]]
        return ids, counts

    def share(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.tokens + 0.5 * (self.words + 1))


def _word_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Files of the first level hold ranges of hashes, in order."""
    return ((hashes >> np.uint64(_HASH_BITS - 30)) * np.uint64(shards) >> np.uint64(30)).astype(np.int64)


def _pair_shard(context: np.ndarray, count: np.ndarray, part: np.ndarray, shards: int) -> np.ndarray:
    """The followers of a very frequent context are dealt over several files."""
    key = context.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + (part % (1 + count // _SPREAD)).astype(np.uint64)
    return (mixed(key) % np.uint64(shards)).astype(np.int64)


@lru_cache(maxsize=1)
def _opened(folder: str) -> dict[str, tuple]:
    """What is open of one model.  Workers outlive a model, so the files of an
    earlier one are let go."""
    return {}


def _level(folder: str, file: str, sequences: tuple[str, ...], *values: str) -> tuple:
    files = _opened(folder)
    if file not in files:
        parts = _mapped(f"{folder}/{file}")
        files[file] = *(_sequence(parts, name) for name in sequences), *(parts[name] for name in values)
    return files[file]


def _first_level(folder: str, shard: int) -> tuple[EliasFano, np.ndarray]:
    return _level(folder, f"words-{shard}", ("hash",), "count")


def _second_level(folder: str, shard: int) -> tuple[EliasFano, EliasFano, EliasFano, np.ndarray]:
    return _level(folder, f"pairs-{shard}", ("context", "pointer", "follower"), "code")


def _third_level(folder: str, shard: int) -> tuple[EliasFano, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return _level(folder, f"triples-{shard}", ("follower",), "code", "left", "amounts", "ranks")


def _codes(share: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log10(share) / _STEP), 0, 255).astype(np.uint8)


def _counted(
    docs: DataFrame,
    text: str,
    keys: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
    finish: Callable[[int, np.ndarray, np.ndarray], tuple[int, int]],
    shards: int,
) -> list[tuple[int, int, int]]:
    """Counts keys over all texts and hands each file's, ascending, to
    ``finish``; returns (file, *what it gives back).  ``keys`` turns the words
    of a run of texts into (file, key, count) with every key once, in order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_text(batch.column(0))
            for i, j in runs(offsets, _RUN):
                shard, key, n = keys(*words_of(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]))
                key, n = key.astype("<u8"), n.astype("<u4")
                edges = np.searchsorted(shard, np.arange(shards + 1))
                full = np.flatnonzero(np.diff(edges))
                cut = [slice(edges[s], edges[s + 1]) for s in full]
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": full, "keys": pa.array([_planes(key[c]) for c in cut], pa.binary()),
                        "counts": pa.array([_planes(n[c]) for c in cut], pa.binary()),
                    }
                )

    def merge(rows: Iterator[Row]) -> Iterator[tuple[int, int, int]]:
        """Rows come in the order of their file."""
        for shard, own in groupby(rows, itemgetter(0)):
            key, n = np.empty(0, np.uint64), np.empty(0, np.int64)
            held, waiting = [], 0
            for _, keys, counts in own:
                held.append((_from_planes(keys, "<u8"), _from_planes(counts, "<u4")))
                waiting += len(held[-1][0])
                # Summing no sooner keeps the work in proportion to the rows.
                if waiting > max(_LEAST_SUM, len(key) // 2):
                    key, n = _summed(*map(np.concatenate, zip((key, n), *held)))
                    held, waiting = [], 0
            if held:
                key, n = _summed(*map(np.concatenate, zip((key, n), *held)))
                held = []
            yield shard, *finish(shard, key, n)

    parts = docs.select(text).mapInArrow(count, "shard long, keys binary, counts binary")
    # More partitions than files, so that few tasks get several files.
    dealt = parts.repartition(4 * shards, "shard").sortWithinPartitions("shard")
    # Rows are large; an Arrow batch would hold thousands of them at once.
    return dealt.rdd.mapPartitions(merge).collect()


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every key once, ascending, with its total."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


class _Pairs(NamedTuple):
    """The different words of a run of texts, ascending, and its different pairs of
    a context and a word, which are given by their places among the words."""

    ids: np.ndarray  # of each different word; -1 if unknown
    counts: np.ndarray
    word_of: np.ndarray  # which word stands at each place of the texts
    context: np.ndarray  # of each different pair, ascending
    word: np.ndarray
    times: np.ndarray  # how often the pair occurs
    pair_of: np.ndarray  # which pair ends at each place of the texts


def _pairs(model: NgramModel, hashes: np.ndarray, first: np.ndarray) -> _Pairs:
    """The context of a word is the word before it, or the end mark before a
    text's first word."""
    distinct, _, word_of = _distinct(hashes, _HASH_BITS)
    ids, counts = model.lookup(distinct)
    context = np.roll(word_of, 1)
    context[first[:-1]] = word_of[-1]  # every text closes with the end mark
    bits = len(distinct).bit_length()
    pair, times, pair_of = _distinct((context << bits | word_of).view(np.uint64), 2 * bits)
    pair = pair.view(np.int64)
    return _Pairs(ids, counts, word_of, pair >> bits, pair & ((1 << bits) - 1), times, pair_of)


def learnt(docs: DataFrame, text: str = "text") -> NgramModel:
    """The model of all texts of ``docs``.  A null text is an empty one, whose
    only word is its end.  No words are left out, however rare."""
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    least = min(partitions, spark.sparkContext.defaultParallelism)
    # Texts repeat most of their words, so the first level needs few files.
    shards = max(least, partitions // 8)
    folder = run_dir(spark, "ngrams")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def words(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        key, n = np.unique(hashes, return_counts=True)
        return _word_shard(key, shards), key, n

    def write_words(shard: int, key: np.ndarray, n: np.ndarray) -> tuple[int, int]:
        kind = np.uint32 if n.max() < 1 << 32 else np.int64
        _write(f"{folder}/words-{shard}", _prefixed("hash", encode(key, 1 << _HASH_BITS)) | {"count": n.astype(kind)})
        return len(key), int(n.sum())

    sizes = np.zeros(shards + 1, np.int64)
    tokens = 0
    for shard, size, total in _counted(docs, text, words, write_words, shards):
        sizes[shard + 1] = size
        tokens += total
    files = max(least, -(-tokens // _FILE_WORDS))
    model = NgramModel(folder, shards, files, tuple(np.cumsum(sizes).tolist()), tokens)
    if model.words >= 1 << 32:
        raise ValueError("more than 4 billion different words")

    def pairs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = _pairs(model, hashes, first)
        context, word = found.ids[found.context], found.ids[found.word]
        shard = _pair_shard(context, found.counts[found.context], word, files)
        order = _by_file(shard)
        return shard[order], (context << 32 | word)[order], found.times[order]

    def write_pairs(shard: int, key: np.ndarray, n: np.ndarray) -> tuple[int, int]:
        context, follower = (key >> np.uint64(32)).astype(np.int64), (key & np.uint64(0xFFFFFFFF)).astype(np.int64)
        start = np.flatnonzero(np.diff(context, prepend=-1))
        followers = np.diff(start, append=len(key))
        share = (n - DISCOUNT) / np.repeat(_context_counts(model, context[start]), followers)
        if len(key) >= 1 << 32:
            raise ValueError("more than 4 billion different word pairs in one file: learn from fewer texts")
        relative = _relative(model, np.repeat(start, followers), np.repeat(followers, followers), follower)
        _write(
            f"{folder}/pairs-{shard}",
            _prefixed("context", encode(context[start], model.words))
            | _prefixed("pointer", encode(np.append(start, len(key)), len(key) + 1))
            | _prefixed("follower", encode(relative, len(key) * model.words))
            | {"code": _codes(share)},
        )
        return len(key), 0

    model = replace(model, pairs=frozenset(r[0] for r in _counted(docs, text, pairs, write_pairs, files)))

    def triples(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = _pairs(model, hashes, first)
        placed = _placed(model, found)
        last = _inner(first)
        key = placed.turn[found.pair_of[last - 1]] << 32 | placed.rank[found.pair_of[last]]
        key = np.sort(key)
        new = np.flatnonzero(np.diff(key, prepend=-1))
        pair = placed.order[key[new] >> 32]
        return placed.shard[pair], placed.at[pair] << 32 | key[new] & 0xFFFFFFFF, np.diff(new, append=len(key))

    def write_triples(shard: int, key: np.ndarray, n: np.ndarray) -> tuple[int, int]:
        pair, rank = (key >> np.uint64(32)).astype(np.int64), (key & np.uint64(0xFFFFFFFF)).astype(np.int64)
        ranks = int(rank.max()) + 1
        size = len(_second_level(folder, shard)[3])
        start = np.flatnonzero(np.diff(pair, prepend=-1))
        followers, total = np.diff(start, append=len(key)), np.add.reduceat(n, start)
        # A pair that only ended texts leaves everything to shorter contexts.
        left = np.ones(size)
        left[pair[start]] = DISCOUNT * followers / total
        amounts, left = np.unique(left, return_inverse=True)
        _write(
            f"{folder}/triples-{shard}",
            _prefixed("follower", encode(pair * ranks + rank, size * ranks))
            | {"code": _codes((n - DISCOUNT) / np.repeat(total, followers)), "ranks": np.array([ranks])}
            | {"left": left.astype(np.min_scalar_type(len(amounts))), "amounts": amounts},
        )
        return len(key), 0

    return replace(model, triples=frozenset(r[0] for r in _counted(docs, text, triples, write_triples, files)))


def _relative(model: NgramModel, begin: np.ndarray, followers: np.ndarray, word: np.ndarray) -> np.ndarray:
    """What stands for a follower in the second level.  Every context gets room in
    proportion to its followers, so that all lie evenly and are found at once."""
    return begin * model.words + word * followers


def _context_counts(model: NgramModel, ids: np.ndarray) -> np.ndarray:
    """The counts of ascending word ids."""
    edges = np.searchsorted(ids, model.offsets)
    out = np.empty(len(ids), np.int64)
    for s in np.flatnonzero(np.diff(edges)):
        part = slice(edges[s], edges[s + 1])
        out[part] = _first_level(model.folder, int(s))[1][ids[part] - model.offsets[s]]
    return out


def _inner(first: np.ndarray) -> np.ndarray:
    """The words that are not the first of their text."""
    inner = np.ones(first[-1], bool)
    inner[first[:-1]] = False
    return np.flatnonzero(inner)


class _Placed(NamedTuple):
    """Where the second level holds each different pair of a run of texts."""

    shard: np.ndarray
    at: np.ndarray  # position in the file, -1 for a pair that was not learnt
    rank: np.ndarray  # a number of its own among the followers of the context, or -1
    seen: np.ndarray  # discounted probability
    followers: np.ndarray  # different followers of the context
    order: np.ndarray  # the pairs as the files hold them
    turn: np.ndarray  # the place of each pair in that order
    edges: np.ndarray  # where each file's pairs begin in that order


def _placed(model: NgramModel, found: _Pairs) -> _Placed:
    size = len(found.context)
    start = np.flatnonzero(np.diff(found.context, prepend=-1))
    asked = np.repeat(np.arange(len(start)), np.diff(start, append=size))
    contexts, count = found.ids[found.context[start]], found.counts[found.context[start]]
    word = found.ids[found.word]
    # Different followers of every context, over all files that hold some.
    parts = np.where(contexts >= 0, 1 + count // _SPREAD, 0)
    owner = np.repeat(np.arange(len(contexts)), parts)
    part = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    shard = _pair_shard(contexts[owner], count[owner], part, model.files)
    pair_shard = _pair_shard(contexts[asked], count[asked], word, model.files)
    by_shard, by_pair = _by_file(shard), _by_file(pair_shard)
    edges = np.searchsorted(shard[by_shard], np.arange(model.files + 1))
    pair_edges = np.searchsorted(pair_shard[by_pair], np.arange(model.files + 1))
    at, rank, seen = np.full(size, -1), np.full(size, -1), np.zeros(size)
    followers, begin, own_followers = np.zeros((3, len(contexts)), np.int64)
    for s in np.flatnonzero(np.diff(edges)):
        if s not in model.pairs:
            continue
        level, pointer, follower, code = _second_level(model.folder, int(s))
        # Several parts of one context may lie in one file.
        every = owner[by_shard[edges[s] : edges[s + 1]]]
        every = every[np.flatnonzero(np.diff(every, prepend=-1))]
        place = level.find(contexts[every])
        own_followers[every] = 0
        every, place = every[place >= 0], place[place >= 0]
        begin[every], end = pointer.span(place)
        own_followers[every] = end - begin[every]
        followers[every] += own_followers[every]
        mine = by_pair[pair_edges[s] : pair_edges[s + 1]]
        mine = mine[(own_followers[asked[mine]] > 0) & (word[mine] >= 0)]
        context = asked[mine]
        place = follower.find(_relative(model, begin[context], own_followers[context], word[mine]))
        mine, context, place = mine[place >= 0], context[place >= 0], place[place >= 0]
        at[mine] = place
        rank[mine] = (place - begin[context]) * parts[context] + word[mine] % parts[context]
        seen[mine] = _CHANCE[code[place]]
    turn = np.empty(size, np.int64)
    turn[by_pair] = np.arange(size)
    return _Placed(pair_shard, at, rank, seen, followers[asked], by_pair, turn, pair_edges)


def _chances(model: NgramModel, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word whether it is known, its share, and its probability after the
    two words before it."""
    found = _pairs(model, hashes, first)
    placed = _placed(model, found)
    share = model.share(found.counts)
    after_one = share[found.word]
    known = found.ids[found.context] >= 0
    total = np.where(known, found.counts[found.context], 1)
    after_one = np.where(known, placed.seen + DISCOUNT * placed.followers / total * after_one, after_one)
    out = after_one[found.pair_of]
    # Questions in the order of the files' own values touch each page once.
    last = _inner(first)
    turn, order = _ordered(placed.turn[found.pair_of[last - 1]].view(np.uint64), len(placed.turn).bit_length())
    last, before = last[order], placed.order[turn.view(np.int64)]
    edges = np.searchsorted(turn, placed.edges.astype(np.uint64))
    for s in np.flatnonzero(np.diff(edges)):
        if s not in model.triples:
            continue
        follower, code, kept, amounts, ranks = _third_level(model.folder, int(s))
        pair, mine = placed.at[before[edges[s] : edges[s + 1]]], last[edges[s] : edges[s + 1]]
        pair, mine = pair[pair >= 0], mine[pair >= 0]
        rank = placed.rank[found.pair_of[mine]]
        asked = np.flatnonzero((rank >= 0) & (rank < ranks[0]))
        at = follower.find(pair[asked] * ranks[0] + rank[asked])
        seen = np.zeros(len(mine))
        seen[asked[at >= 0]] = _CHANCE[code[at[at >= 0]]]
        out[mine] = seen + amounts[kept[pair]] * out[mine]
    return (found.counts > 0)[found.word_of], share[found.word_of], out


def scored(docs: DataFrame, model: NgramModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """All columns and rows of ``docs`` with ``_n_tokens`` (words and the end),
    ``_n_known`` (those in the training text), ``_base`` and ``_score``: log-10
    probabilities of the text by word shares alone and by the model.  Columns of
    ``docs`` named with a leading underscore go."""

    def score(texts: pa.Array) -> list[np.ndarray]:
        data, offsets = flat_text(texts)
        out = [np.empty((0, 4))]
        for i, j in runs(offsets, _RUN):
            hashes, first = words_of(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            known, share, chances = _chances(model, hashes, first)
            values = [known, np.log10(share), np.log10(chances)]
            sums = [np.add.reduceat(v.astype(float), first[:-1]) for v in values]
            out.append(np.stack([np.diff(first), *sums], 1))
        n, known, base, total = np.concatenate(out).T
        return [n.astype(np.int64), known.astype(np.int64), base, total]

    return from_text(plain(docs), text, "_n_tokens long, _n_known long, _base double, _score double", score, keep_text)
