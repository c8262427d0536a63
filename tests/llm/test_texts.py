"""Text operators against brute-force versions on small made-up rows."""

import collections
import hashlib
import math
import os

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cohortkit.llm.common import stored
from cohortkit.llm.importance import BUCKETS, _ngrams, resampled, top_k_bound
from cohortkit.llm.licenses import COVERAGE, TEMPLATES, Scanner, _probes, license_notices
from cohortkit.llm.lines import without_shared_blocks
from cohortkit.llm.mixing import mixed_order, schedule
from cohortkit.llm.ngrams import DISCOUNT, learnt, scored
from cohortkit.llm.packing import Limits, packed
from cohortkit.llm.patience import align
from cohortkit.llm.simhash import simhash_components, with_fingerprints
from cohortkit.llm.suffixes import without_repeats

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_simhash_components(docs, no_docs):
    found = simhash_components(stored(with_fingerprints(docs, 4), "marked"), 4).collect()
    prints = [_fingerprint(r["text"]) for r in found]
    assert [r["_fingerprint"] % (1 << 64) for r in found] == prints
    group = list(range(len(found)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    for row, g in zip(found, group):
        ids = [r["doc_id"] for r, h in zip(found, group) if h == g and r["doc_id"] is not None]
        assert row["_component"] == min(ids, default=None)
    assert simhash_components(stored(with_fingerprints(no_docs, 4), "marked"), 4).count() == 0


@pytest.mark.parametrize("sorted_most", [20_000, 2])
def test_repeated_strings(docs, no_docs, sorted_most):
    length = 80
    found = without_repeats(docs, length, sorted_most=sorted_most).collect()
    raw = [(r["text"] or "").encode() for r in found]
    counts = collections.Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    for row, text in zip(found, raw):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            gone[i : i + length] |= counts[text[i : i + length]] > 1
        assert hashlib.sha256(row["_kept"]).digest() == hashlib.sha256(np.frombuffer(text, np.uint8)[~gone]).digest()
        assert len(row["_removed"]) == (np.diff(gone, prepend=False) & gone).sum()
    assert without_repeats(no_docs, length).count() == 0


def test_packing_keeps_every_token(docs, no_docs):
    from tokenizers import Tokenizer

    limits = Limits(tokens=64, segments=4, loss_tokens=50)
    pieces = packed(docs.withColumn("p", F.lit("Question one ?")), TOKENIZER, ["doc_id"], prompt="p", limits=limits)
    rows = pieces.collect()
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append(r)
    for group in sequences.values():
        group.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in group] == [sum(x["length"] for x in group[:i]) for i in range(len(group))]
        assert sum(r["length"] for r in group) <= 64 and len(group) <= 4 and sum(r["loss_tokens"] for r in group) <= 50
    tokenizer = Tokenizer.from_file(TOKENIZER)

    def ids(text):
        return tokenizer.encode(text or "", add_special_tokens=False).ids

    whole = collections.Counter((r["doc_id"], tuple(ids("Question one ?") + ids(r["text"]) + [1])) for r in docs.collect())
    joined = collections.defaultdict(list)
    for r in rows:
        joined[r["doc_id"]].append((r["start"], np.frombuffer(r["token_ids"], "<u4").tolist()))
    for (doc, expected), n in whole.items():
        if n == 1 and doc is not None:
            assert [i for _, part in sorted(joined[doc]) for i in part] == list(expected)
    assert sum(r["length"] for r in rows) == sum(len(k[1]) * n for k, n in whole.items())
    assert packed(no_docs, TOKENIZER, ["doc_id"]).count() == 0


def test_shared_blocks_leave_the_later_document(spark, docs, no_docs):
    passage = "a passage of many words " * 6
    rows = [(1, f"own one\n{passage}\nend one"), (2, f"own two\n {passage} \nend two"), (3, "alone\nend one"), (4, None)]
    found = without_shared_blocks(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: (r["text"], r["_cut_lines"]) for r in found.collect()} == {
        1: (rows[0][1], []), 2: ("own two\nend two", [1]), 3: (rows[2][1], []), 4: (None, []),
    }
    # A passage in short lines, which its first holder has twice.
    short = "\n".join(f"short line {k} of the passage" for k in range(6))
    wrapped = [(0, f"{short}\nbetween\n{short}"), *[(i, f"own {i}\n{short}\nend {i}") for i in range(1, 20)]]
    found = without_shared_blocks(spark.createDataFrame(wrapped, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {0: wrapped[0][1]} | {i: f"own {i}\nend {i}" for i in range(1, 20)}
    # Many holders: each finds the first.
    many = spark.createDataFrame([(i, f"own {i}\n{passage}") for i in range(30)], "doc_id long, text string")
    assert without_shared_blocks(many).where("size(_cut_lines) = 1").count() == 29
    assert without_shared_blocks(docs).count() == docs.count()
    assert without_shared_blocks(no_docs).count() == 0


def test_align():
    assert align("abxcd", "abycd") == [(0, 0, 2), (3, 3, 2)]
    assert align("", "abc") == []
    assert align([1, 2, 3, 9, 4], [7, 2, 3, 8, 4]) == [(1, 1, 2), (4, 4, 1)]


def test_license_notices(spark, docs, no_docs):
    rows = [
        (1, "Some words.\nReleased under the MIT License.\nReleased under the MIT License."),
        (2, "This work is licensed under the new GNU General Public License, version 3."),
        (3, "The license of a driver is under the seat."),
    ]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(1, "MIT"), (1, "MIT"), (2, "GPL-3.0")]
    gnu = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published "
        "by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    notices = {
        "GPL-2.0": gnu.format("General Public License", "2"),
        "GPL-3.0": gnu.format("General Public License", "3"),
        "LGPL-2.1": gnu.format("Lesser General Public License", "2.1"),
        "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
        "ISC": "Licensed under the ISC License.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "CC0-1.0": "Licensed under CC0 1.0.",
        "CC-BY-4.0": "Licensed under CC BY 4.0.",
        "CC-BY-ND-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "CC-BY-NC-SA-3.0": "Licensed under CC BY-NC-SA 3.0.",
        "Apache-2.0": "It is licensed under the Apache 2.0 license.",
        "LGPL-3.0": "SPDX-License-Identifier: LGPL-3.0-or-later",
        "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991",
    }
    scanner = Scanner(TEMPLATES)
    for name, notice in notices.items():
        assert [n[0] for n in scanner.notices(f"Some words. {notice} More words, and 3 others.")] == [name]
    for other in ("Licensed under the Zlib License.", "SPDX-License-Identifier: EPL-2.0"):
        assert scanner.notices(other) == []
    assert license_notices(docs, ["doc_id"]).count() == license_notices(no_docs, ["doc_id"]).count() == 0


def test_notices_without_their_rarest_words():
    scanner = Scanner(TEMPLATES)
    for _, words in scanner.templates:
        probes = _probes(words, COVERAGE)
        if len(words) > 20 and len(probes) > 1:
            for kept in probes:
                left = " ".join(w for i, w in enumerate(words) if i == kept or i not in probes)
                assert scanner.notices(f"Before it. {left} After it.")


def test_resampling_drops_junk(spark, docs, no_docs):
    good = [(i, " ".join(f"word{(i * k) % 50}" for k in range(400)), True) for i in range(200)]
    junk = [(1000 + i, " ".join(f"$$${(i * k) % 50}" for k in range(400)), False) for i in range(60)]
    table = spark.createDataFrame(good + junk, "doc_id long, text string, good boolean")
    labels = table.where("doc_id % 3 > 0").select("doc_id", "good")
    kept = {r["doc_id"] for r in resampled(table.drop("good"), labels).where("_kept").collect()}
    assert kept == {i for i, _, _ in good}
    assert resampled(docs, labels.limit(0)).where("_kept").count() == docs.count()
    assert resampled(no_docs, labels).count() == 0


def test_words_and_pairs_share_no_bucket():
    text = np.frombuffer(" ".join(f"w{i}" for i in range(500)).encode(), np.uint8)
    grams, _ = _ngrams(text, np.array([0, len(text)]))
    assert grams[:500].max() < BUCKETS <= grams[500:].min() and grams.max() < 2 * BUCKETS


def test_top_k_bound(spark):
    values = [float(i * i % 101) for i in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for k in (1, 7, 150, 299):
        assert top_k_bound(df, "x", k) == sorted(values, reverse=True)[k - 1]


def test_schedule_keeps_within_one_block():
    third = {"large": 9500**0.7} | {str(i): 1000**0.7 for i in range(19)}
    many = {str(i): 1.0 + i % 7 for i in range(3000)}
    for weights in ({"a": 5.0, "b": 3.0, "c": 0.1}, {"a": 1.0}, {"a": 1.0, "b": 1e-5}, third, many):
        blocks = {s: 1 + int(20_000 * w / sum(weights.values())) for s, w in weights.items()}
        slots = schedule(blocks, weights)
        assert {s: len(x) for s, x in slots.items()} == blocks
        assert sorted(np.concatenate(list(slots.values()))) == list(range(sum(blocks.values())))
        # Until the first source runs out, shares are those of the weights as given.
        end = int(min(n / weights[s] for s, n in blocks.items()) * sum(weights.values()))
        for s, at in slots.items():
            exact = np.arange(end + 1) * weights[s] / sum(weights.values())
            assert abs(np.searchsorted(at, np.arange(end + 1)) - exact).max() < 1 + 1e-5


def test_sequences_follow_the_mixture(spark):
    rows = [(i, "s", f"some words of document {i} " * 40, i) for i in reversed(range(400))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, mixture_place long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = corpus_pipeline.sequences(spark, docs, "").select("doc_id", "sequence_id").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = collections.defaultdict(list)
    for r in found:
        tasks[r["sequence_id"] >> 32].append(r["doc_id"])
    ordered = [tasks[t] for t in sorted(tasks)]
    assert len(ordered) > 1 and all(max(a) < min(b) for a, b in zip(ordered, ordered[1:]))


def test_mixture_places_every_document_once(docs, no_docs):
    for weights in (None, {"s1": 3.0, "s2": 1.0}):
        placed = mixed_order(docs, weights, block_rows=2)
        assert placed.columns == ["doc_id", "text", "source", "rank", "_slot", "_place"]
        assert placed.select("_place").distinct().count() == placed.count() == docs.count()
    assert mixed_order(no_docs).count() == 0
    slots = schedule({"a": 3, "b": 1}, {"a": 1.0, "b": 1.0})
    assert sorted(np.concatenate(list(slots.values()))) == [0, 1, 2, 3]


def test_language_model(docs, no_docs):
    train = docs.where("doc_id % 5 <> 1")
    model = learnt(train)
    rows = {r["doc_id"]: r for r in scored(docs, model).where("doc_id is not null").collect()}

    def words(text):
        return [*(text or "").encode().lower().split(), None]

    single, pairs, triples = collections.Counter(), collections.Counter(), collections.Counter()
    for r in train.collect():
        single.update(words(r["text"]))
        pairs.update(zip([None, *words(r["text"])], words(r["text"])))
        triples.update(zip([None, *words(r["text"])], words(r["text"]), words(r["text"])[1:]))
    n, v = sum(single.values()), len(single)
    followers = collections.Counter(c for c, _ in pairs)
    pair_followers, pair_total = collections.Counter(t[:2] for t in triples), collections.Counter()
    for t, count in triples.items():
        pair_total[t[:2]] += count
    assert (model.tokens, model.words) == (n, v)

    def share(w):
        return (single[w] + 0.5) / (n + 0.5 * (v + 1))

    def chance(c, w):
        if not single[c]:
            return share(w)
        return (max(pairs[c, w] - DISCOUNT, 0) + DISCOUNT * followers[c] * share(w)) / single[c]

    def chance_after_two(b, c, w):
        if not pair_total[b, c]:
            return chance(c, w)
        return (max(triples[b, c, w] - DISCOUNT, 0) + DISCOUNT * pair_followers[b, c] * chance(c, w)) / pair_total[b, c]

    for r in rows.values():
        text = words(r["text"])
        assert (r["_n_tokens"], r["_n_known"]) == (len(text), sum(single[w] > 0 for w in text))
        assert math.isclose(r["_base"], sum(math.log10(share(w)) for w in text), rel_tol=1e-9)
        exact = math.log10(chance(None, text[0]))
        exact += sum(math.log10(chance_after_two(*t)) for t in zip([None, *text], text, text[1:]))
        assert abs(r["_score"] - exact) < 0.02 * len(text)  # probabilities are kept in one byte
    assert scored(docs, learnt(no_docs)).count() == docs.count()
    assert scored(no_docs, model).count() == 0


def test_model_files_follow_the_text(spark, docs, monkeypatch):
    """However few partitions Spark shuffles to, no task merges a large model alone."""
    from cohortkit.llm import ngrams

    def scores(model):
        return sorted(r["_score"] for r in scored(docs, model).collect())

    expected = scores(learnt(docs))
    monkeypatch.setattr(ngrams, "_FILE_WORDS", 200, raising=False)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        model = learnt(docs)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert model.tokens > 2000 and len(model.triples) >= 10
    assert np.allclose(scores(model), expected, rtol=1e-9)


def test_model_files_are_read_in_place(docs):
    """A worker that copied what it opens would end up holding the whole model."""
    from cohortkit.llm import ngrams

    model = learnt(docs)
    opened = {f"triples-{s}": ngrams._mapped(f"{model.folder}/triples-{s}") for s in model.triples}
    with open("/proc/self/maps") as lines:
        maps = [line.split() for line in lines]
    for file, parts in opened.items():
        own = [[int(e, 16) for e in m[0].split("-")] for m in maps if m[-1].endswith(f"{model.folder.split('/')[-1]}/{file}")]
        assert own and all(any(a <= p.ctypes.data < b for a, b in own) for p in parts.values())


def test_special_names_get_their_ids():
    from tokenizers import Tokenizer

    from cohortkit.llm.tokens import WordEncoder

    names = ["<|endoftext|>", "a <|endoftext|> b", "x<|endoftext|>y.", "<|startoftext|>Hi, you!<|endoftext|>.", "<|ENDOFTEXT|>"]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for text, ids in zip(names, WordEncoder(TOKENIZER).encode(names)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_are_learnt_once_whatever_their_case_and_stops():
    from tokenizers import Tokenizer

    from cohortkit.llm.tokens import WordEncoder

    encoder, tokenizer = WordEncoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    encoder.encode(["House house, HOUSE?! house\nÉté été."])
    assert set(encoder.known) == {"house", "été", "", ",", "?!", "."}
    # Made-up texts of characters that are easily taken apart wrongly.
    marks = [*"abAB09.,;:!?' \n\t\r\x00\x01\x0b\x85\xa0²ªßÉé×İıΣς\u0301中😀", "'s", "'LL", "Ab.", "<|endoftext|>"]
    rng = np.random.default_rng(8)
    texts = ["", *("".join(rng.choice(marks, n)) for n in rng.integers(1, 30, 3000))]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_files_of_an_earlier_model_are_let_go():
    from cohortkit.llm import ngrams

    ngrams._opened("one")["words-0"] = ("mapped",)
    assert ngrams._opened("one")
    ngrams._opened("two")
    assert not ngrams._opened("one")


def test_ascending_sequences_find_what_they_hold():
    from cohortkit.llm.eliasfano import EliasFano, encode

    rng = np.random.default_rng(5)
    for top in (1, 100, 10**5, 1 << 40, 1 << 60):
        for n in (0, 1, 60, 5000):
            # Half of the values crowd at the start, where one high part holds many.
            values = np.unique(np.concatenate([rng.integers(0, top, n), rng.integers(0, min(top, 2 * n + 1), n)]))
            sequence = EliasFano(encode(values, top))
            assert np.array_equal(sequence.value(np.arange(len(values))), values)
            asked = np.concatenate([values, rng.integers(0, top, 300), [0, top - 1]])
            place = {v: i for i, v in enumerate(values.tolist())}
            assert sequence.find(asked).tolist() == [place.get(v, -1) for v in asked.tolist()]


def test_followers_of_frequent_words_are_found_with_few_reads(spark, monkeypatch):
    """Most words follow a frequent one; if its many followers crowded together,
    each lookup would search among them."""
    from cohortkit.llm import ngrams
    from cohortkit.llm.common import flat_text
    from cohortkit.llm.eliasfano import EliasFano

    # Made-up text: "the" has thousands of followers.
    text = " ".join(f"the w{i}" for i in range(6000))
    model = learnt(spark.createDataFrame([(text,)], "text string"))
    followers = [ngrams._second_level(model.folder, s)[2] for s in model.pairs]
    reads, low = [], EliasFano._low

    def counted(self, i):
        if any(self is f for f in followers):
            reads.append(len(i))
        return low(self, i)

    monkeypatch.setattr(EliasFano, "_low", counted)
    ngrams._chances(model, *ngrams.words_of(*flat_text(pa.array([text]))))
    assert 12000 <= sum(reads) < 3 * 12000
