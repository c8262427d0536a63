import random
import re
from fractions import Fraction

import numpy as np
import pytest

from cohortkit.llm import shingles
from cohortkit.llm.shingles import CountTree, joined_sets, similar_documents


def shingle_set(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def brute_force(rows):
    sets = [shingle_set(t) for _, t in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                root[top(i)] = top(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            least[top(i)] = min(key, least.get(top(i), key))
    return sorted(((k, len(s), least.get(top(i))) for i, ((k, _), s) in enumerate(zip(rows, sets))), key=str)


@pytest.fixture(scope="module")
def edited():
    """Made-up texts of all sizes, with copies a few words away from each other."""
    rng = random.Random(8)
    words = ["w%d" % i for i in range(300)] + ["É", "x,", "A"]
    out = []
    for i in range(60):
        text = rng.choices(words, k=rng.choice([1, 2, 3, 9, 11, 12, 20, 60, 200, 900]))
        for _ in range(rng.choice([1, 4, 12])):
            out.append(" ".join(text))
            for _ in range(rng.randint(0, 1 + len(text) // 60)):
                text[rng.randrange(len(text))] = rng.choice(words)
    return out


@pytest.mark.parametrize("members", [shingles.MEMBERS, 3])
def test_groups_match_all_pairs(spark, texts, edited, monkeypatch, members):
    monkeypatch.setattr(shingles, "MEMBERS", members)
    rows = list(enumerate([*texts, *edited, *edited[:9]]))
    rows = [(k if k != 5 else None, t) for k, t in rows] + [rows[0], rows[70]]
    docs = spark.createDataFrame([(k, t, 1, "mine") for k, t in rows], "doc_id long, text string, node int, _set string")
    got = similar_documents(docs.repartition(4)).select("doc_id", "_n_shingles", "_component")
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows)


def test_no_documents(spark, no_docs):
    assert similar_documents(no_docs).count() == 0


def test_tree_finds_all_that_share_enough():
    rng = np.random.default_rng(1)
    base = np.arange(400, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    sets = [np.sort(rng.choice(base, rng.integers(100, 400), replace=False)) for _ in range(3000)]
    counts = np.stack([np.bincount((s % np.uint64(32)).astype(int), minlength=32) for s in sets])
    tree = CountTree(counts, np.array([len(s) for s in sets]))
    for i in range(0, 3000, 300):
        found = set(tree.candidates(counts[i], len(sets[i]), 9 / 19))
        like = {j for j, s in enumerate(sets) if 10 * len(np.intersect1d(s, sets[i])) >= 9 * len(np.union1d(s, sets[i]))}
        assert i in like and like <= found and len(found) < 1500


def test_sets_join_without_the_centre():
    a, b = np.arange(100, dtype=np.uint64), np.arange(1000, 1100, dtype=np.uint64)
    root = joined_sets([a, b, b[:95], np.sort(np.concatenate([a[:97], b[:1]])), b[50:]], Fraction(9, 10))
    assert root.tolist() == [0, 1, 1, 0, 4]
