import random
from collections import Counter

import numpy as np
import pytest

from cohortkit.llm import bloom
from cohortkit.llm.spelling import near_words, passing_edits, spelling_forms


def near(a, b):
    """Whether one inserted, deleted or replaced character makes b of a."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts, ratio=10):
    forms, out = {}, []
    for w, n in counts.items():
        fellows = [v for v in counts if near(w, v)]
        best = min(fellows, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= ratio * n else None
        out.append((w, n, len(fellows)))
    rows = []
    for w, n, n_near in out:
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, n, n_near, counts.get(forms[w])))
    return sorted(rows)


@pytest.mark.parametrize("max_blocks", [bloom.MAX_BLOCKS, 8])
def test_forms_match_all_comparisons(spark, monkeypatch, max_blocks):
    """Made-up words with misspellings of misspellings, repeated letters and
    letters outside the basic plane; a filter too small only costs time."""
    monkeypatch.setattr(bloom.blocked_filter, "__defaults__", (max_blocks,))
    rng = random.Random(5)
    counts = Counter({"": 4, "a": 3, "aa": 50, "aaa": 7, "zebra": 100, "zebrä": 9, "zebr😀": 1, "ÿebra": 100})
    for _ in range(120):
        word, n = "".join(rng.choices("abcé", k=rng.randint(4, 9))), rng.choice([5000, 40, 3])
        for _ in range(5):
            counts[word] += n
            at, n = rng.randrange(len(word)), max(1, n // rng.choice([1, 9, 12]))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + "c" + word[at:], word[:at] + "b" + word[at + 1 :]])
    rows = [(n, w, "mine") for w, n in counts.items()] + [(9, None, "no word")]
    got = spelling_forms(spark.createDataFrame(rows, "n int, word string, form string").repartition(3))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == brute_force(counts)


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


def test_the_letters_of_a_place_are_tested_together():
    """One question to the filter for all deletions and one for each place, however many letters there are."""

    class Everything:
        asked = []

        def may_hold(self, shard, hashes):
            self.asked.append((shard, len(hashes)))
            return np.ones(len(hashes), bool)

    words, alphabet = ["abb", "cab"], "abc"
    letters = np.array([[ord(c) for c in w] for w in words], np.uint32)
    found = passing_edits(letters, np.array([ord(c) for c in alphabet], np.uint32), Everything())
    assert Everything.asked == [(2, 5), (3, 2), (3, 3), (3, 2)]
    assert sorted((words[i], at, chr(c) if c else "") for i, at, c in zip(*(x.tolist() for x in found))) == sorted(
        [(w, at, "") for w in words for at in range(3) if w[at] != w[at - 1] or at == 0]
        + [(w, at, c) for w in words for at in range(3) for c in alphabet if c > w[at]]
    )


def test_a_filter_without_the_shard_holds_nothing():
    held = bloom.BlockedFilter(np.array([0, 0, 2]))
    held.blocks[:] = ~np.uint64(0)
    asked = np.arange(3, dtype=np.uint64)
    assert [held.may_hold(s, asked).tolist() for s in (-1, 0, 1, 2)] == [[False] * 3] * 2 + [[True] * 3, [False] * 3]


def test_near_words_bring_their_counts(spark):
    words = spark.createDataFrame([("zebra", 100), ("zebr", 3), ("zebri", None), ("", 4)], "word string, n long")
    pairs = {frozenset([(r.word, r.n), (r.other, r.other_n)]) for r in near_words(words).collect()}
    assert pairs == {
        frozenset(x)
        for x in [(("zebra", 100), ("zebr", 3)), (("zebri", None), ("zebr", 3)), (("zebri", None), ("zebra", 100))]
    }


def test_a_near_word_without_a_count_leaves_the_form_open(spark):
    rows = [("zebra", 100), ("zebr", 3), ("zebri", None), ("lions", 100), ("lion", 3), ("lionx", 11)]
    got = {r.word: (r.form, r.n_near) for r in spelling_forms(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got == {
        "zebra": (None, 2), "zebr": (None, 2), "zebri": (None, 2), "lions": (None, 2), "lion": ("lions", 2), "lionx": (None, 2)
    }
