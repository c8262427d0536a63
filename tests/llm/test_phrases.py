import random
import re
from collections import Counter

import pytest

from cohortkit.llm.phrases import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def brute_force(rows, least, top):
    """Counts of all phrases by language, as Python integers."""
    out = []
    for lang in {lang or "und" for lang, _ in rows}:
        f, n = Counter(), 0
        for own, text in rows:
            if (own or "und") == lang:
                lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    n += len(words)
                    f.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in kept.items():
            cut = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if not any(len(q) > len(p) and p in (q[:2], q[1:]) and 2 * b >= a for q, b in kept.items()):
                found.append((-cut[0], -a, " ".join(p).encode(), cut))
        for rank, (_, a, phrase, cut) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, cut[2], cut[3], n, cut[0]))
    return sorted(out)


@pytest.mark.parametrize("budget", [10, 400, 1_000_000])
def test_phrases_match_counts(spark, budget):
    """Made-up texts with frequent words, fixed phrases, copies and odd ones."""
    rng = random.Random(3)
    words = ["The", "of", "née", "x-y", "a\x00b", "Öl", "big", "red", "dog", "ran"]
    rows = []
    for i in range(300):
        parts = rng.choices(words, weights=range(10, 0, -1), k=rng.randint(0, 40))
        parts[3:3] = ["New", "York", "City"] if i % 3 else ["rare%d" % i, "York"]
        rows.append((rng.choice(["en", "fr", None]), "".join(p + rng.choice([" ", " ", " ", "\t", ", ", ".\n"]) for p in parts)))
    rows += [("en", None), ("en", ""), ("de", " \n.")] + [rows[0]] * 20
    docs = spark.createDataFrame([(lang, text, 1, "mine") for lang, text in rows], "lang string, text string, n int, hash string")
    got = collocations(docs.repartition(3), least=5, top=25, budget=budget)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5, 25)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
