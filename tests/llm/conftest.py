import random

import pytest

ODD = [None, "", " \n ", "one", "a" * 3000, "\x00\x01 odd", "é" * 700, "Same text twice.", "Same text twice."]


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: shared passages, copies, near copies and odd ones."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 8))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passages = [prose(60) for _ in range(3)]
    out = []
    for i in range(60):
        lines = [prose(rng.randint(3, 40)) for _ in range(rng.randint(1, 6))]
        if i % 3 == 0:
            lines.insert(rng.randint(0, len(lines)), passages[i % len(passages)])
        out.append("\n".join(lines))
    near = [t[: len(t) // 2] + " changed" + t[len(t) // 2 :] for t in out[20:26]]
    return [*out, *out[:5], *near, *ODD]


@pytest.fixture()
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i if i != 3 else None, t, f"s{i % 4}" if i % 7 else None, i, "mine") for i, t in enumerate(texts)]
    rows.append(rows[-1])  # a repeated row
    return spark.createDataFrame(rows, "doc_id long, text string, source string, rank int, _row string")


@pytest.fixture()
def no_docs(docs):
    return docs.limit(0)
