"""When logistic estimates are finite and unique, on rows made up for the tests."""

import itertools
import random

import numpy as np
import pytest

from cohortkit.plans.logistic import PlaneSearch, fit_logistic


def fitted(spark, rows, features):
    schema = ", ".join(["fit string", *[f"{f} double" for f in features], "label double"])
    df = spark.createDataFrame([(name, *map(float, r)) for name, some in rows.items() for r in some], schema)
    return fit_logistic(df, "fit", list(rows), features)


def test_one_predictor_needs_classes_that_overlap(spark):
    fits = fitted(
        spark,
        {
            "mixed at 0, only S at 1": [(0, 1), (0, 0), (0, 0), (1, 1), (1, 1)],
            "apart": [(1, 0), (2, 0), (3, 1), (4, 1)],
            "one class": [(1, 1), (2, 1)],
            "constant": [(5, 1), (5, 0), (5, 1)],
            "mixed at both": [(0, 1), (0, 0), (0, 0), (1, 1), (1, 1), (1, 0)],
            "L between": [(-1, 1), (0, 0), (2, 1)],
        },
        ["x"],
    )
    assert {name: f.sound for name, f in fits.items()} == {
        "mixed at 0, only S at 1": False, "apart": False, "one class": False, "constant": False,
        "mixed at both": True, "L between": True,
    }
    assert all(np.isnan(v) for name in ("apart", "constant") for v in fits[name].estimate)


def test_a_slanted_line_separates_what_no_single_predictor_does(spark):
    rng = random.Random(1)
    points = [(rng.randint(0, 9), rng.randint(0, 9)) for _ in range(200)]
    slanted = [(x, y, x + y > 9) for x, y in points]
    noisy = [*slanted, (9, 9, 0), (0, 0, 1)]
    collinear = [(x, 2 * x, rng.random() < 0.5) for x, _ in points]
    fits = fitted(spark, {"slanted": slanted, "noisy": noisy, "collinear": collinear}, ["x", "y"])
    assert {name: f.sound for name, f in fits.items()} == {"slanted": False, "noisy": True, "collinear": False}


def has_finite_estimates(points):
    """By trying the lines through every two points, on integers."""
    signed = np.array([[(2 * c - 1) * v for v in (1, x, y)] for x, y, c in points])
    if np.linalg.matrix_rank(signed) < 3:
        return False
    lines = [np.cross(a, b) for a, b in itertools.combinations(signed, 2)]
    return not any((signed @ line * way >= 0).all() for line in lines if line.any() for way in (1, -1))


@pytest.mark.parametrize("seed", range(60))
def test_plane_search_agrees_with_all_lines(seed):
    rng = random.Random(seed)
    points = [(rng.randint(0, 4), rng.randint(0, 4), rng.randint(0, 1)) for _ in range(rng.randint(3, 12))]
    search = PlaneSearch(2)
    for _ in range(30):
        if search.overlap is not None:
            break
        lean = {c: [] for c in (0, 1)}
        for x, y, c in points:
            parts = np.array([1, x, y]) * search.plane
            lean[c].append(((2 * c - 1) * parts.sum() / max(np.abs(parts).sum(), 1e-300), (x, y)))
        search.saw([(c, min(v)[1]) for c, v in lean.items() if v])
    assert search.overlap == has_finite_estimates(points)
