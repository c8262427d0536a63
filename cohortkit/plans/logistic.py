"""Unpenalized logistic regression fitted by Newton steps on grouped aggregates.

Many fits share one pass: every row carries a ``fit`` id (a model, a
cross-validation fold, the final refit), and each Newton step is a single
``groupBy(fit)`` aggregate of the score vector, the Fisher information and
the log-likelihood.  The map-side partial aggregation leaves one small row
per fit and partition, so a step costs one scan of the cached rows whatever
their number.  Only coefficient vectors and k x k matrices reach the driver.

Estimates are finite only when no hyperplane has all rows of one class on one
side and all of the other on the other side, rows on the plane itself allowed.
Each step therefore also looks for the rows that contradict a candidate plane;
see ``PlaneSearch``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "(Intercept)"


@dataclass
class LogisticFit:
    fit: str
    terms: list[str]
    estimate: list[float]
    std_error: list[float]
    rows: int
    positives: int
    deviance: float
    null_deviance: float
    iterations: int
    converged: bool
    notes: list[str] = field(default_factory=list)

    @property
    def sound(self) -> bool:
        """Whether the estimates are finite and unique."""
        return self.converged and all(math.isfinite(v) for v in (*self.estimate, *self.std_error))

    @property
    def z_value(self) -> list[float]:
        return [b / s if s and s > 0 else float("nan") for b, s in zip(self.estimate, self.std_error)]

    @property
    def p_value(self) -> list[float]:
        return [math.erfc(abs(z) / math.sqrt(2)) if not math.isnan(z) else float("nan") for z in self.z_value]

    @property
    def aic(self) -> float:
        return self.deviance + 2 * len(self.estimate)


def _softplus(eta: Column) -> Column:
    """ln(1 + e^eta) without overflow."""
    return F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))


def linear_predictor(beta: Column, features: list[str]) -> Column:
    eta = beta[0]
    for j, name in enumerate(features, start=1):
        eta = eta + beta[j] * F.col(name)
    return eta


def probability(eta: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


class PlaneSearch:
    """Looks for a plane that separates the classes, rows on it allowed, by
    trying planes against all rows and keeping the rows that contradict them.

    ``plane`` holds the coefficients (intercept first) to try next.  Once a few
    rows that no plane separates are known, none separates the whole and
    ``overlap`` is True; once no row contradicts a plane, ``overlap`` is False.
    That is also the outcome when all rows lie on one plane, where estimates
    are not unique.  Made for a handful of predictors: with p of them, every p
    of the rows kept are tried.
    """

    TOLERANCE = 1e-9

    def __init__(self, predictors: int) -> None:
        self.overlap: bool | None = None
        self.rows = np.empty((0, predictors + 1))
        self.plane = np.eye(predictors + 1)[-1]

    @classmethod
    def _agrees(cls, rows: np.ndarray, plane: np.ndarray) -> np.ndarray:
        parts = rows * plane
        return parts.sum(-1) >= -cls.TOLERANCE * np.abs(parts).sum(-1)

    def saw(self, worst: list[tuple[float, list[float]]]) -> None:
        """Take in the rows (label, predictors) that agree least with the plane."""
        signed = np.array([[(2 * y - 1) * v for v in (1.0, *x)] for y, x in worst]).reshape(len(worst), -1)
        against = signed[~self._agrees(signed, self.plane)] if len(worst) else signed
        if not len(against):
            self.overlap = False
            return
        self.rows = np.concatenate([self.rows, signed])
        plane = self._next()
        if plane is None:
            self.overlap = True
        else:
            self.plane = plane

    @classmethod
    def _clean(cls, plane: np.ndarray) -> np.ndarray:
        """Coefficients that are zero but for rounding set to zero."""
        return np.where(np.abs(plane) > cls.TOLERANCE, plane, 0.0)

    def _next(self) -> np.ndarray | None:
        """A plane that the kept rows agree with, if there is one.  When they
        span all dimensions, one of these passes through as many rows as there
        are predictors."""
        scale = np.abs(self.rows).max(0)
        scale[scale == 0] = 1.0
        rows = np.unique(self.rows / scale, axis=0)
        width = rows.shape[1]
        _, sizes, axes = np.linalg.svd(rows)
        if len(sizes) < width or sizes[-1] <= self.TOLERANCE * sizes[0]:
            return self._clean(axes[-1]) / scale
        for some in combinations(rows, width - 1):
            _, sizes, axes = np.linalg.svd(np.array(some))
            if sizes[-1] > self.TOLERANCE * sizes[0]:
                through = self._clean(axes[-1])
                for plane in (through, -through):
                    if self._agrees(rows, plane).all():
                        return plane / scale
        return None


def coefficient_table(spark, fits: dict[str, list[float]], planes: dict[str, list[float]] | None = None) -> DataFrame:
    """Coefficients as a small table (_fit, _beta), with ``_plane`` if given;
    passing them as data keeps the generated code identical from one Newton
    step to the next."""
    columns = {"_fit": pa.array(list(fits), pa.string())}
    for name, values in (("_beta", fits), ("_plane", planes)):
        if values is not None:
            rows = [None if values.get(fid) is None else [float(v) for v in values[fid]] for fid in fits]
            columns[name] = pa.array(rows, pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table(columns))


def with_coefficients(
    df: DataFrame, fit_col: str, fits: dict[str, list[float]], planes: dict[str, list[float]] | None = None
) -> DataFrame:
    """Adds ``_beta`` (and ``_plane``) for each row's fit.  The table has one row
    per fit, a number fixed by the caller's models and folds, so it is broadcast."""
    table = F.broadcast(coefficient_table(df.sparkSession, fits, planes))
    return df.join(table, df[fit_col] == table["_fit"], "inner").drop("_fit")


def _step_aggregates(
    df: DataFrame,
    fit_col: str,
    features: list[str],
    label: str,
    beta_by_fit: dict[str, list[float]],
    planes: dict[str, list[float]],
    weight: str | None,
) -> dict[str, dict]:
    k = len(features) + 1
    # One SQL text for all sums: building each as a Column costs more than a step over counted rows.
    xs = ["1D", *[f"`{f}`" for f in features]]
    parts = [f"_plane[{j}] * {x}" for j, x in enumerate(xs)]
    size = " + ".join(f"abs({p})" for p in parts)
    staged = with_coefficients(df, fit_col, beta_by_fit, planes).selectExpr(
        f"`{fit_col}` AS _fit", f"double({f'`{weight}`' if weight else 1}) AS _n", f"`{label}` AS _y",
        *[f"{x} AS _x{j}" for j, x in enumerate(xs)],
        " + ".join(f"_beta[{j}] * {x}" for j, x in enumerate(xs)) + " AS _eta",
        f"if({size} = 0, 0D, ({' + '.join(parts)}) / ({size})) AS _lean",
    ).selectExpr("*", "1 / (1 + exp(-_eta)) AS _p")
    upper = [(i, j) for i in range(k) for j in range(i, k)]
    sums = ["_n", "_n * _y", "_n * (_y * _eta - greatest(_eta, 0D) - log1p(exp(-abs(_eta))))"]
    sums += [f"_n * (_y - _p) * _x{j}" for j in range(k)]
    sums += [f"_n * _p * (1 - _p) * _x{i} * _x{j}" for i, j in upper]
    # Of each class, the row furthest on the wrong side of the plane.
    wrong = [f"max_by(_x{j}, if(_y = {c}, {sign}_lean, NULL))" for c, sign in ((0, ""), (1, "-")) for j in range(1, k)]
    found = staged.groupBy("_fit").agg(
        F.expr(f"array({', '.join(f'sum({v})' for v in sums)})").alias("sums"),
        F.expr(f"array({', '.join(wrong)})").alias("wrong"),
    )
    out = {}
    for fid, total, worst in found.collect():
        info = np.zeros((k, k))
        for (i, j), v in zip(upper, total[3 + k :]):
            info[i, j] = info[j, i] = v
        out[fid] = {
            "n": int(total[0]), "sy": total[1], "ll": total[2], "score": np.array(total[3 : 3 + k]), "info": info,
            "worst": [(0, worst[: k - 1]), (1, worst[k - 1 :])],
        }
    return out


def _null_deviance(n: int, sy: float) -> float:
    if n == 0 or sy in (0, n):
        return 0.0
    m = sy / n
    return -2.0 * (sy * math.log(m) + (n - sy) * math.log(1 - m))


def fit_logistic(
    df: DataFrame,
    fit_col: str,
    fit_ids: list[str],
    features: list[str],
    label: str = "label",
    max_iter: int = 50,
    tol: float = 1e-10,
    dims: dict[str, int] | None = None,
    weight: str | None = None,
) -> dict[str, LogisticFit]:
    """Fit ``label ~ 1 + features`` separately for every fit id.

    ``dims`` gives, per fit, how many leading features it uses (default all);
    the remaining columns are ignored for that fit, so fits with different
    predictor counts share one pass.  Rows with a NULL feature should be
    removed by the caller.  ``weight`` names a column that says how many rows
    each row stands for, at least one.  A fit stops when the relative change in
    deviance is below ``tol``.  A fit whose best estimates are infinite or not
    unique has NaN estimates and is marked not converged.
    """
    k = len(features) + 1
    dims = dims or {}
    used = {fid: dims.get(fid, len(features)) + 1 for fid in fit_ids}
    beta = {fid: np.zeros(k) for fid in fit_ids}
    search = {fid: PlaneSearch(used[fid] - 1) for fid in fit_ids}
    prev_dev: dict[str, float] = {}
    done: dict[str, LogisticFit] = {}
    for it in range(1, max_iter + 1):
        active = {fid: list(b) for fid, b in beta.items() if fid not in done}
        if not active:
            break
        planes = {
            fid: [*search[fid].plane, *[0.0] * (k - used[fid])] for fid in active if search[fid].overlap is None
        }
        stats = _step_aggregates(df, fit_col, features, label, active, planes, weight)
        for fid in active:
            m = used[fid]
            terms = [INTERCEPT] + list(features[: m - 1])
            s = stats.get(fid)
            if s is None:
                done[fid] = LogisticFit(fid, terms, [float("nan")] * m, [float("nan")] * m,
                                        0, 0, float("nan"), float("nan"), it, False, ["no rows"])
                continue
            rows, positives = s["n"], int(round(s["sy"]))
            if fid in planes:
                search[fid].saw([(c, x[: m - 1]) for c, x in s["worst"] if None not in x[: m - 1]])
            dev = -2.0 * s["ll"]
            none = [float("nan")] * m
            if search[fid].overlap is False:
                done[fid] = LogisticFit(fid, terms, none, none, rows, positives, float("nan"), _null_deviance(rows, s["sy"]),
                                        it, False, ["classes can be separated, or predictors are collinear"])
                continue
            try:
                cov = np.linalg.inv(s["info"][:m, :m])
            except np.linalg.LinAlgError:
                cov = np.full((m, m), np.nan)
            settled = fid in prev_dev and abs(dev - prev_dev[fid]) / (abs(dev) + 0.1) < tol
            converged = settled and search[fid].overlap is True
            if converged or it == max_iter:
                se = [math.sqrt(v) if v > 0 else float("nan") for v in np.diag(cov)]
                done[fid] = LogisticFit(
                    fid, terms, [float(b) for b in beta[fid][:m]], se, rows, positives,
                    dev, _null_deviance(rows, s["sy"]), it, converged, [] if converged else ["no convergence"],
                )
                continue
            prev_dev[fid] = dev
            step = np.zeros(k)
            step[:m] = cov @ s["score"][:m]
            beta[fid] = beta[fid] + np.nan_to_num(step)
    return done


def padded(fit: LogisticFit, k: int) -> list[float]:
    """The fit's coefficients padded with zeros to ``k`` entries."""
    return list(fit.estimate) + [0.0] * (k - len(fit.estimate))


def deviance_residual(y: Column, eta: Column) -> Column:
    """sign(y - p) * sqrt(-2 * log-likelihood of the row), from the linear predictor."""
    ll = y * eta - _softplus(eta)
    return F.signum(y - probability(eta)) * F.sqrt(F.greatest(F.lit(-2.0) * ll, F.lit(0.0)))
