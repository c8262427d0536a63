"""Exact ROC curves, AUC and class metrics, grouped by any key.

Scores are first counted per (group, distinct score); the running counts of
the two classes in score order come from bucketed running sums, so the curve
and the area are exact (ties count one half) and no step orders all rows in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.running import running_totals


def _rows_where(condition: Column, weight: str | None) -> Column:
    """How many rows meet ``condition``; ``weight`` names a column that says how
    many rows each row stands for."""
    return F.sum(F.when(condition, F.col(weight) if weight else F.lit(1)).otherwise(F.lit(0)))


def score_counts(df: DataFrame, by: list[str], score: str, label: str, weight: str | None = None) -> DataFrame:
    """Rows of positive (label 1) and negative class per (group, score)."""
    return (
        df.filter(F.col(score).isNotNull() & ~F.isnan(F.col(score)))
        .groupBy(*by, F.col(score).alias("score"))
        .agg(
            _rows_where(F.col(label) == 1, weight).alias("pos"),
            _rows_where(F.col(label) == 0, weight).alias("neg"),
        )
    )


def auc(
    df: DataFrame, by: list[str], score: str, label: str, max_groups: int, weight: str | None = None
) -> DataFrame:
    """Directed AUC per group: the share of (positive, negative) pairs where the
    positive scores higher, ties one half; NULL when a class has no rows.
    Also returns the folded form max(A, 1 - A) and the class counts."""
    counts = running_totals(score_counts(df, by, score, label, weight), by, "score", ["neg"], max_groups)
    wins = F.col("pos") * (F.col("cum_neg") - F.col("neg") * 0.5)
    area = counts.groupBy(*by).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(wins).alias("_w")
    )
    directed = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_w") / (F.col("positives") * F.col("negatives")),
    )
    return area.select(
        *by,
        "positives",
        "negatives",
        directed.alias("auc_directed"),
        F.greatest(directed, F.lit(1.0) - directed).alias("auc_folded"),
    )


def roc_curve(
    df: DataFrame, by: list[str], score: str, label: str, max_groups: int, weight: str | None = None
) -> DataFrame:
    """True and false positive rates at each distinct score s (rows scoring >= s)."""
    counts = running_totals(score_counts(df, by, score, label, weight), by, "score", ["pos", "neg"], max_groups)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("_tp"), F.sum("neg").alias("_tn"))
    totals = F.broadcast(totals) if max_groups <= 100_000 else totals
    at_or_above_pos = F.col("_tp") - F.col("cum_pos") + F.col("pos")
    at_or_above_neg = F.col("_tn") - F.col("cum_neg") + F.col("neg")
    return counts.join(totals, by).select(
        *by,
        F.col("score").alias("threshold"),
        F.when(F.col("_tp") > 0, at_or_above_pos / F.col("_tp")).alias("tpr"),
        F.when(F.col("_tn") > 0, at_or_above_neg / F.col("_tn")).alias("fpr"),
    )


def class_metrics(
    df: DataFrame, by: list[str], prob: str, label: str, threshold: float = 0.5, weight: str | None = None
) -> DataFrame:
    """Sensitivity (recall of label 0, the L class) and specificity (recall of
    label 1, the S class), calling a row S when ``prob >= threshold``.  Rows
    with a NULL probability are left out."""
    scored = df.filter(F.col(prob).isNotNull())
    called_s, is_s = F.col(prob) >= threshold, F.col(label) == 1

    def share(hit: Column, of: Column) -> Column:
        return _rows_where(hit & of, weight) / F.nullif(_rows_where(of, weight), F.lit(0))

    return scored.groupBy(*by).agg(
        _rows_where(F.lit(True), weight).alias("rows"),
        share(~called_s, ~is_s).alias("sensitivity"),
        share(called_s, is_s).alias("specificity"),
    )
