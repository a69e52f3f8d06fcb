"""Calibration jobs that measure and correct the score inflation caused by class balancing."""

import json
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, from_json, lit, try_element_at

from tillguard.errors import InputError
from tillguard.schema import LABEL
from tillguard.session import create_small_df
from tillguard.storage.scratch import materialize

_NUM_BINS = 10
_LEAST_SCORE, _GREATEST_SCORE = 0.000001, 0.999999
_MAX_ITERATIONS = 500
_STEP_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-12

_CALIBRATION_SCHEMA = """
    model_name string, transactions bigint, frauds bigint,
    slope double, intercept double, log_loss double
"""


def compute_calibration_bins(scores_df: DataFrame) -> DataFrame:
    """Compare predicted and observed fraud rates across ten bins of each model's valid scores."""
    bin_expr = " + ".join(
        f"int(score >= {edge / _NUM_BINS}D)" for edge in range(1, _NUM_BINS)
    )
    return scores_df.groupBy("model_name", expr(f"{bin_expr} AS band")).agg(
        expr("count(*) AS transactions"),
        expr(f"sum({LABEL}) AS frauds"),
        expr(f"avg({LABEL}) AS fraud_rate"),
        expr("avg(score) AS mean_score"),
        expr(f"avg(pow(score - {LABEL}, 2)) AS brier_score"),
    )


def fit_platt_scaling(scores_df: DataFrame) -> DataFrame:
    """Fit each model's ``sigmoid(slope * logit(score) + intercept)`` by maximum likelihood.

    Implements Platt scaling with Newton's method. Each iteration runs a single aggregation across
    all models and returns six sums per model. If the class score ranges do not overlap, there is
    no optimum and the slope, intercept and loss are null.
    """
    clipped = f"least(greatest(score, {_LEAST_SCORE:f}D), {_GREATEST_SCORE:f}D)"
    counts_df = materialize(
        scores_df.groupBy(
            "model_name", LABEL, expr(f"ln({clipped} / (1 - {clipped})) AS x")
        ).agg(expr("count(*) AS n"))
    )
    summaries = _summarize_by_model(counts_df)
    fits = {row.model_name: _Fit.start(row) for row in summaries if row.overlaps}
    _optimize(counts_df, fits)
    results = [
        (row.model_name, row.transactions, row.frauds)
        + (fits[row.model_name].result() if row.overlaps else (None, None, None))
        for row in summaries
    ]
    return create_small_df(scores_df.sparkSession, results, _CALIBRATION_SCHEMA)


@dataclass
class _Fit:
    """Optimizer state for one model: the ``best`` slope and intercept so far and the next ``step``.

    The logit is centred and scaled to keep the equations well conditioned.
    """

    center: float
    scale: float
    best: np.ndarray
    loss: float
    step: np.ndarray
    is_done: bool = False

    @classmethod
    def start(cls, summary: Row) -> "_Fit":
        """Initialize at the base rate, with a first step that assumes Gaussian logits per class."""
        base_rate = summary.frauds / summary.transactions
        fraud_mean = (summary.fraud_center - summary.center) / summary.scale
        non_fraud_mean = -fraud_mean * base_rate / (1 - base_rate)
        slope = fraud_mean - non_fraud_mean
        return cls(
            summary.center,
            summary.scale,
            best=np.array([0.0, log(base_rate / (1 - base_rate))]),
            loss=-base_rate * log(base_rate) - (1 - base_rate) * log(1 - base_rate),
            step=np.array([slope, -slope * (fraud_mean + non_fraud_mean) / 2]),
        )

    def trial(self) -> list[float]:
        return [self.center, self.scale, *(self.best + self.step).tolist()]

    def update(self, sums: Row) -> None:
        """Accept the trial and compute the next Newton step, or halve the step if it overshot."""
        hessian = np.array([[sums.wzz, sums.wz], [sums.wz, sums.w]])
        if sums.loss > self.loss * (1 + _LOSS_TOLERANCE) or np.linalg.det(hessian) <= 0:
            self.step = self.step / 2
            return
        self.best, self.loss = self.best + self.step, sums.loss
        self.step = np.linalg.solve(hessian, [sums.rz, sums.r])
        self.is_done = bool(
            np.abs(self.step).max() <= _STEP_TOLERANCE * (1 + np.abs(self.best).max())
        )

    def result(self) -> tuple[float, float, float]:
        center, scale, slope, intercept = self.trial()
        return slope / scale, intercept - slope * center / scale, self.loss


def _summarize_by_model(counts_df: DataFrame) -> list[Row]:
    fraud_filter, non_fraud_filter = (
        f"FILTER (WHERE {LABEL} = {label})" for label in (1, 0)
    )
    overlap_expr = f"max(x) {fraud_filter} > min(x) {non_fraud_filter} AND max(x) {non_fraud_filter} > min(x) {fraud_filter}"
    return (
        counts_df.groupBy("model_name")
        .agg(
            expr("sum(n) AS transactions"),
            expr(f"sum(n * {LABEL}) AS frauds"),
            expr(f"{overlap_expr} AS overlaps"),
            expr("sum(n * x) / sum(n) AS center"),
            expr(f"sum(n * x) {fraud_filter} / sum(n) {fraud_filter} AS fraud_center"),
            expr("stddev_pop(x) AS scale"),
        )
        .collect()
    )


def _optimize(counts_df: DataFrame, fits: dict[str, _Fit]) -> None:
    for _ in range(_MAX_ITERATIONS):
        trials = {name: fit.trial() for name, fit in fits.items() if not fit.is_done}
        if not trials:
            return
        for sums in _compute_newton_sums(counts_df, trials):
            fits[sums.model_name].update(sums)
    raise InputError(
        f"The scores of {', '.join(trials)} separate the classes too well to fit."
    )


def _compute_newton_sums(
    counts_df: DataFrame, trials: dict[str, list[float]]
) -> list[Row]:
    """Compute each model's mean log loss and its gradient and Hessian terms.

    The terms are sums of residuals ``r`` and weights ``w`` times powers of the scaled logit ``z``.
    """
    trials_by_model = from_json(lit(json.dumps(trials)), "map<string, array<double>>")
    return (
        counts_df.withColumn("trial", try_element_at(trials_by_model, "model_name"))
        .filter("trial IS NOT NULL")
        .selectExpr(
            "model_name",
            "n",
            f"2 * {LABEL} - 1 AS side",
            "(x - trial[0]) / trial[1] AS z",
            "side * (trial[2] * z + trial[3]) AS margin",
            "n * side / (1 + exp(margin)) AS r",
            "n / (2 + 2 * cosh(margin)) AS w",
        )
        .groupBy("model_name")
        .agg(
            expr(
                "sum(n * (greatest(-margin, 0) + log1p(exp(-abs(margin))))) / sum(n) AS loss"
            ),
            expr("sum(r) AS r"),
            expr("sum(r * z) AS rz"),
            expr("sum(w) AS w"),
            expr("sum(w * z) AS wz"),
            expr("sum(w * z * z) AS wzz"),
        )
        .collect()
    )
