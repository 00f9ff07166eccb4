"""Gamma regression on lag features, fitted by Newton steps over the series table.

With a log link, the loss, its gradient and its curvature all follow from one
matrix: the sums of products of the inputs, each row weighted by its label over
its prediction. A step is one pass over the series, tasks send one matrix
whatever the number of rows, and a handful of steps reach the minimum.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from panelcast.config import DEFAULT_SPEC, PanelSpec
from panelcast.operators.series import SeriesBlock, block_sums

#: No logarithm of a 64-bit count is larger.
_LARGEST_LOG = 44.0


@dataclass(frozen=True)
class GammaModel:
    """exp(``weights`` times (1, inputs)): always positive."""

    weights: np.ndarray

    def predict(self, block: SeriesBlock, mt: int) -> np.ndarray:
        return np.exp(inputs(block, mt) @ self.weights)


def inputs(block: SeriesBlock, mt: int) -> np.ndarray:
    """1, then ln(1 + lag) of each lag, 0 where it is missing, then for each lag whether it is missing."""
    known = block.past(block.derived("log", lambda held: np.nan_to_num(np.log1p(held))), mt)
    missing = block.past(block.derived("missing", np.isnan), mt)
    return np.column_stack([np.ones(block.size), known, missing])


def _moments(series: DataFrame, months: list[int], weights: np.ndarray | None, spec: PanelSpec) -> np.ndarray:
    """Sums of products of (inputs, ln label) over rows with a positive label.

    With ``weights``, each row counts as its label over its prediction.
    """
    size = 2 * len(spec.lag_names()) + 2

    def add(block: SeriesBlock) -> np.ndarray:
        total = np.zeros((size, size))
        for mt in months:
            rows = block.label(mt) > 0
            label, x = block.label(mt)[rows], inputs(block, mt)[rows]
            told = np.column_stack([x, np.log(label)])
            with np.errstate(over="ignore", invalid="ignore"):  # a step that is too long; it is shortened
                total += told.T @ (told if weights is None else told * (label * np.exp(-(x @ weights)))[:, None])
        return total

    return block_sums(series, (size, size), add, spec)


def fit_gamma(series: DataFrame, months: Iterable[int], penalty: float = 0.001,
              spec: PanelSpec = DEFAULT_SPEC) -> GammaModel | None:
    """The minimum of mean(label / prediction + ln prediction) plus ``penalty`` times the sum of the squared weights.

    Each weight counts times its input's standard deviation; inputs that never
    vary are left out. Steps end when another would change no prediction by a
    millionth. Without a positive label there is no model.
    """
    months = list(months)
    plain = _moments(series, months, None, spec)
    n = plain[0, 0]
    if not n:
        return None
    plain /= n
    spread = np.diag(plain) - plain[0] ** 2
    used = np.r_[0, [i for i in range(1, len(plain) - 1) if spread[i] > 1e-12 * plain[i, i]]].astype(int)
    scale = np.r_[1.0, np.sqrt(spread[used[1:]])]
    ridge = np.r_[0.0, np.full(len(used) - 1, 2 * penalty)]
    means = plain[0, used] / scale
    largest = np.where(used <= len(spec.lag_names()), _LARGEST_LOG, 1.0) / scale
    largest[0] = 1.0

    def told(scaled: np.ndarray) -> tuple[float, np.ndarray]:
        """The loss at ``scaled`` weights, and the weighted means of products there."""
        weights = np.zeros(len(plain) - 1)
        weights[used] = scaled / scale
        held = _moments(series, months, weights, spec)[np.ix_(used, used)] / n / np.outer(scale, scale)
        loss = held[0, 0] + means @ scaled + ridge @ scaled ** 2 / 2
        return loss if np.isfinite(held).all() else np.inf, held

    # Least squares on the logarithms come close to the minimum; without them the mean label is a safe start.
    at = np.linalg.solve(plain[np.ix_(used, used)] / np.outer(scale, scale) + np.diag(ridge),
                         plain[used, -1] / scale)
    loss, held = told(at)
    while True:
        step = np.linalg.solve(held + np.diag(ridge), held[0] - means - ridge * at)
        if np.abs(step) @ largest < 1e-6:
            break
        size, (new_loss, new_held) = 1.0, told(at + step)
        while not new_loss <= loss + 1e-12 * abs(loss) and size > 1e-6:
            size /= 4
            new_loss, new_held = told(at + size * step)
        if size <= 1e-6:  # rounding hides any further gain
            break
        at, loss, held = at + size * step, new_loss, new_held
    weights = np.zeros(len(plain) - 1)
    weights[used] = at / scale
    return GammaModel(weights)
