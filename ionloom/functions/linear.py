"""Standard scalers and linear models, evaluated as native column expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"


@dataclass(frozen=True)
class Scaler:
    """Mean and scale of each input feature, keyed by column name."""

    means: Mapping[str, float]
    scales: Mapping[str, float]

    def __post_init__(self) -> None:
        for name, mean in self.means.items():
            if not (math.isfinite(mean) and 0 < self.scales[name] < math.inf):
                raise ValueError(
                    f"input {name} needs a finite mean and a positive scale"
                )

    @property
    def inputs(self) -> list[str]:
        return list(self.means)

    def standardized(self) -> list[Column]:
        """Return `(value - mean) / scale` for each feature, keeping its column name."""
        return [
            ((F.col(name) - self.means[name]) / self.scales[name]).alias(name)
            for name in self.inputs
        ]


@dataclass(frozen=True)
class LinearModel:
    """Scores rows as `intercept + sum(weight * (value - mean) / scale)`; higher means more likely a target."""

    scaler: Scaler
    weights: Mapping[str, float]
    intercept: float

    def __post_init__(self) -> None:
        if not all(map(math.isfinite, [self.intercept, *self.weights.values()])):
            raise ValueError("weights and intercept must be finite")

    @property
    def inputs(self) -> list[str]:
        return self.scaler.inputs

    def score(self) -> Column:
        """Return the score of each row, or null if any feature is null."""
        return self.add_terms(self.inputs)

    def add_terms(self, feature_names: Iterable[str], to: str | None = None) -> Column:
        """Add the weighted terms of the given features to the column `to`, or to the intercept by default.

        This lets a table be reduced to a single partial score before it is shuffled for the join
        with the table that holds the remaining features.
        """
        means = self.scaler.means
        scales = self.scaler.scales
        terms = [
            f"{_double_literal(self.weights[name])} * (`{name}` - {_double_literal(means[name])}) / {_double_literal(scales[name])}"
            for name in feature_names
            if name in self.weights
        ]
        return F.expr(
            " + ".join([f"`{to}`" if to else _double_literal(self.intercept), *terms])
        )
