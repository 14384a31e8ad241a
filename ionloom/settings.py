"""Job configuration classes. Each is validated on construction, before any data is read."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass


@dataclass(frozen=True)
class Cutoffs:
    """Q-value thresholds per level. A row passes if its q-value is strictly below the threshold; nulls fail."""

    protein: float = 0.01
    peptide: float = 0.01
    peakgroup: float = 0.01
    fragment: float = 0.01

    def __post_init__(self) -> None:
        for level, threshold in asdict(self).items():
            if not 0 < threshold <= 1:
                raise ValueError(
                    f"the {level} cutoff must lie in (0, 1], got {threshold}"
                )


@dataclass(frozen=True)
class Estimator:
    """Fragment q-value estimation settings. `method` is "counted" (empirical) or "smoothed" (fitted distributions).

    Each decoy counts as `pi0 * target_decoy_ratio` false targets: `pi0` is the proportion of targets that are
    false, and the ratio corrects for libraries with fewer decoys than targets.
    """

    method: str = "counted"
    pi0: float = 1.0
    target_decoy_ratio: float = 1.0

    def __post_init__(self) -> None:
        if self.method not in ("counted", "smoothed"):
            raise ValueError(
                f"the estimator must be counted or smoothed, got {self.method!r}"
            )
        if not (0 < self.pi0 <= 1 and 0 < self.target_decoy_ratio < math.inf):
            raise ValueError(
                "pi0 must lie in (0, 1], and the target-to-decoy ratio must be positive"
            )


@dataclass(frozen=True)
class Refit:
    """Cross-validation settings for out-of-fold classifier training. Fits that reach `max_iterations` are reported."""

    n_folds: int = 2
    max_iterations: int = 25
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_folds < 2 or self.max_iterations < 1:
            raise ValueError(
                "cross-validation needs at least two folds and one iteration"
            )


@dataclass(frozen=True)
class Boosting:
    """Boosted tree hyperparameters. Each input is split into `n_bins` bins, with edges from about `edge_sample` rows."""

    n_trees: int = 20
    depth: int = 4
    rate: float = 0.2
    min_leaf_rows: int = 50
    n_bins: int = 64
    edge_sample: int = 20_000
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.n_trees, self.depth, self.min_leaf_rows) < 1
            or not 0 < self.rate <= 1
        ):
            raise ValueError(
                "trees, depth and rows per leaf must be at least 1, and the rate must lie in (0, 1]"
            )
        if not 2 <= self.n_bins <= self.edge_sample / 10:
            raise ValueError(
                "boosting needs at least two bins, and ten sampled rows for each"
            )


@dataclass(frozen=True)
class Extraction:
    """Settings for extracting signal from spectra. Tolerances are inclusive half-widths.

    `calibration` is "plain" (linear fit on all anchors), "robust" (outlier anchors are removed first) or
    "lowess" (locally weighted regression on the anchors left after outlier removal).
    """

    anchor_ppm: float = 50.0
    fragment_ppm: float = 15.0
    precursor_ppm: float = 10.0
    rt_tolerance: float = 300.0
    min_r_squared: float = 0.7
    max_peakgroups: int = 5
    calibration: str = "plain"

    def __post_init__(self) -> None:
        if self.calibration not in ("plain", "robust", "lowess"):
            raise ValueError(
                f"the calibration must be plain, robust or lowess, got {self.calibration!r}"
            )
        for name, value in asdict(self).items():
            if name != "calibration" and not value > 0:
                raise ValueError(f"{name} must be positive, got {value}")
        if self.min_r_squared > 1:
            raise ValueError(f"min_r_squared cannot exceed 1, got {self.min_r_squared}")


@dataclass(frozen=True)
class Learning:
    """Settings for training the peak-group model on a sample of the runs."""

    ratio: float = 0.1
    initial_fdr: float = 0.05
    iteration_fdr: float = 0.01
    repeats: int = 3
    max_iterations: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        for name in ("ratio", "initial_fdr", "iteration_fdr"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} must lie in (0, 1], got {getattr(self, name)}"
                )
        if self.repeats < 2 or self.max_iterations < 1:
            raise ValueError("learning needs at least two repeats and one iteration")


@dataclass(frozen=True)
class Intake:
    """Streaming ingestion settings. Runs continuously if `poll_seconds` > 0, otherwise stops after all available files."""

    files_per_batch: int = 1000
    poll_seconds: int = 0

    def __post_init__(self) -> None:
        if self.files_per_batch < 1 or self.poll_seconds < 0:
            raise ValueError(
                "a batch needs at least one file, and the polling interval cannot be negative"
            )


# Training data is extracted with a wider fragment tolerance from strictly calibrated runs.
TRAINING_EXTRACTION = Extraction(anchor_ppm=25.0, fragment_ppm=25.0, min_r_squared=0.95)
ROBUST_EXTRACTION = Extraction(min_r_squared=0.95, calibration="robust")
LOWESS_EXTRACTION = Extraction(min_r_squared=0.95, calibration="lowess")
