"""Brute-force reference implementations for testing the distributed statistics."""

from __future__ import annotations

import numpy as np
import pandas as pd


def compute_qvalues(scores: pd.Series, decoys: pd.Series) -> pd.Series:
    """Compute target-decoy q-values for one group, returning NaN where the score is missing."""
    min_fdr, qvalue_by_score = 1.0, {}
    for score in np.unique(scores.dropna()):
        decoy_flags = decoys.to_numpy()[scores.to_numpy() >= score]
        min_fdr = qvalue_by_score[score] = min(
            min_fdr, decoy_flags.sum() / max(1, len(decoy_flags) - decoy_flags.sum())
        )
    return scores.map(qvalue_by_score).astype(float)


def compute_qvalues_by_run(
    df: pd.DataFrame, scores: pd.Series, decoys: pd.Series
) -> pd.Series:
    run_qvalues = [
        compute_qvalues(scores[index], decoys[index])
        for index in df.groupby("run_id").groups.values()
    ]
    return pd.concat(run_qvalues).reindex(df.index)


def count_accepted_targets(df: pd.DataFrame, scores: pd.Series) -> int:
    """Count the targets with a q-value below 1% within their run."""
    return int(
        ((compute_qvalues_by_run(df, scores, df.decoy) < 0.01) & (df.decoy == 0)).sum()
    )


def roc_area(scores: pd.Series, targets: pd.Series) -> float:
    """Compute the area under the ROC curve using the rank-sum formula."""
    n_targets = targets.sum()
    n_decoys = (1 - targets).sum()
    return (scores.rank()[targets == 1].sum() - n_targets * (n_targets + 1) / 2) / (
        n_targets * n_decoys
    )


def compute_linear_scores(df: pd.DataFrame, model: pd.DataFrame) -> pd.Series:
    """Score each row with a linear model that follows the `model_weights` schema."""
    terms = (
        term.weight * (df[term.feature] - term["mean"]) / term.scale
        for _, term in model.iterrows()
    )
    return model.intercept.iloc[0] + sum(terms)


def read_stored_model(data_dir: str, model_id: str) -> pd.DataFrame:
    weights = pd.read_parquet(f"{data_dir}/model_weights.parquet")
    return weights[weights.model_id == model_id]
