"""Configurable fragment scoring and q-value estimation.

Both steps operate on *narrow fragments*: one row per fragment with `decoy`, `n_proteins` and the stored
classifier's `fragment_score`, plus the classifier inputs if another scorer will replace that score.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionloom.functions.columns import all_not_null
from ionloom.functions.linear import LinearModel
from ionloom.operators.binned_fdr import with_smoothed_qvalues
from ionloom.operators.cross_validation import with_out_of_fold_probability
from ionloom.operators.fdr import get_class_counts, with_qvalues
from ionloom.operators.fragments import join_by_run, with_classifier_inputs
from ionloom.operators.profiling import warn_about_zero_inputs
from ionloom.operators.scoring import Scorer, apply_scorer
from ionloom.schemas import FRAGMENT_KEY, FRAGMENT_ORDER, get_classifier_inputs
from ionloom.settings import Estimator, Refit
from ionloom.sources.experiment import Model
from ionloom.staging import (
    COMPACT_PARQUET_OPTIONS,
    stage_lookup_table,
    collect_run_ids,
    stage,
)

log = logging.getLogger(__name__)

REFIT_REPORT_SCHEMA = {"run_id": "string", "scorer": "string", "converged": "boolean"}


@dataclass(frozen=True, eq=False)
class ScoringConfig:
    """Configuration for fragment scoring.

    `scorer` is "stored" to use `model` unchanged, "refit", or any model accepted by `apply_scorer`.
    A refit scores each run with out-of-fold probabilities, using inputs standardized by the model's scaler.
    Runs in which a fold lacks a class fall back to the stored model's scores.
    """

    model: Model
    scorer: Scorer | str = "stored"
    estimator: Estimator = Estimator()
    refit: Refit = Refit()

    def __post_init__(self) -> None:
        if isinstance(self.scorer, str) and self.scorer not in ("stored", "refit"):
            raise ValueError(
                f"the scorer must be stored, refit or a model, got {self.scorer!r}"
            )
        if self.kind == "refit" and not isinstance(self.model, LinearModel):
            raise ValueError("a refit needs the scaler of a linear model")

    @property
    def kind(self) -> str:
        return self.scorer if isinstance(self.scorer, str) else "supplied"

    def signature(self) -> object:
        """Return the fingerprint compared on restart. A supplied model never matches, as changes to it are undetectable."""
        return (
            uuid.uuid4()
            if self.kind == "supplied"
            else (self.model, self.kind, self.estimator, self.refit)
        )

    def needed_inputs(self, columns: Sequence[str]) -> list[str]:
        """Return the classifier inputs that narrow fragments must retain, given the source table's `columns`."""
        return {
            "stored": [],
            "refit": self.model.inputs,
            "supplied": get_classifier_inputs(columns),
        }[self.kind]

    def apply(self, narrow_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the staged fragments with final scores and, after a refit, one `REFIT_REPORT_SCHEMA` row per run."""
        input_cols = self.needed_inputs(narrow_df.columns)
        if self.kind == "refit":
            return self._refitted(stage(narrow_df), input_cols)
        if self.kind == "supplied":
            scored_df = apply_scorer(narrow_df, self.scorer)
            narrow_df = scored_df.withColumn("fragment_score", F.col("score")).drop(
                "score", *input_cols
            )
        return stage(narrow_df, COMPACT_PARQUET_OPTIONS), None

    def _refitted(
        self, narrow_df: DataFrame, input_cols: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        is_complete = all_not_null(input_cols)
        labelled = narrow_df.filter(is_complete).withColumn(
            "target", 1 - F.col("decoy")
        )
        predictions = with_out_of_fold_probability(
            labelled, ["run_id"], self.model.scaler, self.refit
        )
        combined = predictions.unionByName(
            narrow_df.filter(~is_complete), allowMissingColumns=True
        )

        is_refitted = (F.count("probability") == F.count("fold")) & (
            F.count("fold") > 0
        )
        scorer = F.when(is_refitted, "refit").otherwise("stored")
        converged = F.when(is_refitted, F.bool_and("converged"))
        refits = stage_lookup_table(
            combined.groupBy("run_id").agg(
                scorer.alias("scorer"), converged.alias("converged")
            )
        )
        if fallback_run_ids := collect_run_ids(refits.filter("scorer = 'stored'")):
            log.warning(
                "runs that lack a class in some fold keep the stored model's scores: %s",
                fallback_run_ids,
            )
        final_score = F.expr("if(scorer = 'refit', probability, fragment_score)")
        scored_df = combined.join(refits, "run_id").withColumn(
            "fragment_score", final_score
        )
        return stage(scored_df.select(*narrow_df.drop(*input_cols).columns)), refits


def get_weighted_counts(estimator: Estimator) -> tuple[Column, Column]:
    """Return the target and estimated false target counts of a narrow fragment, weighted by `n_proteins`."""
    targets, decoys = get_class_counts("n_proteins")
    decoy_weight = estimator.pi0 * estimator.target_decoy_ratio
    return targets, decoys if decoy_weight == 1 else decoys * decoy_weight


def with_fragment_qvalues(
    fragments: DataFrame, estimator: Estimator, by: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Add `fragment_qvalue` to staged narrow fragments."""
    add_qvalues = (
        with_smoothed_qvalues if estimator.method == "smoothed" else with_qvalues
    )
    return add_qvalues(
        fragments,
        by,
        "fragment_score",
        "fragment_qvalue",
        get_weighted_counts(estimator),
    )


def score_flat_table(
    flat_df: DataFrame, scoring: ScoringConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Return the fragment table with `fragment_score` and `fragment_qvalue`, and the refit report, if any.

    `flat_df` must contain complete runs and is scanned several times, so pass a materialized table. Only narrow
    rows are ranked. Runs with an all-zero input trigger a warning but are still scored. The result is clustered by run.
    """
    scored_df = with_classifier_inputs(flat_df).withColumn(
        "fragment_score", scoring.model.score()
    )
    warn_about_zero_inputs(scored_df)
    first_aggs = (
        F.first(name).alias(name)
        for name in ("decoy", "fragment_score", *scoring.needed_inputs(flat_df.columns))
    )
    fragments, refits = scoring.apply(
        scored_df.groupBy(*FRAGMENT_KEY).agg(
            F.count("*").alias("n_proteins"), *first_aggs
        )
    )
    ranked = with_fragment_qvalues(fragments, scoring.estimator).drop(
        "decoy", "n_proteins"
    )
    return (
        join_by_run(flat_df, ranked, FRAGMENT_ORDER).select(
            *flat_df.columns, "fragment_score", "fragment_qvalue"
        ),
        refits,
    )
