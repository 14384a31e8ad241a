"""FDR control at all four levels: protein, peptide, peak group and fragment."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionloom.functions.linear import LinearModel
from ionloom.operators.fdr import stage_qvalues, filter_by_fdr
from ionloom.operators.fragment_scoring import (
    ScoringConfig,
    get_weighted_counts,
    with_fragment_qvalues,
)
from ionloom.operators.fragments import (
    deduplicate_fragments,
    select_feature_times,
    flatten,
    filter_known_transitions,
)
from ionloom.operators.library import (
    IDENTIFICATION_KEY,
    get_identified_pairs,
    mark_identified,
    build_protein_links,
)
from ionloom.operators.placement import RangePartitioning, estimate_num_partitions
from ionloom.operators.profiling import warn_about_zero_inputs
from ionloom.operators.scores import Scores
from ionloom.operators.scoring import (
    finalize_scores,
    unpivot_model_scores,
    compute_partial_scores,
    get_score_columns,
    with_linear_score,
)
from ionloom.schemas import FEATURE_ORDER, FRAGMENT_KEY
from ionloom.settings import Cutoffs, Estimator
from ionloom.sources.experiment import Experiment, Model
from ionloom.staging import (
    COMPACT_PARQUET_OPTIONS,
    estimate_shuffle_partitions,
    run_concurrently,
    sized_shuffles,
    stage,
)

LABEL_COLUMNS = [
    "precursor_id",
    "protein_accession",
    "modified_sequence",
    "precursor_charge",
]
_MEASUREMENT_COLUMNS = ["apex_intensity", "rt_apex", "peakgroup_qvalue"]
_SCORE_COLUMNS = ["fragment_score", "fragment_qvalue"]
CONFIDENT_COLUMNS = [
    "run_id",
    "precursor_id",
    "feature_id",
    "transition_id",
    *_MEASUREMENT_COLUMNS,
    *_SCORE_COLUMNS,
]


@dataclass(frozen=True)
class FragmentEvidence:
    """A narrow representation of the scored fragment table, without the per-protein duplicate rows.

    `fragments` has one row per fragment (and per model, when comparing several). Its `n_proteins` column
    is the number of flat table rows it represents, and `is_identified` is true if any of them passes the
    protein and peptide cutoffs. `links` is the output of `build_protein_links` with that flag per protein.
    `by` lists the grouping columns within which `estimator` computes fragment q-values. `refits` is the
    per-run report if the classifiers were refitted. `linear` is the stored linear model if it produced
    all the scores, otherwise None.
    """

    fragments: DataFrame
    links: DataFrame
    cutoffs: Cutoffs
    by: tuple[str, ...] = ("run_id",)
    estimator: Estimator = Estimator()
    refits: DataFrame | None = None
    linear: LinearModel | None = None

    @classmethod
    def gather(
        cls,
        experiment: Experiment,
        scores: Scores,
        scoring: ScoringConfig,
        cutoffs: Cutoffs = Cutoffs(),
        links: DataFrame | None = None,
        *,
        scores_only: bool = False,
    ) -> FragmentEvidence:
        """Score the experiment's fragments. Pass `links` from `stage_identified_links` to reuse them across batches.

        With `scores_only`, the fragments can be ranked but lack the columns needed for quantification and
        for the protein, peptide and peak group cutoffs.
        """
        links = (
            stage_identified_links(experiment, scores, cutoffs)
            if links is None
            else links
        )
        input_cols = scoring.needed_inputs(experiment.subscores)
        with sized_shuffles(experiment.features, experiment.feature_transitions):
            narrow_df = build_narrow_fragments(
                experiment,
                scores,
                links,
                {"fragment_score": scoring.model},
                *input_cols,
            )
            fragments, refits = scoring.apply(
                narrow_df.drop("is_identified", *_MEASUREMENT_COLUMNS)
                if scores_only
                else narrow_df
            )
        linear_model = (
            scoring.model
            if scoring.kind == "stored" and isinstance(scoring.model, LinearModel)
            else None
        )
        return cls(
            fragments,
            links,
            cutoffs,
            estimator=scoring.estimator,
            refits=refits,
            linear=linear_model,
        )

    @classmethod
    def per_model(
        cls,
        experiment: Experiment,
        scores: Scores,
        models: Mapping[str, Model],
        cutoffs: Cutoffs,
    ) -> FragmentEvidence:
        """Build evidence for several classifiers, keyed by `model_id`, in a single pass over the runs."""
        links = stage_identified_links(experiment, scores, cutoffs)
        fragments = stage(
            build_narrow_fragments(experiment, scores, links, get_score_columns(models))
        )
        return cls(
            unpivot_model_scores(fragments, models, "fragment_score"),
            links,
            cutoffs,
            ("model_id", "run_id"),
        )

    @property
    def counts(self) -> tuple[Column, Column]:
        return get_weighted_counts(self.estimator)

    @cached_property
    def ranked(self) -> DataFrame:
        """A staged DataFrame of all fragments with their `fragment_qvalue`."""
        with sized_shuffles(self.fragments):
            if self.estimator.method == "smoothed":
                return stage(
                    with_fragment_qvalues(self.fragments, self.estimator, self.by)
                )
            return stage_qvalues(
                self.fragments,
                self.by,
                "fragment_score",
                "fragment_qvalue",
                self.counts,
            )

    @property
    def passes_upper_levels(self) -> Column:
        return F.col("is_identified") & (
            F.col("peakgroup_qvalue") < self.cutoffs.peakgroup
        )

    def within_fragment_fdr(self) -> DataFrame:
        """The fragments below the fragment cutoff alone, decoys included."""
        if self.estimator.method == "smoothed":
            return self.ranked.filter(F.col("fragment_qvalue") < self.cutoffs.fragment)
        return filter_by_fdr(
            self.fragments,
            self.by,
            self.cutoffs.fragment,
            "fragment_score",
            self.counts,
        )

    def confident(self) -> DataFrame:
        """Return the fragments that pass all four cutoffs. The result has scores but may lack `fragment_qvalue`."""
        return self.within_fragment_fdr().filter(self.passes_upper_levels)

    def confident_with_qvalues(self) -> DataFrame:
        """Like `confident`, but with `fragment_qvalue`. Decoys must be kept until the q-values are computed."""
        if self.estimator.method == "smoothed":
            return self.confident()
        passing = stage(self.within_fragment_fdr())
        return with_fragment_qvalues(passing, self.estimator, self.by).filter(
            self.passes_upper_levels
        )

    def feature_ranges(self, experiment: Experiment) -> RangePartitioning:
        """Range-partition the features in fragment table order, balancing fragment table rows across partitions."""
        n_rows = self.fragments.agg(F.sum("n_proteins")).first()[0] or 0
        source_tables = experiment.features, experiment.feature_transitions
        n_partitions = max(
            estimate_num_partitions(experiment.spark, n_rows),
            estimate_shuffle_partitions(*source_tables),
        )
        row_counts = self.fragments.groupBy("feature_id").agg(
            F.sum("n_proteins").alias("n_rows")
        )
        features = select_feature_times(experiment.features).join(
            row_counts, "feature_id"
        )
        return RangePartitioning.of(
            features, ["run_id", *FEATURE_ORDER], "n_rows", n_partitions
        )

    def scored_table(
        self,
        experiment: Experiment,
        scores: Scores,
        *,
        keeps_ranked: bool = False,
        ranges: RangePartitioning | None = None,
    ) -> DataFrame:
        """Build the wide fragment table for this evidence, with scores and q-values, clustered by run.

        Warns about inputs that are all zero within a run. Set `keeps_ranked` to cache `ranked` for reuse; otherwise
        only the columns needed for the join are staged. Linear scores are cheaper to recompute than to shuffle.
        If `ranges` from `feature_ranges` is given, the table is sorted as in `flatten`.
        """
        ranked_cols = [
            *FRAGMENT_KEY,
            *(["fragment_qvalue"] if self.linear else _SCORE_COLUMNS),
        ]

        def rank_fragments() -> DataFrame:
            if keeps_ranked:
                return self.ranked.select(*ranked_cols)
            return stage(
                with_fragment_qvalues(self.fragments, self.estimator, self.by).select(
                    *ranked_cols
                )
            )

        rt_lengths = experiment.features.selectExpr(
            "run_id", "right_width - left_width AS rt_length"
        )
        labels = self.fragments.selectExpr("run_id", "1 - decoy AS target")
        check_inputs = partial(
            warn_about_zero_inputs, experiment.feature_transitions, rt_lengths, labels
        )
        ranked, _ = run_concurrently(experiment.spark, rank_fragments, check_inputs)
        flat_df = flatten(experiment, scores, self.links, ranked, ranges)
        if self.linear:
            flat_df = with_linear_score(
                flat_df, self.linear, experiment.subscores, "fragment_score"
            )
        return flat_df.select(*flat_df.drop(*_SCORE_COLUMNS).columns, *_SCORE_COLUMNS)

    def labels(self) -> DataFrame:
        """Return one row per precursor and identified accession, with sequence and charge."""
        return get_precursor_labels(self.links.filter("is_identified"))

    def per_protein(self, fragments: DataFrame) -> DataFrame:
        """Expand `fragments` to one row per `protein_id`, matching the grain of the fragment table."""
        return fragments.join(
            self.links.select("precursor_id", "protein_id"), "precursor_id"
        )


def stage_identified_links(
    experiment: Experiment, scores: Scores, cutoffs: Cutoffs
) -> DataFrame:
    """Stage the output of `build_protein_links` and add the `is_identified` flag."""
    return mark_identified(stage(build_protein_links(experiment, scores)), cutoffs)


def get_precursor_labels(df: DataFrame) -> DataFrame:
    """Return the distinct matrix row labels: precursor, accession, sequence and charge."""
    return df.select(*LABEL_COLUMNS).distinct()


def build_narrow_fragments(
    experiment: Experiment,
    scores: Scores,
    links: DataFrame,
    models: Mapping[str, Model],
    *input_cols: str,
) -> DataFrame:
    """Build `FragmentEvidence.fragments`, with one score column per entry of `models` and any classifier `input_cols`."""
    precursors = links.groupBy(
        "precursor_id", F.col("precursor_decoy").alias("decoy")
    ).agg(
        F.count("*").alias("n_proteins"),
        F.bool_or("is_identified").alias("is_identified"),
    )
    features = (
        select_feature_times(experiment.features)
        .join(precursors, "precursor_id")
        .join(scores.peakgroups, "feature_id")
    )
    fragments = compute_partial_scores(
        filter_known_transitions(
            experiment.feature_transitions, experiment.transitions
        ),
        models,
    )
    scored_df = finalize_scores(fragments, features, models)
    return scored_df.select(
        *FRAGMENT_KEY, *precursors.columns, *_MEASUREMENT_COLUMNS, *models, *input_cols
    )


def filter_identified_rows(
    scored_df: DataFrame, global_table: DataFrame, cutoffs: Cutoffs
) -> DataFrame:
    """Keep the rows of a flat fragment table whose protein and peptide are identified in `global_table`."""
    return scored_df.join(
        stage(get_identified_pairs(global_table, cutoffs).select(*IDENTIFICATION_KEY)),
        IDENTIFICATION_KEY,
        "left_semi",
    )


def passes_run_cutoffs(cutoffs: Cutoffs) -> Column:
    """Return a predicate on a scored flat table for the two cutoffs that do not depend on other runs."""
    return (F.col("peakgroup_qvalue") < cutoffs.peakgroup) & (
        F.col("fragment_qvalue") < cutoffs.fragment
    )


def filter_confident_rows(
    scored_df: DataFrame, global_table: DataFrame, cutoffs: Cutoffs
) -> tuple[DataFrame, DataFrame]:
    """Apply all four cutoffs to a scored flat table and return the deduplicated fragments and their precursor labels."""
    selected_cols = [
        name
        for name in dict.fromkeys(CONFIDENT_COLUMNS + LABEL_COLUMNS)
        if name in scored_df.columns
    ]
    passing = filter_identified_rows(
        scored_df.filter(passes_run_cutoffs(cutoffs)), global_table, cutoffs
    )
    confident_df = stage(passing.select(*selected_cols), COMPACT_PARQUET_OPTIONS)
    return deduplicate_fragments(
        confident_df.drop(*LABEL_COLUMNS[1:])
    ), get_precursor_labels(confident_df)
