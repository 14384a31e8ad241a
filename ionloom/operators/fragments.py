"""Join fragments to their features and to the library to build flat tables and classifier inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ionloom.functions.columns import all_not_null
from ionloom.operators.library import get_peptide_protein_pairs, build_protein_links
from ionloom.operators.placement import RANGE, TASK, Partitioning, RangePartitioning
from ionloom.operators.scores import Scores
from ionloom.schemas import (
    FEATURE_KEY,
    FRAGMENT_KEY,
    FRAGMENT_ORDER,
    FRAGMENT_TABLE,
    TABLE_ORDER,
    TRAINING_TABLE,
    get_classifier_inputs,
    with_subscores,
)
from ionloom.sources.experiment import Experiment
from ionloom.staging import (
    COMPACT_PARQUET_OPTIONS,
    MAX_BROADCAST_ROWS,
    fits_broadcast,
    get_size_limit,
    stage,
)

_SAMPLED_SHARE, _SAMPLED_COPIES = 1e-3, 20


def deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Drop duplicate fragments. Duplicates within a partition are removed map-side, before the shuffle."""
    return fragments.dropDuplicates(list(FRAGMENT_KEY))


def deduplicate_if_skewed(fragments: DataFrame) -> DataFrame:
    """Guard against skew before materialized fragments are partitioned by feature.

    If a sample shows a feature with tens of thousands of rows, deduplicate first, at the cost of a shuffle.
    """
    sample_counts = (
        fragments.select("feature_id")
        .sample(_SAMPLED_SHARE, seed=0)
        .groupBy("feature_id")
        .count()
    )
    return (
        fragments
        if sample_counts.filter(F.col("count") >= _SAMPLED_COPIES).isEmpty()
        else deduplicate_fragments(fragments)
    )


def partition_fragments(
    fragments: DataFrame, min_partitions: int = 1
) -> tuple[DataFrame, Partitioning]:
    """Repartition materialized `fragments` by run and feature, and deduplicate them.

    Return the result, which has at least `min_partitions` partitions, and the partitioning used.
    """
    partitioning = Partitioning.by_run(fragments, "feature_id", n_least=min_partitions)
    return (
        partitioning.place(deduplicate_if_skewed(fragments)).dropDuplicates(
            partitioning.keys(FRAGMENT_ORDER)
        ),
        partitioning,
    )


def join_features(
    fragments: DataFrame, features: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join fragments to features with a sort-merge join.

    Both tables grow with the number of runs, so neither is broadcast. Without the hint, Spark's size estimates
    may pick the fragments as the smaller side.
    """
    return fragments.join(features.hint("merge"), FEATURE_KEY, how)


def join_by_run(fragments: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join materialized fragments to a table, clustering the result by run. `on` must include `FEATURE_KEY`."""
    partitioning = Partitioning.by_run(fragments, "feature_id")
    return partitioning.join(
        partitioning.place(fragments), partitioning.place(other), on
    ).drop(TASK)


def select_feature_times(features: DataFrame) -> DataFrame:
    """Select the feature columns that fragments inherit. The two width columns actually hold start and end times."""
    return features.selectExpr(
        *FEATURE_KEY,
        "precursor_id",
        "exp_rt AS rt_apex",
        "left_width AS rt_start",
        "right_width AS rt_end",
    )


def filter_known_transitions(fragments: DataFrame, transitions: DataFrame) -> DataFrame:
    """Keep the materialized `fragments` whose transition is in the library, avoiding a full shuffle.

    If the library is too large to broadcast, anti-join against the ids missing from it. If those are also too large
    to broadcast, prefilter with a Bloom filter and shuffle only the fragments that may have a missing id.
    """
    known_ids = transitions.select("transition_id")
    if fits_broadcast(known_ids):
        return fragments.join(F.broadcast(known_ids), "transition_id", "left_semi")
    observed_ids = stage(
        fragments.select("transition_id").distinct(), COMPACT_PARQUET_OPTIONS
    )
    unknown_ids = stage(observed_ids.join(known_ids, "transition_id", "left_anti"))
    if fits_broadcast(unknown_ids):
        return fragments.join(F.broadcast(unknown_ids), "transition_id", "left_anti")
    valid, maybe_unknown = _split_by_bloom_filter(
        fragments, unknown_ids, "transition_id"
    )
    return maybe_unknown.join(unknown_ids, "transition_id", "left_anti").unionByName(
        valid
    )


def _split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` is definitely not in `lookup_df` and rows whose `key` may be.

    Uses a Bloom filter of `MAX_BROADCAST_ROWS` 64-bit words.
    """
    digest = F.xxhash64(F.col(key).cast("bigint"))
    word_index = F.pmod(
        F.shiftright(digest, 18),
        F.lit(get_size_limit(df.sparkSession, MAX_BROADCAST_ROWS) or 1),
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    hash_cols = {"_digest": digest, "_word": word_index}
    bloom_filter = stage(
        lookup_df.withColumns(hash_cols)
        .groupBy("_word")
        .agg(F.bit_or(bitmask).alias("_bits"))
    )
    joined = df.withColumns(hash_cols).join(F.broadcast(bloom_filter), "_word", "left")
    might_contain = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.filter(~might_contain).select(*df.columns), joined.filter(
        might_contain
    ).select(*df.columns)


def flatten(
    experiment: Experiment,
    scores: Scores,
    links: DataFrame | None = None,
    per_fragment: DataFrame | None = None,
    ranges: RangePartitioning | None = None,
) -> DataFrame:
    """Build the fragment table: one wide row per fragment and protein, with peak group, peptide and protein scores.

    A fragment with no match in any one of the joined tables is dropped; `with_flatten_outcome` reports the reason.
    `links` is a precomputed `build_protein_links` result, and `per_fragment` has extra columns keyed by `FRAGMENT_KEY`.

    The measurements are shuffled once, and the output is clustered by run. Other fragment and feature attributes
    are assembled on narrow rows, then co-partitioned with and joined to the deduplicated fragments.

    Given `ranges`, a range partitioning of `select_feature_times`, the output is sorted by run and `TABLE_ORDER`.
    This requires a second shuffle, and features and proteins are joined only after it.
    """
    links = build_protein_links(experiment, scores) if links is None else links
    links = links.drop("decoy").withColumnRenamed("precursor_decoy", "decoy")
    feature_times = (
        ranges.groups if ranges else select_feature_times(experiment.features)
    )
    features = feature_times.join(scores.peakgroups, "feature_id").join(
        links, "precursor_id"
    )
    annotations = experiment.transitions.selectExpr(
        "transition_id", "annotation AS transition_annotation"
    )
    # Deduplication needs over twice as much memory per row as sorting a range partition.
    fragments, partitioning = partition_fragments(
        experiment.feature_transitions, 2 * ranges.n_tasks if ranges else 1
    )
    narrow_df = (
        fragments.select(*FRAGMENT_KEY) if per_fragment is None else per_fragment
    )
    if per_fragment is None and fits_broadcast(annotations):
        annotated = fragments.join(F.broadcast(annotations), "transition_id")
    else:
        attributes = partitioning.place(narrow_df.join(annotations, "transition_id"))
        annotated = partitioning.join(fragments, attributes, FRAGMENT_ORDER)
    extra_cols = (name for name in narrow_df.columns if name not in FRAGMENT_KEY)
    output_cols = with_subscores(FRAGMENT_TABLE, fragments.columns)
    if ranges:
        range_ids = partitioning.place(
            feature_times.select(*FEATURE_KEY, RANGE)
        ).distinct()
        with_range_ids = partitioning.join(annotated, range_ids, FEATURE_KEY)
        flat = ranges.join(with_range_ids, features, FEATURE_KEY).sortWithinPartitions(
            "run_id", *TABLE_ORDER
        )
    else:
        flat = partitioning.join(annotated, partitioning.place(features), FEATURE_KEY)
    return flat.selectExpr("run_id", *output_cols, *extra_cols)


def with_flatten_outcome(experiment: Experiment, scores: Scores) -> DataFrame:
    """Return each distinct fragment with its `outcome`: the first reason `flatten` would drop it, or "kept"."""

    def select_with_flag(df: DataFrame, flag_name: str, *columns: str) -> DataFrame:
        return df.select(*columns, F.lit(True).alias(flag_name))

    proteins = (
        get_peptide_protein_pairs(experiment)
        .join(
            select_with_flag(scores.proteins, "protein_score", "protein_id"),
            "protein_id",
            "left",
        )
        .groupBy("peptide_id")
        .agg(
            F.lit(True).alias("protein"),
            F.bool_or("protein_score").alias("protein_score"),
        )
    )
    precursors = (
        select_with_flag(
            experiment.precursors, "precursor", "precursor_id", "peptide_id"
        )
        .join(
            select_with_flag(experiment.peptides, "peptide", "peptide_id"),
            "peptide_id",
            "left",
        )
        .join(
            select_with_flag(scores.peptides, "peptide_score", "peptide_id"),
            "peptide_id",
            "left",
        )
        .join(proteins, "peptide_id", "left")
    )
    features = (
        select_with_flag(experiment.features, "feature", *FEATURE_KEY, "precursor_id")
        .join(precursors, "precursor_id", "left")
        .join(
            select_with_flag(scores.peakgroups, "peakgroup_score", "feature_id"),
            "feature_id",
            "left",
        )
    )
    required_flags = ("feature", "transition", "precursor", "peptide", "protein")
    required_flags += ("peakgroup_score", "peptide_score", "protein_score")
    outcome = F.coalesce(
        *(F.when(F.isnull(flag), f"no_{flag}") for flag in required_flags),
        F.lit("kept"),
    )
    transitions = select_with_flag(
        experiment.transitions, "transition", "transition_id"
    )
    fragments = deduplicate_fragments(experiment.feature_transitions).join(
        transitions, "transition_id", "left"
    )
    return join_features(fragments, features, "left").select(
        *FRAGMENT_KEY, outcome.alias("outcome")
    )


def build_labelled_fragments(experiment: Experiment) -> DataFrame:
    """Build the training table: fragments with their feature times and precursor decoy flag, clustered by run."""
    precursors = experiment.precursors.selectExpr(
        "precursor_id", "charge", "precursor_mz AS mz", "decoy"
    )
    features = select_feature_times(experiment.features).join(
        precursors, "precursor_id"
    )
    fragments, partitioning = partition_fragments(experiment.feature_transitions)
    labelled = partitioning.join(fragments, partitioning.place(features), FEATURE_KEY)
    return labelled.selectExpr(
        "run_id", *with_subscores(TRAINING_TABLE, fragments.columns)
    )


def with_classifier_inputs(fragments: DataFrame) -> DataFrame:
    """Add the derived input `rt_length` and the label `target` to a flat or training table."""
    return fragments.withColumns(
        {"rt_length": F.expr("rt_end - rt_start"), "target": F.expr("1 - decoy")}
    )


def build_classifier_rows(experiment: Experiment) -> DataFrame:
    """Return each fragment's classifier inputs, label and `is_complete` flag. Missing values are not imputed."""
    df = with_classifier_inputs(build_labelled_fragments(experiment))
    input_cols = get_classifier_inputs(df.columns)
    return df.select(
        *FRAGMENT_KEY,
        *input_cols,
        "target",
        all_not_null(input_cols).alias("is_complete"),
    )


def get_complete_rows(experiment: Experiment) -> DataFrame:
    """Return the fragments with no null inputs, which a classifier can be trained on."""
    return build_classifier_rows(experiment).filter("is_complete").drop("is_complete")
