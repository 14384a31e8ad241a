"""Spectral library operators: assays and links from precursors to scored proteins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionloom.functions.columns import concat_distinct
from ionloom.operators.scores import Scores
from ionloom.settings import Cutoffs
from ionloom.sources.experiment import Experiment

IDENTIFICATION_KEY = ["protein_accession", "modified_sequence"]


def get_peptide_protein_pairs(experiment: Experiment) -> DataFrame:
    """Return the distinct peptide-protein pairs with their protein accession, excluding unknown proteins."""
    return experiment.peptide_protein_mapping.distinct().join(
        experiment.proteins.drop("decoy"), "protein_id"
    )


def build_assay_table(experiment: Experiment) -> DataFrame:
    """Return one row per transition with its precursor, peptide and protein accessions."""
    accessions = (
        get_peptide_protein_pairs(experiment)
        .groupBy("peptide_id")
        .agg(
            concat_distinct("protein_accession").alias("proteins"),
            F.size(F.collect_set("protein_accession")).alias("n"),
        )
    )
    peptides = experiment.peptides.select("peptide_id", "modified_sequence").join(
        accessions, "peptide_id", "left"
    )
    return experiment.transitions.join(
        experiment.precursors.join(peptides, "peptide_id"), "precursor_id"
    ).select(
        "transition_id",
        "precursor_id",
        "peptide_id",
        "modified_sequence",
        "charge",
        "precursor_mz",
        "product_mz",
        "library_rt",
        "library_intensity",
        "annotation",
        "decoy",
        "is_irt",
        "proteins",
        F.zeroifnull("n").cast("bigint").alias("n_proteins"),
    )


def find_orphan_transitions(experiment: Experiment) -> DataFrame:
    """Return the transitions that `build_assay_table` drops, with the `reason`."""
    precursors = experiment.precursors.select(
        "precursor_id", "peptide_id", F.lit(True).alias("has_precursor")
    )
    return (
        experiment.transitions.join(precursors, "precursor_id", "left")
        .join(experiment.peptides, "peptide_id", "left_anti")
        .selectExpr(
            "transition_id",
            "precursor_id",
            "if(has_precursor, 'no_peptide', 'no_precursor') AS reason",
        )
    )


def build_protein_links(experiment: Experiment, scores: Scores) -> DataFrame:
    """Return one row per precursor and protein, where both the peptide and the protein have a score row.

    Rows include the library attributes of the precursor, peptide and protein. `decoy` is the peptide's
    flag, as in the global table, and `precursor_decoy` is the precursor's.
    """
    precursors = experiment.precursors.selectExpr(
        "precursor_id",
        "peptide_id",
        "charge AS precursor_charge",
        "precursor_mz",
        "decoy AS precursor_decoy",
    )
    return (
        get_peptide_protein_pairs(experiment)
        .join(scores.proteins, "protein_id")
        .join(experiment.peptides, "peptide_id")
        .join(scores.peptides, "peptide_id")
        .join(precursors, "peptide_id")
    )


def passes_global_cutoffs(cutoffs: Cutoffs) -> Column:
    return (F.col("protein_qvalue") < cutoffs.protein) & (
        F.col("peptide_qvalue") < cutoffs.peptide
    )


def get_identified_pairs(links: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Return the target (accession, sequence) pairs that pass both global cutoffs.

    `links` is a `build_protein_links` result or a global table. Pairs are keyed by their strings, so if
    one id passes, every id with the same accession and sequence counts as identified.
    """
    passing = links.filter(passes_global_cutoffs(cutoffs) & (F.col("decoy") == 0))
    return passing.groupBy(*IDENTIFICATION_KEY).agg(
        F.count_distinct("precursor_id").alias("n_precursors")
    )


def mark_identified(links: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Add `is_identified`: whether `get_identified_pairs` includes the link's accession and sequence."""
    pairs = get_identified_pairs(links, cutoffs).select(
        *IDENTIFICATION_KEY, F.lit(True).alias("is_identified")
    )
    return links.join(pairs, IDENTIFICATION_KEY, "left").fillna(False, "is_identified")
