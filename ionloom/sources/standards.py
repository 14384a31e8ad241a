"""Merge a calibration library, which has its own ID space, into a spectral library."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionloom.staging import stage

Tables = dict[str, DataFrame]


def merge_irt_standards(library: Tables, standards: Tables) -> Tables:
    """Return the library with every precursor in `standards` flagged as `is_irt`.

    Precursors are matched on modified sequence and charge. Those found only in `standards` are inserted
    with their transitions, along with any of their peptides and proteins missing from the library.
    Inserted rows get IDs above the library's current maximum.
    """
    library, standards = (
        {name: stage(df) for name, df in tables.items()}
        for tables in (library, standards)
    )
    library_df = _with_ion_key(library)
    standards_df = _with_ion_key(standards)
    irt_flags_df = standards_df.select("ion", F.lit(True).alias("is_irt")).distinct()
    flagged_df = (
        library_df.drop("is_irt")
        .join(irt_flags_df, "ion", "left")
        .fillna(False, "is_irt")
        .drop("ion")
    )

    unmatched_df = standards_df.join(library_df, "ion", "left_anti").join(
        standards["transitions"], "precursor_id", "left_semi"
    )
    new_precursors_df = stage(
        unmatched_df.drop("ion").withColumn("is_irt", F.lit(True))
    )
    inserts = (
        {}
        if new_precursors_df.isEmpty()
        else _build_renumbered_tables(new_precursors_df, library, standards)
    )
    merged = library | {"precursors": flagged_df}
    return merged | {name: merged[name].unionByName(df) for name, df in inserts.items()}


def _with_ion_key(library: Tables) -> DataFrame:
    """Return the precursors with an `ion` column (modified sequence and charge), the join key across libraries."""
    sequences_df = library["peptides"].select("peptide_id", "modified_sequence")
    precursors_df = library["precursors"].join(sequences_df, "peptide_id", "left")
    ion_key = F.when(
        F.col("modified_sequence").isNotNull(), F.struct("modified_sequence", "charge")
    )
    return precursors_df.withColumn("ion", ion_key).drop("modified_sequence")


def _build_renumbered_tables(
    precursors_df: DataFrame, library: Tables, standards: Tables
) -> Tables:
    """Build the rows to insert into each library table for the given precursors of `standards`, with remapped IDs."""

    def offset_id(table_name: str, id_col: str) -> Column:
        max_library_id = library[table_name].agg(F.max(id_col)).first()[0]
        min_standard_id = standards[table_name].agg(F.min(id_col)).first()[0]
        return F.col(id_col) - (min_standard_id or 0) + ((max_library_id or 0) + 1)

    def resolve_ids(
        table_name: str, id_col: str, natural_key: str, referencing_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the `new_id` mapping for rows referenced by `referencing_df`, and those rows missing from the library."""
        existing_df = (
            library[table_name]
            .groupBy(natural_key, "decoy")
            .agg(F.min(id_col).alias("known_id"))
        )
        referenced_df = (
            standards[table_name]
            .join(referencing_df, id_col, "left_semi")
            .join(existing_df, [natural_key, "decoy"], "left")
        )
        referenced_df = stage(
            referenced_df.withColumn(
                "new_id", F.coalesce("known_id", offset_id(table_name, id_col))
            )
        )
        missing_df = (
            referenced_df.filter("known_id IS NULL")
            .withColumn(id_col, F.col("new_id"))
            .drop("known_id", "new_id")
        )
        return referenced_df.select(id_col, "new_id"), missing_df

    def remap_ids(df: DataFrame, id_map_df: DataFrame, id_col: str) -> DataFrame:
        return (
            df.join(id_map_df, id_col, "left")
            .withColumn(id_col, F.col("new_id"))
            .drop("new_id")
        )

    mapping_df = standards["peptide_protein_mapping"].join(
        precursors_df, "peptide_id", "left_semi"
    )
    peptide_ids_df, peptides_df = resolve_ids(
        "peptides", "peptide_id", "modified_sequence", precursors_df
    )
    protein_ids_df, proteins_df = resolve_ids(
        "proteins", "protein_id", "protein_accession", mapping_df
    )
    mapping_df = remap_ids(
        remap_ids(mapping_df, peptide_ids_df, "peptide_id"),
        protein_ids_df,
        "protein_id",
    ).dropna()
    id_exprs = {"precursor_id": offset_id("precursors", "precursor_id")}
    transitions_df = standards["transitions"].join(
        precursors_df, "precursor_id", "left_semi"
    )
    return {
        "proteins": proteins_df,
        "peptides": peptides_df,
        "peptide_protein_mapping": mapping_df,
        "precursors": remap_ids(
            precursors_df, peptide_ids_df, "peptide_id"
        ).withColumns(id_exprs),
        "transitions": transitions_df.withColumns(
            id_exprs | {"transition_id": offset_id("transitions", "transition_id")}
        ),
    }
