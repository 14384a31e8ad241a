"""Pipeline stages that turn raw documents into packed training windows, and the runner that applies them.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus folder, and processes the full output
of the previous stage. All stages but the last preserve their input columns, including any extra ones.
Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ionloom.functions.columns import quote_identifier
from ionloom.llm.decontamination import find_contamination
from ionloom.llm.jaccard_join import jaccard_clusters
from ionloom.llm.language import fit_language_model, predict_language
from ionloom.llm.linking import content_digest
from ionloom.llm.queries import checksummed_pieces, read_corpus_table
from ionloom.llm.repeats import remove_repeated_substrings
from ionloom.sources.output import OutputStore
from ionloom.staging import (
    StageFolder,
    create_local_df,
    stage_lookup_table,
    stage_result,
)

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]
_STAGE_COUNTS_SCHEMA = {
    "stage_no": "int",
    "stage": "string",
    "rows_in": "bigint",
    "rows_out": "bigint",
}


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a language identification model trained on the labelled documents.

    The model rejects texts that are null, contain no letters or have no clear language, including any language
    absent from the labels. If no document is labelled there is no model, and only null or letterless texts are
    dropped. Rows are evaluated independently and are not modified.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(~predict_language(spark, F.col("text"), model).rejected)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near-duplicates.

    Rows that share an id are deduplicated deterministically by content, and rows with a null id are dropped.
    Texts without words are never treated as duplicates.
    """
    duplicate_ids = jaccard_clusters(docs).filter(~F.col("kept")).select("doc_id")
    retained_docs = (
        docs.filter(F.col("doc_id").isNotNull())
        .join(stage_lookup_table(duplicate_ids), "doc_id", "anti")
        .select(*_quoted_columns(docs))
    )
    non_unique_ids = stage_lookup_table(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if non_unique_ids.isEmpty():
        return retained_docs
    row = F.struct(*_quoted_columns(docs))
    canonical_row = F.min_by(
        row, F.struct(content_digest(F.col("text")), F.xxhash64(F.to_json(row)))
    ).alias("chosen")
    deduplicated = (
        retained_docs.join(non_unique_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(canonical_row)
        .select("chosen.*")
    )
    return deduplicated.unionByName(
        retained_docs.join(non_unique_ids, "doc_id", "anti")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once from `text`, and update `n_chars`.

    Documents left empty by the removal are dropped. Unaffected rows, including null and empty texts, are unchanged.
    """
    passthrough_cols = [name for name in docs.columns if name != "text"]
    is_modified = F.col("n_removed") > 0
    text = F.col("kept_text")
    cleaned = remove_repeated_substrings(docs, carry=passthrough_cols).filter(
        ~is_modified | (F.col("n_removed") < F.col("n_bytes"))
    )
    updated_cols = {
        "text": text,
        "n_chars": F.when(is_modified, F.length(text)).otherwise(
            F.col("carried")["n_chars"]
        ),
    }
    return cleaned.select(
        *(
            updated_cols.get(name, F.col("carried")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words, or an entire shorter item, with the corpus benchmark.

    Rows with the same id, including null, are dropped together. Texts without words are kept.
    """
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    contaminated_ids = stage_lookup_table(
        contamination.filter("contaminated").select("doc_id")
    )
    return docs.join(
        contaminated_ids, docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]), "anti"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows into pieces that fill 4,096-token windows matching the corpus's source mixture.

    Null text yields only the end token. Duplicate rows and rows with a null id or source are all packed.
    """
    return checksummed_pieces(docs)


def run_stages(
    spark: SparkSession,
    sf_dir: str,
    stages: Sequence[Stage],
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the named stages in order to the corpus's `documents` table. Empty input produces empty output.

    Each result is materialised as Parquet, read back, and deleted once the next one is written. Input and output
    row counts are logged for each stage, and written as `stage_counts` if `output_dir` is set.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_folder = StageFolder(spark)
    counts = []
    n_rows = docs.count()
    for stage_no, (name, stage_fn) in enumerate(stages, 1):
        folder = StageFolder(spark)
        with folder.receiving():
            docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
        previous_folder.remove()
        counts.append((stage_no, name, n_rows, docs.count()))
        log.info("stage %d, %s: %d rows in, %d out", *counts[-1])
        previous_folder, n_rows = folder, counts[-1][-1]
    if output_dir:
        OutputStore(spark, output_dir).write(
            "stage_counts",
            create_local_df(spark, counts, _STAGE_COUNTS_SCHEMA).coalesce(1),
        )
    return docs


def _quoted_columns(docs: DataFrame) -> list[str]:
    return [quote_identifier(name) for name in docs.columns]
