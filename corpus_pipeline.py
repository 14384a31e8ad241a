"""Five-stage pipeline from raw documents to packed training sequences. See `ionloom.llm.pipeline_stages`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ionloom.llm import pipeline_stages

STAGES = [
    ("language_id", pipeline_stages.drop_unidentified),
    ("jaccard_join", pipeline_stages.drop_near_duplicates),
    ("suffix_array_dedup", pipeline_stages.cut_repeated_passages),
    ("decontamination", pipeline_stages.drop_contaminated),
    ("packing", pipeline_stages.pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the `documents` table in `sf_dir`. If `output_dir` is set, also write per-stage row counts."""
    return pipeline_stages.run_stages(spark, sf_dir, STAGES, output_dir)
