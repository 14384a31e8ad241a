"""Importance resampling: sample documents so that a corpus matches a target distribution (Xie et al. 2023).

Both corpora are modelled by their hashed n-gram counts. A document's weight is the log ratio of its features'
probabilities under the two models. Adding Gumbel noise and taking the top k scores then samples without
replacement, in proportion to that ratio. Logarithms are stored as fixed-point integers (thousandths), so sums
are order-independent, and the noise is derived from a hash of the id, so sampling is reproducible.

The texts are scanned once, by `word_automaton`. Counting and scoring read the staged buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionloom.llm.arrays import (
    ragged_to_binary,
    split_batches_by_bytes,
    binary_to_ragged,
    lengths_to_offsets,
    row_sums,
)
from ionloom.llm.word_automaton import CHUNK_BYTES, WordChecksums
from ionloom.operators.ranking import with_row_number
from ionloom.staging import stage

# The driver holds one count and one log ratio per bucket, and sends the log ratios to every task.
MAX_BUCKETS = 1 << 22
_FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class NgramFeatures:
    """Hashed n-grams of 1 to `max_words` words, counting duplicates. The bucket is the CRC-32 modulo `n_buckets`."""

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"features need at least one word, and from 1 to {MAX_BUCKETS} buckets"
            )

    @property
    def bucket_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_buckets - 1)


def resample(
    documents: DataFrame,
    target: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Weight the documents (`doc_id`, `text`) by their similarity to the `text` of `target`, and sample them.

    Samples `percent`% of the documents with at least `min_words` words, rounded down. Returns per row:
    `doc_id`, `n_words`, `n_features`, `weight`, the noisy `score`, and a 1-based `rank` ordered by descending
    score and then by id. The rank is null for rows that were not sampled.

    A null or empty text has no features and weight 0, and long texts are not truncated. Duplicate rows are
    counted and sampled like any other. A null id gets the noise of an empty string and sorts last on ties. An
    empty target is treated as a uniform distribution over the buckets. Other columns are ignored, and empty
    input returns an empty result.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, got {percent}")
    source_buckets = stage(
        _with_buckets(documents.select(F.col("doc_id").cast("long"), "text"), features)
    )
    target_buckets = _with_buckets(
        target.select(F.lit(None).cast("long").alias("doc_id"), "text"), features
    )
    log_ratios = bucket_log_ratios(
        _bucket_counts(source_buckets, features),
        _bucket_counts(target_buckets, features),
    )

    weighted = source_buckets.select(
        "doc_id",
        "n_words",
        "n_features",
        _importance_weight(log_ratios, features).alias("weight"),
    )
    scored = stage(weighted.withColumn("score", F.col("weight") + _gumbel_noise(seed)))

    is_eligible = F.col("n_words") >= min_words
    eligible = scored.filter(is_eligible).withColumn(
        "copy", F.monotonically_increasing_id()
    )
    order_by = [F.desc("score"), F.asc_nulls_last("doc_id"), "n_words", "copy"]
    rank = F.when(F.col("place") <= eligible.count() * percent // 100, F.col("place"))
    ranked = with_row_number(eligible, [], order_by, "place").select(
        *scored.columns, rank.alias("rank")
    )
    return ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)


def bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's target-to-source log probability ratio, with add-one smoothing, floored to thousandths."""
    source, target = source + 1.0, target + 1.0
    return np.floor(
        _FIXED_POINT_SCALE * np.log(target * source.sum() / (source * target.sum()))
    ).astype(np.int64)


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat(
            F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
        ),
        256,
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_FIXED_POINT_SCALE * F.log(-F.log(uniform)))


def _with_buckets(texts: DataFrame, features: NgramFeatures) -> DataFrame:
    """Replace `text` with its word count, feature count and feature `buckets`."""
    schema = "doc_id long, n_words long, n_features long, buckets binary"
    return texts.withColumn("text", F.col("text").cast("string")).mapInArrow(
        partial(_hash_ngrams, features), schema
    )


def _hash_ngrams(
    features: NgramFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", 8 * CHUNK_BYTES):
        words = WordChecksums.of(batch["text"])
        row_indices, crcs = map(np.concatenate, zip(*words.runs(features.max_words)))
        buckets = (
            crcs[np.argsort(row_indices, kind="stable")] % features.n_buckets
        ).astype(features.bucket_type)
        counts = np.bincount(row_indices, minlength=batch.num_rows)
        columns = {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.offsets),
            "n_features": counts,
        }
        yield pa.record_batch(
            {
                **columns,
                "buckets": ragged_to_binary(buckets, lengths_to_offsets(counts)),
            }
        )


def _decode_buckets(
    column: pa.Array, features: NgramFeatures
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = binary_to_ragged(column)
    return data.view(features.bucket_type), offsets // features.bucket_type.itemsize


def _bucket_counts(df: DataFrame, features: NgramFeatures) -> np.ndarray:
    """Count the features in each bucket over all rows. Tasks pre-aggregate, so each emits a bucket at most once."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.n_buckets, np.int64)
        for batch in batches:
            totals += np.bincount(
                _decode_buckets(batch["buckets"], features)[0],
                minlength=features.n_buckets,
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    bucket_totals = (
        df.select("buckets")
        .mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(features.n_buckets, np.int64)
    counts[bucket_totals[0].to_numpy()] = bucket_totals[1].to_numpy()
    return counts


def _importance_weight(log_ratios: np.ndarray, features: NgramFeatures) -> Column:
    def sum_log_ratios(column: pa.Array) -> pa.Array:
        buckets, offsets = _decode_buckets(column, features)
        return pa.array(row_sums(log_ratios[buckets], offsets))

    return F.arrow_udf(sum_log_ratios, "long")("buckets")
