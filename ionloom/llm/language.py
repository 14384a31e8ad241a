"""Language identification using averaged subword embeddings and a linear softmax classifier (Joulin et al., 2017).

Subwords are the byte n-grams of each word, hashed into a fixed number of buckets. The model is trained
with stochastic gradient descent on a bounded sample, with subword counts computed on the executors. Part of
the sample is held out to calibrate the probabilities and tune the rejection threshold.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ionloom.functions.columns import array_literal
from ionloom.llm.arrays import (
    split_batches_by_bytes,
    binary_to_ragged,
    uint64_view,
    ragged_to_list,
    list_to_ragged,
    lengths_to_offsets,
)
from ionloom.llm.words import in_ranges, lower_ascii

log = logging.getLogger(__name__)

UNDETERMINED = "und"
_NON_LETTER_RANGES = ((0x00, 0x60), (0x7B, 0x7F))
_NGRAM_SIZES = (2, 3, 4)
_EXCERPT_CHARS = 40
_SUBWORD_BATCH_SIZE = 1 << 16


class Example(NamedTuple):
    """A labelled full text or excerpt: its subword hash buckets, their counts, and its language index."""

    buckets: np.ndarray
    counts: np.ndarray
    label: int
    is_whole: bool


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings. `precision` is the target fraction of accepted texts that are classified correctly.

    The sample size is capped at the larger of `max_documents` and `per_language` times the number of languages.
    """

    max_documents: int = 2000
    per_language: int = 10
    bucket_bits: int = 17
    dimensions: int = 16
    epochs: int = 3
    learning_rate: float = 0.5
    precision: float = 0.98
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. Logits for a text with n subwords are scaled by `sharpness * n / (n + caution)`.

    `precision` is measured on the accepted held-out texts, and is None if there were none.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    softmax: np.ndarray
    sharpness: float = 1.0
    caution: float = 1.0
    threshold: float = 0.5
    precision: float | None = None

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * n_subwords / (n_subwords + self.caution))[:, None]
        )


def fit_language_model(
    labelled_df: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a classifier on (`text`, `lang`) rows, sampled by content hash and balanced across languages.

    The sample is deduplicated and excludes rows with no label or no letters. If no rows remain, the
    model has no languages.
    """
    non_null_df = labelled_df.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    ).dropna()
    lang_counts = dict(non_null_df.groupBy("lang").count().collect())
    sample_size = max(config.max_documents, config.per_language * len(lang_counts))
    fractions = array_literal(
        (sample_size / len(lang_counts) / count for count in lang_counts.values()),
        "double",
    )
    fraction = F.map_from_arrays(array_literal(lang_counts, "string"), fractions)[
        F.col("lang")
    ]
    hashed_df = non_null_df.withColumn(
        "draw",
        F.pmod(F.xxhash64("text", F.lit(config.seed)), 1 << 52) / (1 << 52) / fraction,
    )
    # Augment each full text with a short excerpt so that training and calibration also cover short inputs.
    excerpt = F.substring(
        "text",
        (F.length("text") / 2).cast("int"),
        F.pmod(F.hash("text"), _EXCERPT_CHARS) + 4,
    )
    sample = (
        hashed_df.filter((F.col("draw") < 1) & _has_letter(F.col("text")))
        .distinct()
        .select(
            "draw", "lang", F.posexplode(F.array("text", excerpt)).alias("part", "text")
        )
        .mapInArrow(
            partial(_count_subwords, config.bucket_bits),
            "draw double, lang string, part int, buckets array<int>, counts array<int>",
        )
        .orderBy("draw", "lang", "part")
        .limit(2 * sample_size)
        .toArrow()
    )
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    (buckets, offsets), (counts, _) = (
        list_to_ragged(sample[name].combine_chunks()) for name in ("buckets", "counts")
    )
    train_set = []
    holdout_set = []
    label_counts = np.zeros(len(languages), int)
    for (start, end), label, part in zip(
        pairwise(offsets), labels, sample["part"].to_pylist()
    ):
        if end > start:
            example = Example(
                buckets[start:end], counts[start:end], label, is_whole=part == 0
            )
            (holdout_set if label_counts[label] % 10 >= 8 else train_set).append(
                example
            )
        label_counts[label] += 1
    model = LanguageModel(
        tuple(languages), *_train_sgd(train_set, len(languages), config)
    )
    full_texts = [example for example in holdout_set if example.is_whole]
    return (
        _tune_threshold(
            _calibrate_logits(model, holdout_set), full_texts, config.precision
        )
        if full_texts
        else model
    )


def predict_language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Return a struct column of `lang_pred`, its calibrated probability `score`, and a `rejected` flag.

    The prediction uses the full text and no other input. If the text is null or has no letters, or the
    model has no languages, it is rejected as `und` with score 0. Other rejected texts keep their most
    likely language. Ties go to the first language by name.
    """
    # Mean pooling commutes with the output projection, so project first when that gives tasks narrower vectors.
    if model.softmax.shape[1] < len(model.softmax):
        model = replace(
            model,
            embeddings=model.embeddings @ model.softmax,
            softmax=np.eye(model.softmax.shape[1]),
        )
    broadcast_embeddings = spark.sparkContext.broadcast(model.embeddings)
    classifier = replace(model, embeddings=None)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        pooled, n_subwords = _mean_pool_embeddings(texts, broadcast_embeddings.value)
        probabilities = classifier.probabilities(
            pooled @ classifier.softmax, n_subwords
        )
        is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(
            classifier.languages
        )
        lang_index = (probabilities.argmax(axis=1) + 1) * is_classifiable
        score = probabilities.max(axis=1) * is_classifiable
        columns = [
            pa.array([UNDETERMINED, *classifier.languages]).take(lang_index),
            score,
            score < classifier.threshold,
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    return predict(text.cast("string"), _has_letter(text.cast("string")))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id` and the `predict_language` fields for every row, including duplicates and null IDs.

    Other columns are ignored. Empty input produces an empty result.
    """
    prediction = predict_language(documents.sparkSession, F.col("text"), model)
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _subword_buckets(texts: pa.Array, bucket_bits: int) -> list[np.ndarray]:
    """Return the hash buckets of each text's n-grams. N-grams may include word boundaries but never cross them."""
    data, offsets = binary_to_ragged(texts)
    data = np.insert(lower_ascii(data), offsets, 0)
    is_letter = np.append(~in_ranges(data, _NON_LETTER_RANGES), [False, False])
    byte_windows = uint64_view(data * is_letter[:-2])[:-1].astype(np.uint32)
    ngram_masks = (
        is_letter[:-2] | is_letter[1:-1],
        is_letter[1:-1],
        is_letter[1:-1] & is_letter[2:],
    )
    buckets, offsets = [], offsets + np.arange(len(offsets))
    for size, is_ngram_start in zip(_NGRAM_SIZES, ngram_masks):
        ngram_starts = np.flatnonzero(is_ngram_start)
        hashes = (
            (byte_windows[ngram_starts] << np.uint32(32 - 8 * size)) + np.uint32(size)
        ) * np.uint32(0x9E3779B1)
        hashes = (hashes ^ hashes >> np.uint32(15)) * np.uint32(
            0x85EBCA6B
        ) >> np.uint32(32 - bucket_bits)
        buckets.append(
            [
                hashes[start:end]
                for start, end in pairwise(
                    np.searchsorted(ngram_starts, offsets).tolist()
                )
            ]
        )
    return [
        np.concatenate(text_buckets, dtype=np.intp) for text_buckets in zip(*buckets)
    ]


def _count_subwords(
    bucket_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        bucket_counts = [
            np.unique(text_buckets, return_counts=True)
            for text_buckets in _subword_buckets(batch["text"], bucket_bits)
        ]
        result = batch.drop_columns("text")
        offsets = lengths_to_offsets([len(buckets) for buckets, _ in bucket_counts])
        for name, values in zip(("buckets", "counts"), zip(*bucket_counts)):
            result = result.append_column(
                name, ragged_to_list(np.concatenate(values).astype(np.int32), offsets)
            )
        yield result


def _mean_pool_embeddings(
    texts: pa.Array, embeddings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sums = np.zeros((len(texts), embeddings.shape[1]))
    counts = np.zeros(len(texts))
    row = 0
    ones = np.ones(_SUBWORD_BATCH_SIZE, embeddings.dtype)
    for batch in split_batches_by_bytes(
        [pa.record_batch({"text": texts})], "text", 1 << 17
    ):
        for text_buckets in _subword_buckets(
            batch["text"], len(embeddings).bit_length() - 1
        ):
            for start in range(0, len(text_buckets), _SUBWORD_BATCH_SIZE):
                vectors = embeddings.take(
                    text_buckets[start : start + _SUBWORD_BATCH_SIZE], axis=0
                )
                sums[row] += ones[: len(vectors)] @ vectors
            counts[row] = len(text_buckets)
            row += 1
    return sums / np.maximum(counts, 1)[:, None], counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_sgd(
    examples: list[Example], n_languages: int, config: LanguageTrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Run SGD with one example per step. Embeddings are zero-initialised, so unseen subwords favour no language."""
    rng = np.random.default_rng(config.seed)
    embedding_dim = config.dimensions
    embeddings = np.zeros((1 << config.bucket_bits, embedding_dim), np.float32)
    output_weights = rng.normal(
        0, embedding_dim**-0.5, (embedding_dim, max(n_languages, 1))
    ).astype(np.float32)
    epochs = max(config.epochs, 2000 // max(len(examples), 1))
    shuffled_indices = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(epochs)]
    )
    for step, example_index in enumerate(shuffled_indices):
        buckets, counts, label, _ = examples[example_index]
        frequencies = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ output_weights)
        error[label] -= 1
        error *= config.learning_rate * (1 - step / len(shuffled_indices))
        # Normalise each update by the squared norm of its input so that long and short texts have a similar effect.
        embeddings[buckets] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), output_weights @ error
        )
        output_weights -= np.outer(hidden / (1 + hidden @ hidden), error)
    return embeddings, output_weights


def _logits(
    model: LanguageModel, examples: list[Example]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logits, subword count and label of each example."""
    n_subwords = np.array([example.counts.sum() for example in examples])
    hidden = (
        np.array(
            [example.counts @ model.embeddings[example.buckets] for example in examples]
        )
        / n_subwords[:, None]
    )
    return (
        hidden @ model.softmax,
        n_subwords,
        np.array([example.label for example in examples]),
    )


def _calibrate_logits(
    model: LanguageModel, holdout_set: list[Example]
) -> LanguageModel:
    """Grid-search the logit scaling parameters to minimise log loss on the holdout set."""
    logits, n_subwords, labels = _logits(model, holdout_set)
    # Label smoothing prevents overconfidence when the sample has no misclassifications.
    targets = (np.eye(logits.shape[1])[labels] * len(labels) + 1 / logits.shape[1]) / (
        len(labels) + 1
    )
    grid = product(np.geomspace(0.25, 16, 19).tolist(), (1.0, 10.0, 30.0, 100.0, 300.0))
    return min(
        (
            replace(model, sharpness=logit_scale, caution=length_smoothing)
            for logit_scale, length_smoothing in grid
        ),
        key=lambda candidate: -(
            targets * np.log(candidate.probabilities(logits, n_subwords) + 1e-300)
        ).sum(),
    )


def _tune_threshold(
    model: LanguageModel, full_texts: list[Example], target_precision: float
) -> LanguageModel:
    """Raise the threshold until accepted full texts reach `target_precision`. Excerpts would inflate the threshold.

    Thresholding cannot fix label noise, so the error budget allows for the noise rate, estimated from the most
    confident half of the texts, and for the sampling error of a small holdout set.
    """
    logits, n_subwords, labels = _logits(model, full_texts)
    scores = model.probabilities(logits, n_subwords).max(axis=1)
    score_order = np.argsort(-scores)
    is_error = (logits.argmax(axis=1) != labels)[score_order]
    n_texts = np.arange(1, len(labels) + 1)
    expected_errors = n_texts * (
        1 - target_precision * (1 - is_error[: (len(labels) + 1) // 2].mean())
    )
    n_accepted = (
        np.flatnonzero(
            np.cumsum(is_error) <= expected_errors + 2 * np.sqrt(expected_errors)
        ).max(initial=0)
        + 1
    )
    threshold = max(
        model.threshold,
        float(scores[score_order[n_accepted - 1]]) if n_accepted < len(labels) else 0.0,
    )
    accepted_is_error = is_error[scores[score_order] >= threshold]
    achieved_precision = (
        float(1 - accepted_is_error.mean()) if len(accepted_is_error) else None
    )
    if achieved_precision is None or achieved_precision < target_precision:
        log.warning(
            "the accepted texts agree with their labels in a share of %s, not %s",
            achieved_precision,
            target_precision,
        )
    return replace(model, threshold=threshold, precision=achieved_precision)
