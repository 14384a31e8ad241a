"""Detect near-duplicate vectors using binary codes from iterative quantisation (Gong and Lazebnik, 2011).

Rotations learned on a bounded sample map each vector to a long binary code with balanced bits. Disjoint
substrings of the code are the hash table keys for multi-index hashing (Norouzi, Punjani and Fleet, 2012).
Vectors in the same bucket become candidates if their codes are close in Hamming distance, and candidates
are verified using the cosine similarity of the original vectors.

Substring length grows logarithmically with the row count to keep buckets small. The number of tables
grows accordingly, so recall is independent of dataset size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ionloom.llm import linking
from ionloom.llm.arrays import (
    ragged_to_binary,
    binary_to_ragged,
    batch_by_size,
    ragged_to_list,
    list_to_ragged,
    run_offsets,
)
from ionloom.llm.linking import ROUNDING_MARGIN, label_components
from ionloom.staging import (
    create_local_df,
    stage_lookup_table,
    stage,
    stage_result,
    estimate_task_count,
)

_CODE_BITS = 256
_BITS_PER_ROTATION = 64
_TARGET_BUCKET_SIZE = 32
_MAX_FILTERED_BUCKET_SIZE = 512


@dataclass(frozen=True)
class QuantisationConfig:
    """Iterative quantisation parameters.

    `recall` is the target for pairs exactly at `threshold`. Rotations are trained on at most `sample_size` vectors.
    """

    threshold: float = 0.9
    recall: float = 0.999
    sample_size: int = 4096
    iterations: int = 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")


@dataclass(frozen=True)
class Codebook:
    centre: np.ndarray
    rotations: np.ndarray
    tables: int
    substring_bits: int
    radius: int

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's key in every hash table and the packed leading bits of its code."""
        bits = (unit_vectors - self.centre) @ self.rotations > 0
        substrings = bits[:, : self.tables * self.substring_bits].reshape(
            len(unit_vectors), self.tables, self.substring_bits
        )
        keys = (
            substrings @ (1 << np.arange(self.substring_bits))
            | np.arange(self.tables) << self.substring_bits
        )
        return keys, np.packbits(bits[:, :_CODE_BITS], axis=1)


def embedding_components(
    embeddings: DataFrame,
    quantisation: QuantisationConfig = QuantisationConfig(),
    block_rows: int = linking.BLOCK_ROWS,
) -> DataFrame:
    """Group near-duplicate vectors (`vec_id`, `embedding`) into connected components.

    Candidate pairs are linked if their cosine similarity, in double precision, is at least the threshold.

    Returns one row per id: `vec_id`, `n_links` (number of directly linked vectors), `component_id` (the
    smallest id in the connected component) and `kept` (whether `vec_id` equals `component_id`).

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, and neither
    are vectors of different lengths. Rows with a null id are dropped, and duplicate ids are resolved by keeping
    the vector with the smallest digest. Other columns are ignored, and empty input gives an empty result.
    `block_rows` controls task size and does not affect recall.
    """
    vectors = linking.to_keyed_content(
        embeddings, "vec_id", F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("content", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("content", lambda value: value != 0)
    vectors = vectors.withColumn(
        "digest", F.when(is_finite & is_nonzero, F.col("digest"))
    )
    return stage_result(
        embeddings.sparkSession,
        lambda: _link_embeddings(vectors, quantisation, block_rows),
    ).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        (F.col("id") == F.col("class_id")).alias("kept"),
    )


def _link_embeddings(
    vectors: DataFrame, quantisation: QuantisationConfig, block_rows: int
) -> DataFrame:
    members, representatives = linking.deduplicate_by_digest(
        stage(vectors.drop("content"))
    )
    distinct_vectors = stage(vectors.join(representatives, ["id", "digest"], "semi"))
    # A vector with a unique length cannot match any other, so skip indexing it.
    length_counts = stage_lookup_table(
        distinct_vectors.groupBy(F.size("content").alias("length"))
        .count()
        .filter("count > 1")
    )
    distinct_vectors = distinct_vectors.join(
        length_counts, F.size("content") == F.col("length"), "semi"
    )
    # Build one index per power-of-two length band, so a few long vectors do not inflate the padding of the rest.
    bands = length_counts.groupBy(F.ceil(F.log2("length"))).agg(
        F.min("length"), F.max("length"), F.sum("count")
    )
    verified_links = [
        create_local_df(
            vectors.sparkSession,
            [],
            dict.fromkeys(["id", "links", "reaches"], "bigint"),
        )
    ]
    for _, min_length, max_length, n_vectors in bands.collect():
        band_vectors = distinct_vectors.filter(
            F.size("content").between(min_length, max_length)
        )
        verified_links.append(
            _index_and_verify(
                band_vectors,
                n_vectors,
                max_length,
                representatives,
                quantisation,
                block_rows,
            )
        )
    return linking.classes(
        members, representatives, reduce(DataFrame.unionByName, verified_links)
    )


def _index_and_verify(
    distinct_vectors: DataFrame,
    n_vectors: int,
    dimensions: int,
    representatives: DataFrame,
    quantisation: QuantisationConfig,
    block_rows: int,
) -> DataFrame:
    """Index `n_vectors` distinct vectors of length at most `dimensions` and return their verified links."""
    sample_key = F.pmod("digest.high", n_vectors)
    sample = (
        distinct_vectors.filter(sample_key < 2 * quantisation.sample_size)
        .orderBy("digest")
        .limit(quantisation.sample_size)
    )
    unit_vectors = _normalise_rows(
        _to_scaled_matrix(sample.toArrow()["content"].combine_chunks(), dimensions)
    )
    codebook = fit_codebook(unit_vectors, n_vectors, quantisation)

    schema = "id long, n_bytes long, keys array<long>, code binary"
    encoded = stage(distinct_vectors.mapInArrow(partial(_encode, codebook), schema))
    buckets = (
        encoded.select(F.explode("keys").alias("key"), "id", "n_bytes", "code")
        .repartitionByRange(estimate_task_count(encoded), "key", "id")
        .sortWithinPartitions("key", "id")
        .mapInArrow(
            partial(_group_by_hamming_radius, codebook.radius),
            "key long, id long, n_bytes long, first long",
        )
        .withColumn("table", F.shiftright("key", codebook.substring_bits).cast("int"))
        .select("id", "n_bytes", "table", F.xxhash64("key", "first").alias("bucket"))
    )
    threshold = quantisation.threshold
    measure = linking.SimilarityMeasure(
        partial(_make_verifier, threshold, codebook), partial(_is_central, threshold)
    )
    return linking.verify_buckets(
        buckets, representatives, distinct_vectors, measure, block_rows
    )


def learn_rotation(
    centred: np.ndarray, iterations: int, rng: np.random.Generator
) -> np.ndarray:
    """Learn a rotation by alternating between binary quantisation and an orthogonal Procrustes update."""
    dimensions = centred.shape[1]
    rotation = np.linalg.qr(
        rng.normal(size=(dimensions, min(dimensions, _BITS_PER_ROTATION)))
    )[0]
    for _ in range(iterations):
        # Regularise towards the current rotation to stabilise directions that the sample leaves unconstrained.
        u, _, vt = np.linalg.svd(
            centred.T @ np.sign(centred @ rotation) + 1e-3 * rotation,
            full_matrices=False,
        )
        rotation = u @ vt
    return rotation


def fit_codebook(
    sample: np.ndarray, n_vectors: int, quantisation: QuantisationConfig
) -> Codebook:
    """Learn rotations from unit vectors, and choose the table count and Hamming radius for the target recall."""
    rng = np.random.default_rng(quantisation.seed)
    # Centring balances the bits but widens angles. Clipping the centre's norm to 1/2 means they at most double.
    centre = sample.sum(axis=0) / max(len(sample), 1)
    centre /= max(2 * np.linalg.norm(centre), 1)
    neighbours = _sample_neighbours_at_cosine(sample, quantisation.threshold, rng)
    cosines = (
        _normalise_rows(sample - centre) * _normalise_rows(neighbours - centre)
    ).sum(axis=1)
    flip_prob = (
        math.acos(min(np.quantile(np.append(cosines, 1), 0.01), quantisation.threshold))
        / math.pi
    )

    substring_bits = max(round(math.log2(max(n_vectors, 1) / _TARGET_BUCKET_SIZE)), 4)
    n_tables = math.ceil(
        math.log1p(-quantisation.recall)
        / math.log1p(-((1 - flip_prob) ** substring_bits))
    )
    radius = math.ceil(
        _CODE_BITS * flip_prob + 4 * math.sqrt(_CODE_BITS * flip_prob * (1 - flip_prob))
    )

    # In low dimensions all rotations converge to the same axes, so retries use fewer iterations to decorrelate tables.
    # Whatever the cause of low recall on the sample, retries also grow the index until it meets the target.
    iterations = quantisation.iterations
    while True:
        n_rotations = math.ceil(
            max(n_tables * substring_bits, _CODE_BITS)
            / min(sample.shape[1], _BITS_PER_ROTATION)
        )
        subsamples = [
            rng.permutation(sample)[:1024] - centre for _ in range(n_rotations)
        ]
        rotations = np.hstack(
            [learn_rotation(subsample, iterations, rng) for subsample in subsamples]
        )
        codebook = Codebook(centre, rotations, n_tables, substring_bits, radius)
        (keys, codes), (neighbour_keys, neighbour_codes) = codebook.encode(
            sample
        ), codebook.encode(neighbours)
        false_negatives = (keys != neighbour_keys).all(axis=1) | (
            np.bitwise_count(codes ^ neighbour_codes).sum(axis=1) > radius
        )
        if false_negatives.sum() <= 3 * (1 - quantisation.recall) * len(sample):
            return codebook
        iterations, n_tables, radius = (
            iterations // 4,
            math.ceil(1.1 * n_tables),
            radius + 2,
        )


def _sample_neighbours_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate a random neighbour for each unit vector with exactly the given cosine similarity."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = _normalise_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def _to_scaled_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to a zero-padded matrix, scaling each row by a power of two so that squaring cannot overflow."""
    values, offsets = list_to_ragged(vectors)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def _encode(
    codebook: Codebook, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        input_batch.slice(start, 1024)
        for input_batch in batches
        for start in range(0, input_batch.num_rows, 1024)
    ):
        keys, codes = codebook.encode(
            _normalise_rows(_to_scaled_matrix(batch["content"], len(codebook.centre)))
        )
        row_offsets = np.arange(batch.num_rows + 1)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_bytes": np.full(batch.num_rows, codebook.centre.nbytes),
                "keys": ragged_to_list(keys.ravel(), row_offsets * codebook.tables),
                "code": ragged_to_binary(codes.ravel(), row_offsets * codes.shape[1]),
            }
        )


def _group_by_hamming_radius(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each bucket into connected components of codes within the Hamming radius, and drop singletons.

    Each component is labelled by its `first` row. Buckets that are large or may span batches are left as a
    single group and filtered later, during tile verification.
    """
    for batch in map(pa.concat_batches, batch_by_size(batches, len, 200_000)):
        codes = (
            binary_to_ragged(batch["code"])[0]
            .view(np.uint64)
            .reshape(batch.num_rows, -1)
            .T.copy()
        )
        labels = np.zeros(batch.num_rows, np.int64)
        has_neighbour = np.ones(batch.num_rows, bool)
        for start, end in pairwise(run_offsets(batch["key"].to_numpy())[1:-1].tolist()):
            if end - start <= _MAX_FILTERED_BUCKET_SIZE:
                bucket_codes = codes[:, start:end]
                within_radius = (
                    np.bitwise_count(
                        bucket_codes[:, :, None] ^ bucket_codes[:, None, :]
                    ).sum(axis=0, dtype=np.uint16)
                    <= radius
                )
                has_neighbour[start:end] = within_radius.sum(axis=0) > 1
                if has_neighbour[start:end].any():
                    labels[start:end] = label_components(
                        end - start, *np.nonzero(within_radius)
                    )
        yield batch.drop_columns("code").append_column(
            "first", pa.array(labels)
        ).filter(has_neighbour)


def _make_verifier(
    threshold: float, codebook: Codebook, vectors: pa.Array
) -> linking.Comparison:
    """Build a pairwise comparison that checks cosine similarity, Hamming distance and equal length.

    The Hamming radius is rechecked here so that links do not depend on which buckets were split earlier.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = _to_scaled_matrix(vectors, len(codebook.centre))
    norms = np.linalg.norm(matrix, axis=1)
    codes = codebook.encode(_normalise_rows(matrix))[1].view(np.uint64)

    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        cosines = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        distances = sum(
            np.bitwise_count(word[left, None] ^ word[right]).astype(np.uint16)
            for word in codes.T
        )
        return (
            (cosines >= threshold)
            & (distances <= codebook.radius)
            & (lengths[left, None] == lengths[right])
        )

    return compare


def _is_central(threshold: float, vectors: pa.Array, sample: np.ndarray) -> np.ndarray:
    """Flag vectors within half the threshold angle of the sample's median direction.

    Only vectors with the same length as the first sampled vector qualify.
    """
    lengths = vectors.value_lengths().to_numpy()
    unit_vectors = _normalise_rows(_to_scaled_matrix(vectors, lengths.max()))
    centre = _normalise_rows(np.median(unit_vectors[sample], axis=0, keepdims=True))[0]
    is_near_centre = (
        unit_vectors @ centre > math.cos(math.acos(threshold) / 2) + ROUNDING_MARGIN
    )
    return is_near_centre & (lengths == lengths[sample[0]])
