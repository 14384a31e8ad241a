"""Score full documents with a gated recurrent (GRU) language model trained on the corpus.

The network predicts symbols (word classes). The most frequent words each have a dedicated symbol, and the
rest are bucketed into shared symbols by suffix. Within a symbol, a word's probability is proportional to its
count plus one, with one extra count reserved for all unseen words with that suffix. Every word therefore has
a probability, and the full vocabulary counts stay in a Spark table.

Training starts with a single-task warm-up on a small sample. All training texts are then hash-partitioned into
rounds and, within each round, into shards sorted by hash. Each shard starts from the previous round's weights,
and the resulting weights are averaged. The model is therefore independent of the input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ionloom.llm.arrays import (
    ragged_to_binary,
    split_batches_by_bytes,
    batch_by_size,
    ragged_to_list,
    lengths_to_offsets,
    row_sums,
    run_offsets,
)
from ionloom.llm.gru import Network, NetworkShape, Trainer
from ionloom.llm.words import WHITE_SPACE, Words
from ionloom.staging import short_lived_stages, stage

# A token is a 64-bit word hash whose lowest byte holds the suffix bucket. Token 0 marks the end of a text.
_END_TOKEN = 0
_SUFFIX_BUCKETS = 256
_TOKEN_BATCH_SIZE = 6_000_000
_SCORED_SCHEMA = "doc_id long, n_tokens long, n_common long, log_counts double, log_symbols double, rare array<long>"


@dataclass(frozen=True)
class RecurrentTrainingConfig:
    """Training settings. `truncation` is the backpropagation depth, and `shard_tokens` the approximate maximum shard size.

    `lexicon_size` limits how many token counts are broadcast instead of joined. It does not affect scores.
    """

    shape: NetworkShape = NetworkShape()
    lexicon_size: int = 1 << 19
    truncation: int = 16
    warm_up_tokens: int = 200_000
    warm_up_rate: float = 0.03
    learning_rate: float = 0.005
    rounds: int = 3
    shard_tokens: int = 1_500_000
    seed: int = 0


@dataclass(frozen=True)
class RecurrentModel:
    """A fitted model. `counts` covers every training `token`; `lexicon` holds the most frequent tokens and their counts."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Broadcast
    symbol_mass: np.ndarray
    shape: NetworkShape
    weights: np.ndarray


def fit_recurrent_model(
    documents: DataFrame, training: RecurrentTrainingConfig = RecurrentTrainingConfig()
) -> RecurrentModel:
    """Count the tokens in the `text` column and train the network on all of them.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Null text is
    treated as empty, and rows are not deduplicated. Empty input produces an untrained model. If present,
    `doc_id` is only used as a salt to spread duplicate texts across shards.
    """
    shape = training.shape
    text = F.col("text").cast("string")
    partial_counts_df = documents.select(text).mapInArrow(
        _count_tokens, "token long, count long"
    )
    counts_df = stage(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    word_counts_df = counts_df.where(F.col("token") != _END_TOKEN)
    suffix_bucket = F.when(
        F.col("token") != _END_TOKEN, F.col("token").bitwiseAND(_SUFFIX_BUCKETS - 1)
    )
    suffix_totals = {
        key: totals
        for key, *totals in counts_df.groupBy(suffix_bucket)
        .agg(F.sum("count"), F.count("*"))
        .collect()
    }
    n_tokens, n_distinct = (
        sum(totals[i] for totals in suffix_totals.values()) for i in (0, 1)
    )

    tokens, token_counts = _most_frequent_tokens(
        word_counts_df, _first_suffix_symbol(shape) - 1, training.lexicon_size
    )
    tokens = np.append(_END_TOKEN, tokens)
    token_counts = np.append(suffix_totals.pop(None, [0])[0], token_counts)
    top_tokens = tokens[: _first_suffix_symbol(shape)]
    top_token_mass = token_counts[: _first_suffix_symbol(shape)] + 1
    symbol_mass = (np.arange(shape.symbols) >= _first_suffix_symbol(shape)).astype(
        float
    )
    symbol_mass[: len(top_tokens)] = top_token_mass
    np.add.at(
        symbol_mass,
        _suffix_symbols(np.fromiter(suffix_totals, int), shape),
        list(map(sum, suffix_totals.values())),
    )
    np.subtract.at(
        symbol_mass, _suffix_symbols(top_tokens[1:], shape), top_token_mass[1:]
    )

    weights = Network.unigram(shape, symbol_mass, training.seed).weights
    if n_tokens:
        row_hash = F.xxhash64(
            F.lit(training.seed), text, *({"doc_id"} & set(documents.columns))
        ).alias("draw")
        encoded_df = documents.select(row_hash, text).mapInArrow(
            partial(_encode_symbols, top_tokens, shape), "draw long, symbols binary"
        )
        with short_lived_stages(documents.sparkSession):
            weights = _train_network(stage(encoded_df), n_tokens, training, weights)
    lexicon = documents.sparkSession.sparkContext.broadcast((tokens, token_counts))
    return RecurrentModel(
        counts_df, n_tokens, n_distinct, lexicon, symbol_mass, shape, weights
    )


def score_documents(documents: DataFrame, model: RecurrentModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for every row.

    `score` is the model's log10 probability of the full text, without truncation. `base_score` is the log10
    probability under an add-one smoothed unigram model with the same counts. Null text is treated as empty and
    has only the end-of-text token. Rows are scored independently, including those with null or duplicate IDs.
    Other columns are ignored. Empty input produces an empty result.
    """
    texts_df = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    score_fn = partial(
        _score_batches, model.lexicon, model.shape, model.weights, model.symbol_mass
    )
    scored_df = stage(
        texts_df.mapInArrow(score_fn, _SCORED_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    # All frequent words are in the broadcast lexicon, so this join has no skewed keys.
    rare_stats_df = (
        scored_df.select("row", F.explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    return scored_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (
            log_counts
            - F.col("n_tokens") * math.log10(model.n_tokens + model.n_distinct + 1)
        ).alias("base_score"),
        (log_counts + F.col("log_symbols")).alias("score"),
    )


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, WHITE_SPACE)
    suffix_buckets = (
        words.data[np.maximum(words.ends - 2, words.starts)] * np.uint8(37)
        + words.data[words.ends - 1]
    )
    tokens = words.hashes().view(np.int64) & -_SUFFIX_BUCKETS | suffix_buckets
    return np.insert(tokens, words.offsets[1:], _END_TOKEN), words.offsets + np.arange(
        len(words.offsets)
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunks in batch_by_size(
        (
            _tokenise(batch["text"])[0]
            for batch in split_batches_by_bytes(batches, "text")
        ),
        len,
        _TOKEN_BATCH_SIZE,
    ):
        tokens = np.concatenate(chunks)
        tokens.sort()
        offsets = run_offsets(tokens)
        yield from pa.table(
            {"token": tokens[offsets[:-1]], "count": np.diff(offsets)}
        ).to_batches(1 << 16)


def _most_frequent_tokens(
    counts_df: DataFrame, min_tokens: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent repeated tokens and their counts, sorted by descending count.

    Takes as many as `limit` allows, but at least `min_tokens` if available. A histogram of the counts gives
    the cutoff without sorting the whole vocabulary.
    """
    repeated_df = counts_df.where("count > 1")
    histogram = (
        repeated_df.groupBy("count")
        .agg(F.count("*").alias("n"))
        .orderBy(F.desc("count"))
        .limit(limit)
        .toArrow()
    )
    eligible_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["n"].to_numpy()) <= limit
    ]
    top_tokens = repeated_df.where(
        F.col("count") >= int(eligible_counts.min(initial=np.iinfo(np.int64).max))
    ).toArrow()
    if top_tokens.num_rows < min_tokens:
        top_tokens = (
            repeated_df.orderBy(F.desc("count"), "token").limit(min_tokens).toArrow()
        )
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    return top_tokens["token"].to_numpy(), top_tokens["count"].to_numpy()


def _first_suffix_symbol(shape: NetworkShape) -> int:
    return shape.symbols - min(_SUFFIX_BUCKETS, shape.symbols // 2)


def _suffix_symbols(tokens: np.ndarray, shape: NetworkShape) -> np.ndarray:
    return np.resize(
        np.arange(_first_suffix_symbol(shape), shape.symbols), _SUFFIX_BUCKETS
    ).take(tokens & _SUFFIX_BUCKETS - 1)


def _tokens_to_symbols(
    tokens: np.ndarray, lexicon_indices: np.ndarray, shape: NetworkShape
) -> np.ndarray:
    """Map tokens to symbols using their lexicon indices, where -1 means the token is not in the lexicon."""
    has_dedicated_symbol = (lexicon_indices >= 0) & (
        lexicon_indices < _first_suffix_symbol(shape)
    )
    return np.where(
        has_dedicated_symbol, lexicon_indices, _suffix_symbols(tokens, shape)
    ).astype(np.min_scalar_type(shape.symbols))


def _encode_symbols(
    own: np.ndarray, shape: NetworkShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_index = pd.Index(own)
    for batch in split_batches_by_bytes(batches, "text"):
        tokens, offsets = _tokenise(batch["text"])
        symbols = ragged_to_binary(
            _tokens_to_symbols(tokens, token_index.get_indexer(tokens), shape), offsets
        )
        yield pa.record_batch({"draw": batch["draw"], "symbols": symbols})


def _train_network(
    encoded_df: DataFrame,
    n_tokens: int,
    training: RecurrentTrainingConfig,
    weights: np.ndarray,
) -> np.ndarray:
    """Run the warm-up and all rounds and return the final weights. Each round averages its shards, weighted by token count."""
    n_shards = math.ceil(n_tokens / training.rounds / training.shard_tokens)
    warm_up_df = encoded_df.where(
        F.pmod("draw", F.lit(n_tokens)) < training.warm_up_tokens
    ).distinct()
    round_dfs = (
        encoded_df.where(F.pmod("draw", F.lit(training.rounds)) == round_index)
        for round_index in range(training.rounds)
    )
    schedule = [
        (warm_up_df, 1, training.warm_up_rate),
        *((round_df, n_shards, training.learning_rate) for round_df in round_dfs),
    ]
    # Sum as decimals so that the result does not depend on aggregation order.
    weighted_mean = F.sum(F.expr("CAST(weight * n_tokens AS decimal(28, 12))")).cast(
        "double"
    ) / F.sum("n_tokens")
    for round_df, n_partitions, learning_rate in schedule:
        shard_id = F.pmod(F.xxhash64("draw"), F.lit(n_partitions)).cast("int")
        sharded_df = (
            round_df.withColumn("shard", shard_id)
            .repartitionById(n_partitions, "shard")
            .sortWithinPartitions("draw")
        )
        shard_weights_df = sharded_df.mapInArrow(
            partial(_train_shard, training, learning_rate, weights),
            "place long, weight double, n_tokens long",
        )
        if (
            averaged_weights := shard_weights_df.groupBy("place")
            .agg(weighted_mean)
            .toArrow()
        ).num_rows:
            weights = averaged_weights.sort_by("place")[1].to_numpy().astype(np.float32)
    return weights


def _train_shard(
    training: RecurrentTrainingConfig,
    rate: float,
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    network = Network(training.shape, weights)
    n_tokens = 0
    trainer = Trainer(network, rate, training.truncation)
    symbol_dtype = np.min_scalar_type(training.shape.symbols)
    sequences = (
        np.frombuffer(symbols, symbol_dtype)
        for batch in batches
        for symbols in batch["symbols"].to_pylist()
    )
    for symbol_stream in map(
        np.concatenate, batch_by_size(sequences, len, _TOKEN_BATCH_SIZE)
    ):
        trainer.learn(symbol_stream)
        n_tokens += len(symbol_stream)
    if n_tokens:
        weight_indices = np.arange(len(weights))
        trained_weights = network.weights.astype(np.float64)
        yield pa.record_batch(
            {
                "place": weight_indices,
                "weight": trained_weights,
                "n_tokens": np.full_like(weight_indices, n_tokens),
            }
        )


def _score_batches(
    lexicon: Broadcast,
    shape: NetworkShape,
    weights: np.ndarray,
    mass: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    known_tokens, counts = lexicon.value
    token_index = pd.Index(known_tokens)
    log_counts = np.log10(np.append(counts, 0) + 1.0)
    log_mass = np.log10(np.maximum(mass, 1))

    def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.RecordBatch]:
        tokens, offsets = _tokenise(batch["text"])
        lexicon_indices = token_index.get_indexer(tokens)
        rare_positions = np.flatnonzero(lexicon_indices < 0)
        symbol_stream = _tokens_to_symbols(tokens, lexicon_indices, shape)
        token_log_counts = log_counts[lexicon_indices]
        return symbol_stream, pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(np.arange(batch.num_rows)),
                "n_tokens": np.diff(offsets),
                "n_common": row_sums((token_log_counts > 0).astype(np.int64), offsets),
                "log_counts": row_sums(token_log_counts, offsets),
                "log_symbols": -row_sums(log_mass[symbol_stream], offsets),
                "rare": ragged_to_list(
                    tokens[rare_positions], np.searchsorted(rare_positions, offsets)
                ),
            }
        )

    network = Network(shape, weights)
    for chunks in batch_by_size(
        map(encode_batch, split_batches_by_bytes(batches, "text")),
        lambda chunk: len(chunk[0]),
        _TOKEN_BATCH_SIZE,
    ):
        symbol_stream, doc_stats = np.concatenate(
            [chunk[0] for chunk in chunks]
        ), pa.concat_batches([chunk[1] for chunk in chunks])
        log_likelihoods = network.log_likelihoods(
            symbol_stream, lengths_to_offsets(doc_stats["n_tokens"].to_numpy())
        ) / math.log(10)
        column_index = doc_stats.schema.get_field_index("log_symbols")
        yield doc_stats.set_column(
            column_index,
            "log_symbols",
            pa.array(doc_stats["log_symbols"].to_numpy() + log_likelihoods),
        )
