import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from ionloom.llm.gru import END_SYMBOL, Network, NetworkShape
from ionloom.llm.likelihood import (
    RecurrentTrainingConfig,
    fit_recurrent_model,
    score_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, collect_records, table

NETWORK_SHAPE = NetworkShape(classes=3, class_size=4, embedding=5, hidden=6)
N_ENDINGS = 256


@pytest.fixture
def network():
    return Network(
        NETWORK_SHAPE,
        np.random.default_rng(0).normal(0, 0.5, len(Network(NETWORK_SHAPE).weights)),
    )


def score_token_by_token(network, symbols):
    params = {name: weights.astype(float) for name, weights in network.part.items()}
    hidden_size = network.shape.hidden
    state, log_likelihood = np.zeros(hidden_size), 0.0
    for previous, symbol in zip([END_SYMBOL, *symbols], symbols):
        state = state * (previous != END_SYMBOL)
        input_proj = params["input"] @ np.append(params["embeddings"][:, previous], 1)
        hidden_proj = params["recurrent"] @ state
        update_gate, reset_gate = np.split(
            1 / (1 + np.exp(-(input_proj + hidden_proj)[: 2 * hidden_size])), 2
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2 * hidden_size :] + reset_gate * hidden_proj[2 * hidden_size :]
        )
        class_index, member_index = divmod(symbol, network.shape.class_size)
        for weights, target in (
            (params["to_class"], class_index),
            (params["to_member"][class_index], member_index),
        ):
            exp_logits = np.exp(weights @ np.append(state, 1))
            log_likelihood += math.log(exp_logits[target] / exp_logits.sum())
    return log_likelihood


def test_windowed_scoring_matches_token_by_token_scoring(network):
    rng = np.random.default_rng(1)
    documents = [
        np.append(rng.integers(1, NETWORK_SHAPE.symbols, size), END_SYMBOL)
        for size in (3, 0, 5000, 3, 700)
    ]
    actual = network.log_likelihoods(
        np.concatenate(documents), np.cumsum([0, *map(len, documents)])
    )
    np.testing.assert_allclose(
        actual,
        [score_token_by_token(network, symbols) for symbols in documents],
        rtol=1e-5,
    )


def test_gradient_matches_finite_differences(network):
    sequences = np.array([[3, 7, 11, END_SYMBOL, 5, 2], [9, 9, 1, 4, 6, END_SYMBOL]])
    previous = np.column_stack([[END_SYMBOL, END_SYMBOL], sequences[:, :-1]])
    gradient, _ = network.gradient(
        previous.T.copy(),
        sequences.T.copy(),
        np.zeros((NETWORK_SHAPE.hidden, 2), np.float32),
    )

    def loss(step):
        return (
            -sum(
                score_token_by_token(
                    Network(NETWORK_SHAPE, network.weights + step), sequence
                )
                for sequence in sequences
            )
            / sequences.size
        )

    expected = [
        (loss(step) - loss(-step)) / 0.002 for step in 0.001 * np.eye(len(gradient))
    ]
    np.testing.assert_allclose(gradient, expected, atol=1e-4)


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def test_token_counts_are_exact_and_network_learns_word_order(spark):
    rng = Random(1)
    sentences = [prose(rng, 6) for _ in range(20)]

    def generate_text(n_sentences):
        return "\n".join(
            f"{rng.choice(sentences)} {prose(rng, 1, 'aB')}" for _ in range(n_sentences)
        )

    training_texts = [*(generate_text(20) for _ in range(200)), *EDGE_CASE_TEXTS * 2]
    model = fit_recurrent_model(
        table(spark, enumerate(training_texts)).repartition(3),
        RecurrentTrainingConfig(lexicon_size=150),
    )
    held_out = generate_text(1500)
    shuffled = " ".join(rng.sample(held_out.split(), len(held_out.split())))
    rows = [
        *enumerate([held_out, shuffled, prose(rng, 50), *EDGE_CASE_TEXTS]),
        (None, "one"),
        (0, held_out),
    ]
    actual = collect_records(score_documents(table(spark, rows), model))
    assert len(actual) == len(rows)

    counts, actual = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    ), {row["doc_id"]: row for row in actual}
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert model.symbol_mass.sum() == counts.total() + len(counts) + N_ENDINGS
    for doc_id, text in rows:
        frequencies = [counts[token] for token in reference_tokenize(text)]
        unigram_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        assert (actual[doc_id]["n_tokens"], actual[doc_id]["n_known"]) == (
            len(frequencies),
            np.count_nonzero(frequencies),
        )
        assert actual[doc_id]["base_score"] == pytest.approx(unigram_score, rel=1e-10)
        assert -math.inf < actual[doc_id]["score"] < 0
    assert actual[1]["score"] < actual[0]["base_score"] < 2 * actual[0]["score"]


def test_scores_match_reference_regardless_of_partitioning_and_lexicon_size(spark):
    rng = Random(2)
    shape = NetworkShape(classes=4, class_size=4, embedding=4, hidden=5)
    vocabulary = [prose(rng, 1) for _ in range(40)]
    words = [
        word for frequency, word in enumerate(vocabulary) for _ in range(frequency)
    ]
    rng.shuffle(words)
    texts = [" ".join(words[start : start + 20]) for start in range(0, len(words), 20)]
    documents_df = table(spark, enumerate([*texts, f"{texts[0]} unseen", None]))
    actual = []
    for n_partitions, lexicon_size in ((1, 1000), (16, 3)):
        config = RecurrentTrainingConfig(
            shape, lexicon_size, rounds=2, shard_tokens=150
        )
        model = fit_recurrent_model(
            documents_df.filter(f"doc_id < {len(texts)}").repartition(n_partitions),
            config,
        )
        actual.append(
            [
                row["score"]
                for row in collect_records(
                    score_documents(documents_df, model).orderBy("doc_id")
                )
            ]
        )

    counts = Counter(token for text in texts for token in reference_tokenize(text))
    unhashed_tokens = [None, *[token for token, _ in counts.most_common() if token][:7]]

    def encode_token(token: bytes | None) -> int:
        return (
            unhashed_tokens.index(token)
            if token in unhashed_tokens
            else 8 + (37 * token[-2] + token[-1]) % 8
        )

    def compute_expected_score(text: str | None) -> float:
        symbol_mass = Counter(range(8, 16)) + Counter(
            encode_token(token) for token in [*counts.elements(), *counts]
        )
        emission_log_prob = sum(
            math.log10((counts[token] + 1) / symbol_mass[encode_token(token)])
            for token in reference_tokenize(text)
        )
        return emission_log_prob + score_token_by_token(
            Network(shape, model.weights),
            list(map(encode_token, reference_tokenize(text))),
        ) / math.log(10)

    assert actual[0] == pytest.approx(actual[1], rel=1e-6)
    assert actual[1] == pytest.approx(
        [compute_expected_score(text) for text in [*texts, f"{texts[0]} unseen", None]],
        rel=1e-5,
    )


def test_model_trained_on_empty_corpus_scores_documents(spark):
    model = fit_recurrent_model(table(spark, []))
    assert not collect_records(score_documents(table(spark, []), model))
    [row] = collect_records(score_documents(table(spark, [(1, "a b")]), model))
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (
        3,
        0,
        0,
    ) and -math.inf < row["score"] < 0
