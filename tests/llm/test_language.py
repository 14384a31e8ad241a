import re
from random import Random

import numpy as np
import pytest

from ionloom.llm.language import (
    LanguageModel,
    LanguageTrainingConfig,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import prose, collect_records, table

LABELLED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages with mostly overlapping alphabets.
ALPHABETS = {"aa": "aaeiklmnst", "bb": "aeiooklmrt", "cc": "aeéiulmnrs"}


def test_classifies_held_out_texts_and_rejects_low_confidence_predictions(spark):
    rng = Random(1)
    languages = rng.choices(list(ALPHABETS), [20, 2, 1], k=1500)
    rows = [
        (doc_id, prose(rng, 30, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    invalid_rows = [(None, None, "zz"), (1, "12 34", "zz"), (2, "unlabelled", None)]
    model = fit_language_model(
        table(spark, [*rows[:1200], *invalid_rows], LABELLED_DOCUMENTS_SCHEMA),
        LanguageTrainingConfig(max_documents=300),
    )
    assert model.languages == tuple(ALPHABETS)

    mixed_language_text = (
        prose(rng, 2000, ALPHABETS["aa"]) + " " + prose(rng, 60_000, ALPHABETS["cc"])
    )
    edge_cases = [
        (-1, None, "aa"),
        (-2, "", "aa"),
        (-3, "12 + ³ …", "aa"),
        (-4, "привет как дела " * 9, "aa"),
    ]
    held_out = [*rows[1200:], rows[-1], (None, mixed_language_text, "cc")]
    predictions = collect_records(
        identify_languages(
            table(spark, [*held_out, *edge_cases], LABELLED_DOCUMENTS_SCHEMA), model
        )
    )
    assert len(predictions) == len(held_out) + len(edge_cases)
    predictions = {row["doc_id"]: row for row in predictions}
    assert all(
        predictions[doc_id]["lang_pred"] == lang and not predictions[doc_id]["rejected"]
        for doc_id, _, lang in held_out
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
    assert all(predictions[doc_id]["rejected"] for doc_id, _, _ in edge_cases)
    assert [
        predictions[doc_id]["lang_pred"] == "und" for doc_id, _, _ in edge_cases
    ] == [True, True, True, False]


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(table(spark, [], LABELLED_DOCUMENTS_SCHEMA))
    assert not collect_records(identify_languages(table(spark, []), model))
    predictions = collect_records(
        identify_languages(table(spark, [(1, "word")]), model)
    )
    assert predictions == [
        {"doc_id": 1, "lang_pred": "und", "score": 0.0, "rejected": True}
    ]


def test_label_noise_does_not_cause_rejection_of_clean_texts(spark):
    rng = Random(2)
    languages = rng.choices(list(ALPHABETS), k=600)
    rows = [
        (n, prose(rng, 60, ALPHABETS[lang]), lang if n % 25 else "aa")
        for n, lang in enumerate(languages)
    ]
    docs_df = table(spark, rows, LABELLED_DOCUMENTS_SCHEMA)
    assert (
        sum(
            row["rejected"]
            for row in collect_records(
                identify_languages(docs_df, fit_language_model(docs_df))
            )
        )
        < 30
    )


def compute_reference_probabilities(model: LanguageModel, text: str) -> np.ndarray:
    buckets = []
    for word in re.findall(rb"[a-z\x80-\xff]+", text.encode().lower()):
        padded_word = b"\0" + word + b"\0"
        for size, start in (
            (size, start)
            for size in (2, 3, 4)
            for start in range(len(padded_word) - size + 1)
        ):
            ngram = int.from_bytes(padded_word[start : start + size], "little")
            ngram_hash = ((ngram << 32 - 8 * size) + size) * 0x9E3779B1 % 2**32
            buckets.append(
                (ngram_hash ^ ngram_hash >> 15)
                * 0x85EBCA6B
                % 2**32
                * len(model.embeddings)
                >> 32
            )
    logits = model.embeddings[buckets].mean(axis=0) @ model.softmax
    exp_logits = np.exp(
        logits.astype(float)
        * model.sharpness
        * len(buckets)
        / (len(buckets) + model.caution)
    )
    return exp_logits / exp_logits.sum()


@pytest.mark.parametrize("n_languages", [3, 600])
def test_scores_match_reference_implementation_for_any_language_count(
    spark, n_languages
):
    rng = Random(3)
    alphabets = {
        f"made-up {n}": "".join(rng.sample("abcdefghijklmnopqrstuvwxyzéß", 4))
        for n in range(n_languages)
    }
    rows = [
        (0, prose(rng, 20, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for _ in range(10)
    ]
    model = fit_language_model(table(spark, rows, LABELLED_DOCUMENTS_SCHEMA))
    assert len(model.languages) == n_languages and model.precision > 0.9

    held_out = [
        (doc_id, f"Ab, {prose(rng, 20, alphabet)}.", lang)
        for doc_id, (lang, alphabet) in enumerate(alphabets.items())
    ]
    predictions = collect_records(
        identify_languages(
            table(spark, held_out, LABELLED_DOCUMENTS_SCHEMA), model
        ).orderBy("doc_id")
    )
    expected = [compute_reference_probabilities(model, text) for _, text, _ in held_out]
    assert [row["lang_pred"] for row in predictions] == [
        model.languages[probs.argmax()] for probs in expected
    ]
    assert [row["score"] for row in predictions] == pytest.approx(
        [probs.max() for probs in expected], abs=1e-4
    )
    assert (
        np.mean(
            [row["lang_pred"] == lang for row, (*_, lang) in zip(predictions, held_out)]
        )
        > 0.8
    )
