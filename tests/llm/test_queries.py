"""Query tests on a sample corpus, for behavior that the operator tests do not cover."""

import zlib
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from ionloom.llm import queries, queries_sql
from ionloom.llm.resampling import NgramFeatures
from ionloom.llm.tokens import resolve_tokenizer_path
from tests.comparison import assert_same_rows, run_sql
from tests.llm import test_decontamination, test_repeats, test_resampling


@pytest.fixture(scope="module")
def documents(tiny_data) -> list[tuple[int, str]]:
    return sorted(
        pd.read_parquet(f"{tiny_data}/documents.parquet")[
            ["doc_id", "text"]
        ].itertuples(False, None)
    )


def test_stored_token_checksums_match_tokenizer(spark, tiny_data, documents):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_VOCABULARY))
    expected = []
    start = 0
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.stored_token_ids(spark, tiny_data).collect()) == expected


def test_contamination_report_matches_brute_force(spark, tiny_data, documents):
    benchmark_items = pd.read_parquet(f"{tiny_data}/benchmark.parquet").values
    assert sorted(queries.contamination_report(spark, tiny_data).collect()) == [
        (
            *counts,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, item_ids, is_contaminated in test_decontamination.brute_force_contamination(
            documents, benchmark_items
        )
    ]


def test_repeat_report_matches_brute_force(spark, tiny_data, documents):
    assert sorted(queries.repeat_report(spark, tiny_data).collect()) == [
        (*counts, len(spans), sha256(kept_bytes).hexdigest())
        for *counts, spans, kept_bytes in test_repeats.brute_force_repeat_removal(
            documents, 200
        )
    ]


def test_predicts_language_of_held_out_documents(spark, sample_data):
    predictions = queries.predicted_languages(spark, sample_data).toPandas()
    predictions = predictions.merge(pd.read_parquet(f"{sample_data}/documents.parquet"))
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97 and predictions.rejected.mean() < 0.02


def test_network_outperforms_unigram_baseline_on_held_out_documents(spark, sample_data):
    held_out = (
        queries.document_likelihoods(spark, sample_data).toPandas().query("held_out")
    )
    assert (held_out.score > held_out.base_score).mean() > 0.9


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.copy_groups, queries_sql.COPY_GROUPS),
        (queries.negative_triples, queries_sql.NEGATIVE_TRIPLES),
    ],
    ids=["copies", "negatives"],
)
def test_query_matches_reference_sql(spark, sample_data, query, statement):
    expected = run_sql(statement, sample_data)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, sample_data), expected)


def test_benchmark_like_sample_matches_brute_force(spark, tiny_data, documents):
    target_texts = pd.read_parquet(f"{tiny_data}/benchmark.parquet").text
    expected = test_resampling.brute_force_resample(
        documents, target_texts, NgramFeatures(max_words=1), seed=2024
    )
    actual = sorted(queries.benchmark_like_sample(spark, tiny_data).collect())
    assert actual == sorted((doc_id, *rest) for doc_id, _, *rest in expected)


def test_packed_segment_checksums_match_tokenizer(spark, tiny_data, documents):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_VOCABULARY))
    ids_by_document = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in documents
    }
    position = 0
    doc_offsets = dict.fromkeys(ids_by_document, 0)
    for segment in (
        queries.packed_pieces(spark, tiny_data)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        token_ids = ids_by_document[segment.doc_id]
        assert (segment.sequence_id, segment.offset, segment.start) == (
            *divmod(position, 4096),
            doc_offsets[segment.doc_id],
        )
        assert (segment.doc_tokens, segment.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[segment.start :][: segment.length]),
        )
        position, doc_offsets[segment.doc_id] = (
            position + segment.length,
            segment.start + segment.length,
        )
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_document.items()
    }


def test_chat_audit_digests_match_source_conversations(spark, tiny_data):
    turns = pd.read_parquet(f"{tiny_data}/conversations.parquet").sort_values("turn")
    actual = {
        row.conv_id: row for row in queries.chat_audit(spark, tiny_data).collect()
    }
    assert len(actual) == turns.conv_id.nunique()
    for conv_id, conv_turns in turns.groupby("conv_id"):
        transcript, assistant_text = "".join(
            conv_turns.role + "\n" + conv_turns.text + "\n"
        ), "".join(conv_turns.text[conv_turns.role == "assistant"])
        digests, row = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ], actual[conv_id]
        assert row[1:5] == (
            len(conv_turns),
            digests[0],
            len(assistant_text),
            digests[1],
        )
        assert row.n_attachments == 0 < row.n_tokens < row.formatted_chars
