from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ionloom.llm.packing import assemble_windows, pack_documents, schedule_round_robin
from ionloom.llm.queries import WORD_VOCABULARY
from ionloom.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, collect_records, table

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize("packet", [1, 4])
def test_schedule_matches_sequential_deficit_round_robin(spark, packet):
    rng, documents, queues = Random(packet), [], []
    for _ in range(40):
        quantum, tokens, queue_start = (
            rng.randint(1, 150) / 16,
            [],
            sum(row[2] for row in documents),
        )
        for size in rng.choices([1, 2, 7, 40], k=rng.randint(1, 4)):
            documents.append(
                (len(documents), queue_start + len(tokens), size, queue_start, quantum)
            )
            tokens += [(len(documents) - 1, token_index) for token_index in range(size)]
        queues.append((quantum, tokens))

    deficits, expected_order = [0.0] * len(queues), []
    while any(tokens for _, tokens in queues):
        for queue_index, (quantum, tokens) in enumerate(queues):
            deficits[queue_index] += quantum
            while deficits[queue_index] >= packet and tokens:
                expected_order += tokens[:packet]
                del tokens[:packet]
                deficits[queue_index] -= packet
    schema = (
        "row long, position long, doc_tokens long, queue_start long, quantum double"
    )
    segments = schedule_round_robin(
        spark.createDataFrame(documents, schema), packet
    ).collect()
    actual = [
        (segment.place + offset, (segment.row, segment.start + offset))
        for segment in segments
        for offset in range(segment.length)
    ]
    assert sorted(actual) == list(enumerate(expected_order))


def test_each_token_is_packed_once_and_windows_are_full(spark):
    rng = Random(1)
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 20_000),
        *(prose(rng, rng.randrange(80)) for _ in range(200)),
    ]
    rows = [
        (doc_id, text, rng.choice(["hot", "hot", "b", "c", "d", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [(None, "no id", "b"), (500, "a very small source", "tiny")]
    packed_df = pack_documents(
        table(spark, [*rows, (501, "", "b"), (501, "", "b")], SOURCE_DOCUMENTS_SCHEMA),
        tokenizer_path,
        2,
        window=100,
    )
    segments = sorted(
        collect_records(packed_df),
        key=lambda segment: (segment["sequence_id"], segment["offset"]),
    )

    ids_by_document, position = defaultdict(list), 0
    for segment in segments:
        assert divmod(position, 100) == (segment["sequence_id"], segment["offset"])
        assert segment["offset"] + segment["length"] <= 100
        assert segment["doc_id"] == 501 or segment["start"] == len(
            ids_by_document[segment["doc_id"]]
        )
        ids_by_document[segment["doc_id"]] += np.frombuffer(
            segment["ids"], "<u4"
        ).tolist()
        position += segment["length"]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text, _ in rows
    }
    assert ids_by_document == expected | {501: [2, 2]}

    windows = collect_records(
        assemble_windows(packed_df, pad_id=9, window=100).orderBy("sequence_id")
    )
    padding = 0 if (position % 100).bit_count() == 1 else -position % 100
    assert (
        b"".join(row["ids"] for row in windows)
        == b"".join(segment["ids"] for segment in segments) + b"\t\0\0\0" * padding
    )


def test_windows_match_target_mixture_until_a_source_is_exhausted(spark):
    rng = Random(2)
    rows = [(doc_id, prose(rng, 40), "abcde"[doc_id % 5]) for doc_id in range(300)]
    documents_df = table(spark, rows, SOURCE_DOCUMENTS_SCHEMA).repartition(4)
    target_shares = {"a": 0.5, "b": 0.333}
    segments = collect_records(
        pack_documents(
            documents_df,
            resolve_tokenizer_path(WORD_VOCABULARY),
            70_000,
            200,
            target_shares,
        )
    )
    token_counts = Counter()
    for segment in segments:
        token_counts[segment["sequence_id"], segment["source"]] += segment["length"]
    for source, share in target_shares.items():
        assert all(
            abs(token_counts[window, source] - 200 * share) <= 3 for window in range(50)
        )
        assert (
            abs(
                sum(token_counts[window, source] for window in range(50))
                - 50 * 200 * share
            )
            <= 3
        )
    assert sum(
        segment["ids"].endswith((70_000).to_bytes(4, "little")) for segment in segments
    ) == len(rows)


def test_windows_preserve_mixture_with_1000_sources(spark):
    rows = [(doc_id, "the " * 39, f"source {doc_id}") for doc_id in range(1000)]
    segments = collect_records(
        pack_documents(
            table(spark, rows, SOURCE_DOCUMENTS_SCHEMA),
            resolve_tokenizer_path(WORD_VOCABULARY),
            2,
        )
    )
    token_counts = Counter()
    for segment in segments:
        token_counts[segment["sequence_id"], segment["source"]] += segment["length"]
    assert all(
        4 <= token_counts[window, source] <= 8
        for window in range(9)
        for *_, source in rows
    )


def test_empty_input_returns_no_segments(spark):
    assert not collect_records(
        pack_documents(
            table(spark, [], SOURCE_DOCUMENTS_SCHEMA),
            resolve_tokenizer_path(WORD_VOCABULARY),
            2,
        )
    )
