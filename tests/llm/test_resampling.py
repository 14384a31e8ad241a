import math
import re
import zlib
from collections import Counter
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ionloom.llm.resampling import NgramFeatures, resample
from ionloom.llm.word_automaton import MAX_DICTIONARY_WORD_BYTES, WordChecksums
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table


def extract_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_ngram_checksums(text: str | None, ngram_size: int) -> list[int]:
    words = extract_words(text)
    return [
        zlib.crc32(b" ".join(words[start : start + ngram_size]))
        for start in range(len(words) - ngram_size + 1)
    ]


def brute_force_resample(
    rows, target_texts, features, percent=10, min_words=20, seed=0
) -> list[tuple]:
    def hash_to_buckets(text):
        ngram_sizes = range(1, features.max_words + 1)
        return [
            crc % features.n_buckets
            for ngram_size in ngram_sizes
            for crc in compute_ngram_checksums(text, ngram_size)
        ]

    source_counts = Counter(
        bucket for _, text in rows for bucket in hash_to_buckets(text)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_to_buckets(text)
    )
    n_source = source_counts.total() + features.n_buckets
    n_target = target_counts.total() + features.n_buckets
    ratios = {
        bucket: (target_counts[bucket] + 1) * n_source / ((n + 1) * n_target)
        for bucket, n in source_counts.items()
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    scored = []
    for doc_id, text in rows:
        id_hash = int(
            sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[
                :8
            ],
            16,
        )
        log_weight = sum(map(log_ratios.get, hash_to_buckets(text)))
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append(
            (
                doc_id,
                len(extract_words(text)),
                len(hash_to_buckets(text)),
                log_weight,
                log_weight + gumbel_noise,
            )
        )
    scored.sort(
        key=lambda row: (row[1] < min_words, -row[4], row[0] is None, row[0] or 0)
    )
    n_sampled = sum(row[1] >= min_words for row in scored) * percent // 100
    return [
        (*row, rank if rank <= n_sampled else None)
        for rank, row in enumerate(scored, 1)
    ]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbZ09 \n_\0é字😀\x85\xa0", max_size=30), max_size=5),
    st.integers(1, 40),
)
@example(
    [
        "a " + "x" * MAX_DICTIONARY_WORD_BYTES,
        "Y" * (MAX_DICTIONARY_WORD_BYTES + 1) + " a " + "字" * 400_000 + " b",
    ],
    1000,
)
def test_combined_word_checksums_match_direct_ngram_checksums(texts, chunk_bytes):
    for ngram_size, (text_indices, crcs) in enumerate(
        WordChecksums.of(pa.array(texts, pa.string()), chunk_bytes).runs(3), 1
    ):
        expected = [
            (text_index, crc)
            for text_index, text in enumerate(texts)
            for crc in compute_ngram_checksums(text, ngram_size)
        ]
        assert list(zip(text_indices.tolist(), crcs.tolist())) == expected


@pytest.mark.parametrize(
    ("features", "percent", "n_targets"),
    [(NgramFeatures(), 30, 20), (NgramFeatures(3, 70_000), 100, 0)],
)
def test_weights_and_ranks_match_brute_force(spark, features, percent, n_targets):
    rng = Random(1)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                prose(rng, 30_000),
                *(prose(rng, n % 50, "abC") for n in range(200)),
            ]
        )
    )
    rows += [(None, prose(rng, 25)), *[(-7, "The the THE " * 10)] * 100]
    target_texts = [None, *(prose(rng, 30, "ab") for _ in range(20))][:n_targets]
    actual_df = resample(
        table(spark, rows).repartition(5),
        table(spark, enumerate(target_texts)),
        features,
        percent,
        seed=3,
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        brute_force_resample(rows, target_texts, features, percent, seed=3)
    )


def test_resampling_prefers_documents_similar_to_target(spark):
    rng = Random(2)
    documents_df = table(
        spark, [(n, prose(rng, 40, "xy" if n % 10 else "ab")) for n in range(200)]
    )
    sampled_df = resample(
        documents_df, table(spark, [(0, prose(rng, 5000, "ab"))])
    ).filter("rank IS NOT NULL")
    assert sorted(row.doc_id for row in sampled_df.collect()) == list(range(0, 200, 10))


def test_empty_input_returns_no_rows(spark):
    assert resample(table(spark, []), table(spark, [(0, "a target")])).isEmpty()
