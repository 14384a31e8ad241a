import os
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ionloom.llm.repeats import remove_repeated_substrings
from ionloom.llm.suffix_arrays import lcp_array, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    collect_records,
    perturb_words,
    table,
)


def brute_force_repeat_removal(rows, min_length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[start : start + min_length]
        for _, data in encoded_docs
        for start in range(len(data) - min_length + 1)
    )
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if counts[data[start : start + min_length]] > 1:
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(data), sum(removal_mask), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=60), st.integers(1, 8)
)
def test_suffix_and_lcp_arrays_match_naive_sort(values, repeats):
    data = bytes(values * repeats)
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    suffixes = suffix_array(np.frombuffer(data, np.uint8))
    assert suffixes.tolist() == expected
    expected_lcp = [
        min(len(os.path.commonprefix([data[a:], data[b:]])), 50)
        for a, b in zip(expected, expected[1:])
    ]
    assert lcp_array(np.frombuffer(data, np.uint8), suffixes, 50).tolist() == [
        0,
        *expected_lcp,
    ]


@pytest.mark.parametrize(
    "options", [{}, {"anchor_bytes": 1200}, {"min_length": 7, "anchor_bytes": 2000}]
)
def test_repeat_removal_matches_brute_force(spark, options):
    rng = Random(1)
    passage = prose(rng, 70)
    duplicate_text = prose(rng, 100)
    long_text = prose(rng, 30_000)
    texts = [
        *(
            f"{prose(rng, 20)} {passage[rng.randrange(90) :]} {prose(rng, 20)}"
            for _ in range(40)
        ),
        *(
            perturb_words(rng, duplicate_text, n_edits)
            for n_edits in (0, 0, 0, 1, 1, 2)
        ),
        *(
            f"{delimiter}{'é' + long_text[1000:1300].encode('ascii', 'ignore').decode()[:198]}{delimiter}"
            for delimiter in "12"
        ),
        *(f"{delimiter}{'XYZ' * 66}W{delimiter}" for delimiter in "34"),
        *[
            long_text + " " + long_text[5000:5300],
            "a" * 200,
            "b" * 201,
            "cd" * 900,
            "\0" * 300,
            "字" * 50,
            "字" * 50,
        ],
        *[f"é{passage}é", f"ũ{passage}è"],
        *EDGE_CASE_TEXTS,
    ]
    duplicate_row_text = prose(rng, 60)
    rows = [
        *enumerate(texts),
        (900, duplicate_row_text),
        (900, duplicate_row_text),
        (900, prose(rng, 60)),
        (None, passage),
    ]

    records = collect_records(remove_repeated_substrings(table(spark, rows), **options))
    spans = [
        tuple((span["start"], span["end"]) for span in row["spans"]) for row in records
    ]
    actual = [
        (row["doc_id"], row["n_bytes"], row["n_removed"], row_spans, row["kept_bytes"])
        for row, row_spans in zip(records, spans)
    ]
    assert Counter(actual) == Counter(
        brute_force_repeat_removal(rows, options.get("min_length", 200))
    )
    for row in records:
        assert (
            0
            <= len(row["kept_bytes"]) - len((row["kept_text"] or "").encode())
            <= 6 * len(row["spans"])
        )


def test_empty_input_returns_no_rows(spark):
    assert not collect_records(remove_repeated_substrings(table(spark, [])))
