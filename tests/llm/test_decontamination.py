import re
from collections import Counter, defaultdict
from random import Random

import pytest

from ionloom.llm import decontamination
from ionloom.llm.decontamination import find_contamination
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, collect_records, table

ITEMS_SCHEMA = "item_id long, text string"


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(documents, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - 9, 1) if tokens else 0):
            ngram_index[tokens[start : start + 10]].add(item_id)
    for doc_id, text in documents:
        tokens = words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tokens[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(tokens), len(hit_positions), tuple(
            sorted(map(str, matched_ids - {None}))
        ), bool(hit_positions)


def generate_documents_and_items():
    rng = Random(1)
    small_vocab_texts = [" ".join(rng.choices("ab", k=40)) for _ in range(30)]
    texts = [prose(rng, size) for size in (1, 3, 6, 7, 9, 10, 11, 30, 60, 200)]
    texts += [*small_vocab_texts[:3], "la " * 25, "?!", None]
    items = [*enumerate(texts), (8, texts[8]), (100, texts[8]), (None, prose(rng, 12))]
    long_text = f"{prose(rng, 90_000)} {texts[7]}"
    documents = [
        *small_vocab_texts[3:],
        *EDGE_CASE_TEXTS,
        "La, " * 9,
        "LA-" * 300,
        items[-1][1],
        long_text,
    ]
    for text in texts[:10] * 8:
        start, size = rng.randrange(max(text.count(" ") - 8, 1)), rng.choice(
            [8, 9, 10, 11, 25]
        )
        documents.append(
            f"{prose(rng, rng.randrange(3))} {';\n'.join(text.split()[start : start + size])} x"
        )
    return [
        *enumerate(documents),
        (3, documents[3]),
        (3, texts[5]),
        (None, texts[6]),
    ], items


@pytest.mark.parametrize(
    ("documents", "items"),
    [generate_documents_and_items(), ([(1, "a b")], []), ([], [(1, "a b")])],
)
def test_contamination_matches_brute_force(spark, documents, items):
    records = collect_records(
        find_contamination(table(spark, documents), table(spark, items, ITEMS_SCHEMA))
    )
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_hit"],
            tuple(row["item_ids"]),
            row["contaminated"],
        )
        for row in records
    ]
    assert Counter(actual) == Counter(brute_force_contamination(documents, items))
    assert all(
        row["n_hit"] == sum(span["end"] - span["start"] for span in row["spans"])
        for row in records
    )


def test_staged_row_count_stays_linear_with_shared_instruction(spark, monkeypatch):
    def stage_and_count(df):
        row_counts.append((staged_df := original_stage(df)).count())
        return staged_df

    rng = Random(2)
    row_counts = []
    original_stage = decontamination.stage
    instruction = prose(rng, 14)
    documents, items = (
        [(n, f"{instruction} {prose(rng, 6)}") for n in range(size)]
        for size in (400, 200)
    )
    monkeypatch.setattr(decontamination, "stage", stage_and_count)
    records = collect_records(
        find_contamination(table(spark, documents), table(spark, items, ITEMS_SCHEMA))
    )
    assert {len(row["item_ids"]) for row in records} == {200} and max(
        row_counts
    ) < 30 * (400 + 200)
