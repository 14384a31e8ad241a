from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ionloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from ionloom.llm.token_files import read_token_files, write_token_files
from ionloom.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, collect_records, table

TEXT_FRAGMENTS = [
    *" \n\t\r.,'aB7é字😀  　\u0085́\x1cΣİ",
    " ",
    " ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@cache
def both(name):
    return Encoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    ), Tokenizer.from_file(resolve_tokenizer_path(name))


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = both(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=2)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_round_trip_preserves_order_and_token_ids(spark, tmp_path):
    rng = Random(1)
    output_dir = str(tmp_path / "tokens")
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 50_000),
        *(prose(rng, 5) for _ in range(9000)),
    ]
    rows = list(zip(rng.sample(range(-10_000, 10_000), len(texts)), texts))
    write_token_files(
        table(spark, [*rows, rows[3], (None, "last")]),
        output_dir,
        resolve_tokenizer_path(BYTE_VOCABULARY),
        2,
        1024,
    )

    sorted_rows = [*sorted([*rows, rows[3]], key=lambda row: row[0]), (None, "last")]
    expected_ids = [
        [*both(BYTE_VOCABULARY)[1].encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in sorted_rows
    ]
    starts = np.cumsum([0, *map(len, expected_ids)])
    stored_df = read_token_files(spark, output_dir)
    assert [
        tuple(row.values()) for row in collect_records(stored_df.orderBy("start"))
    ] == [
        (doc_id, start, len(token_ids), token_ids)
        for (doc_id, _), start, token_ids in zip(sorted_rows, starts, expected_ids)
    ]

    paths = sorted(Path(output_dir, "documents").glob("*.orc"))
    files = [orc.ORCFile(path) for path in paths]
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == [row[0] for row in sorted_rows]
    assert all(file.nstripes > 1 and file.row_index_stride == 1000 for file in files)
    assert (
        "EqualTo(doc_id,7)"
        in stored_df.filter("doc_id = 7")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BLOOM_FILTER" in read_first_stripe_footer(spark, paths[0])
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            table(spark, []), output_dir, resolve_tokenizer_path(BYTE_VOCABULARY), 2
        )


def read_first_stripe_footer(spark, path):
    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(path)), options)
    return reader.rows().readStripeFooter(reader.getStripes().get(0)).toString()


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(
        table(spark, []), str(tmp_path), resolve_tokenizer_path(BYTE_VOCABULARY), 2
    )
    assert not collect_records(read_token_files(spark, str(tmp_path)))
