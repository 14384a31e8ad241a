from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ionloom.llm.pipeline_stages import run_stages
from ionloom.sources.files import exists
from ionloom.staging import stage
from tests.llm.corpus import prose, collect_records, perturb_words, table

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = prose(Random(0), 15)


@pytest.fixture
def folder(spark, tmp_path):
    table(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    rng = Random(1)
    texts = {doc_id: prose(rng, 150) for doc_id in range(30)}
    shared_passage = prose(rng, 60)
    prefixes = [prose(rng, 100), prose(rng, 100)]
    texts |= {
        40: None,
        41: "",
        42: "12 34",
        43: texts[1],
        44: perturb_words(rng, texts[2], 2),
        45: prose(rng, 40_000),
    }
    texts |= {
        46: f"{prefixes[0]}1{shared_passage}",
        47: f"{prefixes[1]}2{shared_passage}",
        48: shared_passage,
        49: f"{prose(rng, 80)} {QUESTION}",
    }
    rows = [
        (n, text, "xx" if n % 5 else None, [None, "a"][n % 2], len(text or ""))
        for n, text in texts.items()
    ]
    docs_df = table(
        spark, [*rows, rows[0], (None, prose(rng, 50), None, None, None)], CORPUS_SCHEMA
    )

    expected_ids = [*texts, 0, None]
    for (_, transform), removed_ids in zip(
        corpus_pipeline.STAGES, ([40, 41, 42], [0, None, 43, 44], [48], [49])
    ):
        input_dtypes, docs_df = docs_df.dtypes, stage(transform(spark, docs_df, folder))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == input_dtypes
        assert sorted(
            (row["doc_id"] for row in collect_records(docs_df)), key=str
        ) == sorted(expected_ids, key=str)

    texts |= {46: f"{prefixes[0]}1", 47: f"{prefixes[1]}2"}
    assert all(
        (row["text"], row["n_chars"]) == (texts[row["doc_id"]], len(row["text"]))
        for row in collect_records(docs_df)
    )
    assert {
        row["doc_id"]
        for row in collect_records(
            corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
        )
    } == set(expected_ids)


def test_empty_corpus_returns_no_rows(spark, folder):
    table(spark, [], CORPUS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert not collect_records(corpus_pipeline.run(spark, folder))


def test_run_stages_reports_row_counts_and_deletes_intermediate_files(spark, folder):
    def keep_even_ids(spark, docs_df, data_dir):
        input_files.extend(docs_df.inputFiles())
        return docs_df.filter("doc_id % 2 = 0").withColumn(
            "doc_id", F.expr("doc_id div 2")
        )

    input_files = []
    table(spark, [(n, "a") for n in range(8)]).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert (
        run_stages(
            spark,
            folder,
            [("first", keep_even_ids), ("second", keep_even_ids)],
            f"{folder}/out",
        ).count()
        == 2
    )
    counts = spark.read.parquet(f"{folder}/out/stage_counts.parquet").collect()
    assert counts == [(1, "first", 8, 4), (2, "second", 4, 2)]
    assert all(
        exists(spark, path) == ("documents.parquet" in path) for path in input_files
    )
