from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from ionloom.llm import exact_dedup
from ionloom.llm.exact_dedup import find_exact_duplicates, fold_case_and_spacing
from tests.conftest import configured
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table

# Two different texts with the same prefix and the same CRC-32.
CRC32_COLLISION_TEXTS = ["x" * 40 + "plumless", "x" * 40 + "buckeroo"]


def brute_force_dedup(rows, choose=min, normalise=str) -> Counter:
    ids_by_text, result = defaultdict(list), Counter()
    for doc_id, text in rows:
        ids_by_text[normalise(text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = sha256(text.encode()).hexdigest()
        result.update(
            (doc_id, keep_id, len(ids), index == ids.index(keep_id), digest)
            for index, doc_id in enumerate(ids)
        )
    return result


@pytest.mark.parametrize(
    ("n_ranges", "keep", "choose"),
    [(1, "smallest", min), (5, "largest", max), (40, "smallest", min)],
)
def test_duplicate_groups_match_brute_force_for_any_range_bounds(
    spark, n_ranges, keep, choose
):
    rng = Random(1)
    long_text = prose(rng, 50_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        long_text,
        long_text + ".",
        *CRC32_COLLISION_TEXTS * 150,
        *["hot"] * 700,
        "hot\0",
        "Hot",
        "hot ",
    ]
    texts += [prose(rng, 3) for _ in range(300)] * 2
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -50),
        (None, "hot"),
        (None, "no id"),
        (None, "no id"),
        *[(9000, "repeated row")] * 3,
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": n_ranges}):
        actual = find_exact_duplicates(table(spark, rows), keep=keep).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(rows, choose)


def test_texts_are_compared_after_normalisation(spark):
    rows = list(enumerate(["Été  chaud", " été\tCHAUD\n", "été chaud!", None, " \n"]))
    actual = find_exact_duplicates(table(spark, rows), fold_case_and_spacing).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(
        rows, normalise=lambda text: " ".join(text.lower().split())
    )


def test_frequent_text_or_prefix_does_not_skew_partitions(spark):
    text = F.expr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN repeat('header ', 20) || id ELSE string(hash(id)) END"
    )
    df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), text.cast("binary").alias("content")
    )
    keyed_df = df.withColumn("key", exact_dedup._range_key())
    partitioned_df = exact_dedup._partition_by_range(
        keyed_df, exact_dedup._sample_range_bounds(keyed_df, 30)
    )
    assert (
        partitioned_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1600
    )


def test_rare_long_duplicates_are_balanced_across_partitions(spark):
    text = F.expr("if(id % 2500 = 7, repeat('long', 125000), string(hash(id)))")
    df = spark.range(100_000).select(
        F.col("id").alias("doc_id"), text.cast("binary").alias("content")
    )
    keyed_df = df.withColumn("key", exact_dedup._range_key())
    partitioned_df = exact_dedup._partition_by_range(
        keyed_df, exact_dedup._sample_range_bounds(keyed_df, 8)
    )
    range_sizes_df = partitioned_df.groupBy("range").agg(
        F.sum(F.length("content") + exact_dedup._ROW_BYTES).alias("load")
    )
    max_bytes, total_bytes = range_sizes_df.agg(F.max("load"), F.sum("load")).first()
    assert max_bytes < 1.4 * total_bytes / 8


def test_plan_has_one_shuffle_and_no_python_udfs(spark, monkeypatch, capsys):
    def explain_and_stage(df):
        df.explain()
        return original_stage(df)

    original_stage = exact_dedup.stage
    monkeypatch.setattr(exact_dedup, "stage", explain_and_stage)
    find_exact_duplicates(table(spark, enumerate(EDGE_CASE_TEXTS)))
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )


def test_empty_input_returns_no_rows_and_invalid_keep_raises(spark):
    assert find_exact_duplicates(table(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="smallest or largest"):
        find_exact_duplicates(table(spark, []), keep="longest")
