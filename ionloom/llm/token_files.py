"""Read and write a tokenised corpus as ORC files sorted by document id.

`<folder>/documents` holds one row per document, with its token ids as an integer array, which ORC
run-length encodes. Files and stripes cover consecutive ranges of `doc_id` and have row indexes and a Bloom
filter on it. Spark therefore reads stripes in parallel, and predicate pushdown on `doc_id` skips files,
stripes and row groups. `<folder>/shards` stores the global token offset of each file. It is written last,
so it also serves as the completion marker.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ionloom.llm.arrays import split_batches_by_bytes, ragged_to_list
from ionloom.llm.shards import assign_range_shards, shard_starts
from ionloom.llm.tokens import SharedTokenizer
from ionloom.sources.files import literal_path
from ionloom.staging import stage_lookup_table, enable_shuffle_cleanup

_DOCUMENTS_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
) -> None:
    """Tokenise each `text` without truncation, append `end_id`, and write the ids to a new folder in `doc_id` order.

    A null text is treated as empty and gets only the end id. Every row is written: duplicate ids are ordered
    deterministically by text hash, and null ids sort last. Other columns are ignored, and empty input
    produces a readable, empty corpus. Existing files are never overwritten.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sharded = assign_range_shards(
        texts, F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    )
    encoded = sharded.mapInArrow(
        partial(_encode, SharedTokenizer(spark, tokenizer_path), end_id),
        _DOCUMENTS_SCHEMA,
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1000,
        "orc.row.index.stride": 1000,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    with enable_shuffle_cleanup(spark):
        encoded.write.options(**orc_options).orc(f"{folder}/documents")
    shard_starts(
        _read_orc_table(spark, folder, "documents", _DOCUMENTS_SCHEMA), "n_tokens"
    ).write.orc(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (its global token offset), `n_tokens` and `ids`."""
    shards = stage_lookup_table(
        _read_orc_table(spark, folder, "shards", _SHARDS_SCHEMA)
    )
    documents = _read_orc_table(spark, folder, "documents", _DOCUMENTS_SCHEMA).join(
        shards, "shard"
    )
    return documents.select(
        "doc_id",
        (F.col("shard_start") + F.col("shard_offset")).alias("start"),
        "n_tokens",
        "ids",
    )


def _read_orc_table(
    spark: SparkSession, folder: str, table: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).orc(literal_path(f"{folder}/{table}"))


def _encode(
    tokenizer: SharedTokenizer, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in split_batches_by_bytes(batches, "text"):
        ids, offsets = tokenizer.encoder().encode(batch["text"], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "shard_offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ragged_to_list(ids.view(np.int32), offsets),
            }
        )
        tokens_written += len(ids)
