"""Digests of conversations parsed from their formatted text, for auditing a chat template and its loss mask."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ionloom.llm.chat_template import parse_turns, unescape

_COUNT_COLUMNS = (
    "n_turns",
    "loss_chars",
    "formatted_chars",
    "n_tokens",
    "n_attachments",
)
_TEXT_COLUMNS = ("turns", "loss")
_PARSED_TYPE = pa.struct(
    {"n_turns": pa.int64(), "turns": pa.string(), "loss": pa.string()}
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
        "n_attachments": pa.int64(),
    }
)


def conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Return each conversation's counts and SHA-256 digests of its turns (role and text) and of its loss spans.

    Single-row conversations are hashed before the shuffle. A digest must be computed sequentially, so the
    chunks of a longer conversation stream through one task in order, with one chunk in memory at a time.
    """
    parsed = F.arrow_udf(_parse_formatted, from_arrow_schema(pa.schema(_PARSED_TYPE)))(
        "text", "loss_spans"
    )
    is_whole = F.col("is_whole")
    chunks_df = formatted_df.withColumn("read", parsed).select(
        *("conv_id", "section", "piece", "is_whole", "read.n_turns", "n_tokens"),
        F.size("attachments").alias("n_attachments"),
        F.length("read.loss").alias("loss_chars"),
        F.length("text").alias("formatted_chars"),
        *(
            F.when(is_whole, F.sha2(f"read.{key}", 256))
            .otherwise(F.col(f"read.{key}"))
            .alias(key)
            for key in _TEXT_COLUMNS
        ),
    )
    sorted_df = chunks_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("section").asc_nulls_last(), "piece"
    )
    return sorted_df.mapInArrow(
        _digest_conversations, from_arrow_schema(_DIGEST_SCHEMA)
    )


def _parse_formatted(texts: pa.Array, loss_spans: pa.Array) -> pa.Array:
    rows = []
    for text, spans in zip(texts.to_pylist(), loss_spans.to_pylist()):
        turns = parse_turns(text)
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in spans
        )
        rows.append(
            (
                len(turns),
                "".join(f"{role}\n{content}\n" for role, content in turns),
                loss_text,
            )
        )
    return pa.array(rows, _PARSED_TYPE)


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    )
    for summaries in batched(
        (_summarise_conversation(chunks) for _, chunks in conversations), 10_000
    ):
        yield pa.RecordBatch.from_pylist(list(summaries), _DIGEST_SCHEMA)


def _summarise_conversation(chunks: Iterator[dict]) -> dict:
    totals, digests = dict.fromkeys(_COUNT_COLUMNS, 0), {
        name: hashlib.sha256() for name in _TEXT_COLUMNS
    }
    for chunk in chunks:
        if chunk["is_whole"]:
            return chunk | {f"{name}_sha256": chunk[name] for name in _TEXT_COLUMNS}
        totals = {"conv_id": chunk["conv_id"]} | {
            name: totals[name] + chunk[name] for name in _COUNT_COLUMNS
        }
        for name, digest in digests.items():
            digest.update(chunk[name].encode())
    return totals | {
        f"{name}_sha256": digest.hexdigest() for name, digest in digests.items()
    }
