"""Format multimodal conversations (text, image, audio and document parts) for training."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ionloom.llm.arrays import batch_by_size, lengths_to_offsets, row_sums
from ionloom.llm.chat_template import TurnRenderer, MediaTokenCosts, parse_part
from ionloom.llm.tokens import SharedTokenizer
from ionloom.staging import stage_lookup_table

_CONTENT_SCHEMA = """text string, n_tokens long, loss_spans array<struct<start: long, end: long>>,
    attachments array<struct<start: long, end: long, kind: string, reference: string, n_tokens: long>>"""
_TURNS_SCHEMA = (
    f"conv_id long, section long, is_whole boolean, turn long, {_CONTENT_SCHEMA}"
)
_FORMATTED_SCHEMA = f"conv_id long, section long, piece long, is_whole boolean, n_turns long, {_CONTENT_SCHEMA}"
_MARKER_TOKENS = 3


def text_parts(text: Column) -> Column:
    """Wrap plain text in a single-element array of message parts."""
    return F.array(
        F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text"))
    )


def format_conversations(
    turns_df: DataFrame,
    parts: Column,
    tokenizer_path: str,
    costs: MediaTokenCosts = MediaTokenCosts(),
    trained_role: str = "assistant",
    max_turns: int = 1000,
) -> DataFrame:
    """Apply the chat template to each conversation's rows (`conv_id`, `turn`, `role`), ordered by `turn`.

    `parts` is each row's content: an array of structs with a `kind` and, depending on it, `text`, `reference`,
    `width`, `height`, `seconds` or `pages`. Returns `conv_id`, `n_turns`, the formatted `text`, `loss_spans`
    (the text spans of `trained_role`), `attachments` (each placeholder with its reference and token count) and
    `n_tokens`, with placeholders expanded. Span offsets are in code points and `end` is exclusive.

    A conversation of up to `max_turns` rows produces one row with `is_whole` set. Longer ones are partitioned
    across tasks by `turn` range and produce several rows, ordered by `section` (nulls last) and `piece`.

    Null roles, texts and parts are treated as empty, and long texts are not truncated. Rows with a null `conv_id`
    form one conversation. Duplicate rows are kept. Null turns sort last, and ties on `turn` are broken by role
    and text. Other columns are ignored, and empty input produces empty output.
    """
    input_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.col("role").cast("string"),
        parts.alias("parts"),
    )
    oversized_df = (
        input_df.groupBy(F.col("conv_id").alias("long_id"))
        .count()
        .where(F.col("count") > max_turns)
    )
    is_whole = F.col("count").isNull()
    sectioned_df = input_df.join(
        stage_lookup_table(oversized_df),
        F.col("conv_id").eqNullSafe(F.col("long_id")),
        "left",
    ).select(
        "conv_id",
        F.when(is_whole, 0)
        .otherwise(F.floor(F.col("turn") / max_turns))
        .alias("section"),
        is_whole.alias("is_whole"),
        *("turn", "role", "parts"),
    )
    tokenizer = SharedTokenizer(turns_df.sparkSession, tokenizer_path)
    turns_schema = StructType.fromDDL(_TURNS_SCHEMA)
    output_schema = StructType.fromDDL(_FORMATTED_SCHEMA)
    return (
        sectioned_df.mapInArrow(
            partial(
                _format_turns,
                to_arrow_schema(turns_schema),
                tokenizer,
                costs,
                trained_role,
            ),
            turns_schema,
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.col("turn").asc_nulls_last(), "text"
        )
        .mapInArrow(
            partial(_concat_turns, to_arrow_schema(output_schema), max_turns),
            output_schema,
        )
    )


def _format_turns(
    schema: pa.Schema,
    tokenizer: SharedTokenizer,
    costs: MediaTokenCosts,
    trained_role: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, texts_per_row = batch.to_pylist(), []
        for row in rows:
            renderer = TurnRenderer(row["role"] or "", costs)
            for fields in row.pop("parts") or ():
                parse_part(fields).accept(renderer)
            row["text"], row["attachments"] = renderer.finish(), renderer.attachments
            row["loss_spans"] = (
                renderer.text_spans if row["role"] == trained_role else []
            )
            texts_per_row.append([renderer.heading, *renderer.texts])
        _, offsets = tokenizer.encoder().encode(
            pa.array([text for texts in texts_per_row for text in texts], pa.string())
        )
        for row, n_text_tokens in zip(
            rows,
            row_sums(
                np.diff(offsets), lengths_to_offsets(list(map(len, texts_per_row)))
            ).tolist(),
        ):
            row["n_tokens"] = (
                _MARKER_TOKENS
                + n_text_tokens
                + sum(attachment["n_tokens"] for attachment in row["attachments"])
            )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _concat_turns(
    schema: pa.Schema, max_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sections = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("conv_id", "section"),
    )
    chunks = (
        _build_chunk(index, turns)
        for _, rows in sections
        for index, turns in enumerate(batched(rows, max_turns))
    )
    for chunk_batch in batch_by_size(chunks, lambda chunk: len(chunk["text"]), 4 << 20):
        yield pa.RecordBatch.from_pylist(chunk_batch, schema)


def _build_chunk(chunk_index: int, turns: tuple[dict, ...]) -> dict:
    offsets = lengths_to_offsets([len(turn["text"]) for turn in turns]).tolist()

    def shift_spans(column: str) -> list[dict]:
        return [
            span | {"start": span["start"] + offset, "end": span["end"] + offset}
            for turn, offset in zip(turns, offsets)
            for span in turn[column]
        ]

    return turns[0] | {
        "piece": chunk_index,
        "n_turns": len(turns),
        "text": "".join(turn["text"] for turn in turns),
        "n_tokens": sum(turn["n_tokens"] for turn in turns),
        "loss_spans": shift_spans("loss_spans"),
        "attachments": shift_spans("attachments"),
    }
