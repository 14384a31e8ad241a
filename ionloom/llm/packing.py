"""Pack documents into training windows that each match the target source mixture.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1995). In each
round a queue's deficit grows by its quantum, its share of one window. The queue then emits as many
whole packets as the deficit covers and carries over the remainder. Emitted tokens fill the windows in
order, so only the last window can be partially filled.

After r rounds a queue has emitted floor(r * quantum / packet) packets, or is exhausted. Each task can
therefore compute the rounds for its documents independently. A single sort of these turns by round and queue
then assigns their global offsets. Queues are stored as table rows, so there can be any number of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionloom.functions.columns import array_literal
from ionloom.llm.arrays import (
    ragged_to_binary,
    split_batches_by_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from ionloom.llm.shards import with_exclusive_cumsum
from ionloom.llm.tokens import SharedTokenizer
from ionloom.staging import stage_lookup_table, stage

# Share for unlisted sources when `proportions` sums to 1. It schedules them after the listed sources are exhausted.
_MIN_SHARE = 1e-8
_TOKENISED_SCHEMA = (
    "doc_id long, source string, checksum long, doc_tokens long, packed binary"
)
_PIECES_SCHEMA = """doc_id long, source string, start long, length long, doc_tokens long,
    sequence_id long, offset long, ids binary"""


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    proportions: Mapping[str, float] | None = None,
    packet: int = 1,
) -> DataFrame:
    """Split documents (`doc_id`, `text`, `source`) into pieces and assign each piece a position in a window.

    Returns one row per piece: `doc_id`, `source`, `start` (within the document), `length`, `doc_tokens`,
    `sequence_id`, `offset` (within the window) and `ids`, as little-endian unsigned 32-bit integers.

    `proportions` maps sources to their share of each window. Unlisted sources split the remainder in proportion
    to their size, so by default every window matches the corpus mixture. When a source is exhausted, its share
    is redistributed to the others. Each source, including null, has its own queue.

    Queues emit `packet` tokens at a time. With 1, every window matches each share to within one turn, but many small
    sources lead to short pieces. With 1,024, a piece is cut short only at a document or window boundary, and each
    source stays within one packet of its cumulative share.

    Every row, including duplicates, is packed in full and ordered by id within its queue, nulls first. Null text
    is treated as empty and yields only `end_id`. Other columns are ignored. Empty input produces empty output.
    """
    proportions = dict(proportions or {})
    if (
        min(proportions.values(), default=1) <= 0
        or sum(proportions.values()) > 1 + 1e-9
    ):
        raise ValueError("proportions must be positive and add up to at most 1")
    if min(window, packet) < 1:
        raise ValueError("window and packet must hold at least one token")
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("text").cast("string"),
    )
    encode = partial(
        _tokenise, SharedTokenizer(documents.sparkSession, tokenizer_path), end_id
    )
    encoded = texts.withColumn("checksum", F.xxhash64("text")).mapInArrow(
        encode, _TOKENISED_SCHEMA
    )
    tokenised = stage(
        encoded.withColumn("row", F.monotonically_increasing_id()),
        {"compression": "zstd"},
    )

    metadata = tokenised.drop("packed")
    queued = stage(
        with_exclusive_cumsum(
            metadata, "doc_tokens", "position", "source", "doc_id", "checksum", "row"
        )
    )
    turns = schedule_round_robin(_with_quanta(queued, window, proportions), packet)
    schedule = turns.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "place"))).alias("turns")
    )
    return tokenised.join(stage(schedule).hint("merge"), "row").mapInArrow(
        partial(_split_into_pieces, window), _PIECES_SCHEMA
    )


def schedule_round_robin(documents: DataFrame, packet: int) -> DataFrame:
    """Return one row per document `row` and round, with its document offset (`start`) and global offset (`place`).

    Each document has `doc_tokens` tokens starting at `position` in the concatenated queues, plus its queue's
    `queue_start` and `quantum`. A queue whose quantum is below one packet skips rounds and emits one packet per turn.
    """
    packets_per_round = F.col("quantum") / packet
    turn = F.col("turn")
    packets_per_turn = F.greatest(packets_per_round, F.lit(1.0))
    doc_start = F.col("position") - F.col("queue_start")

    def count_emitted_tokens(n_turns: Column) -> Column:
        return F.least(
            F.greatest(
                F.floor(n_turns * packets_per_turn) * packet - doc_start, F.lit(0)
            ),
            "doc_tokens",
        )

    # Add one turn on each side to allow for rounding; turns that do not overlap the document have zero length.
    first_turn, last_turn = (
        F.floor(offset / packet / packets_per_turn)
        for offset in (doc_start, doc_start + F.col("doc_tokens"))
    )
    turns = documents.withColumn(
        "turn", F.explode(F.sequence(first_turn - 1, last_turn + 1))
    ).select(
        *("row", "position"),
        F.when(packets_per_round < 1, F.ceil((turn + 1) / packets_per_round) - 1)
        .otherwise(turn)
        .alias("round"),
        count_emitted_tokens(turn).alias("start"),
        (count_emitted_tokens(turn + 1) - count_emitted_tokens(turn)).alias("length"),
    )
    return with_exclusive_cumsum(
        turns.filter("length > 0"), "length", "place", "round", "position"
    )


def assemble_windows(pieces: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Return one row per window: `sequence_id`, `n_tokens`, the `offsets` and `doc_ids` of its pieces, and its `ids`.

    A partially filled window is padded with `pad_id`, unless its length is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padding = F.lit(pad_id.to_bytes(4, "little"))
    padded = F.when(F.bit_count("n_tokens") == 1, ids).otherwise(
        F.rpad(ids, 4 * window, padding)
    )
    boundary_cols = F.col("pieces.offset").alias("offsets"), F.col(
        "pieces.doc_id"
    ).alias("doc_ids")
    return grouped.select(
        "sequence_id", "n_tokens", *boundary_cols, padded.alias("ids")
    )


def _tokenise(
    tokenizer: SharedTokenizer, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenise each batch, storing token ids as uint16 where they fit to halve disk usage and shuffle size."""
    for batch in split_batches_by_bytes(batches, "text"):
        ids, offsets = tokenizer.encoder().encode(batch["text"], end_id)
        packed = ragged_to_binary(
            ids.astype("<u2") if ids.max() < 1 << 16 else ids, offsets
        )
        metadata = batch.select(["doc_id", "source", "checksum"]).append_column(
            "doc_tokens", pa.array(np.diff(offsets))
        )
        yield metadata.append_column("packed", packed)


def _with_quanta(
    queued: DataFrame, window: int, proportions: dict[str, float]
) -> DataFrame:
    """Add the start offset (`queue_start`) and tokens per round (`quantum`) of each document's queue."""
    shares = F.map_from_arrays(
        array_literal(proportions, "string"),
        array_literal(proportions.values(), "double"),
    )
    aggregations = F.min("position").alias("queue_start"), F.sum("doc_tokens").alias(
        "size"
    )
    totals = queued.groupBy(F.col("source").alias("queue")).agg(*aggregations)
    queues = stage_lookup_table(totals.withColumn("named", shares[F.col("queue")]))
    listed_share, unlisted_tokens = queues.agg(
        F.sum("named"), F.sum(F.when(F.isnull("named"), F.col("size")))
    ).first()
    unlisted_share = max(1 - (listed_share or 0), _MIN_SHARE) if unlisted_tokens else 0
    share = F.coalesce(
        "named", F.col("size") * unlisted_share / (unlisted_tokens or 1)
    ) / ((listed_share or 0) + unlisted_share or 1)
    return queued.join(queues, F.col("source").eqNullSafe(F.col("queue"))).withColumn(
        "quantum", share * window
    )


def _split_into_pieces(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "packed", 2 << 20):
        token_counts = batch["doc_tokens"].to_numpy()
        n_turns = batch["turns"].value_lengths().to_numpy()
        starts_in_doc, global_offsets = (
            field.to_numpy() for field in batch["turns"].flatten().flatten()
        )
        doc_offsets = lengths_to_offsets(token_counts)
        starts = np.repeat(doc_offsets[:-1], n_turns) + starts_in_doc
        is_run_start = (starts_in_doc == 0) | (
            np.diff(global_offsets - starts, prepend=0) != 0
        )
        starts = starts[is_run_start]
        global_offsets = global_offsets[is_run_start]

        n_windows = (
            (global_offsets + np.diff(starts, append=doc_offsets[-1]) - 1) // window
            - global_offsets // window
            + 1
        )
        sequence_ids = concat_ranges(global_offsets // window, n_windows)
        piece_offsets = np.maximum(
            np.repeat(global_offsets, n_windows), sequence_ids * window
        )
        boundaries = np.append(
            np.repeat(starts - global_offsets, n_windows) + piece_offsets,
            doc_offsets[-1],
        )
        row_indices = np.searchsorted(doc_offsets, boundaries[:-1], "right") - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "source": batch["source"].take(row_indices),
                "start": boundaries[:-1] - doc_offsets[row_indices],
                "length": np.diff(boundaries),
                "doc_tokens": token_counts[row_indices],
                "sequence_id": sequence_ids,
                "offset": piece_offsets % window,
                "ids": ragged_to_binary(
                    _unpack_token_ids(batch["packed"], token_counts), boundaries
                ),
            }
        )


def _unpack_token_ids(packed: pa.Array, token_counts: np.ndarray) -> np.ndarray:
    rows = zip(packed.to_pylist(), token_counts.tolist())
    return np.concatenate(
        [np.frombuffer(ids, f"<u{len(ids) // n_tokens}") for ids, n_tokens in rows],
        dtype="<u4",
    )
