"""Exact substring deduplication using sharded suffix arrays.

A *window* is any `min_length` consecutive bytes of a document.

1. Windows are sharded by content, which co-locates equal windows without an all-pairs comparison of
   shards. A window's anchor (its minimizer) is the minimum hash of its fixed-length substrings, and
   consecutive windows with the same anchor form a segment. A segment whose anchor occurs only once,
   including within the segment itself, has no duplicates and is filtered out before sharding.
2. Each shard builds its suffix array and longest common prefix (LCP) array. Adjacent suffixes that share
   a full window are duplicates.
3. A skewed anchor that is too frequent for one shard is salted across several. These shards emit their
   distinct windows in suffix order, and the sorted runs are merged by binary search to find cross-shard
   duplicates.

Hashes are only used for partitioning: every duplicate is confirmed by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ionloom.functions.columns import quote_identifier
from ionloom.llm import arrays
from ionloom.llm.spans import merge_spans
from ionloom.llm.suffix_arrays import MAX_SHARD_BYTES, lcp_array, suffix_array
from ionloom.staging import stage, stage_result, estimate_task_count

# Rows are keyed by id and text checksum, since ids may be null or duplicated.
_DOCUMENT_KEY = ("id", "checksum")
_SPAN_SCHEMA = "id long, checksum int, start long, end long"
_SHARD_BYTES = MAX_SHARD_BYTES // 2
_ANCHOR_BYTES = MAX_SHARD_BYTES // 3
# A segment holds about a hundred windows, so the merge is partitioned that much more finely than the search.
_LANES_PER_SHARD = 128


def remove_repeated_substrings(
    documents: DataFrame,
    min_length: int = 200,
    carry: Sequence[str] = (),
    anchor_bytes: int = _ANCHOR_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte of `text` covered by a `min_length`-byte substring that occurs more than once.

    Returns per row: `doc_id`, `n_bytes`, `n_removed`, `spans` (maximal removed ranges, as `start` and
    exclusive `end`), `kept_bytes`, `kept_text` (which also drops partially removed characters) and a
    struct `carried` with the pass-through columns named in `carry`. Other columns are ignored.

    All occurrences are removed, including overlapping ones within a document; matches never cross document
    boundaries. A null text has zero bytes and stays null in `kept_text`, and long texts are not truncated.
    Every row is a separate document regardless of its id, so duplicate rows match each other. Empty input
    returns an empty result. `anchor_bytes` is the approximate limit on the bytes that one anchor contributes
    to a shard, and does not affect the result.
    """
    if not (0 < min_length <= 2000 and 0 < anchor_bytes <= _ANCHOR_BYTES):
        raise ValueError(
            f"min_length must be from 1 to 2000, and anchor_bytes from 1 to {_ANCHOR_BYTES}"
        )
    content = F.col("text").cast("string").cast("binary")
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(content)).alias("id"),
        F.hash(content).alias("checksum"),
        content.alias("content"),
        F.struct(
            "doc_id", *(quote_identifier(name) for name in carry if name != "doc_id")
        ).alias("carried"),
    )
    repeated_spans = stage_result(
        documents.sparkSession,
        lambda: _find_repeated_spans(texts.drop("carried"), min_length, anchor_bytes),
    )
    return texts.join(repeated_spans, list(_DOCUMENT_KEY), "left").select(
        F.col("carried.doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.length("content"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce("covered", F.lit(0)).alias("n_removed"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.arrow_udf(_remove_spans_from_bytes, "binary")("content", "spans").alias(
            "kept_bytes"
        ),
        F.arrow_udf(_remove_spans_from_text, "string")("content", "spans").alias(
            "kept_text"
        ),
        "carried",
    )


def _find_repeated_spans(
    texts: DataFrame, min_length: int, anchor_bytes: int
) -> DataFrame:
    n_partitions = estimate_task_count(texts)
    segments = stage(
        texts.mapInArrow(
            partial(_split_into_segments, min_length),
            f"{_SPAN_SCHEMA}, anchor long, seen int",
        )
    )
    anchor_counts = (
        segments.groupBy("anchor").agg(F.sum("seen").alias("seen")).filter("seen > 1")
    )
    n_shards = F.ceil(F.col("seen") / max(anchor_bytes // (2 * min_length), 1)).cast(
        "int"
    )
    repeated_anchors = stage(anchor_counts.select("anchor", n_shards.alias("n_shards")))
    segments_agg = F.collect_set(F.struct("start", "end", "anchor", "n_shards")).alias(
        "segments"
    )
    candidates = stage(
        segments.join(repeated_anchors, "anchor")
        .groupBy(*_DOCUMENT_KEY)
        .agg(segments_agg)
    )

    start = F.col("start").cast("int") + 1
    length = (F.col("end") - F.col("start")).cast("int")
    shard_results = stage(
        texts.join(candidates, list(_DOCUMENT_KEY))
        .select(*_DOCUMENT_KEY, "content", F.inline("segments"))
        .select(
            *_DOCUMENT_KEY,
            "start",
            "anchor",
            "n_shards",
            F.substring("content", start, length).alias("content"),
        )
        .withColumn("shard", F.pmod(F.hash(*_DOCUMENT_KEY, "start"), F.col("n_shards")))
        .repartition(n_partitions, "anchor", "shard")
        .sortWithinPartitions("anchor", "shard")
        .mapInArrow(
            partial(_search_shards, min_length),
            f"{_SPAN_SCHEMA}, anchor long, n_shards int, shard int, rank long, is_open boolean, window binary",
        ),
        {"compression": "zstd"},
    )
    cross_shard_spans = (
        shard_results.filter(F.col("window").isNotNull())
        .withColumn(
            "lane",
            F.pmod(
                F.xxhash64("window"), F.col("n_shards").cast("long") * _LANES_PER_SHARD
            ),
        )
        .repartition(n_partitions, "anchor", "lane")
        .sortWithinPartitions("anchor", "lane", "shard", "rank")
        .mapInArrow(partial(_merge_shards, min_length), _SPAN_SCHEMA)
    )
    local_spans = shard_results.filter(F.col("rank").isNull()).select(
        *cross_shard_spans.columns
    )
    return merge_spans(local_spans.unionByName(cross_shard_spans), *_DOCUMENT_KEY)


def _split_into_segments(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments of at most `min_length` windows. `seen` is 2 if the anchor recurs in the segment."""
    for batch in arrays.split_batches_by_bytes(batches, "content", 1 << 16):
        data, offsets = arrays.binary_to_ragged(batch["content"])
        n_windows = np.maximum(np.diff(offsets) - min_length + 1, 0)
        if not n_windows.any():
            continue
        hashes, gram_length = _substring_hashes(data, min_length)
        anchor_positions = arrays.sliding_argmin(hashes, min_length - gram_length + 1)
        position_changes = arrays.run_offsets(anchor_positions)[:-1]
        anchor_changes = position_changes[
            arrays.run_offsets(hashes[anchor_positions[position_changes]])[:-1]
        ]
        boundaries = np.unique(
            np.concatenate([anchor_changes, offsets, offsets[:-1] + n_windows])
        )

        n_segments = -(-np.diff(boundaries) // min_length)
        first = np.repeat(
            boundaries[:-1], n_segments
        ) + min_length * arrays.concat_ranges(np.zeros_like(n_segments), n_segments)
        last = np.append(first[1:], boundaries[-1]) - 1
        rows = np.searchsorted(offsets, first, "right") - 1
        in_bounds = first - offsets[rows] < n_windows[rows]
        first = first[in_bounds]
        last = last[in_bounds]
        rows = rows[in_bounds]
        spans = _span_columns(
            batch, rows, first - offsets[rows], last + min_length - offsets[rows]
        )
        anchor_counts = np.where(
            anchor_positions[first] == anchor_positions[last], 1, 2
        ).astype(np.int32)
        yield pa.record_batch(
            spans
            | {
                "anchor": hashes[anchor_positions[first]].view(np.int64),
                "seen": anchor_counts,
            }
        )


def _substring_hashes(data: np.ndarray, min_length: int) -> tuple[np.ndarray, int]:
    """Hash all substrings of about a third of a window by doubling. Return the hashes and the substring length."""
    gram_length = min(min_length, 8)
    hashes = arrays.mix64(
        arrays.uint64_view(data)[: len(data) - gram_length + 1]
        << np.uint64(64 - 8 * gram_length)
    )
    while 6 * gram_length <= min_length:
        hashes = hashes[:-gram_length] * (
            arrays.GOLDEN_GAMMA + np.uint64(gram_length)
        ) + (hashes[gram_length:] >> np.uint64(1))
        gram_length *= 2
    return hashes, gram_length


def _span_columns(
    batch: pa.RecordBatch, indices: np.ndarray, start: np.ndarray, end: np.ndarray
) -> dict:
    return {name: batch[name].take(indices) for name in _DOCUMENT_KEY} | {
        "start": start,
        "end": end,
    }


def _search_shards(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, group_offsets in arrays.rebatch_by_group(batches, "anchor", "shard"):
        for start, end in arrays.chunk_ranges(
            np.diff(arrays.binary_to_ragged(batch["content"])[1][group_offsets]),
            _SHARD_BYTES,
        ):
            yield from _search_shard(
                batch.slice(
                    group_offsets[start], group_offsets[end] - group_offsets[start]
                ),
                min_length,
            )


def _search_shard(segments: pa.RecordBatch, min_length: int) -> list[pa.RecordBatch]:
    """Return the spans repeated within a shard, plus its sorted distinct windows for anchors with multiple shards."""
    encoded = segments["content"].dictionary_encode()
    (data, offsets), entry_ids = (
        arrays.binary_to_ragged(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    _, first_rows, entry_counts = np.unique(
        entry_ids, return_index=True, return_counts=True
    )
    doc_shifts = segments["start"].to_numpy() - offsets[entry_ids]

    suffixes = suffix_array(data)
    prefix_ids = np.cumsum(lcp_array(data, suffixes, min_length) < min_length)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[
        arrays.concat_ranges(offsets[:-1], np.diff(offsets) - min_length + 1)
    ] = True
    ranks = np.flatnonzero(is_window_start[suffixes])
    window_starts = suffixes[ranks]
    group_offsets = arrays.run_offsets(prefix_ids[ranks])
    window_entries = arrays.offsets_to_row_indices(offsets)[window_starts]
    occurrences = np.add.reduceat(entry_counts[window_entries], group_offsets[:-1])

    repeat_starts = np.sort(
        window_starts[np.repeat(occurrences > 1, np.diff(group_offsets))]
    )
    repeat_entries = np.searchsorted(offsets, repeat_starts, "right") - 1
    run_offsets = arrays.run_offsets(
        repeat_starts - np.arange(len(repeat_starts)), repeat_entries
    )
    entry_run_offsets = np.searchsorted(
        repeat_entries[run_offsets[:-1]], np.arange(len(offsets))
    )
    run_counts = np.diff(entry_run_offsets)[entry_ids]
    rows, run_ids = np.repeat(
        np.arange(len(entry_ids)), run_counts
    ), arrays.concat_ranges(entry_run_offsets[entry_ids], run_counts)
    first = repeat_starts[run_offsets[run_ids]] + doc_shifts[rows]
    last = repeat_starts[run_offsets[run_ids + 1] - 1] + doc_shifts[rows]
    local_spans = pa.table(_span_columns(segments, rows, first, last + min_length))

    salted_groups = np.flatnonzero(
        segments["n_shards"].to_numpy()[first_rows[window_entries[group_offsets[:-1]]]]
        > 1
    )
    positions, rows = (
        window_starts[group_offsets[salted_groups]],
        first_rows[window_entries[group_offsets[salted_groups]]],
    )
    window_bytes = np.lib.stride_tricks.sliding_window_view(data, min_length)[
        positions
    ].ravel()
    sorted_run = pa.table(
        _span_columns(
            segments,
            rows,
            positions + doc_shifts[rows],
            positions + doc_shifts[rows] + min_length,
        )
        | {name: segments[name].take(rows) for name in ("anchor", "n_shards", "shard")}
        | {"rank": salted_groups, "is_open": occurrences[salted_groups] == 1}
        | {
            "window": arrays.ragged_to_binary(
                window_bytes, np.arange(len(positions) + 1) * min_length
            )
        }
    )
    return pa.concat_tables(
        [sorted_run, local_spans], promote_options="default"
    ).to_batches()


def _merge_shards(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs of each `lane` bucket, similar sizes first, and yield newly found duplicate windows."""
    for _, lane_runs in groupby(
        _sorted_runs(min_length, batches),
        lambda run: (run["anchor"][0], run["lane"][0]),
    ):
        stack, matches = [], []
        for run in lane_runs:
            while stack and len(stack[-1]) <= 2 * len(run):
                run = _merge_sorted_runs(stack.pop(), run, matches)
            stack.append(run)
        while len(stack) > 1:
            stack.append(_merge_sorted_runs(stack.pop(-2), stack.pop(), matches))
        if matches:
            duplicates = np.concatenate(matches)
            yield pa.record_batch(
                {name: duplicates[name] for name in (*_DOCUMENT_KEY, "start", "end")}
            )


def _sorted_runs(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    names = (*_DOCUMENT_KEY, "start", "end", "anchor", "lane", "is_open")
    for batch, group_offsets in arrays.rebatch_by_group(
        batches, "anchor", "lane", "shard"
    ):
        columns = [batch[name].to_numpy(zero_copy_only=False) for name in names]
        windows = arrays.binary_to_ragged(batch["window"])[0].view(f"S{min_length}")
        yield from np.split(
            np.asarray(
                np.rec.fromarrays([*columns, windows], names=(*names, "window"))
            ),
            group_offsets[1:-1],
        )


def _merge_sorted_runs(
    left: np.ndarray, right: np.ndarray, matches: list[np.ndarray]
) -> np.ndarray:
    """Return the union of two sorted runs, appending windows found in both to `matches` unless already reported."""
    positions = np.searchsorted(left["window"], right["window"])
    is_match = left["window"][np.minimum(positions, len(left) - 1)] == right["window"]
    for duplicates in (right[is_match], left[positions[is_match]]):
        if duplicates["is_open"].any():
            matches.append(duplicates[duplicates["is_open"]])
    left["is_open"][positions[is_match]] = False
    return np.insert(left, positions[~is_match], right[~is_match])


def _remove_spans_from_bytes(content: pa.Array, spans: pa.Array) -> pa.Array:
    return _replace_rows_with_spans(
        content,
        spans,
        [b"".join(parts) for parts in _slices_between_spans(content, spans)],
    ).fill_null(b"")


def _remove_spans_from_text(content: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts = [
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in _slices_between_spans(content, spans)
    ]
    return _replace_rows_with_spans(content, spans, cleaned_texts).cast(
        pa.string(), safe=False
    )


def _replace_rows_with_spans(
    content: pa.Array, spans: pa.Array, replacements: list
) -> pa.Array:
    return pc.replace_with_mask(
        content, spans.is_valid(), pa.array(replacements, content.type)
    )


def _slices_between_spans(content: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    """Yield the byte slices outside the spans for each text whose `spans` is not null."""
    for text, text_spans in zip(
        content.filter(spans.is_valid()).to_pylist(), spans.drop_null().to_pylist()
    ):
        gaps = pairwise([{"end": 0}, *text_spans, {"start": None}])
        yield [
            text[prev_span["end"] : next_span["start"]] for prev_span, next_span in gaps
        ]
