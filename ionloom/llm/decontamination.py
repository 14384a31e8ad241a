"""Detect benchmark passages in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

For each window of words, both the corpus and the benchmark keep the k-gram with the smallest hash as a
fingerprint. Identical windows select the same k-gram, so joining on fingerprints finds every shared window.
Each fingerprint carries enough surrounding words to reconstruct its windows, which must then match word for
word. Hashes therefore only generate candidates, and full texts are never shuffled.

Matches are joined to deduplicated benchmark windows, and item ids are looked up once per distinct set of
windows. This avoids a many-to-many join: an instruction shared by every item and many documents produces
O(items + documents) rows rather than O(items * documents).

A size-capped Bloom filter of the benchmark fingerprints drops nearly all corpus fingerprints before the
join. A larger benchmark raises its false positive rate but does not affect correctness.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ionloom.llm.arrays import (
    split_batches_by_bytes,
    ragged_to_list,
    sliding_argmin,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from ionloom.llm.linking import content_digest
from ionloom.llm.spans import merge_spans
from ionloom.llm.words import NOT_ALPHANUMERIC, Words, ngram_hashes
from ionloom.staging import stage_lookup_table, stage

_MAX_FILTER_BITS = 1 << 27
_FINGERPRINTED = """n_words long, prints array<struct<
    width: int, fingerprint: long, position: long, gram: array<binary>, before: array<binary>, after: array<binary>
>>"""


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters.

    Every shared sequence of `window` words is detected. A smaller k-gram size `gram` produces fewer
    fingerprints but more false positive candidates.
    """

    window: int = 10
    gram: int = 6


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Find the words in `documents` (`doc_id`, `text`) that match a window of `benchmark` (`item_id`, `text`).

    Returns one row per document row: `doc_id`, `n_words`, `spans` (maximal runs of matched words, as `start`
    and exclusive `end`), `n_hit`, `item_ids` (sorted as strings) and `contaminated`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. An item
    shorter than a window is treated as a single window. Null and empty texts have no words and never match;
    long texts are not truncated. Document rows are evaluated independently, even with null or duplicate ids.
    Item ids are deduplicated; an item with a null id still matches but is omitted from `item_ids`. Other
    columns are ignored. Empty `documents` gives an empty result, and an empty `benchmark` gives no matches.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items = items.mapInArrow(
        partial(_fingerprint_items, winnowing), f"item_id string, {_FINGERPRINTED}"
    )
    windows = _expand_to_windows(items, "item_id").drop("start").distinct()
    item_windows = stage(windows.withColumn("window", content_digest(F.col("words"))))
    n_fingerprints, widths = item_windows.agg(
        F.count_distinct("fingerprint"), F.collect_set(F.size("words"))
    ).first()

    fingerprint_fn = partial(
        _fingerprint_documents,
        winnowing,
        widths or [winnowing.window],
        _broadcast_bloom_filter(item_windows, n_fingerprints),
    )
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    fingerprinted = texts.mapInArrow(fingerprint_fn, f"doc_id long, {_FINGERPRINTED}")
    fingerprinted = stage(
        fingerprinted.withColumn("row", F.monotonically_increasing_id())
    )

    matched = _expand_to_windows(fingerprinted, "row").join(
        stage_lookup_table(item_windows.drop("item_id").distinct()),
        ["fingerprint", "words"],
    )
    hits = stage(
        matched.select(
            "row", "window", "start", (F.col("start") + F.size("words")).alias("end")
        )
    )
    window_sets = hits.groupBy("row").agg(
        F.sort_array(F.collect_set("window")).alias("windows")
    )
    contaminated = stage(
        merge_spans(hits, "row")
        .join(window_sets, "row")
        .withColumn("set", content_digest(F.col("windows")))
    )
    distinct_sets = contaminated.dropDuplicates(["set"]).select(
        "set", F.explode("windows").alias("window")
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    items_by_set = (
        distinct_sets.join(
            item_windows.select("window", "item_id").distinct(), "window"
        )
        .groupBy("set")
        .agg(item_ids)
    )

    spans = F.coalesce("spans", F.array())
    return fingerprinted.join(
        contaminated.join(stage(items_by_set), "set"), "row", "left"
    ).select(
        "doc_id",
        "n_words",
        spans.alias("spans"),
        F.coalesce("covered", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        (F.size(spans) > 0).alias("contaminated"),
    )


def _expand_to_windows(fingerprinted: DataFrame, key: str) -> DataFrame:
    """Explode each fingerprint into the full windows that contain it, with their `words` and `start` position."""
    n_context = F.col("width") - F.size("gram")
    n_left = F.col("left")
    left_counts = F.explode(F.sequence(n_context - F.size("after"), F.size("before")))
    words = F.concat(
        F.reverse(F.slice("before", 1, n_left)),
        "gram",
        F.slice("after", 1, n_context - n_left),
    )
    exploded = fingerprinted.select(key, F.inline("prints")).withColumn(
        "left", left_counts
    )
    return exploded.select(
        key,
        "fingerprint",
        words.alias("words"),
        (F.col("position") - n_left).alias("start"),
    )


def _broadcast_bloom_filter(item_windows: DataFrame, count: int) -> Broadcast:
    n_bits = min(1 << (4096 * count + 64).bit_length(), _MAX_FILTER_BITS)
    bit_indices = item_windows.select(
        F.col("fingerprint").bitwiseAND(n_bits - 1).alias("bit")
    )
    bitmasks = (
        bit_indices.groupBy(F.expr("bit DIV 64"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return item_windows.sparkSession.sparkContext.broadcast(bitset)


def _fingerprint_items(
    winnowing: WinnowingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        words = Words.of(batch["text"], NOT_ALPHANUMERIC)
        hashes = words.hashes()
        item_widths = np.clip(words.counts, 1, winnowing.window)
        fingerprint_batches = []
        for width in np.unique(item_widths).tolist():
            gram = min(winnowing.gram, width)
            fingerprint_batches.append(
                _fingerprints_with_context(
                    words,
                    width,
                    gram,
                    *winnow(words, hashes, width, gram, item_widths == width),
                )
            )
        yield _group_fingerprints_by_text(batch, words, fingerprint_batches)


def _fingerprint_documents(
    winnowing: WinnowingConfig,
    widths: list[int],
    bloom_filter: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bitset = bloom_filter.value
    for batch in split_batches_by_bytes(batches, "text"):
        words = Words.of(batch["text"], NOT_ALPHANUMERIC)
        hashes, fingerprint_batches = words.hashes(), []
        for width in widths:
            gram = min(winnowing.gram, width)
            gram_starts, fingerprints = winnow(words, hashes, width, gram)
            bit_indices = fingerprints & (64 * len(bitset) - 1)
            is_candidate = bitset[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
            fingerprint_batches.append(
                _fingerprints_with_context(
                    words,
                    width,
                    gram,
                    gram_starts[is_candidate],
                    fingerprints[is_candidate],
                )
            )
        yield _group_fingerprints_by_text(batch, words, fingerprint_batches)


def winnow(
    words: Words,
    hashes: np.ndarray,
    width: int,
    gram: int,
    text_mask: np.ndarray | bool = True,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of the minimum-hash k-gram in each window of `width` words.

    Only texts selected by `text_mask` are processed.
    """
    gram_hashes = ngram_hashes(hashes, gram)
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - width + 1, 0) * text_mask
    )
    gram_starts = sliding_argmin(gram_hashes, width - gram + 1)[window_starts]
    gram_starts = gram_starts[run_offsets(gram_starts)[:-1]]
    return gram_starts, gram_hashes[gram_starts].view(np.int64)


def _fingerprints_with_context(
    words: Words,
    width: int,
    gram: int,
    gram_starts: np.ndarray,
    fingerprints: np.ndarray,
) -> pa.RecordBatch:
    text_indices = np.searchsorted(words.offsets, gram_starts, "right") - 1
    positions = gram_starts - words.offsets[text_indices]

    def take_words(starts: np.ndarray, counts: np.ndarray, direction: int) -> pa.Array:
        return ragged_to_list(
            words.spelled(direction * concat_ranges(direction * starts, counts)),
            lengths_to_offsets(counts),
        )

    return pa.record_batch(
        {
            "text": text_indices,
            "width": np.full(len(gram_starts), width, np.int32),
            "fingerprint": fingerprints,
            "position": positions,
            "gram": take_words(gram_starts, np.full(len(gram_starts), gram), 1),
            "before": take_words(
                gram_starts - 1, np.minimum(positions, width - gram), -1
            ),
            "after": take_words(
                gram_starts + gram,
                np.minimum(words.counts[text_indices] - positions - gram, width - gram),
                1,
            ),
        }
    )


def _group_fingerprints_by_text(
    batch: pa.RecordBatch, words: Words, fingerprint_batches: list[pa.RecordBatch]
) -> pa.RecordBatch:
    sorted_fingerprints = pa.concat_batches(fingerprint_batches).sort_by("text")
    offsets = np.searchsorted(
        sorted_fingerprints["text"].to_numpy(), np.arange(batch.num_rows + 1)
    )
    with_word_counts = batch.drop_columns("text").append_column(
        "n_words", pa.array(words.counts)
    )
    return with_word_counts.append_column(
        "prints",
        ragged_to_list(
            sorted_fingerprints.drop_columns("text").to_struct_array(), offsets
        ),
    )
