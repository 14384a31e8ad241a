"""Sort-based exact deduplication using only built-in DataFrame functions.

Normalised texts are range-partitioned in byte order, using sampled bounds that give partitions of similar size.
Each task sorts one range, spilling if necessary, so that duplicates become adjacent, and compares each full text
with the previous one. Equality is never decided by a hash.

Range bounds have a fixed width, so they fit in the query plan regardless of text length. Each consists of a
text prefix, a checksum that separates texts sharing that prefix, and a salt that spreads out copies of the same
text. A text that is too frequent for one task therefore spans several ranges. Each of those ranges sends one
representative to a second, small sort, which compares and merges the runs that were split across range bounds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ionloom.llm.shards import with_exclusive_cumsum
from ionloom.staging import (
    BYTES_PER_TASK,
    stage_lookup_table,
    get_size_limit,
    stage,
    estimate_task_count,
)

# Caps the number of range bounds in the plan. Beyond this limit, each range gets larger instead.
MAX_RANGES = 100_000
_SAMPLES_PER_RANGE = 100
_OPENING_BYTES = 32
_CHECKSUM_BYTES = 4
_SALT_BYTES = 4
_MARK_BYTES = _OPENING_BYTES + _CHECKSUM_BYTES
_KEY_BYTES = _MARK_BYTES + _SALT_BYTES
# Per-row sort overhead on top of the text, so that empty texts also count towards partition size.
_ROW_BYTES = 512
_PREFERENCES = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}


def fold_case_and_spacing(text: Column) -> Column:
    """Normalise text by lower-casing it, collapsing runs of whitespace and trimming."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def find_exact_duplicates(
    documents: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    keep: str = "smallest",
) -> DataFrame:
    """Group documents (`doc_id`, `text`) whose texts are byte-identical after the optional `normalise` step.

    Returns one row per input row: `doc_id`, `keep_id` (the "smallest" or "largest" id in the group, according
    to `keep`), `group_size`, whether the row is `kept`, and `text_sha256` of the normalised text in UTF-8.

    Null texts are treated as empty, and texts are compared in full regardless of length. Repeated rows are
    counted separately, and exactly one row per group is kept. A row with a null id is kept only if all ids in
    its group are null. Other columns are ignored, and empty input gives an empty result.
    """
    if keep not in _PREFERENCES:
        raise ValueError(f"keep must be smallest or largest, got {keep!r}")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    content = F.coalesce(
        (normalise(text) if normalise else text).cast("binary"), F.lit(b"")
    )
    rows = documents.select(
        F.col("doc_id").cast("long"), content.alias("content")
    ).withColumn("key", _range_key())
    id_order = _PREFERENCES[keep]("doc_id")

    partitioned = _partition_by_range(
        rows,
        _sample_range_bounds(rows, min(estimate_task_count(documents), MAX_RANGES)),
    )
    representative_content = F.when(
        F.col("kept") & F.col("cut_at").isNotNull(), F.col("content")
    )
    column_updates = {
        "text_sha256": F.sha2("content", 256),
        "content": representative_content,
        "group_size": F.lit(1),
    }
    runs = stage(
        _with_run_totals(
            _mark_duplicate_runs(partitioned, "range", id_order).withColumns(
                column_updates
            ),
            "range",
        )
    )

    representatives = runs.filter("content IS NOT NULL").withColumnRenamed(
        "run", "own_run"
    )
    merged_runs = _with_run_totals(
        _mark_duplicate_runs(representatives, "cut_at", id_order), "cut_at"
    ).select(
        "range",
        F.col("own_run").alias("run"),
        F.struct("keep_id", "group_size", "kept").alias("whole"),
    )
    return runs.join(stage_lookup_table(merged_runs), ["range", "run"], "left").select(
        "doc_id",
        F.coalesce("whole.keep_id", "keep_id").alias("keep_id"),
        F.coalesce("whole.group_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("whole.kept", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def _range_key() -> Column:
    """Build the fixed-width range partitioning key, which is deterministic across task retries."""

    def to_bytes(value: Column, n_bytes: int) -> Column:
        return F.unhex(
            F.lpad(F.hex(F.pmod(value, F.lit(1 << 8 * n_bytes))), 2 * n_bytes, "0")
        )

    prefix = F.rpad(
        F.substring("content", 1, _OPENING_BYTES), _OPENING_BYTES, F.lit(b"\0")
    )
    salt = F.xxhash64("doc_id", F.spark_partition_id())
    return F.concat(
        prefix,
        to_bytes(F.crc32("content"), _CHECKSUM_BYTES),
        to_bytes(salt, _SALT_BYTES),
    )


def _sample_range_bounds(rows: DataFrame, n_ranges: int) -> list[bytes]:
    """Return fewer than `n_ranges` sorted keys that split the rows into ranges of similar byte size.

    The bounds only affect partitioning, not results. Long texts are sampled in proportion to their size, because
    a few of them can fill a range and uniform row sampling would miss them. Each sampled row is weighted by the
    inverse of its sampling probability.
    """
    range_bytes = get_size_limit(rows.sparkSession, BYTES_PER_TASK) * max(
        estimate_task_count(rows) / n_ranges, 1
    )
    range_fraction = F.greatest(
        F.length("content") / range_bytes, F.lit(n_ranges / max(rows.count(), 1))
    )
    sample_prob = F.least(_SAMPLES_PER_RANGE * range_fraction, F.lit(1.0))
    weight = (
        ((F.length("content").cast("long") + _ROW_BYTES) / sample_prob)
        .cast("long")
        .alias("weight")
    )
    sample = stage(
        rows.filter(F.rand(0) < sample_prob).select(
            "key", weight, F.monotonically_increasing_id().alias("draw")
        )
    )

    weight_per_range = (sample.agg(F.sum("weight")).first()[0] or 1) / n_ranges
    candidates = with_exclusive_cumsum(
        sample, "weight", "before", "key", "draw"
    ).filter(F.col("before") >= weight_per_range)
    lower_bounds = candidates.groupBy(F.floor(F.col("before") / weight_per_range)).agg(
        F.min("key")
    )
    return sorted({bytes(key) for _, key in lower_bounds.collect()})


def _partition_by_range(rows: DataFrame, bounds: list[bytes]) -> DataFrame:
    """Assign each row a `range` by binary search over `bounds`, and repartition on it.

    `cut_at` is set on rows that may have duplicates in another range.
    """
    packed_bounds = F.lit(b"".join(bounds))
    key = F.col("key")

    def get_bound(index: Column, n_bytes: int) -> Column:
        return F.when(
            index.between(1, len(bounds)),
            F.substring(packed_bounds, (index - 1) * _KEY_BYTES + 1, n_bytes),
        )

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            get_bound(index + step, _KEY_BYTES) <= key, index + step
        ).otherwise(index)

    step_sizes = F.lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])
    with_range = rows.withColumn(
        "range", F.aggregate(step_sizes, F.lit(0), binary_search_step)
    )
    unsalted_key = F.substring(key, 1, _MARK_BYTES)
    range_id = F.col("range")
    cut_at = F.when(
        unsalted_key.isin(
            get_bound(range_id, _MARK_BYTES), get_bound(range_id + 1, _MARK_BYTES)
        ),
        unsalted_key,
    )
    return (
        with_range.withColumn("cut_at", cut_at)
        .drop("key")
        .repartitionById(len(bounds) + 1, "range")
    )


def _mark_duplicate_runs(rows: DataFrame, by: str, id_order: Column) -> DataFrame:
    """Sort each `by` partition on `content`, number the runs of duplicates, and flag each run's first row as `kept`."""
    window = Window.partitionBy(by).orderBy("content", id_order)
    flagged = rows.withColumn(
        "kept", ~F.col("content").eqNullSafe(F.lag("content").over(window))
    )
    return flagged.withColumn(
        "run", F.count_if("kept").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )


def _with_run_totals(rows: DataFrame, by: str) -> DataFrame:
    """Set `keep_id` to the id of each run's kept row and `group_size` to its sum over the run."""
    run_window = Window.partitionBy("run", by)
    kept_id = F.when(F.col("kept"), F.col("doc_id"))
    return rows.withColumns(
        {
            "keep_id": F.max(kept_id).over(run_window),
            "group_size": F.sum("group_size").over(run_window),
        }
    )
