"""Isolation windows: the m/z intervals that the instrument fragments in each cycle."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ionloom.sources import files

# An instrument method has tens to hundreds of windows, so a table above this limit is invalid input.
MAX_WINDOWS = 10_000
# How to handle overlapping windows: reject them, or assign each m/z to the window whose edges are furthest from it.
OVERLAP_RULES = ("reject", "margin")


class IsolationWindow(NamedTuple):
    window_id: int
    mz_start: float
    mz_end: float


def collect_windows(df: DataFrame, overlaps: str = "reject") -> list[IsolationWindow]:
    """Collect and validate the windows of an `isolation_windows` table, sorted by m/z."""
    return _validate_windows(
        df.select(*IsolationWindow._fields).take(MAX_WINDOWS + 1), overlaps
    )


def read_window_file(
    spark: SparkSession, path: str, overlaps: str = "reject"
) -> list[IsolationWindow]:
    """Read and validate the windows in a TSV file with `Start` and `End` columns.

    Header matching ignores case and surrounding whitespace, and also accepts `mz_start` and `mz_end`.
    Without a `window_id` column, windows are numbered from 1 in m/z order.
    """
    df = spark.read.csv(
        files.literal_path(path), sep="\t", header=True, mode="FAILFAST"
    )
    df = df.toDF(*(name.strip().lower().removeprefix("mz_") for name in df.columns))
    if not {"start", "end"} <= set(df.columns):
        raise ValueError(
            f"{path} must have the columns Start and End, found {df.columns}"
        )
    rows = sorted(
        (row.asDict() for row in df.take(MAX_WINDOWS + 1)),
        key=lambda row: float(row["start"] or "nan"),
    )
    if not rows:
        raise ValueError(f"{path} lists no windows")
    windows = (
        (
            int(row.get("window_id", default_id)),
            float(row["start"] or "nan"),
            float(row["end"] or "nan"),
        )
        for default_id, row in enumerate(rows, start=1)
    )
    return _validate_windows(windows, overlaps)


def _validate_windows(rows: Iterable[tuple], overlaps: str) -> list[IsolationWindow]:
    if overlaps not in OVERLAP_RULES:
        raise ValueError(f"overlaps must be one of {OVERLAP_RULES}, got {overlaps!r}")
    windows = sorted(
        (IsolationWindow(*row) for row in rows),
        key=lambda window: (window.mz_start, window.window_id),
    )
    if len(windows) > MAX_WINDOWS:
        raise ValueError(f"more than {MAX_WINDOWS} isolation windows")
    if empty_windows := [
        window for window in windows if not window.mz_start < window.mz_end
    ]:
        raise ValueError(f"empty isolation windows: {empty_windows}")
    overlapping_pairs = [
        (lower, upper)
        for lower, upper in pairwise(windows)
        if upper.mz_start < lower.mz_end
    ]
    if overlapping_pairs and overlaps == "reject":
        raise ValueError(
            f"overlapping isolation windows, which only overlaps='margin' accepts: {overlapping_pairs}"
        )
    return windows
