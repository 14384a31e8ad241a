"""Build assays by assigning precursors to isolation windows and joining their transitions."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionloom.schemas import ISOLATION_WINDOWS, to_ddl
from ionloom.sources.experiment import Experiment
from ionloom.sources.windows import IsolationWindow
from ionloom.staging import create_local_df


def with_best_window(
    df: DataFrame, mz_col: str, windows: Sequence[IsolationWindow]
) -> DataFrame:
    """Add the best isolation window for `mz_col`, the `margin` to its nearest edge, and the match count `n_windows`.

    A window matches if `mz_start <= mz < mz_end`. If several match, the one with the largest margin is chosen,
    since ion transmission is worst near the edges. Ties are broken by highest `mz_start`, then lowest id.
    Unmatched rows get nulls and a count of 0.

    Each m/z bin lists the windows that overlap it, which turns the range join into a hash join with no fan-out.
    The bin width is the mean window width, so at most three entries per validated window are broadcast.
    """
    bin_width = (
        sum(window.mz_end - window.mz_start for window in windows) / len(windows)
        if windows
        else 1.0
    )
    windows_by_bin = defaultdict(list)
    for window in windows:
        for bin_index in range(
            math.floor(window.mz_start / bin_width),
            math.floor(window.mz_end / bin_width) + 1,
        ):
            windows_by_bin[bin_index].append(window._asdict())
    schema = {"_bin": "bigint", "_near": f"array<struct<{to_ddl(ISOLATION_WINDOWS)}>>"}
    bins_df = create_local_df(df.sparkSession, windows_by_bin.items(), schema)
    mz = F.col(mz_col)

    def build_sort_key(window: Column) -> Column:
        margin = F.least(mz - window["mz_start"], window["mz_end"] - mz).alias("margin")
        return F.struct(
            margin,
            window["mz_start"],
            F.bitwise_not(window["window_id"]),
            window.alias("of"),
        )

    matches = F.filter(
        "_near", lambda window: (window["mz_start"] <= mz) & (mz < window["mz_end"])
    )
    joined = df.join(
        F.broadcast(bins_df), F.floor(mz / bin_width) == F.col("_bin"), "left"
    )
    assigned = joined.withColumns(
        {
            "_best": F.array_max(F.transform(matches, build_sort_key)),
            "n_windows": F.array_size(matches),
        }
    )
    return assigned.select(
        *df.columns, "_best.of.*", "n_windows", "_best.margin"
    ).fillna(0, "n_windows")


def with_window(
    df: DataFrame, mz_col: str, windows: Sequence[IsolationWindow]
) -> DataFrame:
    """Add `window_id`, `mz_start` and `mz_end` of the window selected by `with_best_window`."""
    return with_best_window(df, mz_col, windows).drop("n_windows", "margin")


def windowed_assays(experiment: Experiment) -> DataFrame:
    """Return one row per transition whose precursor matches a window, with the precursor columns and `window_id`."""
    precursors = with_window(
        experiment.precursors, "precursor_mz", experiment.windows
    ).drop("mz_start", "mz_end")
    return experiment.transitions.join(
        precursors.filter("window_id IS NOT NULL"), "precursor_id"
    )
