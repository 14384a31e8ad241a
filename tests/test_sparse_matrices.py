"""Tests for very wide matrices, using synthetic names and values."""

import math

import pandas as pd
import pytest

from ionloom.operators.matrix import export_matrix, pivot_runs
from ionloom.sources.output import OutputStore
from ionloom.staging import create_local_df

QUANTITIES_SCHEMA = {
    "run_id": "string",
    "precursor_id": "bigint",
    "intensity": "double",
}
ACCESSIONS = ["#first", ' a\tb "c" ', "P", "line\nfeed\n\nand\r\nreturn\r", "p", "é"]
LABELS = [
    (name, "SEQ", precursor, precursor or None, 1.5)
    for name in sorted(ACCESSIONS)
    for precursor in (-3, 0, 7)
]


def test_export_plan_size_does_not_grow_with_run_count(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        OutputStore,
        "export_lines",
        lambda output, name, tables, header: tables[""].explain(),
    )
    plan_sizes = []
    for n_runs in (10, 20_000):
        runs = [f"{n:05}" for n in range(n_runs)]
        pivoted_df = pivot_runs(
            create_local_df(spark, [(runs[3], 1, 2.0)], QUANTITIES_SCHEMA),
            ["precursor_id"],
            runs,
        )
        assert pivoted_df.collect() == [(1, {4: 2.0})]
        export_matrix(
            OutputStore(spark, str(tmp_path)),
            "matrix",
            pivoted_df,
            runs,
            {"precursor_id": "Precursor"},
        )
        plan_sizes.append(len(capsys.readouterr().out))
    assert plan_sizes[1] < 1.1 * plan_sizes[0]
