"""Tests for ingesting files produced by other tools. All input files are synthetic."""

import sqlite3
from contextlib import closing
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from ionloom.plans.quantification import quantify_scored_runs
from ionloom.schemas import (
    CLASSIFIER_INPUTS,
    FRAGMENT_MEASUREMENTS,
    FRAGMENT_TABLE,
    ISOLATION_WINDOWS,
    PEAKS,
)
from tests import brute_force

BIG_ID = 2**62 + 1
HEADER = "\t".join(
    name.upper() for name in ("feature_id", "transition_id", *FRAGMENT_MEASUREMENTS)
)


def write_database(path: Path, **tables: dict[str, list]) -> None:
    with closing(sqlite3.connect(path)) as connection, connection:
        for name, columns in tables.items():
            column_defs = (
                f"{column} INTEGER PRIMARY KEY" if column == "ID" else column
                for column in columns
            )
            connection.execute(f"CREATE TABLE {name} ({', '.join(column_defs)})")
            connection.executemany(
                f"INSERT INTO {name} VALUES ({', '.join('?' * len(columns))})",
                zip(*columns.values()),
            )


def make_feature_table(*ids: int) -> dict[str, list]:
    return {
        "ID": ids,
        **{
            name: [1] * len(ids)
            for name in ("PRECURSOR_ID", "EXP_RT", "LEFT_WIDTH", "RIGHT_WIDTH")
        },
    }


def make_fragment_table(*rows: tuple[int, float | None]) -> dict[str, list]:
    measurements = {
        name.upper(): [value for _, value in rows] for name in FRAGMENT_MEASUREMENTS
    }
    return {
        "FEATURE_ID": [feature_id for feature_id, _ in rows],
        "TRANSITION_ID": [7] * len(rows),
        **measurements,
    }


def write_files(directory: Path, contents: dict[str, str]) -> str:
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(text)
    return str(directory)


def write_library(
    path: Path, charges: dict[int, int], **score_tables: dict[str, list]
) -> str:
    """Write a single-peptide SQLite library with one precursor per (ID, charge) entry in `charges`."""
    ids, n = list(charges), len(charges)
    write_database(
        path,
        PROTEIN={"ID": [1], "PROTEIN_ACCESSION": ["P1"], "DECOY": [0]},
        PEPTIDE={
            "ID": [2],
            "UNMODIFIED_SEQUENCE": ["AAK"],
            "MODIFIED_SEQUENCE": ["AAK"],
            "DECOY": [0],
        },
        PEPTIDE_PROTEIN_MAPPING={"PEPTIDE_ID": [2], "PROTEIN_ID": [1]},
        PRECURSOR={
            "ID": ids,
            "CHARGE": charges.values(),
            "PRECURSOR_MZ": ids,
            "LIBRARY_RT": ids,
            "DECOY": [0] * n,
        },
        PRECURSOR_PEPTIDE_MAPPING={"PRECURSOR_ID": ids, "PEPTIDE_ID": [2] * n},
        TRANSITION={
            "ID": ids,
            "PRODUCT_MZ": [300.5] * n,
            "LIBRARY_INTENSITY": [None] * n,
        },
        TRANSITION_PRECURSOR_MAPPING={"TRANSITION_ID": ids, "PRECURSOR_ID": ids},
        **score_tables,
    )
    return str(path)


def test_quantifies_externally_scored_runs_against_global_database(spark, tmp_path):
    score_tables = {
        f"SCORE_{level}": {f"{level}_ID": [n], "QVALUE": [0.001]}
        for level, n in (("PROTEIN", 1), ("PEPTIDE", 2))
    }
    db_path = write_library(tmp_path / "global.osw", {10: 2}, **score_tables)
    row = dict.fromkeys(FRAGMENT_TABLE, 0) | {
        "precursor_id": 10,
        "precursor_charge": 2,
        "rt_apex": 60.0,
    }
    row |= {
        "protein_accession": "P1",
        "modified_sequence": "AAK",
        "apex_intensity": 5.0,
    }
    fragments = pd.DataFrame(
        {**row, "transition_id": [1, 2, 3], "fragment_qvalue": [0.0, 0.001, 0.5]}
    )
    fragments.rename(columns=str.upper).to_csv(
        tmp_path / "RT1.tsv", sep="\t", index=False
    )
    assert quantify_scored_runs(spark, str(tmp_path), db_path).collect() == [
        ("P1", "AAK", 10, 2, 60.0, "RT1", 10.0)
    ]
