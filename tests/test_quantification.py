import pandas as pd
import pytest

from ionloom.operators.confidence import filter_confident_rows
from ionloom.operators.matrix import (
    validate_run_names,
    export_matrix,
    unpivot_matrix,
    build_quantity_rows,
)
from ionloom.operators.quantify import select_top_fragments, quantify
from ionloom.plans import (
    fragments,
    library,
    peakgroups,
    proteins,
    quantification,
    reports,
)
from ionloom.plans.peakgroups_sql import PASSING_PEAKGROUPS
from ionloom.plans.proteins_sql import PROTEIN_QUANTITIES
from ionloom.plans.quantification_sql import TOP_THREE_MATRIX
from ionloom.settings import Cutoffs, Estimator
from ionloom.sources.experiment import Experiment
from ionloom.sources.output import OutputStore
from ionloom.staging import create_local_df
from tests.comparison import assert_same_rows, read_text_table, run_sql
from tests.conftest import configured

LABEL_SCHEMA = {"protein_accession": "string", "modified_sequence": "string"}
SCORED_SCHEMA = {
    "run_id": "string",
    **dict.fromkeys(["precursor_id", "feature_id", "transition_id"], "bigint"),
    **dict.fromkeys(
        ["peakgroup_qvalue", "fragment_qvalue", "apex_intensity", "rt_apex"], "double"
    ),
    **LABEL_SCHEMA,
    "precursor_charge": "bigint",
}
GLOBAL_QVALUES_SCHEMA = {
    **LABEL_SCHEMA,
    "protein_qvalue": "double",
    "peptide_qvalue": "double",
    "decoy": "int",
    "precursor_id": "bigint",
}

# Synthetic fragments, including q-values equal to the cutoff and null intensities.
FRAGMENTS = [
    ("a", 1, 1, 1, 0.001, 0.001, 100.0, 10.0),
    ("a", 1, 1, 2, 0.001, 0.002, 400.0, 10.0),
    ("a", 1, 1, 3, 0.001, 0.003, 200.0, 10.0),
    ("a", 1, 2, 1, 0.005, 0.004, 1000.0, 20.0),
    ("a", 1, 2, 2, 0.005, 0.01, 9999.0, 20.0),
    ("a", 2, 3, 4, 0.001, 0.001, None, 30.0),
    ("a", 3, 4, 5, 0.01, 0.001, 50.0, 40.0),
    ("b", 1, 5, 1, 0.001, 0.001, None, 12.0),
    ("b", 1, 6, 2, 0.001, 0.002, 60.0, 16.0),
]


def confident(spark, labels, global_rows):
    scored_df = create_local_df(
        spark,
        [(*fragment, *label, 2) for fragment in FRAGMENTS for label in labels],
        SCORED_SCHEMA,
    )
    return filter_confident_rows(
        scored_df,
        create_local_df(
            spark, [(*row, 1) for row in global_rows], GLOBAL_QVALUES_SCHEMA
        ),
        Cutoffs(),
    )


@pytest.fixture(scope="module")
def one_protein(spark):
    return confident(spark, [("P", "SEQ")], [("P", "SEQ", 0.0, 0.0, 0)])


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("sum", {1: (12, {1: 1700, 2: 60}), 2: (30, {1: 0})}),
        ("mean", {1: (12, {1: 425, 2: 60})}),
        ("median", {1: (12, {1: 300, 2: 60})}),
        ("top3", {1: (12, {1: 700, 2: 60}), 2: (30, {1: 0})}),
        ("top99", {1: (12, {1: 1700, 2: 60}), 2: (30, {1: 0})}),
        ("top1", {1: (11, {1: 100, 2: 60})}),
    ],
)
def test_quantification_methods_match_worked_example(one_protein, method, expected):
    confident_df, labels_df = one_protein
    rows = build_quantity_rows(
        quantify(confident_df, method), labels_df, ["a", "b"]
    ).collect()
    assert {row.precursor: (row.rt, row.intensities) for row in rows} == expected


def test_shared_peptide_is_listed_per_accepted_protein_but_counted_once(spark):
    labels = [
        (accession, "SEQ")
        for accession in ("P", "Q", "p", "on cutoff", "unscored", "decoy")
    ] + [("PS", "EQ")]
    scores = [
        ("P", 0.0, 0),
        ("Q", 0.009, 0),
        ("on cutoff", 0.01, 0),
        ("unscored", None, 0),
        ("decoy", 0.0, 1),
    ]
    confident_df, labels_df = confident(
        spark,
        labels,
        [(accession, "SEQ", q, 0.0, decoy) for accession, q, decoy in scores],
    )
    rows = (
        build_quantity_rows(quantify(confident_df, "sum"), labels_df, ["a", "b"])
        .where("precursor = 1")
        .collect()
    )
    assert sorted((row.protein, row.intensities) for row in rows) == [
        (name, {1: 1700, 2: 60}) for name in "PQ"
    ]


def test_breaks_qvalue_ties_by_score_then_rt_then_ids(spark):
    records = [
        (4, 1, 0.0, 1.0, 5.0),
        (3, 2, 0.0, 2.0, 9.0),
        (3, 1, 0.0, 2.0, 9.0),
        (9, 9, 0.0, 2.0, 8.0),
        (1, 1, 0.1, 0.5, 1.0),
    ]
    id_fields = dict.fromkeys(["precursor_id", "feature_id", "transition_id"], "bigint")
    schema = {
        "run_id": "string",
        **id_fields,
        **dict.fromkeys(["fragment_qvalue", "fragment_score", "rt_apex"], "double"),
    }
    top_df = select_top_fragments(
        create_local_df(spark, [("a", 1, *record) for record in records], schema), 4
    )
    actual = [
        (row.feature_id, row.transition_id) for row in top_df.orderBy("place").collect()
    ]
    assert actual == [(9, 9), (3, 1), (3, 2), (4, 1)]


def test_exported_matrix_preserves_unusual_run_names_and_empty_runs(
    spark, one_protein, tmp_path
):
    confident_df, labels_df = one_protein
    runs = ["0417", "RT_check", "a", "b", "precursor_id", "x `y`+z"]
    matrix_df = build_quantity_rows(quantify(confident_df, "sum"), labels_df, runs)
    export_matrix(OutputStore(spark, str(tmp_path)), "matrix", matrix_df, runs)
    written = read_text_table(tmp_path / "matrix.tsv")
    assert list(written.columns) == [
        "Protein",
        "Peptide",
        "Precursor",
        "Charge",
        "RT",
        *runs,
    ]
    assert written.values.tolist() == [
        ["P", "SEQ", "1", "2", "12.0", "", "", "1700.0", "60.0", "", ""],
        ["P", "SEQ", "2", "2", "30.0", "", "", "0.0", "", "", ""],
    ]
    assert unpivot_matrix(matrix_df, runs).count() == 2 * len(runs)


def test_exported_matrix_is_sorted_across_part_files(spark, tmp_path):
    matrix_df = spark.range(0, 500, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 'sum', 'mean') AS method",
        "hash(id) AS precursor",
        "map(1L, double(id)) AS intensities",
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 12,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, shuffle_conf):
        export_matrix(
            OutputStore(spark, str(tmp_path)),
            "m",
            matrix_df,
            ["a"],
            {"precursor": "Precursor"},
            by="method",
        )
    partition_dir = tmp_path / "m.tsv" / "method=sum"
    assert len(list(partition_dir.glob("part-*"))) > 3
    assert read_text_table(partition_dir).Precursor.astype(int).is_monotonic_increasing


@pytest.mark.parametrize("runs", [["rt"], ["a", "PROTEIN"], ["mix", "Mix"]])
def test_rejects_run_name_collisions(runs):
    with pytest.raises(ValueError, match="clash"):
        validate_run_names(runs)


@pytest.mark.parametrize("method", ["top0", "top", "top-1", "Sum", "max"])
def test_rejects_unknown_method_before_reading_data(spark, method):
    with pytest.raises(ValueError, match="topN"):
        quantification.quant_matrix(spark, "no/such/folder", method=method)


@pytest.mark.parametrize("limit", [0, -0.1, 1.5, float("nan")])
def test_rejects_cutoffs_outside_unit_interval(limit):
    with pytest.raises(ValueError, match="fragment cutoff"):
        Cutoffs(fragment=limit)


def test_quantification_jobs_run_end_to_end_via_tsv_outputs(
    spark, awkward_data, tmp_path
):
    out_dir = str(tmp_path)
    fragments.fragment_table(spark, awkward_data, out_dir)
    fragments.score_fragments(
        spark, awkward_data, out_dir, table_dir=f"{out_dir}/fragments.tsv"
    )
    library.global_table(spark, awkward_data, out_dir)
    quantities_df = quantification.quantify_scored_runs(
        spark, f"{out_dir}/scored_fragments.tsv", f"{out_dir}/global_table.tsv", out_dir
    )
    assert_same_rows(quantities_df, run_sql(TOP_THREE_MATRIX, awkward_data))

    run_fragments = read_text_table(tmp_path / "fragments.tsv" / "run_id=pool_deep")
    assert len(run_fragments.columns) == 35
    assert pd.MultiIndex.from_frame(
        run_fragments[["PRECURSOR_ID", "RT_APEX"]].astype(float)
    ).is_monotonic_increasing
    matrix = read_text_table(tmp_path / "matrix.tsv").astype({"Precursor": int})
    assert pd.MultiIndex.from_frame(
        matrix[["Protein", "Peptide", "Precursor"]]
    ).is_monotonic_increasing
    sort_keys = read_text_table(tmp_path / "global_table.tsv")[
        ["PROTEIN_ID", "PEPTIDE_ID", "PRECURSOR_ID"]
    ].astype(int)
    assert (
        len(sort_keys) > 1
        and pd.MultiIndex.from_frame(sort_keys).is_monotonic_increasing
    )

    protein_groups_df = proteins.roll_up_proteins(
        spark, f"{out_dir}/matrix.tsv", out_dir
    )
    assert_same_rows(protein_groups_df, run_sql(PROTEIN_QUANTITIES, awkward_data))
    assert list(read_text_table(tmp_path / "protein_matrix.tsv").columns) == [
        "ProteinGroup",
        *matrix.columns[5:],
    ]


def test_exports_passing_peak_groups_in_sorted_order(spark, tiny_data, tmp_path):
    peakgroups.export_peakgroups(spark, tiny_data, str(tmp_path))
    query = f"SELECT * EXCLUDE (run_id) FROM ({PASSING_PEAKGROUPS}) WHERE run_id = 'pool_deep'"
    expected = run_sql(
        f"{query} ORDER BY precursor_id, rt, feature_id", tiny_data
    ).to_pandas()
    written = read_text_table(
        tmp_path / "peakgroup_export.tsv" / "run_id=pool_deep"
    ).rename(columns=str.lower)
    pd.testing.assert_frame_equal(
        written.mask(written == "").astype(expected.dtypes), expected
    )


def test_quant_matrix_supports_custom_scorer_and_smoothed_estimator(spark, sample_data):
    expected = run_sql(TOP_THREE_MATRIX, sample_data)
    scorer = 2 * Experiment(spark, sample_data).classifier("confident").score()
    assert_same_rows(
        quantification.quant_matrix(
            spark, sample_data, model_id="baseline", scorer=scorer
        ),
        expected,
    )
    smoothed = quantification.quant_matrix(
        spark, sample_data, estimator=Estimator("smoothed")
    ).toPandas()
    assert smoothed.intensity.count() == pytest.approx(
        expected.to_pandas().intensity.count(), rel=0.1
    )


def test_compare_quant_methods_writes_one_matrix_per_method(spark, tiny_data, tmp_path):
    reports.compare_quant_methods(
        spark, tiny_data, str(tmp_path), methods=["top2", "sum"]
    )
    top2, total = (
        read_text_table(tmp_path / "matrices.tsv" / f"method={method}")
        for method in ("top2", "sum")
    )
    assert list(top2.columns) == list(total.columns)
    assert (
        0 < pd.to_numeric(top2.pool_deep).sum() < pd.to_numeric(total.pool_deep).sum()
    )


def test_per_run_refit_quantities_are_close_to_stored_model(
    spark, sample_data, tmp_path
):
    stored = (
        run_sql(TOP_THREE_MATRIX, sample_data).to_pandas().dropna(subset="intensity")
    )
    quantities_df = quantification.quant_matrix_refit(spark, sample_data, str(tmp_path))
    refitted = quantities_df.toPandas().dropna(subset="intensity")
    assert pd.read_parquet(tmp_path / "refits.parquet").query(
        "scorer == 'stored'"
    ).run_id.tolist() == ["targets_only"]
    assert (
        (refitted.run_id == "targets_only").sum()
        == (stored.run_id == "targets_only").sum()
        > 0
    )
    joined = stored.merge(refitted, on=["protein", "precursor", "run_id"])
    assert len(joined) > 0.9 * max(len(stored), len(refitted))
    assert (joined.intensity_x / joined.intensity_y).median() == pytest.approx(
        1, abs=0.05
    )
