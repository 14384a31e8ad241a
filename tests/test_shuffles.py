"""Tests for the shuffle behaviour of expensive steps. All spectra, runs and models are synthetic."""

import gzip
import io
import re
from collections.abc import Callable, Iterator
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ionloom import schemas
from ionloom.operators.confidence import FragmentEvidence
from ionloom.operators.fdr import get_class_counts, stage_qvalues, with_qvalues
from ionloom.operators.fragment_scoring import ScoringConfig
from ionloom.operators.fragments import (
    select_feature_times,
    build_labelled_fragments,
    filter_known_transitions,
    deduplicate_if_skewed,
)
from ionloom.operators.placement import RANGE, Partitioning, RangePartitioning
from ionloom.operators.scores import Scores
from ionloom.operators.scoring import finalize_scores, compute_partial_scores
from ionloom.plans.fragments import fragment_table, score_fragments
from ionloom.plans.library import global_table
from ionloom.plans.quantification import quantify_scored_runs
from ionloom.settings import Intake
from ionloom.sources import files, output
from ionloom.sources.experiment import Experiment
from ionloom.sources.output import OutputStore
from ionloom.staging import (
    BYTES_PER_TASK,
    MAX_BROADCAST_ROWS,
    ROWS_PER_TASK,
    create_local_df,
    get_shuffle_partitions,
    sized_shuffles,
    stage,
)
from ionloom.streaming.inbox import drain, read_inbox
from ionloom.streaming.runs import stream_assemble_runs, stream_quant_matrix
from tests.comparison import assert_same_rows
from tests.conftest import configured


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def find_shuffles(df, pattern: str = "") -> list[str]:
    """Return the descriptions of the physical plan's Exchange nodes that match `pattern`."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    nodes = plan.getvalue().split("\n\n")
    return [
        node
        for node in nodes
        if re.match(r"\s*\(\d+\) Exchange", node) and re.search(pattern, node)
    ]


@pytest.fixture(scope="module")
def assays(spark):
    id_exprs = "id div 3 AS precursor_id", "id AS transition_id", "1L AS window_id"
    ion_exprs = (
        "500D + 10 * id AS product_mz",
        "1D + id AS library_intensity",
        "'y4' AS annotation",
        "5D AS library_rt",
    )
    return stage(spark.range(12).selectExpr(*id_exprs, *ion_exprs))


@pytest.fixture(scope="module")
def chromatograms(spark):
    """Chromatograms for two runs, where two of each precursor's three transitions have one peak of the same shape."""
    key_schema = {
        "run_id": "string",
        "precursor_id": "bigint",
        "transition_id": "bigint",
        "cycle_no": "int",
    }
    points = [
        (run, ion // 3, ion, cycle, 4.0 * cycle, height * ion, 500.0 + 10 * ion)
        for run in "ab"
        for ion in range(12)
        if ion % 3
        for cycle, height in enumerate([1.0, 5.0, 2.0])
    ]
    return stage(
        create_local_df(
            spark,
            points,
            key_schema | dict.fromkeys(["rt", "intensity", "observed_mz"], "double"),
        )
    )


def test_partitioning_splits_large_runs_and_packs_small_runs(spark):
    df = spark.range(9000).selectExpr(
        "if(id < 6000, 'deep', string(id % 30)) AS run_id", "id div 3 AS feature_id"
    )
    with configured(spark, {BYTES_PER_TASK: 100_000}):
        partitioned_df = Partitioning.by_run(df, "feature_id").place(df)
    assignments = partitioned_df.selectExpr(
        "run_id", "spark_partition_id() AS task"
    ).toPandas()
    assert len(assignments) == 9000 and assignments.task.value_counts().max() < 1300
    assert len(assignments.drop_duplicates()) <= 31 + 9


def test_stream_reads_large_file_in_small_splits(spark, tmp_path):
    spark.range(50_000, numPartitions=1).write.parquet(str(tmp_path / "inbox"))
    stream_df = read_inbox(spark, str(tmp_path / "inbox"), {"id": "bigint"}, Intake())
    n_tasks = []
    with configured(spark, {BYTES_PER_TASK: 30_000}):
        drain(
            stream_df,
            OutputStore(spark),
            "ids",
            lambda batch_df, _: n_tasks.append(batch_df.rdd.getNumPartitions()),
            Intake(),
        )
    assert min(n_tasks) > 4


@pytest.fixture(scope="module")
def two_runs(spark, tmp_path_factory) -> Experiment:
    """An experiment with eight features of two fragments each, where every fragment row is duplicated."""
    features = [
        (n, "ab"[n // 4], n % 2, 20.0, 10.0, 30.0, 9.0, *[float(-n)] * 8)
        for n in range(8)
    ]
    fragments = [
        (n, ion, run, *[1.0 + n + ion] * 15)
        for n, run, precursor_id, *_ in features
        for ion in (precursor_id, precursor_id + 2)
    ]
    levels = [
        ("peptide", None, 1, None),
        ("protein", None, None, 1),
        *(("peakgroup", n, None, None) for n in range(8)),
    ]
    model_inputs = {
        "confident": schemas.CLASSIFIER_INPUTS,
        "peakgroup": schemas.PEAKGROUP_SUBSCORES,
    }
    tables = {
        "proteins": [(1, "P1", 0)],
        "peptides": [(1, "PEPTIDE", "PEPTIDE", 0)],
        "peptide_protein_mapping": [(1, 1)],
        "precursors": [(n, 1, 2, 500.0, 10.0, n, False) for n in range(2)],
        "transitions": [(n, n % 2, "y3", 600.0 + n, 1.0) for n in range(4)],
        "features": features,
        "feature_transitions": 2 * fragments,
        "imported_scores": [(*level, 1.0, 1, 0.0) for level in levels],
        "model_weights": [
            (model, name, 0.0, 1.0, 1.0, 0.0)
            for model, names in model_inputs.items()
            for name in names
        ],
    }
    folder = tmp_path_factory.mktemp("two_runs")
    for name, records in tables.items():
        create_local_df(spark, records, getattr(schemas, name.upper())).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return Experiment(spark, str(folder))


@pytest.fixture
def wide_shuffles(monkeypatch) -> list[int]:
    """Record the number of shuffles that include measurement columns for each measurement table written."""
    shuffle_counts = []
    original_table_writer = output.table_writer

    def table_writer_spy(df, *args):
        writer = original_table_writer(df, *args)
        if "var_mi_score" in map(str.lower, df.columns):
            shuffle_counts.append(
                len(find_shuffles(writer._df, "(?i)var_mi_score|(valueSet.*?){10}"))
            )
        return writer

    monkeypatch.setattr(output, "table_writer", table_writer_spy)
    return shuffle_counts


def test_fragments_are_deduplicated_and_labelled_in_one_shuffle(two_runs):
    labelled_df = build_labelled_fragments(two_runs)
    assert len(find_shuffles(labelled_df, "transition_id")) == 1
    assert labelled_df.count() == 16


def test_early_deduplication_applies_only_to_skewed_input(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "'a' AS run_id", "greatest(id, 80000) AS feature_id", "1 AS transition_id"
    )
    assert deduplicate_if_skewed(skewed_df).count() == 10_000
    uniform_df = skewed_df.where("feature_id > 80000")
    assert deduplicate_if_skewed(uniform_df) is uniform_df


def test_refit_inputs_join_features_in_one_shuffle(two_runs):
    models = {"score": two_runs.classifier("confident")}
    partial_df = compute_partial_scores(two_runs.feature_transitions, models)
    scored_df = finalize_scores(
        partial_df, select_feature_times(two_runs.features), models
    )
    assert len(find_shuffles(scored_df, "transition_id")) == 1
    assert scored_df.count() == 16


def test_sorted_scored_export_uses_two_shuffles(spark, two_runs, wide_shuffles):
    assert score_fragments(spark, two_runs).count() == 16
    assert wide_shuffles == [2]


def test_partitioned_parquet_uses_zstd_and_tsv_is_uncompressed(spark, tmp_path):
    store = OutputStore(spark, str(tmp_path))
    df = spark.range(2).withColumn("run_id", F.lit("a"))
    store.export("ids", store.write("ids", df, by="run_id"), by="run_id", order=["id"])
    assert len(list(tmp_path.glob("ids.parquet/*/part-*.zstd.parquet"))) == 1
    assert [part.read_text().split() for part in tmp_path.glob("ids.tsv/*/part-*")] == [
        ["ID", "0", "1"]
    ]


@pytest.fixture
def outgrow_the_session(spark, monkeypatch) -> Iterator[Callable[[str], bool]]:
    """Set a tiny task size and yield a check that all writes' shuffles on a key exceed the session's partition count."""
    plans = []

    def capture_plan(write):
        def explain_and_write(writer, *args):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            return write(writer, *args)

        return explain_and_write

    def exceeds_default_partitions(key: str) -> bool:
        partition_counts = re.findall(
            rf"Exchange (?:hash|range)partitioning\(.*{key}.*, (\d+)\), [A-Z]",
            "\n".join(plans),
        )
        return min(map(int, partition_counts)) > get_shuffle_partitions(spark)

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, capture_plan(getattr(DataFrameWriter, name))
        )
    with configured(
        spark, {BYTES_PER_TASK: 2000, "spark.sql.files.maxPartitionBytes": 1 << 20}
    ):
        yield exceeds_default_partitions


def test_sized_shuffles_respect_and_restore_session_config(spark, two_runs):
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with configured(spark, {advisory_size_key: "1m"}):
        original_conf = spark.conf.getAll
        with sized_shuffles(two_runs.features):
            assert spark.conf.get(advisory_size_key) == "1m"
        assert spark.conf.getAll == original_conf


def test_wide_table_has_exact_linear_scores_without_shuffling_them(two_runs):
    scores = Scores.imported(two_runs.imported_scores)
    evidence = FragmentEvidence.gather(
        two_runs, scores, ScoringConfig(two_runs.classifier("confident"))
    )
    scored_df = evidence.scored_table(two_runs, scores)
    assert scored_df.columns == [
        "run_id",
        *schemas.SCORED_FRAGMENT_TABLE,
    ] and not find_shuffles(scored_df, "fragment_score")
    columns = [*schemas.FRAGMENT_KEY, "fragment_score", "fragment_qvalue"]
    assert sorted(scored_df.select(*columns).collect()) == sorted(
        evidence.ranked.select(*columns).collect()
    )


def test_run_assembly_partitions_scale_with_input_size(
    spark, two_runs, outgrow_the_session, tmp_path
):
    scores_df = two_runs.imported_scores.drop("run_id").join(
        F.broadcast(two_runs.features), "feature_id"
    )
    scores_df.select(*schemas.IMPORTED_SCORES).coalesce(1).write.parquet(
        str(tmp_path / "scores")
    )
    for name in ("features", "feature_transitions"):
        two_runs.table(name).coalesce(1).write.parquet(str(tmp_path / name))
    folders = (
        str(tmp_path / name)
        for name in ("features", "feature_transitions", "scores", "output")
    )
    report_df = stream_assemble_runs(spark, two_runs, *folders)
    assert sorted(report_df.select("run_id", "status", "n_rows").collect()) == [
        ("a", "done", 8),
        ("b", "done", 8),
    ]
    assert outgrow_the_session("feature_id")


def test_scored_export_sort_partitions_scale_with_input_size(
    spark, two_runs, outgrow_the_session
):
    assert score_fragments(spark, two_runs).count() == 16
    assert outgrow_the_session("rt_apex") and outgrow_the_session("transition_id")


def test_quantification_partitions_scale_with_input_size(
    spark, two_runs, outgrow_the_session
):
    store = OutputStore(spark)
    targets = two_runs.with_tables(
        precursors=two_runs.precursors.withColumn("decoy", F.lit(0))
    )
    score_fragments(spark, targets, store.folder)
    global_table(spark, targets, store.folder)
    quantities_df = quantify_scored_runs(
        spark, store.path("scored_fragments", "tsv"), store.path("global_table", "tsv")
    )
    assert quantities_df.count() == 4 and outgrow_the_session("transition_id")


def test_streaming_matrix_partitions_scale_with_input_size(
    spark, two_runs, outgrow_the_session, tmp_path
):
    two_runs.feature_transitions.coalesce(1).write.parquet(str(tmp_path / "inbox"))
    targets = two_runs.with_tables(
        precursors=two_runs.precursors.withColumn("decoy", F.lit(0))
    )
    assert (
        stream_quant_matrix(
            spark, targets, str(tmp_path / "inbox"), str(tmp_path / "output")
        ).count()
        == 4
    )
    assert outgrow_the_session("feature_id") and outgrow_the_session(
        "precursor_id.*run_id"
    )


def test_fragment_table_sort_partitions_scale_with_input_size(
    spark, two_runs, outgrow_the_session
):
    assert fragment_table(spark, two_runs).count() == 16
    assert outgrow_the_session("rt_apex") and outgrow_the_session("feature_id")


@pytest.fixture(scope="module")
def shared_peptide(spark, two_runs) -> Experiment:
    """An all-target `two_runs` whose peptide maps to two proteins and whose retention times decrease with feature ID."""
    protein_scores = [("protein", None, None, 0, 1.0, 1, 0.0, None)]
    return two_runs.with_tables(
        proteins=create_local_df(spark, [(0, "P0", 0), (1, "P1", 0)], schemas.PROTEINS),
        peptide_protein_mapping=create_local_df(
            spark, [(1, 1), (1, 0)], schemas.PEPTIDE_PROTEIN_MAPPING
        ),
        imported_scores=two_runs.imported_scores.union(
            create_local_df(spark, protein_scores, schemas.IMPORTED_SCORES)
        ),
        precursors=two_runs.precursors.withColumn("decoy", F.lit(0)),
        features=two_runs.features.withColumn("exp_rt", F.expr("exp_rt - feature_id")),
    )


def test_gzip_scored_export_is_sorted_and_produces_same_matrix(
    spark, shared_peptide, tmp_path
):
    store = OutputStore(spark, str(tmp_path))
    scores = Scores.imported(shared_peptide.imported_scores)
    evidence = FragmentEvidence.gather(
        shared_peptide, scores, ScoringConfig(shared_peptide.classifier("confident"))
    )
    store.export(
        "sorted",
        evidence.scored_table(shared_peptide, scores),
        by="run_id",
        order=schemas.TABLE_ORDER,
    )
    score_fragments(spark, shared_peptide, store.folder, compression="gzip")
    plain_files, gzip_files = (
        sorted(tmp_path.glob(f"*/run_id=*/part-*.{extension}"))
        for extension in ("tsv", "tsv.gz")
    )

    def read_lines(parts, decompress):
        return [
            (part.parent.name, line)
            for part in parts
            for line in decompress(part.read_bytes()).splitlines()[1:]
        ]

    assert len(gzip_files) > 2 and len(read_lines(plain_files, bytes)) == 32
    assert read_lines(gzip_files, gzip.decompress) == read_lines(plain_files, bytes)
    assert (
        files.read_first_line(spark, str(gzip_files[0]))
        == plain_files[0].read_text().splitlines()[0]
    )

    global_table(spark, shared_peptide, store.folder)
    global_table_path = store.path("global_table", "tsv")
    quantities_df = quantify_scored_runs(
        spark,
        store.path("scored_fragments", "tsv.gz"),
        global_table_path,
        compression="gzip",
    )
    assert quantities_df.count() == 8
    assert_same_rows(
        quantities_df,
        quantify_scored_runs(spark, store.path("sorted", "tsv"), global_table_path),
    )


def test_unsupported_compression_fails_fast(spark):
    with pytest.raises(ValueError, match="none or gzip"):
        score_fragments(spark, "nowhere", compression="zip")


def test_scored_export_is_sorted_without_shuffling_joined_rows(
    spark, two_runs, monkeypatch
):
    export_calls = []
    monkeypatch.setattr(
        OutputStore,
        "export",
        lambda _, name, df, **kwargs: export_calls.append((df, kwargs["order"])),
    )
    score_fragments(spark, two_runs)
    [(df, extra_sort_columns)] = export_calls
    shuffles = find_shuffles(df, "var_mi_score")
    assert not extra_sort_columns and len(shuffles) == 2
    assert not re.search(
        "rangepartitioning|modified_sequence|rt_start|fragment_score", "".join(shuffles)
    )


def test_range_partitioning_preserves_order_and_balances_by_row_count(spark):
    groups_df = spark.range(2000).selectExpr(
        "id", "if(id < 20, 3000, 6) AS n_rows", "n_rows AS size"
    )
    assignments = (
        RangePartitioning.of(groups_df, ["id"], "size", 8)
        .groups.toPandas()
        .sort_values("id")
    )
    assert (
        assignments.id.tolist() == list(range(2000))
        and assignments[RANGE].is_monotonic_increasing
    )
    assert assignments.groupby(RANGE).n_rows.sum().max() <= assignments.n_rows.sum() / 3


@pytest.mark.parametrize("rows_per_task", [20, 1000])
def test_staged_qvalues_are_exact_and_not_reshuffled(spark, rows_per_task):
    score_expr = "CASE WHEN id % 11 = 0 THEN NULL WHEN id % 3 = 0 THEN 20D ELSE id * 7 % 53 END AS score"
    run_expr = "if(id < 290, 'deep', 'small') AS run_id"
    decoy_expr = "int(pmod(hash(id), 60) > id * 7 % 53 + 20) AS decoy"
    df = stage(spark.range(300).selectExpr("id", run_expr, score_expr, decoy_expr))
    with configured(spark, {ROWS_PER_TASK: rows_per_task}):
        ranked_df = stage_qvalues(df, ["run_id"], "score", "qvalue", get_class_counts())
    assert not find_shuffles(ranked_df, "score")
    assert set(ranked_df.collect()) == set(
        with_qvalues(df, ["run_id"]).select(*ranked_df.columns).collect()
    )


def test_filtering_many_unknown_transitions_avoids_full_shuffle(spark, monkeypatch):
    fragments_df = stage(
        spark.range(6000).selectExpr("id AS feature_id", "id % 3000 AS transition_id")
    )
    library_df = stage(spark.range(60, 3000).toDF("transition_id"))
    join_input_counts = []
    original_join = type(fragments_df).join

    def join_spy(df, other, on, how):
        if on == "transition_id" and "feature_id" in df.columns:
            join_input_counts.append(df.count())
        return original_join(df, other, on, how)

    monkeypatch.setattr(type(fragments_df), "join", join_spy)
    with configured(spark, {MAX_BROADCAST_ROWS: 10}):
        filtered_df = filter_known_transitions(fragments_df, library_df)
    assert sorted(row.feature_id for row in filtered_df.collect()) == [
        n for n in range(6000) if n % 3000 >= 60
    ]
    assert 0 < sum(join_input_counts) < 600
