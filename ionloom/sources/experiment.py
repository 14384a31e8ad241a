"""Access to an experiment's library, runs, spectra and settings, stored as Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ionloom import schemas
from ionloom.functions.columns import nan_to_null
from ionloom.functions.linear import LinearModel
from ionloom.functions.trees import TreeEnsemble
from ionloom.sources import files
from ionloom.sources.models import find_models
from ionloom.sources.tree_models import find_ensembles
from ionloom.sources.windows import IsolationWindow, collect_windows, read_window_file
from ionloom.staging import create_local_df, stage_partitioned

Folders = str | Sequence[str]
Model = LinearModel | TreeEnsemble

LIBRARY_TABLES = (
    "proteins",
    "peptides",
    "peptide_protein_mapping",
    "precursors",
    "transitions",
)
MEASUREMENT_TABLES = ("features", "feature_transitions")

# Table name -> (schema, columns in which NaN represents a missing value).
_TABLE_SPECS = {
    "proteins": (schemas.PROTEINS, ()),
    "peptides": (schemas.PEPTIDES, ()),
    "peptide_protein_mapping": (schemas.PEPTIDE_PROTEIN_MAPPING, ()),
    "precursors": (schemas.PRECURSORS, ("library_rt",)),
    "transitions": (schemas.TRANSITIONS, ("library_intensity",)),
    "features": (schemas.FEATURES, ("area_intensity", *schemas.PEAKGROUP_SUBSCORES)),
    "feature_transitions": (schemas.FEATURE_TRANSITIONS, schemas.FRAGMENT_MEASUREMENTS),
    "imported_scores": (schemas.IMPORTED_SCORES, ("score", "qvalue")),
    "peaks": (schemas.PEAKS, ()),
    "mzml_spectra": (schemas.MZML_SPECTRA, ()),
    "mzml_acquisitions": (schemas.MZML_SPECTRA, ()),
    "sample_sheet": (schemas.SAMPLE_SHEET, ("relative_amount",)),
    "isolation_windows": (schemas.ISOLATION_WINDOWS, ()),
    "model_weights": (schemas.MODEL_WEIGHTS, ()),
    "model_trees": (schemas.MODEL_TREES, ()),
}


def _table(name: str) -> property:
    return property(lambda experiment: experiment.table(name))


class Experiment:
    """Reads the `<name>.parquet` tables in a folder with explicit schemas, converting NaN to null.

    With multiple folders, each table is read from the first folder that contains it, so one job's output
    can be overlaid on the next job's input. DataFrames passed as keyword arguments override stored tables.
    """

    proteins = _table("proteins")
    peptides = _table("peptides")
    peptide_protein_mapping = _table("peptide_protein_mapping")
    precursors = _table("precursors")
    transitions = _table("transitions")
    features = _table("features")
    feature_transitions = _table("feature_transitions")
    imported_scores = _table("imported_scores")
    peaks = _table("peaks")
    mzml_spectra = _table("mzml_spectra")
    sample_sheet = _table("sample_sheet")
    isolation_windows = _table("isolation_windows")

    def __init__(self, spark: SparkSession, folders: Folders = (), **tables: DataFrame):
        self.spark = spark
        self.folders = [folders] if isinstance(folders, str) else list(folders)
        self._given = tables
        self._opened: dict[str, DataFrame] = {}
        self._runs: list[str] | None = None
        self._files: dict[str, Column] = {}
        self._overlaps = "reject"

    @classmethod
    def of(cls, spark: SparkSession, data: ExperimentSource) -> Experiment:
        """Resolve a job's `data` argument to an `Experiment`."""
        return data if isinstance(data, Experiment) else cls(spark, data)

    def only_runs(self, run_ids: Sequence[str]) -> Experiment:
        """Return a copy filtered to the given runs."""
        filtered = self.with_tables()
        filtered._runs = (
            list(run_ids)
            if self._runs is None
            else sorted(set(run_ids).intersection(self._runs))
        )
        return filtered

    def only_files(self, file_filters: Mapping[str, Column]) -> Experiment:
        """Return a copy that reads only the files whose `_metadata` matches the table's predicate in `file_filters`."""
        filtered = self.with_tables()
        filtered._files = {**self._files, **file_filters}
        filtered._opened = {
            name: df for name, df in self._opened.items() if name not in file_filters
        }
        return filtered

    def has_run(self) -> Column:
        """Return a predicate matching this experiment's runs. Rows with a null `run_id` always match."""
        return (
            F.lit(True)
            if self._runs is None
            else F.col("run_id").isin(self._runs) | F.isnull("run_id")
        )

    def split_by_run(self, *table_names: str) -> Experiment:
        """Return a copy with the given tables partitioned by `run_id`, enabling partition pruning in `only_runs`.

        Tables that are not already partitioned by run are staged. Peak-group scores get `run_id` from `features`.
        """
        staged_tables = {}
        for name in table_names:
            entries = (
                []
                if name in self._given
                else files.list_names(self.spark, self.path(name))
            )
            if not any(entry.startswith("run_id=") for entry in entries):
                df = self.table(name)
                if name == "imported_scores":
                    peakgroup_scores_df = df.drop("run_id").join(
                        self.features.select(*schemas.FEATURE_KEY), "feature_id"
                    )
                    df = df.filter("feature_id IS NULL").unionByName(
                        peakgroup_scores_df
                    )
                staged_tables[name] = stage_partitioned(
                    df, "run_id", *(["ms_level"] if name == "peaks" else [])
                )
        return self.with_tables(**staged_tables)

    def under(self, folder: str) -> Experiment:
        """Return a copy in which the tables in `folder` take precedence."""
        overrides = {
            name: df
            for name, df in self._given.items()
            if not Experiment(self.spark, folder)._paths(name)
        }
        overlaid = Experiment(self.spark, [folder, *self.folders], **overrides)
        overlaid._runs, overlaid._overlaps = self._runs, self._overlaps
        return overlaid

    def reopened(self) -> Experiment:
        """Return a copy that refreshes the file listings of stored tables to pick up new files."""
        refreshed = self.with_tables()
        refreshed._opened.clear()
        return refreshed

    def with_window_file(
        self, path: str | None, overlap_rule: str = "reject"
    ) -> Experiment:
        """Return a copy that uses `overlap_rule` (one of `OVERLAP_RULES`) and the windows in the TSV at `path`, if given."""
        experiment = self.with_tables()
        experiment._overlaps = overlap_rule
        if path is None:
            return experiment
        windows_df = create_local_df(
            self.spark,
            read_window_file(self.spark, path, overlap_rule),
            schemas.ISOLATION_WINDOWS,
        )
        return experiment.with_tables(isolation_windows=windows_df)

    def with_tables(self, **tables: DataFrame) -> Experiment:
        """Return a copy with the given tables overridden, for example with a single batch of runs."""
        experiment = Experiment(self.spark, self.folders, **{**self._given, **tables})
        experiment._opened = {
            name: df for name, df in self._opened.items() if name not in tables
        }
        experiment._runs, experiment._files, experiment._overlaps = (
            self._runs,
            self._files,
            self._overlaps,
        )
        return experiment

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            override_df = self._given.get(name)
            self._opened[name] = (
                self.scan(name, self._files.get(name))
                if override_df is None
                else _normalize_nans(name, override_df)
            )
        df = self._opened[name]
        return (
            df
            if self._runs is None or "run_id" not in df.columns
            else df.filter(self.has_run())
        )

    def has(self, name: str) -> bool:
        return name in self._given or bool(self._paths(name))

    def is_stored(self, name: str) -> bool:
        """Return whether the table is read from storage rather than overridden by a DataFrame."""
        return name not in self._given

    def scan(
        self, name: str, file_filter: Column | None, *extra_cols: Column
    ) -> DataFrame:
        """Read all runs of a stored table with a fresh file listing. `file_filter` and `extra_cols` may use `_metadata`."""
        df = self._read(name, self.path(name))
        filtered_df = df if file_filter is None else df.filter(file_filter)
        return _normalize_nans(name, filtered_df.select("*", *extra_cols))

    def path(self, name: str) -> str:
        """Return the table's storage path, or raise `FileNotFoundError` if no folder contains it."""
        paths = self._paths(name)
        if not paths:
            raise FileNotFoundError(f"no table {name}.parquet in {self.folders}")
        return paths[0]

    @cached_property
    def subscores(self) -> list[str]:
        """Fragment sub-score columns, or the defaults if `feature_transitions` does not exist yet."""
        has_fragments = self.has("feature_transitions")
        return schemas.get_subscore_columns(
            self.feature_transitions.columns
            if has_fragments
            else schemas.FRAGMENT_SUBSCORES
        )

    @cached_property
    def peakgroup_subscores(self) -> list[str]:
        """Peak-group sub-score columns, or the defaults if `features` does not exist yet."""
        return schemas.get_subscore_columns(
            self.features.columns
            if self.has("features")
            else schemas.PEAKGROUP_SUBSCORES
        )

    @cached_property
    def windows(self) -> list[IsolationWindow]:
        """Isolation windows sorted by m/z, validated as limited in number, non-empty and (unless allowed) non-overlapping."""
        return collect_windows(self.isolation_windows, self._overlaps)

    def classifiers(self, model_ids: Sequence[str]) -> dict[str, Model]:
        """Load stored fragment classifiers, keyed by model ID."""
        return self._models(model_ids, schemas.get_classifier_inputs(self.subscores))

    def classifier(self, model_id: str, fragments_df: DataFrame | None = None) -> Model:
        """Load a stored classifier compatible with the columns of `fragments_df` (default: the experiment's fragments)."""
        columns = self.subscores if fragments_df is None else fragments_df.columns
        return self._models([model_id], schemas.get_classifier_inputs(columns))[
            model_id
        ]

    def peakgroup_model(self, model_id: str) -> Model:
        return self._models([model_id], self.peakgroup_subscores)[model_id]

    def _models(
        self, model_ids: Sequence[str], input_cols: Sequence[str]
    ) -> dict[str, Model]:
        """Load each linear model or tree ensemble from the first folder that contains it."""
        models: dict[str, Model] = {}
        for folder in self.folders:
            pending_ids, experiment = [
                model_id for model_id in model_ids if model_id not in models
            ], Experiment(self.spark, folder)
            linear_models, tree_models = (
                (
                    loader(experiment.table(table_name), pending_ids, input_cols)
                    if pending_ids and experiment.has(table_name)
                    else {}
                )
                for table_name, loader in (
                    ("model_weights", find_models),
                    ("model_trees", find_ensembles),
                )
            )
            if conflicting_ids := sorted(linear_models.keys() & tree_models.keys()):
                raise ValueError(
                    f"{folder} holds both a linear model and trees under the ids {conflicting_ids}"
                )
            models |= linear_models | tree_models
        if missing_ids := [
            model_id for model_id in model_ids if model_id not in models
        ]:
            raise ValueError(
                f"no model {missing_ids} in model_weights or model_trees of {self.folders}"
            )
        return {model_id: models[model_id] for model_id in model_ids}

    def _paths(self, name: str) -> list[str]:
        candidates = (f"{folder.rstrip('/')}/{name}.parquet" for folder in self.folders)
        return [path for path in candidates if files.exists(self.spark, path)]

    def _read(self, name: str, path: str) -> DataFrame:
        schema = _TABLE_SPECS[name][0]
        if name == "feature_transitions":
            schema = schemas.with_subscores(
                schema, [*schema, *self._stored_columns(path)]
            )
        elif name == "features":
            schema = schemas.build_feature_schema(self._stored_columns(path))
        return (
            self.spark.read.schema(schemas.to_ddl(schema))
            .parquet(files.literal_path(path))
            .selectExpr(*schema)
        )

    def _stored_columns(self, path: str) -> list[str]:
        """Return the stored column names in lowercase, or an empty list if the table has no data files."""
        # An empty table partitioned by run has no files to infer a schema from.
        if all(
            name.startswith(("_", ".")) for name in files.list_names(self.spark, path)
        ):
            return []
        return [
            name.lower()
            for name in self.spark.read.parquet(files.literal_path(path)).columns
        ]


def _normalize_nans(table_name: str, df: DataFrame) -> DataFrame:
    if table_name == "imported_scores" and "run_id" not in df.columns:
        df = df.withColumn("run_id", F.lit(None).cast("string"))
    nan_cols = [*_TABLE_SPECS[table_name][1], *schemas.get_subscore_columns(df.columns)]
    return nan_to_null(df, nan_cols) if nan_cols else df


ExperimentSource = Folders | Experiment
