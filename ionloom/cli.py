"""Command-line interface with one subcommand per job and arguments derived from the job's signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ionloom.plans import (
    acquisitions,
    alignment,
    classifiers,
    extraction,
    fragments,
    incremental,
    ingest,
    library,
    peakgroups,
    proteins,
    quantification,
    reports,
    sparse_matrices,
    spectra,
    spectra_workflows,
    subscores,
    training,
    tree_classifiers,
    workflows,
)
from ionloom.session import build_session
from ionloom.streaming import aggregates, runs, uploads

Job = Callable[..., DataFrame]

_MODULES = (
    workflows,
    spectra_workflows,
    acquisitions,
    quantification,
    sparse_matrices,
    proteins,
    fragments,
    peakgroups,
    alignment,
    training,
    tree_classifiers,
    classifiers,
    extraction,
    subscores,
    library,
    ingest,
    spectra,
    reports,
    incremental,
    runs,
    aggregates,
    uploads,
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is a public function in a job module whose first parameter is `spark`."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:1] == ["spark"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    result_dir = options.pop("result")
    job_kwargs = _group_settings(job, options)

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("ionloom").setLevel(logging.INFO)
    result_df = job(build_session(), **job_kwargs)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ionloom", description="Quantify DIA proteomics experiments on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=docstring,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter, type_hints[parameter.name])
        subparser.add_argument(
            "--result",
            help="new folder for the returned table as Parquet; by default it is shown",
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: object
) -> None:
    """Add a job parameter: paths as positional arguments, the rest as options. Unsupported types are skipped."""
    name, default = parameter.name, parameter.default
    flag = f"--{name.replace('_', '-')}"
    if name == "data":
        parser.add_argument(
            name,
            type=lambda text: text.split(","),
            help="experiment folders, separated by commas",
        )
    elif parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(name)
    elif dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            option = f"{flag}.{field.replace('_', '-')}"
            parser.add_argument(
                option,
                type=type(value),
                default=value,
                metavar="X",
                help="default: %(default)s",
            )
    elif arg_type := next(
        (t for t in (type_hint, *typing.get_args(type_hint)) if t in (int, float, str)),
        None,
    ):
        nargs = "+" if typing.get_origin(type_hint) is Sequence else None
        if default is parameter.empty:
            parser.add_argument(flag, type=arg_type, nargs=nargs, required=True)
        else:
            parser.add_argument(
                flag,
                type=arg_type,
                nargs=nargs,
                default=default,
                help="default: %(default)s",
            )


def _group_settings(job: Job, options: dict[str, object]) -> dict[str, object]:
    """Build the job's keyword arguments, grouping dotted options like `cutoffs.fragment` into settings objects."""
    job_kwargs = {name: value for name, value in options.items() if "." not in name}
    for name, parameter in inspect.signature(job).parameters.items():
        if dataclasses.is_dataclass(parameter.default):
            fields = {
                field: options[f"{name}.{field}"]
                for field in dataclasses.asdict(parameter.default)
            }
            job_kwargs[name] = dataclasses.replace(parameter.default, **fields)
    return job_kwargs
