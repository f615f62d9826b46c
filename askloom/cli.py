"""Command-line interface. Each job is a subcommand whose options are derived from its parameters."""

from __future__ import annotations

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame

from askloom.session import build_session
from askloom.sinks.tables import write_table

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    "pulls.refresh",
    "catalog.jobs",
    "questionnaires.jobs",
    "responses.jobs",
    "pulls.jobs",
    "quality.jobs",
    "reports.jobs",
    "tracker.jobs",
    "streams.jobs",
    "questionnaires.steps",
    "responses.steps",
)
_ARGUMENT_CONVERTERS = {
    int: int,
    float: float,
    Mapping[str, Sequence[str]] | None: json.loads,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime
    | None: lambda text: None if text == "none" else datetime.fromisoformat(text),
}


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules, keyed by name."""
    modules = [import_module(f"askloom.plans.{name}") for name in _JOB_MODULES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="askloom", description="Turn raw survey downloads into analysis tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.add_argument("--data", required=True, help="folder of raw downloads")
        subparser.add_argument("--output", required=True, help="folder to write to")
        type_hints = typing.get_type_hints(job)
        for param in inspect.signature(job).parameters.values():
            if param.name not in ("spark", "data_dir", "output_dir"):
                flag = "--" + param.name.replace("_", "-")
                converter = _ARGUMENT_CONVERTERS.get(type_hints[param.name], str)
                subparser.add_argument(
                    flag,
                    type=converter,
                    default=param.default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the job named in `argv` and show the first rows of its result.

    `jobs` defaults to all survey jobs. If the job does not write its own tables, its result is
    written to `<output>/<job>`.
    """
    jobs = jobs or discover_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    name, data_dir, output_dir = (options.pop(key) for key in ("job", "data", "output"))
    job, spark = jobs[name], build_session()
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, data_dir, output_dir, **options)
    else:
        result = write_table(job(spark, data_dir, **options), f"{output_dir}/{name}")
    result.show()
