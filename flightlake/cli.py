"""Command-line interface: ``python -m flightlake JOB --data-dir DIR [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from flightlake import plans, streaming
from flightlake.session import build_session

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return jobs by name: the public functions in ``plans`` and ``streaming`` that take ``(spark, data_dir)``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(function).parameters)[:2]
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and leading_params == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="flightlake", description="Run a flight-delay data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_type_converter(type_hints[parameter.name]),
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
            )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flightlake").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_type_converter(type_hint: type) -> Callable[[str], object]:
    base_type = next(iter(typing.get_args(type_hint)), type_hint)
    return {date: date.fromisoformat, datetime: _instant}.get(base_type, base_type)
