"""The command line: ``python -m fareguard JOB DATA_DIR [--output-dir DIR] [the job's own options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
import typing
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from types import ModuleType

from fareguard import plans, streaming
from fareguard.session import build_session
from fareguard.sources.output import Output
from fareguard.sources.tables import QUARANTINE_DIR_CONF


def discover_jobs() -> dict[str, Callable]:
    """Return all jobs defined in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``module`` that take ``(spark, data_dir)`` first, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using its docstring as help and its parameters as options."""
    parser = argparse.ArgumentParser(
        prog="fareguard", description="Run one job over a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output-dir", help="where to write; without it, the first rows are shown"
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "output_dir":
                _add_option(subparser, parameter, type_hints[parameter.name])
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    """Run the job named on the command line. Jobs that don't write their own output are saved as table ``result``."""
    jobs = jobs or discover_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    spark = build_session()
    if options["output_dir"] and not spark.conf.get(QUARANTINE_DIR_CONF, None):
        spark.conf.set(QUARANTINE_DIR_CONF, f"{options['output_dir']}/unreadable_rows")
    result_dir = (
        None
        if "output_dir" in inspect.signature(job).parameters
        else options.pop("output_dir")
    )
    result = job(spark, **options)
    if result is not None:
        (
            Output(spark, result_dir).write("result", result) if result_dir else result
        ).show(truncate=40)


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: type
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    arg_type = next(iter(typing.get_args(type_hint)), type_hint)
    nargs = "+" if typing.get_origin(type_hint) is Sequence else None
    if default is parameter.empty:
        parser.add_argument(flag, type=arg_type, nargs=nargs, required=True)
    elif arg_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif is_dataclass(default):
        help_text = f"a JSON object with changes to {default}"
        parser.add_argument(
            flag,
            type=lambda s: replace(default, **json.loads(s)),
            default=default,
            help=help_text,
        )
    elif arg_type in (int, float, str):
        parser.add_argument(
            flag,
            type=arg_type,
            nargs=nargs,
            default=default,
            help="default: %(default)s",
        )
