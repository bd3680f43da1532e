"""Run a job by name from the command line. A job's keyword-only parameters become its flags."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from types import ModuleType, NoneType, UnionType
from typing import Any

from pyspark.sql import DataFrame

from firnline.plans import (
    countries,
    end_to_end,
    ingestion,
    loading,
    publishing,
    quality,
    series,
    stations,
    streams,
)
from firnline.session import build_session
from firnline.sources.database import Database
from firnline.sources.tables import write_output

_JOB_MODULES = (
    ingestion,
    loading,
    quality,
    publishing,
    end_to_end,
    series,
    countries,
    stations,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="firnline", description="Run a job over the tables of a data folder."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "data_dir", help="folder that holds the input tables, or a warehouse"
        )
        job_parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet instead of showing it",
        )
        type_hints = typing.get_type_hints(job)
        for option, default in (job.__kwdefaults__ or {}).items():
            job_parser.add_argument(
                f"--{option.replace('_', '-')}",
                default=default,
                **_argparse_kwargs(type_hints[option]),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("firnline").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        write_output(result_df, output_path)
    else:
        result_df.show(truncate=False)


def _argparse_kwargs(hint: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments for an option's type hint."""
    if typing.get_origin(hint) in (UnionType, typing.Union):
        (hint,) = set(typing.get_args(hint)) - {NoneType}
    if typing.get_origin(hint) is Sequence:
        return {"nargs": "+", "type": typing.get_args(hint)[0]}
    if typing.get_origin(hint) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if hint is bool:
        return {"action": "store_true"}
    if hint is Database:
        return {"type": _read_connection, "metavar": "JSON_FILE"}
    return (
        {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
        if hint is date
        else {"type": hint}
    )


def _read_connection(path: str) -> Database:
    """Read connection settings from a JSON file, which keeps credentials out of the process list."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))
