"""Command-line interface: ``python -m feltlake <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from feltlake import analytics, audit, jobs, maintenance, models, streaming
from feltlake.defaults import BATCH_SIZE
from feltlake.jobs import etl
from feltlake.schemas import Table
from feltlake.session import build_session
from feltlake.sources.lake import register_views
from feltlake.sources.warehouse import Warehouse

_JOB_MODULES = [
    importlib.import_module(module_info.name)
    for package in (jobs, audit, maintenance, streaming, analytics, models)
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
]

Command = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Command]:
    """Find the public functions in ``modules`` whose required parameters are (spark, data_dir)."""

    def is_job(function: Command) -> bool:
        parameters = inspect.signature(function).parameters.values()
        return [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "data_dir",
        ]

    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and is_job(function)
    }


JOBS = discover_jobs(*_JOB_MODULES)

# Converters for option strings, keyed by the parameter's type annotation.
_CONVERTERS = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "Sequence[str]": lambda text: text.split(","),
    "Mapping[str, str]": json.loads,
}
# Help text for arguments shared across jobs.
_ARGUMENT_HELP = {
    "data_dir": "the folder of tables to read",
    "output_dir": "where to write; data_dir itself to change it, by default a scratch folder",
    "root": "the landing folder, as a tree or a pack; by default history_files in data_dir",
    "lakes": "the lakes to take, separated by commas; by default all",
    "since": "take only files written after this time, which is UTC unless it has an offset",
    "until": "leave the files written after this time for a later run",
    "now": "the time to record; by default the present",
    "run_id": "the id to log the run under; by default a new one",
    "every": "keep looking for new input at an interval such as '1 minute'",
}


def run(
    spark: SparkSession,
    config: str,
    since: datetime | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Run the scheduled ETL once, in place, using a TOML config file."""
    return etl.run_scheduled(spark, etl.EtlConfig.from_file(config), since, batch_size)


def sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL query against the warehouse tables, including those published by jobs."""
    module_attrs = (value for module in _JOB_MODULES for value in vars(module).values())
    register_views(
        Warehouse(spark, data_dir), (t for t in module_attrs if isinstance(t, Table))
    )
    return spark.sql(query)


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Command] | None = None
) -> None:
    """Parse ``argv`` and run a command from ``offered`` (default: the hand history commands)."""
    options = vars(
        _build_parser(offered or {"run": run, "sql": sql, **JOBS}).parse_args(argv)
    )
    command = options.pop("command")
    save_path = options.pop("save")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("feltlake").setLevel(logging.INFO)
    result = command(build_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(n_rows, truncate=60)


def _build_parser(offered: Mapping[str, Command]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its signature and docstring."""
    parser = argparse.ArgumentParser(prog="feltlake", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, function in offered.items():
        description = re.sub(r":\w+:(?=`)|`", "", inspect.getdoc(function))
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result there as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=40, help="rows to print"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    converter = _CONVERTERS[parameter.annotation.removesuffix(" | None")]
    if parameter.default is parameter.empty:
        parser.add_argument(name, type=converter, help=_ARGUMENT_HELP.get(name))
        return
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=converter,
        default=parameter.default,
        help=_ARGUMENT_HELP.get(name, "default: %(default)s"),
    )
