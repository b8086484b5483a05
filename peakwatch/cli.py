"""Command-line interface: ``peakwatch <job> <data_dir> [options]``.

Options are generated from each job's keyword-only parameters, so the two always stay in sync.
"""

import argparse
import inspect
import json
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from peakwatch.catalog import COMMANDS
from peakwatch.sources.folders import Folder
from peakwatch.sources.outputs import write_csv, write_parquet


class _KeyValueAction(argparse.Action):
    """Collect ``name=value`` pairs into a dict, parsing values as JSON with a string fallback."""

    def __call__(self, parser, namespace, pairs, option_string=None):
        values = {}
        for pair in pairs:
            name, separator, raw_value = pair.partition("=")
            if not separator:
                parser.error(f"{option_string} takes name=value, got {pair!r}")
            try:
                values[name] = json.loads(raw_value)
            except json.JSONDecodeError:
                values[name] = raw_value
        setattr(namespace, self.dest, values)


def _get_argument_options(annotation: object) -> dict[str, object]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin in (types.UnionType, typing.Union):
        return _get_argument_options(type_args[0])
    if origin is Sequence:
        return {"nargs": "+", "type": type_args[0]}
    if origin is Mapping:
        return {"nargs": "+", "action": _KeyValueAction, "metavar": "NAME=VALUE"}
    if origin is Callable:
        return {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": datetime.fromisoformat if annotation is datetime else annotation}


def build_parser(jobs: Mapping[str, Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="peakwatch", description="Run a Peakwatch job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "data_dir", help="folder that holds the tables as <name>.parquet"
        )
        command.add_argument(
            "--result", help="write the result here instead of showing its start"
        )
        command.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                optional = {
                    "default": parameter.default,
                    "help": "default: %(default)s",
                }
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **(
                        {"required": True}
                        if parameter.default is parameter.empty
                        else optional
                    ),
                    **_get_argument_options(parameter.annotation),
                )
    return parser


def _output_result(df: DataFrame, path: str | None, file_format: str) -> None:
    if path is None:
        df.show(truncate=40)
    elif file_format == "csv":
        write_csv(df, path)
    else:
        write_parquet(df, path)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = COMMANDS
) -> None:
    """Run one job. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, data_dir, path, file_format = map(
        options.pop, ("job", "data_dir", "result", "format")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("peakwatch").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName(f"peakwatch {name}")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if path is not None and Folder(spark, path).exists():
        raise SystemExit(f"{path} exists already; --result must name a new folder")
    _output_result(jobs[name](spark, data_dir, **options), path, file_format)
