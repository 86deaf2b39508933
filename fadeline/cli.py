"""Command-line interface. Each command or query is a function whose signature defines its CLI."""

import argparse
import inspect
import sys
import typing
from collections.abc import Callable, Sequence
from types import UnionType

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame

from fadeline import commands
from fadeline.errors import FadelineError
from fadeline.queries import (
    evaluation,
    exploration,
    feed,
    field,
    inspection,
    labelling,
    modelling,
    regressors,
    stages,
    uploads,
)
from fadeline.session import build_session

_MODULES = (
    commands,
    stages,
    inspection,
    exploration,
    labelling,
    modelling,
    evaluation,
    regressors,
    uploads,
    field,
    feed,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, then print the first rows of its result or save the result as Parquet."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    if options.get("output", "") is None:
        print(
            "fadeline: without --output, stored tables and models are not kept",
            file=sys.stderr,
        )
    try:
        result_df = job(build_session(settings=spark_conf), **options)
        if save_path:
            result_df.write.parquet(save_path)
        else:
            result_df.show(num_rows, truncate=False)
    except (FadelineError, SparkRuntimeException) as error:
        print(f"fadeline: {error}", file=sys.stderr)
        return 1
    return 0


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all commands and queries, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fadeline", description="Battery life analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in jobs().items():
        summary = inspect.getdoc(job).splitlines()[0]
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=summary), job
        )
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            kwargs = _argument_options(parameter.annotation)
            kwargs.update(default=parameter.default, help="default: %(default)s")
            parser.add_argument(flag, **kwargs)
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )
    parser.add_argument(
        "--conf",
        metavar="NAME=VALUE",
        action="append",
        default=[],
        help="a Spark setting",
    )
    parser.set_defaults(job=job)


def _argument_options(annotation: type) -> dict[str, typing.Any]:
    if isinstance(annotation, UnionType):
        return _argument_options(typing.get_args(annotation)[0])
    if typing.get_origin(annotation) is list:
        return {"nargs": "+"}
    return {"action": "store_true"} if annotation is bool else {"type": annotation}
