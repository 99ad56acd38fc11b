"""Command-line interface: ``python -m reelfactor JOB --data DIR --store DIR [options]``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from time import sleep
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

import reelfactor
from reelfactor.jobs import STREAM_JOBS, StreamJob, batch_jobs
from reelfactor.session import build_session
from reelfactor.sources.documents import read_inbox
from reelfactor.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if args.job in STREAM_JOBS:
        result_df = _run_stream(spark, STREAM_JOBS[args.job], args)
    else:
        job = batch_jobs()[args.job]
        result_df = job(spark, args.data, args.store, **_chosen_options(job, args))
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


def build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--data", required=True, help="folder of input tables; never written to"
    )
    common.add_argument(
        "--store", required=True, help="folder for everything that jobs write"
    )
    common.add_argument(
        "--result", help="new folder for the job's result; shown if not given"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser = ArgumentParser(prog="reelfactor", description=reelfactor.__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)

    def add_command(name: str, job: Callable) -> ArgumentParser:
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0]
        return subparsers.add_parser(
            name, parents=[common], help=summary, description=docstring
        )

    for name, job in batch_jobs().items():
        _add_options(add_command(name, job), job)
    for name, (table, job) in STREAM_JOBS.items():
        command = add_command(name, job)
        command.add_argument(
            "--inbox", required=True, help=f"folder where {table} files arrive"
        )
        command.add_argument(
            "--format", default="parquet", help="format of the arriving files"
        )
        command.add_argument(
            "--every", type=float, help="keep running, pausing this many seconds"
        )
    return parser


def _run_stream(spark: SparkSession, job: StreamJob, args: Namespace) -> DataFrame:
    while True:
        stream_df = read_inbox(spark, args.inbox, job.table, args.format)
        result_df = job.run(Store(spark, args.data, args.store), stream_df)
        if args.every is None:
            return result_df
        sleep(args.every)


def _option_defaults(job: Callable) -> dict[str, Any]:
    params = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in params
        if param.kind is param.KEYWORD_ONLY
    }


def _add_options(parser: ArgumentParser, job: Callable) -> None:
    """Add a flag for each keyword-only parameter, expanding dataclasses to one flag per field."""
    for name, default in _option_defaults(job).items():
        if is_dataclass(default):
            group = parser.add_argument_group(name, inspect.getdoc(default))
            for field, type_hint in get_type_hints(type(default)).items():
                _add_flag(group, field, type_hint, getattr(default, field))
        else:
            _add_flag(parser, name, get_type_hints(job)[name], default)


def _add_flag(parser: ArgumentParser, name: str, type_hint: type, default: Any) -> None:
    if type_hint is bool:
        type_kwargs = {"action": BooleanOptionalAction}
    else:
        is_seq = get_origin(type_hint) is Sequence
        type_kwargs = {
            "type": (*get_args(type_hint), type_hint)[0],
            "nargs": "+" if is_seq else None,
        }
    if default is inspect.Parameter.empty:
        default_kwargs = {"required": True}
    else:
        default_kwargs = {"default": default, "help": f"default: {default}"}
    parser.add_argument(f"--{name.replace('_', '-')}", **type_kwargs, **default_kwargs)


def _chosen_options(job: Callable, args: Namespace) -> dict[str, Any]:
    arg_values = vars(args)
    return {
        name: (
            replace(
                default,
                **{field.name: arg_values[field.name] for field in fields(default)},
            )
            if is_dataclass(default)
            else arg_values[name]
        )
        for name, default in _option_defaults(job).items()
    }
