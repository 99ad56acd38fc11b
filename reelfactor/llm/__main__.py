"""Command-line interface: ``python -m reelfactor.llm REPORT --data DIR [--result DIR]``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelfactor.llm import queries
from reelfactor.session import build_session

_REPORTS = (
    queries.page_texts,
    queries.warc_round_trip,
    queries.quality_report,
    queries.document_fingerprints,
    queries.near_duplicates,
    queries.secret_spans,
    queries.mixing_schedule,
    queries.token_counts,
    queries.piece_round_trip,
    queries.stored_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="reelfactor.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(metavar="REPORT", required=True)
    for report in _REPORTS:
        docstring = inspect.getdoc(report)
        command = subparsers.add_parser(
            report.__name__, help=docstring.replace("%", "%%")
        )
        command.set_defaults(report=report)
        command.add_argument("--data", required=True, help="folder of input tables")
        command.add_argument(
            "--result", help="new folder for the report; shown if not given"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        for param in list(inspect.signature(report).parameters.values())[2:]:
            flag = f"--{param.name.replace('_', '-')}"
            default = param.default
            command.add_argument(flag, type=type(default or ""), default=default)

    options = vars(parser.parse_args(argv))
    report, data_dir, output_dir, master = map(
        options.pop, ("report", "data", "result", "master")
    )
    df = report(
        SparkSession.getActiveSession() or build_session(master), data_dir, **options
    )
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()


if __name__ == "__main__":
    main()
