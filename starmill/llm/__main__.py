"""Run a corpus report from the command line."""

import argparse
import inspect
from collections.abc import Sequence

from starmill.llm.reports import REPORTS
from starmill.session import get_spark_session
from starmill.sources.scratch import temporary_scratch


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        command = subparsers.add_parser(report.__name__, help=inspect.getdoc(report))
        command.add_argument("source", help="folder of corpus tables")
        command.add_argument(
            "output", help="new folder in which to save the result as Parquet"
        )
        command.add_argument(
            "--local-cores",
            type=int,
            help="run on this machine rather than on the submitted cluster",
        )
        command.set_defaults(report=report)
    args = parser.parse_args(argv)
    with temporary_scratch():
        args.report(get_spark_session(args.local_cores), args.source).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
