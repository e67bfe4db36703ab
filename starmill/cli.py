"""Run any job from the command line."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill import jobs
from starmill.plans.warehouse.schema import Warehouse
from starmill.session import get_spark_session
from starmill.sources.scratch import temporary_scratch
from starmill.streaming.base import MAX_BATCH_BYTES
from starmill.streaming.changes import OrderStates, StoreProgress
from starmill.streaming.orders import (
    DailyChannelRevenue,
    FactStream,
    QualityMonitor,
    RegionRevenue,
)
from starmill.vocabulary import Period

_STREAMS = {
    stream.output.name: stream
    for stream in (
        FactStream,
        DailyChannelRevenue,
        RegionRevenue,
        QualityMonitor,
        OrderStates,
        StoreProgress,
    )
}

# Options passed through to the job unchanged.
_PASSTHROUGH_OPTIONS = ("target", "orders", "figures", "single_line")


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "source", help="folder of staging tables; reports also accept a built warehouse"
    )
    common.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine rather than on the submitted cluster",
    )
    common.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )

    parser = argparse.ArgumentParser(prog="starmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        job_doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, parents=[common], help=job_doc.splitlines()[0], description=job_doc
        )
        command.add_argument(
            "--output", help="new folder in which to save the whole result as Parquet"
        )
        command.set_defaults(run=_run_job)
        job_params = inspect.signature(job).parameters
        if "target" in job_params:
            command.add_argument(
                "--target",
                help="folder of the stored tables; a scratch folder by default",
            )
        if "orders" in job_params:
            command.add_argument(
                "--orders",
                help="folder of screened orders to read in place of the source's",
            )
        if "figures" in job_params:
            command.add_argument(
                "--figures",
                type=json.loads,
                help='such as {"row_count": {"stg_order": 1000}}',
            )
        if "line_end" in job_params:
            command.add_argument(
                "--crlf",
                action="store_true",
                help="the files end their lines the Windows way",
            )
            command.add_argument(
                "--single-line",
                action="store_true",
                help="no value has a line break: split files",
            )
        if "period" in job_params:
            command.add_argument(
                "--period",
                nargs=3,
                type=date.fromisoformat,
                metavar=("FIRST_DAY", "LAST_ORDER_DAY", "AS_OF"),
            )

    watch = subparsers.add_parser(
        "watch",
        parents=[common],
        help="Keep a table current from files landing in a folder.",
    )
    watch.add_argument("--table", required=True, choices=_STREAMS)
    watch.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    watch.add_argument(
        "--target", required=True, help="folder of the table and its checkpoint"
    )
    watch.add_argument(
        "--every",
        help='keep running, with a batch every "1 minute" or so; else stop once caught up',
    )
    watch.add_argument(
        "--max-batch-bytes",
        type=int,
        default=MAX_BATCH_BYTES,
        help="size of one batch of a backlog",
    )
    watch.set_defaults(run=_run_stream)

    sql = subparsers.add_parser(
        "sql",
        parents=[common],
        help="Run a Spark SQL query on a built warehouse's tables.",
    )
    sql.add_argument("query")
    sql.set_defaults(run=_run_sql)
    return parser


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    Warehouse(spark, args.source).create_views()
    return spark.sql(args.query)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    stream = _STREAMS[args.table](spark, args.source, args.target, args.max_batch_bytes)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    stream.start(args.landing, **trigger).awaitTermination()
    return stream.result()


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = {
        name: value
        for name, value in vars(args).items()
        if name in _PASSTHROUGH_OPTIONS and value is not None
    }
    if getattr(args, "crlf", False):
        options["line_end"] = "\r\n"
    if getattr(args, "period", None):
        options["period"] = Period(*args.period)
    result = getattr(jobs, args.job)(spark, args.source, **options)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = get_spark_session(args.local_cores)
    with temporary_scratch():
        args.run(spark, args).show(args.show, truncate=60)
