"""Job-market and technology-trend analytics on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from skilltide.lake import AS_OF_SETTING, DEFAULT_AS_OF, DataFolder, Lake
from skilltide.operators.filters import truth
from skilltide.plans.catalog import SOURCES
from skilltide.plans.refresh import (
    LAYERS,
    WAREHOUSE_JOB,
    RefreshIncomplete,
    Scope,
    refresh,
    get_table_row_counts,
)
from skilltide.plans.run_log import get_unfinished_jobs
from skilltide.registry import get_entry_points
from skilltide.session import build_session
from skilltide.streaming.jobs import BOARD_STREAM, REMOTE_STREAM, TRENDS_STREAM

STREAMS = {"trends": TRENDS_STREAM, "remote": REMOTE_STREAM, "board": BOARD_STREAM}
DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skilltide").setLevel(logging.INFO)
    try:
        return arguments.command(arguments)
    except (ValueError, FileNotFoundError) as exc:
        logging.error("%s", exc)
        return 2
    except RefreshIncomplete as exc:
        logging.error("%s", exc)
        return 1


def parse_options(query: Callable, pairs: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` pairs into keyword arguments using the query's type hints; filters remain strings."""
    signature, options = inspect.signature(query), {}
    converters = {
        int: int,
        bool: truth,
        Sequence[str]: lambda value: value.split(",") if value else [],
    }
    for pair in pairs:
        name, separator, raw_value = pair.partition("=")
        if not separator:
            raise ValueError(f"Options are written name=value, not {pair!r}")
        param_type = (
            signature.parameters[name].annotation
            if name in signature.parameters
            else str
        )
        options[name] = converters.get(param_type, str)(raw_value)
    try:
        signature.bind("spark", "data_dir", **options)
    except TypeError as exc:
        raise ValueError(f"{query.__name__}: {exc}") from None
    return options


def _list(_: argparse.Namespace) -> int:
    for name, query in get_entry_points().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _run(arguments: argparse.Namespace) -> int:
    query = get_entry_points().get(arguments.query)
    if query is None:
        raise ValueError(
            f"There is no query {arguments.query!r}; the command 'list' shows them"
        )
    options = parse_options(query, arguments.options)
    result = query(_get_spark_session(arguments), arguments.data, **options)
    if arguments.output:
        result.write.format(arguments.format).save(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)
    return 0


def _refresh(arguments: argparse.Namespace) -> int:
    spark = _get_spark_session(arguments)
    lake = Lake(spark, arguments.lake)
    retry_jobs = (
        {*get_unfinished_jobs(lake), WAREHOUSE_JOB} if arguments.retry else None
    )
    scope = Scope(
        arguments.skip_layer, arguments.only_layer, arguments.skip_source, retry_jobs
    )
    refresh(DataFolder(spark, arguments.input), lake, scope)
    get_table_row_counts(lake).orderBy("layer", "table_name").show(
        DISPLAY_ROWS, truncate=False
    )
    return 0


def _stream(arguments: argparse.Namespace) -> int:
    spark = _get_spark_session(arguments)
    data = DataFolder(spark, arguments.input)
    lake = Lake(spark, arguments.lake)
    STREAMS[arguments.stream].start(
        data, lake, every=arguments.every
    ).awaitTermination()
    return 0


def _get_spark_session(arguments: argparse.Namespace) -> SparkSession:
    spark = build_session(
        arguments.master, {AS_OF_SETTING: arguments.as_of} if arguments.as_of else None
    )
    spark.sparkContext.setLogLevel(arguments.spark_log_level)
    return spark


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skilltide", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--as-of", help=f"ISO time that counts as now (default {DEFAULT_AS_OF})"
    )
    parser.add_argument(
        "--spark-log-level", default="ERROR", choices=["INFO", "WARN", "ERROR"]
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="show all queries").set_defaults(command=_list)

    run_parser = subparsers.add_parser("run", help="run one job or report")
    run_parser.add_argument("query")
    run_parser.add_argument("data", help="an input folder or a lake")
    run_parser.add_argument(
        "options", nargs="*", metavar="name=value", help="parameters and filters"
    )
    run_parser.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing it",
    )
    run_parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    run_parser.add_argument(
        "--rows", type=int, default=DISPLAY_ROWS, help="how many rows to show"
    )
    run_parser.set_defaults(command=_run)

    refresh_parser = subparsers.add_parser(
        "refresh", help="run bronze, silver and gold; exits with 1 if a job fails"
    )
    refresh_parser.add_argument("input")
    refresh_parser.add_argument("lake")
    refresh_parser.add_argument(
        "--skip-layer", action="append", default=[], choices=LAYERS
    )
    refresh_parser.add_argument("--only-layer", choices=LAYERS)
    refresh_parser.add_argument(
        "--skip-source", action="append", default=[], choices=SOURCES
    )
    refresh_parser.add_argument(
        "--retry",
        action="store_true",
        help="run only the jobs that failed or were cut off, then gold",
    )
    refresh_parser.set_defaults(command=_refresh)

    stream_parser = subparsers.add_parser(
        "stream", help="keep a table current while input files arrive"
    )
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument("input")
    stream_parser.add_argument("lake")
    stream_parser.add_argument(
        "--every",
        help='keep running, such as "10 minutes"; by default catch up and stop',
    )
    stream_parser.set_defaults(command=_stream)
    return parser
