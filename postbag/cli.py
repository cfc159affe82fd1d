"""Command-line interface: `python -m postbag COMMAND ...`.

Every plan is exposed as a command, along with `drain`, `export_table`, `load_table` and `retire`.
Each command's arguments are derived from its function signature.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postbag.jobs import replicas
from postbag.plans import all_plans
from postbag.session import start_session
from postbag.sources.database import CONNECTIONS, get_configured_database, write_table
from postbag.streaming import relay
from postbag.streaming.runner import Run, StopRequest

_HELP = {
    "folder": "the folder that holds the standard tables",
    "store": "where to keep results between runs; by default a new folder",
}


def drain(spark: SparkSession, source: str, ledger: str, run: Run) -> DataFrame:
    """Relay a directory of feed files into a ledger and report progress and remaining backlog."""
    return relay.drain(spark, source, ledger, run)


def export_table(
    spark: SparkSession, table: str, keys: str, path: str, ranges: int = CONNECTIONS
) -> DataFrame:
    """Export a database table to files, split by ranges of integer key columns (comma-separated)."""
    database = get_configured_database(spark)
    return replicas.export_table(spark, database, table, keys.split(","), ranges, path)


def load_table(
    spark: SparkSession,
    path: str,
    table: str,
    mode: str = "append",
    writers: int = CONNECTIONS,
) -> DataFrame:
    """Load Parquet files into a database table in append or overwrite mode."""
    df = spark.read.parquet(path)
    write_table(df, get_configured_database(spark), table, mode, writers)
    return df


def retire(spark: SparkSession, replica: str, key: str, keep: int = 2) -> DataFrame:
    """Retire all but the latest versions of a replica and list the paths that are safe to delete."""
    deletable_paths = replicas.retire_replica_versions(spark, replica, key, keep)
    return spark.createDataFrame(
        pa.table({"path": pa.array(deletable_paths, pa.string())})
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a plan or one of the commands defined in this module."""
    run_cli_command(
        "postbag",
        [*all_plans().values(), drain, export_table, load_table, retire],
        argv,
    )


def run_cli_command(
    program: str,
    commands: Sequence[Callable[..., DataFrame]],
    argv: Sequence[str] | None,
) -> None:
    """Run the command selected by `argv`, then write its result to `--output` or display it."""
    options = vars(_build_parser(program, commands).parse_args(argv))
    command = options.pop("command")
    output = options.pop("output")
    spark = start_session(
        dict(setting.split("=", 1) for setting in options.pop("conf"))
    )
    signal_context = nullcontext()
    if "checkpoint" in options:
        stop_request = StopRequest(options.pop("stop_file"))
        run_options = {
            name: options.pop(name)
            for name in ("checkpoint", "files_per_batch", "interval")
        }
        options["run"], signal_context = (
            Run(**run_options, stop=stop_request),
            stop_request.on_signals(),
        )
    with signal_context:
        result_df = command(spark, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def _build_parser(
    program: str, commands: Sequence[Callable[..., DataFrame]]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__, help=description, description=description
        )
        _add_arguments(subparser, command)
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., DataFrame]
) -> None:
    parser.set_defaults(command=command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        if name == "run":
            _add_run_arguments(parser)
        elif parameter.default is parameter.empty:
            parser.add_argument(name, help=_HELP.get(name))
        else:
            _add_option(parser, name, parameter.default)
    parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add an option whose type is inferred from its default. A tuple allows multiple values."""
    values = default if isinstance(default, tuple) else [default]
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        nargs="+" if isinstance(default, tuple) else None,
        type={datetime: _instant, int: int}.get(type(values[0]), str),
        help=_HELP.get(name, f"default: {', '.join(map(str, values))}"),
    )


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="where the stream keeps its progress"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch"
    )
    parser.add_argument(
        "--interval", help="keep running, with a batch every '10 seconds' or so"
    )
    parser.add_argument(
        "--stop-file", help="stop after the batch in flight once this file exists"
    )


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
