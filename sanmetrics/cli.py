"""Command-line interface with one subcommand per job, plus ``query`` for named queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from sanmetrics import commands
from sanmetrics.queries.catalog import named_queries, public_functions
from sanmetrics.session import build_session
from sanmetrics.sources.database import ReportingTable
from sanmetrics.sources.dataset import SCHEMAS, Dataset
from sanmetrics.sources.landing import Landing
from sanmetrics.sources.warehouse import Warehouse
from sanmetrics.streaming.runner import Schedule, await_all


def moment(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def minutes(text: str) -> timedelta:
    """Parse a number of minutes into a timedelta."""
    return timedelta(minutes=float(text))


OPTIONS = {
    "warehouse": {"help": "root folder of the stored tables"},
    "data": {"help": "folder with the input tables, as <name>.parquet"},
    "landing": {"help": "folder tree in which the exports land"},
    "files_per_batch": {
        "type": int,
        "help": "most input files in one batch of a stream",
    },
    "archive_folder": {"help": "move consumed files here; without it, they stay"},
    "every": {
        "type": minutes,
        "help": "keep running, with a batch every so many minutes",
    },
    "complete_until": {
        "type": moment,
        "help": "close what is due by this time, in UTC",
    },
    "settings": {
        "help": "metric settings in Parquet; without them the allow-list is off"
    },
    "as_of": {"type": moment, "help": "the current time, in UTC"},
    "days": {"type": date.fromisoformat, "nargs": "+", "help": "the days to work on"},
    "device_type": {"help": "such as array or switch"},
    "table": {"choices": commands.IMPORTABLE},
    "load": {"help": "name of this load; repeating it adds nothing"},
    "require_single_day": {
        "action": "store_true",
        "help": "refuse a buffer of several dates",
    },
    "delete": {"action": "store_true", "help": "really drop the rows"},
    "no_pack": {
        "action": "store_true",
        "help": "only append; pack-buffer writes the maps",
    },
    "replace_days": {
        "action": "store_true",
        "help": "delete day records that these supersede",
    },
    "url": {"help": "JDBC URL"},
    "target": {"help": "name of the database table"},
    "properties": {"type": Path, "help": "JSON file with the connection's properties"},
    "job": {"help": "name of a folder under <warehouse>/rejects"},
    "output": {
        "help": "new folder for the result in Parquet; without it, some rows are shown"
    },
}

# Extra options added for each job parameter. ``schedule`` has no option of its own.
DEPENDENT_OPTIONS = {
    "data": ("files_per_batch",),
    "landing": ("files_per_batch", "archive_folder"),
    "target": ("url", "properties"),
    "schedule": ("every", "complete_until"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("sanmetrics").setLevel(logging.INFO)
    args.run(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("sanmetrics")
    subcommands = parser.add_subparsers(metavar="command", required=True)
    subcommands.add_parser("list", help="List the named queries.").set_defaults(
        run=_list_queries
    )

    query_parser = subcommands.add_parser(
        "query", help="Run a named query over a dataset."
    )
    query_parser.add_argument("name", choices=named_queries(), metavar="name")
    for name in ("data", "as_of", "output"):
        _add_option(query_parser, name, required=name == "data")
    query_parser.set_defaults(run=_run_query)

    for name, function in public_functions(commands).items():
        summary = _summary(function)
        job_parser = subcommands.add_parser(
            name.replace("_", "-"), help=summary, description=summary
        )
        parameters = inspect.signature(function).parameters
        for parameter in parameters.values():
            if parameter.name in OPTIONS:
                is_required = (
                    parameter.default is parameter.empty and parameter.name != "as_of"
                )
                _add_option(job_parser, parameter.name, required=is_required)
        for option in dict.fromkeys(
            opt for param in parameters for opt in DEPENDENT_OPTIONS.get(param, ())
        ):
            _add_option(job_parser, option, required=False)
        job_parser.set_defaults(run=_run_job, function=function)
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, required: bool) -> None:
    parser.add_argument(
        f"--{name.replace('_', '-')}", required=required, **OPTIONS[name]
    )


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _list_queries(_args: argparse.Namespace) -> None:
    for name, function in named_queries().items():
        print(f"{name}: {_summary(function)}")


def _run_query(args: argparse.Namespace) -> None:
    query = named_queries()[args.name]
    use_as_of = args.as_of and "as_of" in inspect.signature(query).parameters
    result = query(
        build_session(), args.data, **({"as_of": args.as_of} if use_as_of else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _run_job(args: argparse.Namespace) -> None:
    spark = build_session()
    parameters = inspect.signature(args.function).parameters
    running = args.function(
        **{name: _resolve_argument(name, args, spark) for name in parameters}
    )
    await_all(running or [])


def _resolve_argument(
    name: str, args: argparse.Namespace, spark: SparkSession
) -> object:
    options = {
        option: getattr(args, option) for option in DEPENDENT_OPTIONS.get(name, ())
    }
    match name, getattr(args, name, None):
        case "spark", _:
            return spark
        case "schedule", _:
            return Schedule(**options)
        case "target", str(table):
            if not args.url:
                raise SystemExit("--target needs --url")
            properties = (
                json.loads(args.properties.read_text()) if args.properties else {}
            )
            return ReportingTable(args.url, table, properties)
        case "as_of", None:
            return datetime.now(UTC).replace(tzinfo=None)
        case "warehouse", root:
            return Warehouse(spark, root)
        case "landing", folder:
            return Landing(spark, folder, **options)
        case "data", str(folder):
            return Dataset(spark, folder, **options)
        case "settings", str(path):
            return spark.read.schema(SCHEMAS["metric_settings"]).parquet(path)
        case _, value:
            return value
