"""Command-line interface for the jobs in ``metricmill.commands`` and the built-in queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from metricmill.catalog import get_builtin_queries
from metricmill.commands import COMMANDS, STREAMS
from metricmill.operators.bands import BandRule
from metricmill.periods import Period
from metricmill.plans.models.scoring import MODEL_SPECS
from metricmill.session import build_session

PREVIEW_ROWS = 60


def period(text: str) -> Period:
    """Parse a date range such as ``2023-03-02..2023-03-08``."""
    first, last = text.split("..")
    return Period(date.fromisoformat(first), date.fromisoformat(last))


def pair(text: str) -> tuple[int, int]:
    """Parse ``1,2`` as the control and treatment groups."""
    control, treatment = text.split(",")
    return int(control), int(treatment)


def rule(text: str) -> BandRule:
    """Parse ``5,4`` as an alert band's width and history length."""
    width, history = text.split(",")
    return BandRule(float(width), int(history))


def parameter(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


_PERIOD = {"type": period, "metavar": "FIRST..LAST"}
_PAIR = {"type": pair, "metavar": "CONTROL,TREATMENT"}

# argparse settings for each command parameter. Those in POSITIONAL are passed without a flag.
POSITIONAL = {"job", "text"}
OPTIONS: dict[str, dict[str, Any]] = {
    "job": {"choices": list(STREAMS)},
    "text": {"help": "the SQL statement"},
    "data_dir": {"metavar": "FOLDER", "help": "the folder that holds the input tables"},
    "database": {"help": "the catalog database that holds the input tables"},
    "jdbc_url": {"metavar": "URL", "help": "the database that holds both logs"},
    "store": {"help": "the folder of the date-arranged logs"},
    "feed_table": {"metavar": "TABLE", "help": "the feed log's name in the catalog"},
    "message_table": {
        "metavar": "TABLE",
        "help": "the message log's name in the catalog",
    },
    "location": {"help": "the folder for the tables' files"},
    "buckets": {
        "type": int,
        "help": "default: by the size of the logs and the cluster",
    },
    "models": {"help": "the folder of the stored models"},
    "model": {"choices": list(MODEL_SPECS)},
    "version": {"type": int, "help": "the models' version; default: the one in use"},
    "forest": {
        "action": "store_true",
        "help": "train random forests instead of linear models",
    },
    "reasons": {"type": int, "help": "how many reasons to give for each score"},
    "coverage": {"type": float, "help": "the share of hours that a range should hold"},
    "bands": {"type": int, "help": "into how many equal parts the scores are divided"},
    "mart": {"help": "the mart's folder"},
    "output": {"help": "the folder for the job's tables and outbox"},
    "register_as": {"metavar": "TABLE", "help": "also expose the mart in the catalog"},
    "run_date": {"type": date.fromisoformat, "help": "default: today in UTC"},
    "now": {"type": datetime.fromisoformat, "help": "UTC unless it has an offset"},
    "day": {"type": date.fromisoformat, "help": "the date to examine"},
    "monday": {"type": date.fromisoformat, "help": "the start of the week to examine"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the date that parts old rows from recent ones",
    },
    "nights": {**_PERIOD, "help": "the dates at whose start a forecast is made"},
    "horizon": {"type": int, "metavar": "HOURS", "help": "how far ahead to forecast"},
    "period": {**_PERIOD, "help": "UTC dates, both included"},
    "before": {**_PERIOD, "help": "the dates to compare the period with"},
    "arrived": {**_PERIOD, "help": "look only at rows that were loaded on these dates"},
    "pair": {**_PAIR, "help": "two values of exp_group"},
    "pairs": {**_PAIR, "nargs": "+", "help": "pairs of values of exp_group"},
    "rows_per_commit": {"type": int, "help": "how many log rows' work a stop may cost"},
    "sample_size": {"type": int, "help": "users drawn from each arm"},
    "losses": {
        "type": int,
        "nargs": "+",
        "metavar": "PERCENT",
        "help": "shares of likes to drop",
    },
    "replicates": {"type": int, "help": "how often to resample"},
    "seed": {"type": int, "help": "the same seed gives the same draws"},
    "rule": {
        "type": rule,
        "metavar": "WIDTH,HISTORY",
        "help": "the alert band; default: 5,4",
    },
    "dashboard_link": {"metavar": "URL", "help": "added to every alert"},
    "estimate_users": {
        "action": "store_true",
        "help": "count the slices' users with sketches",
    },
    "count_silence": {
        "action": "store_true",
        "help": "count empty quarter hours as zero",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every e.g. '1 minute'",
    },
    "backtest": {
        "action": "store_true",
        "help": "replay stored logs from start to end",
    },
    "bytes_per_batch": {
        "type": int,
        "help": "how much of the log files one batch takes",
    },
    "parameters": {"type": parameter, "nargs": "+", "metavar": "NAME=VALUE"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and query, deriving options from signatures."""
    parser = argparse.ArgumentParser(
        prog="metricmill", description="Product analytics on Spark."
    )
    commands = parser.add_subparsers(metavar="COMMAND", required=True)
    for job in COMMANDS:
        _configure_command_parser(
            commands.add_parser(job.__name__.replace("_", "-"), help=job.__doc__), job
        )

    query_parser = commands.add_parser(
        "query", help="Run a ready-made query; --help lists them."
    )
    queries = query_parser.add_subparsers(metavar="NAME", required=True)
    for name, function in get_builtin_queries().items():
        _configure_command_parser(
            queries.add_parser(name, help=function.__doc__.replace("%", "%%")), function
        )
    return parser


def _configure_command_parser(
    parser: argparse.ArgumentParser, command: Callable
) -> None:
    parser.description = command.__doc__
    _, *parameters = inspect.signature(command).parameters.values()
    for param in parameters:
        if param.name in POSITIONAL:
            parser.add_argument(param.name, **OPTIONS[param.name])
        else:
            parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                required=param.default is param.empty,
                default=argparse.SUPPRESS,
                **OPTIONS[param.name],
            )
    parser.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new folder"
    )
    parser.set_defaults(command=command)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and save its result or show the first rows in sorted order."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    destination = arguments.pop("save")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("metricmill").setLevel(logging.INFO)
    result = command(build_session(), **arguments)
    if destination:
        result.write.parquet(destination)
    else:
        result.orderBy(result.columns).show(PREVIEW_ROWS, truncate=60)
