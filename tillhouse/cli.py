"""The command line: one subcommand per job. ``tillhouse --help`` lists them."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date

from tillhouse import commands
from tillhouse.named_queries import get_named_queries
from tillhouse.plans.erasure import FollowedOrdersError
from tillhouse.quality.checks import QualityGateError
from tillhouse.quality.gates import FEED_THRESHOLDS, SILVER_THRESHOLDS, Limits
from tillhouse.rfm.scoring import DEFAULT_CUT_POINTS, METRICS
from tillhouse.session import create_session_builder
from tillhouse.sources.catalog import LAYERS, MissingTableError, SchemaChangeError
from tillhouse.sources.loads import LostProgressError
from tillhouse.sources.tables import NotAStreamError

# Failures whose message says all that an operator needs, without a stack trace.
EXPECTED_FAILURES = (
    QualityGateError,
    SchemaChangeError,
    MissingTableError,
    LostProgressError,
    NotAStreamError,
    FollowedOrdersError,
)
# An option that takes two values and may be repeated.
PAIR_OPTION_KWARGS = {"nargs": 2, "action": "append", "default": []}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if it failed a gate or refused a write, and 2 for wrong options."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "queries":
        print(commands.describe_queries())
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        options.run(
            create_session_builder(f"tillhouse {options.command}").getOrCreate(),
            options,
        )
    except commands.UsageError as error:
        parser.error(str(error))
    except EXPECTED_FAILURES as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """The parser of all subcommands. Each sets ``run`` to its function in ``commands``."""
    parser = ArgumentParser(
        prog="tillhouse", description="Multi-channel retail sales analytics on Spark."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )

    def add(
        run: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command = subcommands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for add_options in option_groups:
            add_options(command)
        return command

    refresh = add(
        commands.refresh,
        _catalog,
        _source,
        _feed_fields,
        _limits,
        _by_month,
        _as_of,
        _cut_points,
    )
    refresh.add_argument(
        "--landing",
        metavar="FOLDER",
        help="where JSON order files land; without it none are loaded",
    )
    refresh.add_argument(
        "--from",
        dest="first",
        choices=LAYERS,
        default="bronze",
        help="resume at this stage",
    )

    add(commands.bronze, _catalog, _source)
    add(commands.ingest, _catalog, _landing, _feed_fields, _every)
    add(commands.silver, _catalog, _limits, _by_month)
    add(commands.gold, _catalog, _as_of, _cut_points)

    check = add(commands.check, _catalog)
    check.add_argument(
        "subject",
        choices=("tables", "orders"),
        help="the copied tables or the loaded orders",
    )
    _limits(check, FEED_THRESHOLDS)

    add(commands.quarantine, _catalog, _landing, _with_path)

    merge = add(commands.merge_sales, _catalog, _source, _as_of)
    merge.add_argument(
        "load_id",
        help="the name of the delivery; one that was merged before is skipped",
    )

    close = add(commands.close_month, _catalog)
    close.add_argument(
        "month_ends",
        nargs="+",
        type=date.fromisoformat,
        metavar="MONTH_END",
        help="as YYYY-MM-DD",
    )

    repair = add(commands.repair_month, _catalog)
    repair.add_argument(
        "day", type=date.fromisoformat, help="any day of the month, as YYYY-MM-DD"
    )
    repair.add_argument(
        "--allow-negative",
        action="store_true",
        help="accept a month with negative amounts",
    )

    restate = add(commands.restate_items, _catalog, _output)
    restate.add_argument("snapshot", help="the new item table, as Parquet")

    erase = add(commands.erase_customers, _catalog, _output)
    erase.add_argument(
        "requests", help="a Parquet table with the customer_sk of each account"
    )

    add(commands.trace_files, _catalog, _landing, _output)

    follow = add(commands.follow_orders, _catalog, _as_of, _every)
    follow.add_argument("jobs", nargs="+", choices=commands.ORDER_STREAMS)
    add(commands.follow_sales, _catalog, _source, _every)
    add(commands.compact, _catalog)
    add(commands.tables, _catalog)

    query = add(commands.query, _source, _as_of, _output)
    _catalog(query, required=False)
    query.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="NAME",
        help="see: tillhouse queries",
    )
    query.add_argument(
        "--score-only", action="store_true", help="use the model stored in the catalog"
    )
    query.add_argument(
        "--set",
        metavar=("NAME", "VALUE"),
        help="a further setting, such as: count 20",
        **PAIR_OPTION_KWARGS,
    )

    subcommands.add_parser("queries", help="List the named queries.")
    return parser


def _catalog(command: ArgumentParser, required: bool = True) -> None:
    group = command.add_argument_group("target")
    group.add_argument(
        "--catalog",
        required=required,
        help="tables are named <catalog>_<layer>.<table>",
    )
    group.add_argument(
        "--root",
        metavar="FOLDER",
        help="where the catalog lies; by default in Spark's warehouse",
    )
    group.add_argument(
        "--format",
        choices=("parquet", "orc"),
        default="parquet",
        help="the format of new files",
    )


def _source(command: ArgumentParser) -> None:
    group = command.add_argument_group("source")
    place = group.add_mutually_exclusive_group()
    place.add_argument(
        "--source",
        metavar="FOLDER",
        help="a folder with <table>.parquet for each table",
    )
    place.add_argument(
        "--source-database", metavar="NAME", help="a database in Spark's catalog"
    )
    group.add_argument(
        "--source-table",
        metavar=("OURS", "THEIRS"),
        help="a table that has another name in that database, such as: item_dim item",
        **PAIR_OPTION_KWARGS,
    )


def _output(command: ArgumentParser) -> None:
    command.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result to this new folder, as Parquet",
    )
    command.add_argument(
        "--rows", type=int, default=20, help="otherwise show this many rows"
    )


def _landing(command: ArgumentParser) -> None:
    command.add_argument(
        "--landing", metavar="FOLDER", required=True, help="where JSON order files land"
    )


def _feed_fields(command: ArgumentParser) -> None:
    group = command.add_argument_group("columns of the loaded orders")
    group.add_argument(
        "--adopt-new-fields",
        action="store_true",
        help="first add columns for the feed's new fields",
    )
    group.add_argument(
        "--field",
        metavar=("NAME", "TYPE"),
        help="add a field, such as: fee double",
        **PAIR_OPTION_KWARGS,
    )
    _with_path(command)


def _with_path(command: ArgumentParser) -> None:
    command.add_argument(
        "--with-path",
        action="store_true",
        help="tell files of one name apart by their whole path",
    )


def _limits(command: ArgumentParser, defaults: Limits = SILVER_THRESHOLDS) -> None:
    group = command.add_argument_group("limits of the gate")
    for name, default in vars(defaults).items():
        flag = f"--{name.replace('_', '-')}"
        group.add_argument(
            flag,
            type=type(default),
            default=default,
            metavar="N",
            help=f"default {default}",
        )


def _cut_points(command: ArgumentParser) -> None:
    group = command.add_argument_group("cut points of the customer scores")
    for metric in METRICS:
        default = getattr(DEFAULT_CUT_POINTS, metric)
        group.add_argument(
            f"--{metric}",
            nargs=4,
            type=float,
            default=default,
            metavar="N",
            help=f"default {default}",
        )
    group.add_argument(
        "--fitted-cut-points",
        action="store_true",
        help="instead use those of rfm_fitted_segments",
    )


def _by_month(command: ArgumentParser) -> None:
    command.add_argument(
        "--by-month", action="store_true", help="divide the silver sales table by month"
    )


def _as_of(command: ArgumentParser) -> None:
    command.add_argument(
        "--as-of",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="the day that recency runs to",
    )


def _every(command: ArgumentParser) -> None:
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes', say",
    )
