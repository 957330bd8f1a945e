"""The command line: ``python -m rungwise COMMAND``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rungwise import jobs
from rungwise.plans.ingest.importer import FEEDS, run_import
from rungwise.plans.models.build import BUILD_INPUTS, TARGETS, build_target
from rungwise.plans.models.dashboard import STORED_TABLES, run_cycle
from rungwise.plans.models.export import export_overview
from rungwise.plans.models.refresh import refresh_overview, refresh_streaks
from rungwise.plans.models.standings import TOP_RANKS, WATCHED_PLAYER, build_overview
from rungwise.plans.models.views import open_warehouse
from rungwise.plans.upkeep.close_out import close_divisions
from rungwise.plans.upkeep.players import change_players
from rungwise.plans.upkeep.repair import fill_gaps
from rungwise.session import create_session
from rungwise.sources.tables import (
    copy_missing_tables,
    read_table,
    read_tables,
    stream_table,
)
from rungwise.sources.warehouse import Warehouse
from rungwise.streaming import games, loads, monitors, standings

# Each stream's function, the tables that it follows, and the static tables that it needs.
STREAMS = {
    "runs": (loads.follow_runs, ["import_runs"], []),
    "pages": (loads.follow_pages, ["standings_pages"], []),
    "archives": (loads.follow_archives, ["game_archives", "import_runs"], []),
    "live_standings": (
        standings.follow_live_standings,
        ["division_stats"],
        ["divisions"],
    ),
    "trophy_deltas": (
        standings.follow_trophy_deltas,
        ["division_stats"],
        ["divisions"],
    ),
    "sliding_form": (games.follow_form, ["games"], []),
    "live_sessions": (games.follow_sessions, ["games"], []),
    "current_streaks": (games.follow_streaks, ["games"], ["divisions"]),
    "poll_outages": (monitors.follow_outages, ["division_stats"], ["divisions"]),
    "run_pages": (monitors.follow_run_pages, ["import_runs", "standings_pages"], []),
}

# The stored table that a loading stream starts from.
_STREAM_TARGET_TABLES = {
    "runs": "divisions",
    "pages": "division_stats",
    "archives": "games",
}


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one job on a folder of tables or a warehouse, changing neither."""
    return getattr(jobs, options.job)(spark, options.data)


def _import(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the landed feeds into a warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    copy_missing_tables(warehouse, options.data, "openings")
    return run_import(warehouse, options.data)


def _cycle(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Import the landed feeds, refresh the models, and replace the export."""
    warehouse = Warehouse(spark, options.warehouse)
    copy_missing_tables(warehouse, options.data, *STORED_TABLES)
    return run_cycle(
        warehouse, *read_tables(spark, options.data, *FEEDS), options.target
    )


def _players(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Set a division's players of interest, or remove and add some."""
    warehouse = Warehouse(spark, options.warehouse)
    return change_players(
        warehouse, options.division, options.set, options.remove, options.add
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Query a warehouse's tables and models by name."""
    open_warehouse(spark, options.warehouse)
    return spark.sql(options.query)


def _repair(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fill the missed polls in a warehouse's standings."""
    warehouse = Warehouse(spark, options.warehouse)
    return fill_gaps(warehouse, warehouse.read("divisions"))


def _close(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Switch off a warehouse's ended divisions and record their final standings."""
    warehouse = Warehouse(spark, options.warehouse)
    return close_divisions(warehouse, warehouse.read("division_stats"))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Bring a warehouse's written overview and streaks up to date."""
    warehouse = Warehouse(spark, options.warehouse)
    refresh_overview(warehouse)
    return refresh_streaks(warehouse)


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild and test all models in a dev or prod target."""
    folders = dict.fromkeys(BUILD_INPUTS, options.data)
    folders["opening_lines"] = options.openings or options.data
    sources = {
        table: read_table(spark, folder, table) for table, folder in folders.items()
    }
    return build_target(sources, options.root, options.target)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the overview as CSV, and print the folder that holds it."""
    tables = read_tables(spark, options.data, "division_stats", "divisions")
    print(
        export_overview(
            build_overview(*tables, options.top, options.watch), options.target
        )
    )


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a stream to a warehouse, resuming where it last stopped."""
    follow, streamed, static = STREAMS[options.stream]
    warehouse = Warehouse(spark, options.warehouse)
    if options.stream in _STREAM_TARGET_TABLES:
        copy_missing_tables(
            warehouse, options.data, _STREAM_TARGET_TABLES[options.stream]
        )
    streams = [stream_table(spark, options.data, table) for table in streamed]
    follow(
        warehouse, *streams, *read_tables(spark, options.data, *static), options.every
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rungwise")
    parser.add_argument(
        "--output", help="write the result to this new folder, not to the screen"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action, *folders: str) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        purpose = action.__doc__
        subparser = commands.add_parser(name, help=purpose, description=purpose)
        subparser.set_defaults(action=action)
        for folder in folders:
            subparser.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return subparser

    run = command(_run, "data")
    run.add_argument("job", choices=jobs.__all__, metavar="JOB", help="%(choices)s")
    command(_import, "data", "warehouse")
    command(_cycle, "data", "warehouse", "target")
    players = command(_players, "warehouse")
    players.add_argument("division")
    players.add_argument("--set", nargs="*", metavar="NAME", help="the whole new list")
    for edit in ("--remove", "--add"):
        players.add_argument(edit, nargs="+", default=[], metavar="NAME")
    command(_sql, "warehouse").add_argument("query")
    for upkeep in (_repair, _close, _refresh):
        command(upkeep, "warehouse")
    build = command(_build, "data", "root")
    build.add_argument("--target", choices=TARGETS, default=TARGETS[0])
    build.add_argument(
        "--openings", metavar="FOLDER", help="has opening_lines, if --data lacks it"
    )
    export = command(_export, "data", "target")
    export.add_argument("--top", type=int, default=TOP_RANKS, help="the ranks to show")
    export.add_argument(
        "--watch", nargs="*", default=[WATCHED_PLAYER], help="players always shown"
    )
    follow = command(_follow, "data", "warehouse")
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Carry out one command, in the active session if there is one."""
    options = _build_parser().parse_args(arguments)
    result = options.action(
        SparkSession.getActiveSession() or create_session(), options
    )
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)
