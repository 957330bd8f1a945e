"""Insert archived games that are not yet in the games table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rungwise.functions import pgn
from rungwise.functions.text import player_in_url
from rungwise.operators.keyed import first_per_key
from rungwise.operators.skew import lookup_join
from rungwise.plans.ingest.quarantine import (
    plan_quarantine_write,
    select_rejected_records,
)
from rungwise.sources.feeds import (
    explode_archive_entries,
    run_fetches,
    is_valid_record,
    parse_archives,
    parse_runs,
)
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import get_column_names, read_tables, create_working_copy
from rungwise.sources.warehouse import Warehouse, Write

LOADED_ARCHIVES = "loaded_archives"

# Sort orders for deduplicating a game's entries: earliest run first, or earliest arrival first.
RUN_ORDER = ("run_at", "run_id", "archive_id", "position")
ARRIVAL_ORDER = ("archive_id", "position")


def select_games_in_run_week(
    entries: DataFrame, runs: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return each game's first valid entry that ends in its run's week, with the run's division."""
    run_weeks = runs.where(run_fetches("games")).select(
        "run_id",
        "division",
        col("fetched_at").alias("run_at"),
        col("start_time").alias("week_start"),
        col("end_time").alias("week_end"),
    )
    in_week = col("end_time").between(col("week_start"), col("week_end"))
    candidates = lookup_join(
        entries.where(is_valid_record()), run_weeks, ["run_id"]
    ).where(in_week)
    return first_per_key(candidates, ["id"], *order_by)


def game_writes(
    warehouse: Warehouse,
    game_archives: DataFrame,
    runs: DataFrame,
    order_by: Sequence[str] = RUN_ORDER,
) -> list[Write]:
    """Plan the insert of new games from raw archives and parsed runs. Existing games are unchanged.

    Once its run is known, an archive is logged and skipped by later loads. Until then it must be
    resubmitted.
    """
    new_archives = warehouse.unseen(LOADED_ARCHIVES, game_archives, ["archive_id"])
    parsed_archives = parse_archives(new_archives)
    derived_columns = {
        "username": player_in_url("archive_url"),
        "opening": pgn.opening_name("pgn"),
        "opening_code": pgn.opening_code("pgn"),
    }
    entries = checkpoint(
        explode_archive_entries(parsed_archives)
        .withColumns(derived_columns)
        .drop("pgn", "archive_url")
    )
    candidates = checkpoint(select_games_in_run_week(entries, runs, order_by))
    new_games = checkpoint(warehouse.unseen("games", candidates, ["id"]))

    insert_counts = new_games.groupBy("archive_id").agg(count("*").alias("games_added"))
    load_log = (
        new_archives.select("archive_id", "run_id")
        .distinct()
        .join(runs, "run_id", "semi")
        .join(insert_counts, "archive_id", "left")
        .fillna({"games_added": 0})
    )
    return [
        warehouse.appending("games", new_games.select(*get_column_names("games"))),
        warehouse.appending(LOADED_ARCHIVES, load_log),
        plan_quarantine_write(
            warehouse, select_rejected_records("game_archives", entries)
        ),
    ]


def load_games(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Insert new games from the archives in ``data_dir``, and return the inserted rows."""
    runs, archives = read_tables(
        warehouse.spark, data_dir, "import_runs", "game_archives"
    )
    previous_version = warehouse.version
    warehouse.commit(*game_writes(warehouse, archives, checkpoint(parse_runs(runs))))
    return warehouse.read_new("games", previous_version)


def games_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed archives into a copy of the games table, and return the inserted rows."""
    return load_games(create_working_copy(spark, data_dir, "games"), data_dir)
