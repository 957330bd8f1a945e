"""Streaming versions of the three loads. Each micro-batch runs the same steps as the batch load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rungwise.functions.columns import all_not_null
from rungwise.operators.keyed import filter_to_id_range
from rungwise.operators.skew import lookup_join
from rungwise.plans.ingest.divisions import division_writes
from rungwise.plans.ingest.games import ARRIVAL_ORDER, game_writes
from rungwise.plans.ingest.standings import standings_writes
from rungwise.sources.feeds import parse_runs
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import stream_table, create_working_copy
from rungwise.sources.warehouse import Warehouse, Write, create_scratch_warehouse
from rungwise.streaming.sink import run_stream

ARCHIVE_RUNS = "archive_runs"
EARLY_ARCHIVES = "early_archives"


def follow_runs(
    warehouse: Warehouse, import_runs: DataFrame, every: str | None = None
) -> None:
    """Upsert a stream of league responses into the divisions table."""
    run_stream(
        "runs", import_runs, warehouse, partial(division_writes, warehouse), every
    )


def stream_division_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream league responses into a copy of the divisions table and return the result."""
    warehouse = create_working_copy(spark, data_dir, "divisions")
    follow_runs(warehouse, stream_table(spark, data_dir, "import_runs"))
    return warehouse.read("divisions")


def follow_pages(
    warehouse: Warehouse, pages: DataFrame, every: str | None = None
) -> None:
    """Append each streamed standings page to the warehouse exactly once."""
    run_stream("pages", pages, warehouse, partial(standings_writes, warehouse), every)


def stream_standings_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream standings pages into an empty table and return the appended snapshots."""
    warehouse = create_scratch_warehouse(spark)
    follow_pages(warehouse, stream_table(spark, data_dir, "standings_pages"))
    return warehouse.read("division_stats").drop("id")


def follow_archives(
    warehouse: Warehouse,
    archives: DataFrame,
    import_runs: DataFrame,
    every: str | None = None,
) -> None:
    """Insert games from a stream of archives once both the archive and its run have arrived.

    A file stream delivers each record only once, so import runs are also streamed and persisted.
    An archive that arrives before its run is buffered in a table and processed in the run's batch.
    """

    def plan_writes(batch_df: DataFrame) -> list[Write]:
        is_archive = all_not_null("archive_id")
        ready_archives = new_archives = batch_df.where(is_archive)
        raw_runs = batch_df.where(~is_archive).select(*import_runs.columns)
        parsed_runs = parse_runs(warehouse.unseen(ARCHIVE_RUNS, raw_runs, ["run_id"]))
        runs = new_runs = checkpoint(parsed_runs.drop("raw_text"))
        if ARCHIVE_RUNS in warehouse:
            stored_runs = filter_to_id_range(
                warehouse.read(ARCHIVE_RUNS), new_archives, "run_id"
            )
            runs = checkpoint(new_runs.unionByName(stored_runs))
            buffered = filter_to_id_range(
                warehouse.read(EARLY_ARCHIVES), new_runs, "run_id"
            )
            matched = lookup_join(
                buffered, new_runs.select("run_id"), ["run_id"], "semi", ["archive_id"]
            )
            ready_archives = new_archives.unionByName(checkpoint(matched))
        unmatched = lookup_join(
            new_archives, runs.select("run_id"), ["run_id"], "anti", ["archive_id"]
        )
        return [
            *game_writes(warehouse, ready_archives, runs, ARRIVAL_ORDER),
            warehouse.appending(ARCHIVE_RUNS, new_runs),
            warehouse.appending(EARLY_ARCHIVES, unmatched),
        ]

    events = archives.unionByName(import_runs, allowMissingColumns=True)
    run_stream("archives", events, warehouse, plan_writes, every)


def stream_games_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream archives into a copy of the games table and return the inserted games."""
    warehouse = create_working_copy(spark, data_dir, "games")
    start_version = warehouse.version
    streams = (
        stream_table(spark, data_dir, feed) for feed in ("game_archives", "import_runs")
    )
    follow_archives(warehouse, *streams)
    return warehouse.read_new("games", start_version)
