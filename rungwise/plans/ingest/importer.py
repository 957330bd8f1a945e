"""Import pipeline that loads divisions, standings and games for every landed run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rungwise.operators.keyed import first_per_key
from rungwise.plans.ingest.divisions import LOADED_RUNS, division_writes
from rungwise.plans.ingest.games import LOADED_ARCHIVES, game_writes
from rungwise.plans.ingest.quarantine import (
    plan_quarantine_write,
    select_rejected_records,
)
from rungwise.plans.ingest.standings import (
    LOADED_PAGES,
    parse_new_pages,
    plan_snapshot_writes,
)
from rungwise.sources.feeds import run_fetches, is_valid_record
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import copy_missing_tables, read_tables
from rungwise.sources.warehouse import Warehouse, Write, create_scratch_warehouse

FEEDS = ("import_runs", "standings_pages", "game_archives")
LOADED_TABLES = ("divisions", "division_stats", "games")


def run_import(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Load the feeds in ``data_dir``, and return a report on all runs so far."""
    copy_missing_tables(warehouse, data_dir, *LOADED_TABLES)
    import_feeds(warehouse, *read_tables(warehouse.spark, data_dir, *FEEDS))
    return build_run_report(warehouse)


def import_feeds(
    warehouse: Warehouse, import_runs: DataFrame, pages: DataFrame, archives: DataFrame
) -> None:
    """Load the raw ``FEEDS`` into a warehouse that already contains the ``LOADED_TABLES``.

    Each of the three steps commits its data and load log together. Standings are committed first so
    they survive a failed games load: a missed poll cannot be refetched, while games reappear in the
    next archive. Rerunning, including after an interruption, loads only the remaining data.
    """
    warehouse.commit(*division_writes(warehouse, import_runs))
    runs = warehouse.read(LOADED_RUNS)
    warehouse.commit(*_plan_first_page_writes(warehouse, pages, runs))
    warehouse.commit(*game_writes(warehouse, archives, runs))


def _plan_first_page_writes(
    warehouse: Warehouse, raw_pages: DataFrame, runs: DataFrame
) -> list[Write]:
    """Plan the append of the first valid page of each run whose standings are still pending.

    Valid pages whose run has not landed are deferred to a later import.
    """
    pages = parse_new_pages(warehouse, raw_pages)
    pending_runs = warehouse.unseen(
        LOADED_PAGES, runs.where(run_fetches("standings")), ["run_id"]
    )
    first_pages = first_per_key(pages.where(is_valid_record()), ["run_id"], "page_id")
    accepted_pages = checkpoint(first_pages.join(pending_runs, "run_id", "semi"))
    extra_pages = (
        pages.where(is_valid_record())
        .join(runs, "run_id", "semi")
        .join(accepted_pages, "page_id", "anti")
    )
    return [
        *plan_snapshot_writes(
            warehouse,
            accepted_pages,
            extra_pages.unionByName(pages.where(~is_valid_record())),
        ),
        plan_quarantine_write(
            warehouse, select_rejected_records("standings_pages", pages)
        ),
    ]


def build_run_report(warehouse: Warehouse) -> DataFrame:
    """Return each run's status ('loaded', 'inactive' or 'rejected') and inserted row counts."""
    status = when(col("is_active"), "loaded").otherwise("inactive")
    status = when(is_valid_record(), status).otherwise("rejected")
    report = warehouse.read(LOADED_RUNS).select(
        "run_id",
        when(is_valid_record(), col("division")).alias("division"),
        status.alias("status"),
    )
    for log_table, count_column in (
        (LOADED_PAGES, "standings_added"),
        (LOADED_ARCHIVES, "games_added"),
    ):
        run_counts = (
            warehouse.read(log_table)
            .groupBy("run_id")
            .agg(F.sum(count_column).alias(count_column))
        )
        report = report.join(run_counts, "run_id", "left").fillna({count_column: 0})
    return report


def import_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed runs against copies of the stored tables, and return the run report."""
    return run_import(create_scratch_warehouse(spark), data_dir)
