"""Appending fetched standings pages to the standings table, one snapshot per page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, size

from rungwise.operators.series import with_cumulative_offsets
from rungwise.plans.ingest.quarantine import (
    plan_quarantine_write,
    select_rejected_records,
)
from rungwise.sources.feeds import is_valid_record, parse_pages
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import get_column_names, read_table, create_working_copy
from rungwise.sources.warehouse import Warehouse, Write

LOADED_PAGES = "loaded_pages"


def snapshot_rows(pages: DataFrame, highest_id: int) -> DataFrame:
    """One standings row per entry of sound pages, traceable by ``page_id`` and ``position``.

    Ids count on from ``highest_id`` in that order, which is the order of landing.
    """
    pages = with_cumulative_offsets(
        pages.withColumn("size", size("entries")), "page_id", "size", "offset"
    )
    position = col("index") + 1
    return pages.select("*", posexplode("entries").alias("index", "entry")).select(
        "page_id",
        position.alias("position"),
        (col("offset") + position + highest_id).alias("id"),
        col("fetched_at").alias("ts"),
        "division",
        "entry.*",
    )


def get_max_standings_id(warehouse: Warehouse) -> int:
    """The highest stored id, or 0. Ids rise, so it is in the newest folder that has rows."""
    folders = warehouse.read_newest_first("division_stats")
    highest = (folder.agg(F.max("id")).first()[0] for folder in folders)
    return next((found for found in highest if found is not None), 0)


def parse_new_pages(warehouse: Warehouse, standings_pages: DataFrame) -> DataFrame:
    """Parse, once, the raw pages that are not logged yet."""
    return checkpoint(
        parse_pages(warehouse.unseen(LOADED_PAGES, standings_pages, ["page_id"]))
    )


def plan_snapshot_writes(
    warehouse: Warehouse, pages: DataFrame, refused: DataFrame
) -> list[Write]:
    """Plan to append sound, parsed pages, and to log them so that none is parsed again.

    Pages ``refused`` for good are logged as well, but count for no run.
    """
    log = pages.select("page_id", "run_id", size("entries").alias("standings_added"))
    log = log.unionByName(refused.select("page_id"), allowMissingColumns=True)
    rows = snapshot_rows(pages, get_max_standings_id(warehouse))
    return [
        warehouse.appending("division_stats", rows),
        warehouse.appending(LOADED_PAGES, log),
    ]


def standings_writes(warehouse: Warehouse, standings_pages: DataFrame) -> list[Write]:
    """Plan to append every new sound page, whatever its run, and to quarantine the others."""
    pages = parse_new_pages(warehouse, standings_pages)
    return [
        *plan_snapshot_writes(
            warehouse, pages.where(is_valid_record()), pages.where(~is_valid_record())
        ),
        plan_quarantine_write(
            warehouse, select_rejected_records("standings_pages", pages)
        ),
    ]


def standings_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that the landed pages add to a copy of the standings table."""
    warehouse = create_working_copy(spark, data_dir, "division_stats")
    before = warehouse.version
    warehouse.commit(
        *standings_writes(warehouse, read_table(spark, data_dir, "standings_pages"))
    )
    appended = warehouse.read_new("division_stats", before)
    return appended.select("page_id", "position", *get_column_names("division_stats"))
