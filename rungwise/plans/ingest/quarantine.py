"""Quarantine responses and game entries that fail validation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rungwise.operators.keyed import first_per_key
from rungwise.sources.feeds import (
    explode_archive_entries,
    is_valid_record,
    parse_archives,
    parse_pages,
    parse_runs,
)
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import get_column_names, read_tables
from rungwise.sources.warehouse import Warehouse, Write, create_scratch_warehouse

QUARANTINE = "feed_quarantine"


def select_rejected_records(feed: str, parsed_records: DataFrame) -> DataFrame:
    """Select the invalid records of a parsed feed. Position 0 denotes an entire response."""
    return parsed_records.where(~is_valid_record()).select(
        lit(feed).alias("feed"),
        col(get_column_names(feed)[0]).alias("record_id"),
        (col("position") if "position" in parsed_records.columns else lit(0)).alias(
            "position"
        ),
        "fetched_at",
        "reason",
        "raw_text",
    )


def plan_quarantine_write(warehouse: Warehouse, rejected_records: DataFrame) -> Write:
    """Plan a deduplicated append of the rejected records that are not yet quarantined."""
    keys = ["feed", "record_id", "position"]
    new_records = warehouse.unseen(QUARANTINE, rejected_records, keys)
    return warehouse.appending(
        QUARANTINE, first_per_key(new_records, keys, "fetched_at")
    )


def quarantine_feeds(
    warehouse: Warehouse, runs: DataFrame, pages: DataFrame, archives: DataFrame
) -> None:
    """Validate the three raw feeds without loading them, and store rejects with their raw text."""
    rejected_dfs = [
        select_rejected_records("import_runs", parse_runs(runs)),
        select_rejected_records("standings_pages", parse_pages(pages)),
        select_rejected_records(
            "game_archives", explode_archive_entries(parse_archives(archives))
        ),
    ]
    warehouse.commit(
        plan_quarantine_write(
            warehouse, checkpoint(reduce(DataFrame.union, rejected_dfs))
        )
    )


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid response or game entry with its rejection reason."""
    warehouse = create_scratch_warehouse(spark)
    feeds = read_tables(
        spark, data_dir, "import_runs", "standings_pages", "game_archives"
    )
    quarantine_feeds(warehouse, *feeds)
    return warehouse.read(QUARANTINE).drop("raw_text")
