"""Upsert league responses into the divisions table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from rungwise.operators.keyed import first_per_key, upsert
from rungwise.operators.skew import lookup_join
from rungwise.plans.ingest.quarantine import (
    plan_quarantine_write,
    select_rejected_records,
)
from rungwise.sources.feeds import is_valid_record, parse_runs
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import read_table, create_working_copy
from rungwise.sources.warehouse import Warehouse, Write

LOADED_RUNS = "loaded_runs"

# Division columns sourced from league responses. Excludes the manually maintained player list.
_UPDATE_COLUMNS = ["level", "description", "is_active", "start_time", "end_time"]


def merge_divisions(divisions: DataFrame, runs: DataFrame) -> DataFrame:
    """Upsert each division with the values from its latest valid run."""
    valid_runs = runs.where(is_valid_record())
    latest_runs = first_per_key(
        valid_runs, ["division"], desc("fetched_at"), desc("run_id")
    )
    return upsert(
        divisions,
        latest_runs.select(col("division").alias("id"), *_UPDATE_COLUMNS),
        "id",
    )


def division_writes(warehouse: Warehouse, import_runs: DataFrame) -> list[Write]:
    """Plan the writes that upsert raw runs into the divisions table.

    Runs are logged once parsed. New runs are compared with their division's logged runs, so a
    late-arriving response cannot overwrite newer data.
    """
    runs = checkpoint(
        parse_runs(warehouse.unseen(LOADED_RUNS, import_runs, ["run_id"]))
    )
    candidate_runs = new_runs = runs.drop("raw_text")
    if LOADED_RUNS in warehouse:
        affected_divisions = runs.where(is_valid_record()).select("division").distinct()
        logged_runs = lookup_join(
            warehouse.read(LOADED_RUNS),
            affected_divisions,
            ["division"],
            "semi",
            ["run_id"],
        )
        candidate_runs = new_runs.unionByName(logged_runs)
    return [
        warehouse.replacing(
            "divisions", merge_divisions(warehouse.read("divisions"), candidate_runs)
        ),
        warehouse.appending(LOADED_RUNS, new_runs),
        plan_quarantine_write(warehouse, select_rejected_records("import_runs", runs)),
    ]


def division_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed league responses into a copy of the divisions table, and return it."""
    warehouse = create_working_copy(spark, data_dir, "divisions")
    warehouse.commit(
        *division_writes(warehouse, read_table(spark, data_dir, "import_runs"))
    )
    return warehouse.read("divisions")
