"""Full warehouse build: refresh the openings, publish the four models, then run the data tests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from rungwise.concurrency import run_concurrently
from rungwise.plans.ingest.openings import refresh_openings
from rungwise.plans.models.games import count_streaks, to_user_perspective
from rungwise.plans.models.standings import align_standings, build_overview
from rungwise.plans.models.views import publish
from rungwise.plans.quality.declared import MODEL_TESTS, SOURCE_TESTS, run_tests
from rungwise.sources.scratch import new_scratch_path
from rungwise.sources.tables import read_table
from rungwise.sources.warehouse import Warehouse, Write

TARGETS = ("dev", "prod")
BUILD_INPUTS = ("divisions", "division_stats", "games", "opening_lines")


def plan_model_writes(
    warehouse: Warehouse,
    divisions: DataFrame,
    stats: DataFrame,
    games: DataFrame,
    openings: DataFrame,
) -> list[Write]:
    """Build the four models from the given tables and return their uncommitted overwrites."""
    builders = {
        "active_standings": lambda: align_standings(stats, divisions),
        "standings_overview": lambda: build_overview(stats, divisions),
        "division_games": lambda: to_user_perspective(games, openings),
        "win_streaks": lambda: count_streaks(games, divisions),
    }
    models = run_concurrently(warehouse.spark, *builders.values())
    return list(map(warehouse.replacing, builders, models))


def build_target(
    sources: dict[str, DataFrame], root: str, target: str = "dev"
) -> DataFrame:
    """Build the warehouse at ``root/target`` and return each relation's row and test counts.

    ``sources`` must contain the ``BUILD_INPUTS``. The models are overwritten in one atomic commit,
    so an interrupted build never leaves them partially updated. Test failures are recorded in
    ``test_results``; they neither fail the build nor remove rows.
    """
    if target not in TARGETS:
        raise ValueError(f"target must be one of {TARGETS}, not {target!r}")
    divisions, stats, games, opening_lines = (sources[name] for name in BUILD_INPUTS)
    warehouse = Warehouse(divisions.sparkSession, f"{root}/{target}")
    openings = refresh_openings(warehouse, opening_lines)
    writes = plan_model_writes(warehouse, divisions, stats, games, openings)
    warehouse.commit(*writes)

    relations = {"openings": openings} | {name: sources[name] for name in SOURCE_TESTS}
    relations |= {w.table: publish(w.table, warehouse.read(w.table)) for w in writes}
    row_counts = (
        df.agg(lit(name).alias("relation"), count("*").alias("row_count"))
        for name, df in relations.items()
    )
    warehouse.commit(
        warehouse.replacing(
            "test_results", run_tests(SOURCE_TESTS | MODEL_TESTS, relations)
        ),
        warehouse.replacing("row_counts", reduce(DataFrame.union, row_counts)),
    )
    return build_summary(warehouse)


def build_summary(warehouse: Warehouse) -> DataFrame:
    """Return the row, test and failed test counts for each relation in the latest build."""
    test_counts = (
        warehouse.read("test_results")
        .groupBy(col("table_name").alias("relation"))
        .agg(
            count("*").cast("int").alias("tests"),
            count_if(~col("passed")).cast("int").alias("failed_tests"),
        )
    )
    return warehouse.read("row_counts").join(test_counts, "relation", "left").fillna(0)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build into a new development target and return its summary."""
    sources = {name: read_table(spark, data_dir, name) for name in BUILD_INPUTS}
    return build_target(sources, new_scratch_path(spark))
