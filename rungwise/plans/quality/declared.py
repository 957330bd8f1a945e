"""Declarative data quality tests for the source tables and models."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from rungwise.concurrency import run_concurrently
from rungwise.operators.expectations import Expectations
from rungwise.plans.models.games import count_streaks, to_user_perspective
from rungwise.plans.models.standings import build_overview
from rungwise.sources.tables import get_column_names, read_table, read_tables
from rungwise.sources.warehouse import Warehouse, create_scratch_warehouse

# The time classes and variants that the site offers.
GAME_ACCEPTED_VALUES = {
    "time_class": ["rapid", "bullet", "blitz", "daily"],
    "rules": ["bughouse", "kingofthehill", "chess", "chess960", "threecheck"],
}


def _columns_except(table: str, *excluded: str) -> list[str]:
    return [column for column in get_column_names(table) if column not in excluded]


_REQUIRED_GAME_COLUMNS = _columns_except("games", "division", "opening", "opening_code")
_SIDE_COLUMNS = [
    "user_color",
    "user_rating",
    "user_result",
    "opponent_rating",
    "opponent_result",
]
_DIVISION_FOREIGN_KEY = {"division": ("divisions", "id")}

SOURCE_TESTS = {
    "divisions": Expectations(
        not_null=_columns_except("divisions", "players"), unique=["id"]
    ),
    "division_stats": Expectations(
        not_null=_columns_except("division_stats"), unique=["id"]
    ),
    "games": Expectations(
        not_null=_REQUIRED_GAME_COLUMNS,
        unique=["id"],
        accepted_values=GAME_ACCEPTED_VALUES,
    ),
}
MODEL_TESTS = {
    "standings_overview": Expectations(
        not_null=[
            *_columns_except("division_stats", "id"),
            "is_most_recent",
            "downtime",
        ],
        accepted_values={"is_most_recent": [0, 1], "downtime": [0, 5]},
        relationships=_DIVISION_FOREIGN_KEY,
    ),
    "division_games": Expectations(
        not_null=_REQUIRED_GAME_COLUMNS + _SIDE_COLUMNS,
        accepted_values=GAME_ACCEPTED_VALUES | {"user_color": ["white", "black"]},
    ),
    "win_streaks": Expectations(
        not_null=["username", "division", "streak", "streak_start"],
        relationships=_DIVISION_FOREIGN_KEY,
    ),
}


def run_tests(
    tests: Mapping[str, Expectations], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one result row per test, pass or fail. ``tables`` must include referenced tables."""
    results = (
        expectations.run(tables[name], tables).select(
            lit(name).alias("table_name"), "*"
        )
        for name, expectations in tests.items()
    )
    return reduce(DataFrame.union, results)


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality tests on the three source tables."""
    return run_tests(
        SOURCE_TESTS, {t: read_table(spark, data_dir, t) for t in SOURCE_TESTS}
    )


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and run their data quality tests."""
    divisions, stats, games, openings = read_tables(
        spark, data_dir, *SOURCE_TESTS, "openings"
    )
    builders = {
        "standings_overview": lambda: build_overview(stats, divisions),
        "division_games": lambda: to_user_perspective(games, openings),
        "win_streaks": lambda: count_streaks(games, divisions),
    }
    models = dict(zip(builders, run_concurrently(spark, *builders.values())))
    return run_tests(MODEL_TESTS, models | {"divisions": divisions})


def split_by_tests(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Write each source row to ``TABLE_passing`` or ``TABLE_failing`` and return the violations."""
    writes = []
    for name, rows in tables.items():
        expectations = SOURCE_TESTS[name]
        failing_rows = rows.where(expectations.is_violated()).withColumn(
            "violations", expectations.violations()
        )
        writes.append(warehouse.replacing(f"{name}_failing", failing_rows))
        writes.append(
            warehouse.replacing(
                f"{name}_passing", rows.where(~expectations.is_violated())
            )
        )
    warehouse.commit(*writes)
    violations = (
        warehouse.read(f"{name}_failing").select(
            lit(name).alias("table_name"),
            col("id").cast("string").alias("row_id"),
            inline("violations"),
        )
        for name in tables
    )
    return reduce(DataFrame.union, violations)


def failing_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every row-level test violation in the source tables."""
    tables = {name: read_table(spark, data_dir, name) for name in SOURCE_TESTS}
    return split_by_tests(create_scratch_warehouse(spark), tables)
