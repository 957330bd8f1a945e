"""Export the standings overview as CSV for the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc_nulls_first,
    lit,
    replace,
)

from rungwise.plans.models.standings import build_overview
from rungwise.sources.csv_files import publish_csv, read_published_csv
from rungwise.sources.scratch import new_scratch_path
from rungwise.sources.tables import read_tables

# Export columns, in the order the dashboard expects.
EXPORT_COLUMNS = [
    "division",
    "ts",
    "username",
    "trophy",
    "ranking",
    "delta_60min",
    "is_most_recent",
    "downtime",
    "delta_1d",
    "delta_2d",
    "downtime_1d",
    "downtime_2d",
]


def export_overview(overview: DataFrame, target: str) -> str:
    """Overwrite the export under ``target`` and return its stable path.

    Rows are sorted by division, poll time descending, then ranking. The remaining columns break
    ties, so retries produce identical output. Materialize ``overview`` first, since a global sort
    reads its input twice.
    """
    sort_keys = [asc("division"), desc_nulls_first("ts"), asc_nulls_last("ranking")]
    tiebreakers = [
        column
        for column in EXPORT_COLUMNS
        if column not in ("division", "ts", "ranking")
    ]
    sorted_df = overview.orderBy(*sort_keys, *map(asc_nulls_last, tiebreakers))
    iso_time = replace(col("ts").cast("string"), lit(" "), lit("T"))
    return publish_csv(
        sorted_df.withColumn("ts", iso_time).select(*EXPORT_COLUMNS), target
    )


def standings_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the overview and read it back with each row's line number."""
    overview = build_overview(
        *read_tables(spark, data_dir, "division_stats", "divisions")
    )
    target = new_scratch_path(spark)
    export_overview(overview, target)
    return read_published_csv(spark, target)
