"""Full refresh of the openings table."""

from pyspark.sql import DataFrame, SparkSession

from rungwise.sources.csv_files import parse_csv_lines
from rungwise.sources.tables import SCHEMAS, read_table, create_working_copy
from rungwise.sources.warehouse import Warehouse


def refresh_openings(warehouse: Warehouse, opening_lines: DataFrame) -> DataFrame:
    """Overwrite the openings table with the valid CSV lines, and return it."""
    openings = parse_csv_lines(opening_lines, SCHEMAS["openings"])
    warehouse.commit(warehouse.replacing("openings", openings))
    return warehouse.read("openings")


def opening_list_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fully refreshed copy of the openings table, with each code's previous name."""
    warehouse = create_working_copy(spark, data_dir, "openings")
    previous = warehouse.read("openings").withColumnRenamed("name", "previous_name")
    refreshed = refresh_openings(
        warehouse, read_table(spark, data_dir, "opening_lines")
    )
    return refreshed.join(previous, "code", "left")
