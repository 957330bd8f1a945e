"""Schemas and readers for the eight input tables. All timestamps are UTC."""

from pyspark.sql import DataFrame, SparkSession

from rungwise.sources.warehouse import Warehouse, create_scratch_warehouse

SCHEMAS = {
    # Tables populated by the importer.
    "divisions": """
        id string, level string, description string, players array<string>, is_active boolean,
        start_time timestamp_ntz, end_time timestamp_ntz""",
    "division_stats": """
        id bigint, ts timestamp_ntz, division string, username string, trophy int, ranking int""",
    "games": """
        id string, username string, division string,
        white_username string, white_rating int, white_result string,
        black_username string, black_rating int, black_result string,
        url string, time_control string, time_class string, rules string, end_time timestamp_ntz,
        opening string, opening_code string""",
    "openings": "code string, name string",
    # Raw landing tables awaiting ingestion.
    "opening_lines": "line_no bigint, line_text string",
    "import_runs": """
        run_id bigint, fetched_at timestamp_ntz, username string, run_mode string, body string""",
    "standings_pages": """
        page_id bigint, run_id bigint, fetched_at timestamp_ntz, url string, html string""",
    "game_archives": """
        archive_id bigint, run_id bigint, fetched_at timestamp_ntz, url string, body string""",
}


def get_column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(",")]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``data_dir/TABLE.parquet``, which may be a single file or a directory.

    If ``data_dir`` is a warehouse containing the table, its current version is read instead, so
    every job can also run on the importer's output.
    """
    warehouse = Warehouse(spark, data_dir)
    if table in warehouse:
        return warehouse.read(table).select(*get_column_names(table))
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream, oldest files first.

    ``import_runs`` is small and referenced by the other feeds, so all of its available files are
    read in a single micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if table != "import_runs":
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path but accepts a glob that matches one file.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def copy_missing_tables(warehouse: Warehouse, data_dir: str, *tables: str) -> None:
    """Copy the given input tables into the warehouse, skipping any that already exist."""
    writes = [
        warehouse.replacing(table, read_table(warehouse.spark, data_dir, table))
        for table in tables
        if table not in warehouse
    ]
    if writes:
        warehouse.commit(*writes)


def create_working_copy(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    """Create a scratch warehouse with copies of input tables, for jobs that modify them."""
    warehouse = create_scratch_warehouse(spark)
    copy_missing_tables(warehouse, data_dir, *tables)
    return warehouse
