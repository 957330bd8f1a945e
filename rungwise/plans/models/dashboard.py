"""Dashboard serving layer: the recurring refresh cycle and the player scorecard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, lower

from rungwise.functions.columns import all_not_null
from rungwise.operators.skew import lookup_join
from rungwise.plans.ingest.importer import import_feeds
from rungwise.plans.models.build import plan_model_writes
from rungwise.plans.models.export import export_overview
from rungwise.plans.models.refresh import refresh_overview, refresh_streaks
from rungwise.plans.models.views import open_warehouse
from rungwise.plans.readings import SERIES_KEYS
from rungwise.sources.csv_files import read_published_csv
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import read_tables
from rungwise.sources.warehouse import Warehouse, create_scratch_warehouse

STORED_TABLES = ("divisions", "division_stats", "games", "openings")
CYCLE_REPORTS = "cycle_reports"


def run_cycle(
    warehouse: Warehouse,
    runs: DataFrame,
    pages: DataFrame,
    archives: DataFrame,
    target: str,
) -> DataFrame:
    """Import the feeds, refresh the overview and streaks, and overwrite the export at ``target``.

    Each step commits independently and skips completed work, so a failed export preserves the
    import and a retry completes the cycle. The report is appended to ``cycle_reports`` and returned.
    """
    reported_version = _get_reported_version(warehouse)
    import_feeds(warehouse, runs, pages, archives)
    overview = refresh_overview(warehouse)
    refresh_streaks(warehouse)
    export_overview(overview, target)

    cycle = warehouse.notes.get("cycles", 0) + 1
    version = warehouse.version
    report = _build_cycle_report(warehouse, cycle, reported_version, target)
    metadata = {"cycles": cycle, CYCLE_REPORTS: version}
    warehouse.commit(warehouse.appending(CYCLE_REPORTS, report), notes=metadata)
    return warehouse.read_new(CYCLE_REPORTS, version)


def _get_reported_version(warehouse: Warehouse) -> int:
    """Return the warehouse version up to which all imported standings have been reported."""
    if "page_id" not in warehouse.read("division_stats", parts=()).columns:
        return warehouse.version
    return warehouse.notes.get(CYCLE_REPORTS, 0)


def _summarize_export(spark: SparkSession, target: str) -> DataFrame:
    """Read back the current export and summarize it per division."""
    # max() on a string column needs a sort aggregate, so hash-aggregate each poll's rows first.
    total_downtime = F.sum("downtime_1d").alias("downtime_1d")
    polls = read_published_csv(spark, target, "division", "ts", totals=[total_downtime])
    return polls.groupBy("division").agg(
        F.sum("lines").alias("exported_rows"),
        F.min("line_no").alias("first_line"),
        F.max("ts").alias("latest_ts"),
        F.sum("downtime_1d").alias("downtime_sum"),
    )


def _build_cycle_report(
    warehouse: Warehouse, cycle: int, reported_version: int, target: str
) -> DataFrame:
    """Report each division's newly imported standings id range, row counts and export summary."""
    imported = warehouse.read_new("division_stats", reported_version).where(
        all_not_null("page_id")
    )
    id_bounds = F.min("id").alias("first_id"), F.max("id").alias("last_id")
    summaries = [
        imported.groupBy("division").agg(*id_bounds),
        warehouse.read("games").groupBy("division").agg(count("*").alias("games")),
        warehouse.read("win_streaks")
        .groupBy("division")
        .agg(count("*").alias("streaks")),
        _summarize_export(warehouse.spark, target),
    ]
    report = warehouse.read("divisions").select(
        col("id").alias("division"), "is_active"
    )
    for summary in summaries:
        report = report.join(summary, "division", "left")
    report = report.fillna(0, ["games", "streaks", "exported_rows"])
    return report.select(lit(cycle).alias("cycle"), "*")


def publish_warehouse(warehouse: Warehouse, data_dir: str) -> None:
    """Overwrite the four source tables and the four models from ``data_dir`` in one commit."""
    tables = read_tables(warehouse.spark, data_dir, *STORED_TABLES)
    source_writes = map(warehouse.replacing, STORED_TABLES, tables)
    warehouse.commit(*source_writes, *plan_model_writes(warehouse, *tables))


def build_scorecard(spark: SparkSession) -> DataFrame:
    """Return each player in a division's latest poll, with their game totals and longest streak.

    Reads only the views that :func:`open_warehouse` registered in the session. Games store the
    username as it was typed, so the join key is lowercased.
    """
    player = lower("username").alias("player")
    join_keys = ["division", "player"]
    latest_standings = (
        spark.table("standings_overview")
        .where((col("is_most_recent") == 1) & all_not_null("username"))
        .groupBy(*SERIES_KEYS, player, "ts")
        .agg(
            F.min("ranking").alias("ranking"),
            *(
                F.max(name).alias(name)
                for name in ("trophy", "delta_1d", "downtime_1d")
            ),
        )
    )
    games = (
        spark.table("division_games")
        .groupBy("division", player)
        .agg(
            count("*").alias("games"),
            count_if(col("user_result") == "win").alias("wins"),
            F.max("end_time").alias("last_game"),
        )
    )
    streaks = (
        spark.table("win_streaks")
        .groupBy("division", player)
        .agg(F.max("streak").alias("longest_streak"))
    )
    scorecard = checkpoint(
        latest_standings.join(games, join_keys, "left")
        .join(streaks, join_keys, "left")
        .drop("player")
    )
    descriptions = spark.table("divisions").select(
        col("id").alias("division"), "description"
    )
    return (
        lookup_join(scorecard, descriptions, ["division"], "left", ["username"])
        .fillna(0, ["games", "wins"])
        .select(*SERIES_KEYS, "description", *scorecard.drop(*SERIES_KEYS).columns)
    )


def dashboard_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a warehouse and read the dashboard scorecard from it in a separate session."""
    warehouse = create_scratch_warehouse(spark)
    publish_warehouse(warehouse, data_dir)
    reader_session = spark.newSession()
    open_warehouse(reader_session, warehouse.root)
    return build_scorecard(reader_session)
