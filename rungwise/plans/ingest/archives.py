"""Reports on the monthly game archives: fetch plans, contents and reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    format_string,
    lit,
    lower,
    make_ym_interval,
    max_by,
    min_by,
    posexplode,
    right,
    sequence,
    struct,
    translate,
    trunc,
    when,
    year,
)

from rungwise.functions import pgn
from rungwise.functions.columns import all_not_null
from rungwise.functions.text import extract_first_group, casefold
from rungwise.operators.keyed import first_per_key
from rungwise.operators.skew import lookup_join
from rungwise.sources.feeds import (
    explode_archive_entries,
    run_fetches,
    is_valid_record,
    parse_archives,
    parse_runs,
    get_valid_entries,
)
from rungwise.sources.tables import get_column_names, read_table, read_tables
from rungwise.sources.warehouse import create_scratch_warehouse

ARCHIVE_URL = "https://api.ladder.example/pub/player/%s/games/%04d/%02d"

_SIDE_COLUMNS = [
    column
    for column in get_column_names("games")
    if column.startswith(("white_", "black_"))
]
_COMPARED_COLUMNS = sorted(
    [*_SIDE_COLUMNS, "end_time", "rules", "time_class", "time_control", "url"]
)


def plan_fetches(
    import_runs: DataFrame, divisions: DataFrame, archives: DataFrame
) -> DataFrame:
    """List the archives each run requires and whether they have landed.

    A run fetches archives for its division's tracked players and its caller, for every month that
    overlaps the division's week. Usernames are deduplicated case-insensitively, keeping the last.
    """
    player_lists = divisions.where(all_not_null("players")).select(
        col("id").alias("division"), "players"
    )
    runs = parse_runs(import_runs).where(run_fetches("games"))
    usernames = array_append(
        coalesce(array_compact("players"), array()), col("username")
    )
    months = sequence(
        trunc(col("start_time").cast("date"), "month"),
        trunc(col("end_time").cast("date"), "month"),
        make_ym_interval(months=lit(1)),
    )
    url = format_string(
        ARCHIVE_URL, "username", year("month_start"), F.month("month_start")
    )
    landed_archives = archives.select(
        "run_id", "url", lit(True).alias("landed")
    ).distinct()
    return (
        lookup_join(runs, player_lists, ["division"], "left", ["run_id"])
        .select("*", posexplode(usernames).alias("place", "name"))
        .groupBy("run_id", "division", "start_time", "end_time", casefold("name"))
        .agg(max_by("name", "place").alias("username"))
        .withColumn("month_start", explode(months))
        .withColumn("url", url)
        .join(landed_archives, ["run_id", "url"], "left")
        .fillna({"landed": False})
        .select("run_id", "division", "username", "month_start", "url", "landed")
    )


def archive_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly archives each run must fetch and whether they have landed."""
    return plan_fetches(
        *read_tables(spark, data_dir, "import_runs", "divisions", "game_archives")
    )


def get_latest_archived_games(game_archives: DataFrame) -> DataFrame:
    """Return the games from the latest valid archive for each player and month.

    Archives are cumulative month-to-date snapshots, so earlier fetches are redundant. Failed
    fetches are filtered out first so that they never supersede a successful one.
    """
    player = extract_first_group(
        "archive_url", r"/player/([^/]+)/games/[0-9]{4}/[0-9]{2}\z"
    )
    month = translate(right("archive_url", lit(len("YYYY/MM"))), "/", "-")
    valid_archives = (
        parse_archives(game_archives)
        .withColumns({"player": lower(player), "month": month})
        .where(all_not_null("player", "games"))
    )
    latest_archives = first_per_key(
        valid_archives, ["player", "month"], desc("fetched_at"), desc("archive_id")
    )
    entries = explode_archive_entries(latest_archives).where(is_valid_record())
    return first_per_key(entries, ["player", "month", "id"], "position").select(
        "player",
        "month",
        "id",
        "archive_id",
        "end_time",
        "time_class",
        "rules",
        *_SIDE_COLUMNS
    )


def latest_archive_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each player's latest fetched games to a table partitioned by month, and return it."""
    games = get_latest_archived_games(read_table(spark, data_dir, "game_archives"))
    warehouse = create_scratch_warehouse(spark)
    warehouse.commit(
        warehouse.replacing("latest_archive_games", games, part_by="month")
    )
    return warehouse.read("latest_archive_games")


def deduplicate_archived_games(game_archives: DataFrame) -> DataFrame:
    """Deduplicate archived games by id, keeping the first valid entry in arrival order."""
    return first_per_key(
        get_valid_entries(game_archives), ["id"], "archive_id", "position"
    )


def extract_game_tags(games: DataFrame) -> DataFrame:
    """Return one row per game and ``pgn`` tag, with the tag's first value and occurrence count."""
    return (
        games.select("id", posexplode(pgn.parse_tags("pgn")).alias("place", "line"))
        .groupBy("id", "line.tag")
        .agg(
            min_by("line.value", "place").alias("tag_value"),
            count("*").cast("int").alias("occurrences"),
        )
    )


def pgn_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PGN tags of every archived game as rows, so that any tag can be queried."""
    return extract_game_tags(
        deduplicate_archived_games(read_table(spark, data_dir, "game_archives"))
    )


def reconcile_archives(game_archives: DataFrame, games: DataFrame) -> DataFrame:
    """Compare each archived game's latest entry with the stored game.

    The games table is insert-only, so later upstream corrections show up here as differences.
    """
    recency = struct("fetched_at", "archive_id", "position")
    entries = first_per_key(
        get_valid_entries(game_archives), ["archive_id", "position"], "fetched_at"
    )
    archived = entries.groupBy("id").agg(
        count("*").alias("sightings"),
        max_by(struct(*_COMPARED_COLUMNS), recency).alias("archived"),
    )
    stored = games.select("id", struct(*_COMPARED_COLUMNS).alias("stored"))
    mismatched_columns = [
        when(~col("archived")[name].eqNullSafe(col("stored")[name]), name)
        for name in _COMPARED_COLUMNS
    ]
    status = (
        when(col("stored").isNull(), "not_stored")
        .when(col("stored") == col("archived"), "equal")
        .otherwise("different")
    )
    return archived.join(stored, "id", "left").select(
        "id",
        "sightings",
        status.alias("status"),
        when(status == "different", concat_ws(",", *mismatched_columns)).alias(
            "differing"
        ),
    )


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which archived games were never loaded or differ from their stored row."""
    return reconcile_archives(*read_tables(spark, data_dir, "game_archives", "games"))
