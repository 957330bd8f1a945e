"""Parsers for the three raw feeds: league responses, standings pages and monthly game archives.

Invalid records are kept and flagged with a ``reason`` and their ``raw_text``; both are null for
valid records. The reason is 'missing' if there is no response, 'unreadable' if the response
contains no complete JSON object, and 'incomplete' if that object lacks a required value.

Responses are parsed in the scan stage and deduplicated afterwards, so the raw payload of a valid
record is never shuffled.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    forall,
    inline,
    lit,
    posexplode_outer,
    struct,
    substr,
    to_json,
    transform,
    try_variant_get,
    when,
)

from rungwise.functions.columns import all_not_null
from rungwise.functions.json_values import (
    allow_duplicate_keys,
    json_boolean,
    json_integer,
    json_number,
    json_text,
    json_time,
    parse_object,
)
from rungwise.functions.markup import decode_references, extract_element_attribute
from rungwise.functions.text import last_path_segment
from rungwise.operators.keyed import first_per_key

LEAGUE_RESPONSE_SCHEMA = """struct<division: struct<
    name: variant, league: struct<code: variant, name: variant>,
    endTime: variant, year: variant, week: variant, inProgress: variant>>"""
STANDINGS_DATA_SCHEMA = """struct<divisionData: struct<standings: array<struct<
    username: variant, stats: struct<trophyCount: variant, ranking: variant>>>>>"""
ARCHIVE_SCHEMA = "struct<games: array<variant>>"
ARCHIVE_ENTRY_SCHEMA = """struct<
    uuid: variant, url: variant, time_control: variant, time_class: variant, rules: variant,
    pgn: variant, end_time: variant,
    white: struct<username: variant, rating: variant, result: variant>,
    black: struct<username: variant, rating: variant, result: variant>>"""

# ID of the HTML element and name of the attribute that contain a page's standings JSON.
STANDINGS_ELEMENT = "leagues-division"
STANDINGS_ATTRIBUTE = "data-json"

# Offset from a division's start time to its inclusive end time.
DIVISION_SPAN = timedelta(days=7, seconds=-1)


def is_valid_record() -> Column:
    """Return a predicate matching parsed records that passed validation."""
    return col("reason").isNull()


def run_fetches(feed: str) -> Column:
    """Return a predicate matching parsed runs that fetch ``feed`` ('standings' or 'games')."""
    other_mode = {"standings": "games", "games": "standings"}[feed]
    return (
        is_valid_record() & col("is_active") & ~col("run_mode").eqNullSafe(other_mode)
    )


def parse_runs(import_runs: DataFrame) -> DataFrame:
    """Parse league responses into one row per run, with its division's attributes."""
    runs = _with_parsed_document(import_runs, col("body"), LEAGUE_RESPONSE_SCHEMA)
    division = col("document.division")
    division_cols = {
        # The first character of the name is the division type and is not part of its ID.
        "division": substr(json_text(division["name"]), lit(2)),
        "level": json_text(division["league"]["code"]),
        "description": concat(
            json_text(division["league"]["name"]),
            lit(" - "),
            json_integer(division["year"]).cast("string"),
            lit(" Week "),
            json_integer(division["week"]).cast("string"),
        ),
        "is_active": json_boolean(division["inProgress"]),
        "start_time": json_time(division["endTime"]) - DIVISION_SPAN,
        "end_time": json_time(division["endTime"]),
    }
    runs = _validate_records(
        runs.withColumns(division_cols), "body", all_not_null(*division_cols)
    )
    return first_per_key(runs, ["run_id"], "fetched_at")


def parse_pages(standings_pages: DataFrame) -> DataFrame:
    """Parse each page into one row with ``division`` and ``entries`` (username, trophy, ranking)."""

    def parse_entry(entry: Column) -> Column:
        return struct(
            json_text(entry["username"]).alias("username"),
            json_number(entry["stats"]["trophyCount"]).alias("trophy"),
            json_number(entry["stats"]["ranking"]).alias("ranking"),
        )

    embedded_json = decode_references(
        extract_element_attribute("html", STANDINGS_ELEMENT, STANDINGS_ATTRIBUTE)
    )
    pages = _with_parsed_document(standings_pages, embedded_json, STANDINGS_DATA_SCHEMA)
    pages = _evaluate_once(
        pages, "entries", transform("document.divisionData.standings", parse_entry)
    )
    is_complete = forall(
        "entries", lambda e: all_not_null(e["username"], e["trophy"], e["ranking"])
    )
    pages = first_per_key(
        _validate_records(pages, "html", is_complete), ["page_id"], "fetched_at"
    )
    return pages.withColumn("division", last_path_segment("url"))


def parse_archives(game_archives: DataFrame) -> DataFrame:
    """Parse each archive delivery into one row, with ``games`` as variants (null if absent).

    A parsed archive is as large as a raw one, so deduplication is deferred to the game level.
    """
    archives = game_archives.withColumnRenamed("url", "archive_url")
    archives = _with_parsed_document(archives, col("body"), ARCHIVE_SCHEMA)
    return _validate_records(
        archives.withColumn("games", col("document.games")), "body", lit(True)
    )


def explode_archive_entries(archives: DataFrame) -> DataFrame:
    """Explode parsed archives into entries with a 1-based ``position`` and typed game columns.

    An unreadable archive produces a single invalid row at position 0.
    """
    exploded = archives.select(
        *archives.drop("games").columns,
        posexplode_outer("games").alias("index", "item"),
    ).where(col("index").isNotNull() | ~is_valid_record())
    entry = col("entry")
    required_cols = {
        "id": json_text(entry["uuid"]),
        "end_time": json_time(entry["end_time"]),
    }
    for side in ("white", "black"):
        required_cols[f"{side}_username"] = json_text(entry[side]["username"])
        required_cols[f"{side}_rating"] = json_number(entry[side]["rating"])
        required_cols[f"{side}_result"] = json_text(entry[side]["result"])
    text_fields = ("url", "time_control", "time_class", "rules", "pgn")
    optional_cols = {name: json_text(entry[name]) for name in text_fields}

    entries = _evaluate_once(
        exploded, "entry", try_variant_get("item", "$", ARCHIVE_ENTRY_SCHEMA)
    )
    entries = entries.select(
        "*",
        inline(
            array(struct(*(expr.alias(name) for name, expr in required_cols.items())))
        ),
    )
    is_incomplete = ~all_not_null(*required_cols)
    validation_cols = {
        "position": coalesce(col("index") + 1, lit(0)),
        "reason": coalesce("reason", when(is_incomplete, "incomplete")),
        "raw_text": coalesce("raw_text", when(is_incomplete, to_json("item"))),
    }
    return entries.withColumns(optional_cols | validation_cols).drop(
        "index", "item", "entry"
    )


def get_valid_entries(game_archives: DataFrame) -> DataFrame:
    """Parse raw archives and return the entries that pass validation."""
    return explode_archive_entries(parse_archives(game_archives)).where(
        is_valid_record()
    )


def _with_parsed_document(df: DataFrame, json_col: Column, schema: str) -> DataFrame:
    allow_duplicate_keys(df.sparkSession)
    return _evaluate_once(df, "document", parse_object(json_col, schema))


def _evaluate_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column via a generator, so predicate pushdown cannot duplicate a costly expression."""
    return df.withColumn(col_name, explode(array(expr)))


def _validate_records(
    df: DataFrame, response_col: str, is_complete: Column
) -> DataFrame:
    """Set ``reason`` and ``raw_text`` on invalid records; drop the response and ``document``."""
    reason = (
        when(col(response_col).isNull(), "missing")
        .when(col("document").isNull(), "unreadable")
        .when(~is_complete.eqNullSafe(True), "incomplete")
    )
    return (
        df.withColumn("reason", reason)
        .withColumn("raw_text", when(~is_valid_record(), col(response_col)))
        .drop(response_col, "document")
    )
