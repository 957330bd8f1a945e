"""Tests that streams match their SQL definitions regardless of batching, ordering and restarts."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from rungwise import jobs
from rungwise.cli import main
from rungwise.definitions import definition
from rungwise.sources.tables import stream_table
from rungwise.sources.warehouse import Warehouse
from rungwise.streaming.games import LIVE_SESSIONS, follow_sessions
from rungwise.streaming.sink import run_stream
from rungwise.streaming.standings import LIVE_STANDINGS, follow_live_standings
from tests.rows import (
    make_archive,
    at,
    division,
    make_entry,
    make_game,
    make_league_response,
    run,
    make_standing,
)
from tests.support import assert_same_rows, make_df, write_input_files, run_sql, values

# Each case is (stream name, output table, SQL definition, streaming inputs, static inputs).
CASES = [
    ("runs", "divisions", "stream_division_upsert", ["import_runs"], ["divisions"]),
    ("pages", "division_stats", "stream_standings_append", ["standings_pages"], []),
    (
        "archives",
        "games",
        "stream_games_insert",
        ["game_archives"],
        ["import_runs", "games"],
    ),
    (
        "live_standings",
        "live_standings",
        "stream_live_standings",
        ["division_stats"],
        ["divisions"],
    ),
    (
        "trophy_deltas",
        "trophy_deltas",
        "stream_trophy_deltas",
        ["division_stats"],
        ["divisions"],
    ),
    ("sliding_form", "sliding_form", "stream_sliding_form", ["games"], []),
    ("live_sessions", "live_sessions", "stream_play_sessions", ["games"], []),
    (
        "current_streaks",
        "current_streaks",
        "stream_current_streaks",
        ["games"],
        ["divisions"],
    ),
    (
        "poll_outages",
        "poll_outages",
        "stream_poll_outages",
        ["division_stats"],
        ["divisions"],
    ),
    (
        "run_pages",
        "run_pages",
        "stream_missing_pages",
        ["import_runs", "standings_pages"],
        [],
    ),
]


def split_into_two_loads(table, rows):
    """Shuffle the rows and split them 80/20 into an initial load and a late-arriving load.

    Archives are kept in ID order instead, and the first one is redelivered in the second load.
    """
    if table == "game_archives":
        rows = sorted(rows, key=lambda row: row["archive_id"])
        return rows[:1], rows
    Random(5).shuffle(rows)
    split_index = len(rows) * 4 // 5
    return rows[:split_index], rows[split_index:]


class CrashAfterCommitWarehouse(Warehouse):
    def commit(self, *writes, notes=None):
        super().commit(*writes, notes=notes)
        raise RuntimeError("stopped before Spark recorded the batch")


def test_batch_replayed_after_crash_is_not_applied_twice(spark, landing, warehouse):
    def copy_games(target):
        games = stream_table(spark, landing, "games")
        run_stream(
            "copy", games, target, lambda batch: [target.appending("games", batch)]
        )
        return target.read("games").count()

    write_input_files(landing, games=[make_game(), make_game()])
    with pytest.raises(StreamingQueryException):
        copy_games(CrashAfterCommitWarehouse(spark, warehouse.root))
    write_input_files(landing, games=[make_game()])
    assert copy_games(Warehouse(spark, warehouse.root)) == 3


def test_aggregation_state_is_recovered_after_post_commit_crash(
    spark, landing, warehouse, either_way
):
    def run_standings_stream(target):
        stats = stream_table(spark, landing, "division_stats")
        follow_live_standings(target, stats, make_df(spark, "divisions", [division()]))
        return values(target.read(LIVE_STANDINGS), "trophy", "readings")

    write_input_files(
        landing,
        division_stats=[
            make_standing(at(5), 7),
            make_standing(at(5), 1, division="unknown"),
        ],
    )
    with pytest.raises(StreamingQueryException):
        run_standings_stream(CrashAfterCommitWarehouse(spark, warehouse.root))
    write_input_files(landing, division_stats=[make_standing(at(0), 3)])
    assert run_standings_stream(Warehouse(spark, warehouse.root)) == [(7, 2)]


def test_activated_divisions_include_history_and_removed_divisions_are_dropped(
    spark, landing, warehouse, either_way
):
    def run_standings_stream(*divisions):
        stats = stream_table(spark, landing, "division_stats")
        follow_live_standings(warehouse, stats, make_df(spark, "divisions", divisions))
        return values(
            warehouse.read(LIVE_STANDINGS), "division", "readings", "best_ranking"
        )

    write_input_files(
        landing,
        division_stats=[make_standing(at(0), 1, division=name) for name in "abbc"],
    )
    assert run_standings_stream(division("a"), division("b", is_active=False)) == [
        ("a", 1, 1)
    ]
    write_input_files(
        landing, division_stats=[make_standing(at(5), 1, division="b", ranking=3)]
    )
    assert run_standings_stream(division("b"), division("c")) == [
        ("b", 3, 1),
        ("c", 1, 1),
    ]


def test_archive_arriving_before_its_import_run_is_not_lost(spark, landing, warehouse):
    def run_archives_stream():
        main(
            ["follow", "archives", f"--data={landing}", f"--warehouse={warehouse.root}"]
        )
        return values(Warehouse(spark, warehouse.root).read("games"), "id")

    write_input_files(landing, game_archives=[make_archive(1, 7, make_entry("early"))])
    assert run_archives_stream() == []
    write_input_files(landing, import_runs=[run(7, make_league_response())])
    assert run_archives_stream() == [("early",)]


def test_session_extends_past_midnight_without_reading_older_partitions(
    spark, landing, warehouse
):
    def ingest_games(*minutes):
        write_input_files(landing, games=[make_game(at(minute)) for minute in minutes])
        follow_sessions(warehouse, stream_table(spark, landing, "games"))

    midnight = 24 * 60 - at(0).hour * 60 - at(0).minute
    ingest_games(midnight - 3000, midnight - 2, midnight + 2)
    # Corrupt the first day's files so that any read of that partition fails the test.
    for file in Path(warehouse.root, warehouse.folders(LIVE_SESSIONS)[0]).glob(
        "*.parquet"
    ):
        file.write_bytes(b"corrupted")
    ingest_games(*range(midnight + 5, midnight + 125, 5))
    ingest_games(midnight + 125)
    _, last_day_folder = warehouse.folders(LIVE_SESSIONS)
    sessions = spark.read.parquet(f"{warehouse.root}/{last_day_folder}")
    assert values(sessions, "session_start", "games") == [(at(midnight - 2), 27)]


def test_single_file_table_can_be_streamed(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = run_sql(data_dir, definition("stream_play_sessions"))
    assert_same_rows(jobs.stream_play_sessions(spark, data_dir).toArrow(), expected)


def test_stream_without_input_files_produces_empty_table(spark, tmp_path):
    (tmp_path / "games.parquet").mkdir()
    assert jobs.stream_sliding_form(spark, tmp_path).isEmpty()
