"""Tests that write jobs are idempotent, recover from failures and support incremental loads."""

from datetime import timedelta

import pytest

from rungwise.plans.ingest import importer
from rungwise.plans.ingest.quarantine import QUARANTINE
from rungwise.plans.models.games import count_streaks
from rungwise.plans.models.refresh import refresh_overview, refresh_streaks
from rungwise.plans.models.standings import build_overview
from rungwise.plans.quality.declared import split_by_tests
from rungwise.plans.roster import DivisionPartitionMap
from rungwise.plans.upkeep.backfill import backfill_games
from rungwise.plans.upkeep.close_out import close_divisions
from rungwise.plans.upkeep.condense import compact_standings
from rungwise.plans.upkeep.repair import fill_gaps
from rungwise.sources.scratch import checkpoint
from rungwise.sources.warehouse import PARTITION_COLUMN, Warehouse
from tests.costs import max_rows_per_task, rows_read, run_with_stage_metrics
from tests.rows import (
    WEEK_START,
    make_archive,
    at,
    division,
    make_entry,
    make_game,
    make_league_response,
    make_page,
    run,
    make_standing,
    make_standings_html,
)
from tests.support import (
    assert_same_rows,
    make_df,
    write_input_files,
    session_settings,
    commit_rows,
    values,
)


def test_import_keeps_standings_if_games_fail_and_resumes_without_duplicates(
    spark, landing, warehouse, monkeypatch
):
    existing_game = make_game(id="stored", white_rating=1)
    first_page = make_page(1, 1, make_standings_html(("ann", 5, 1), ("bob", 3, 2)))
    write_input_files(
        landing,
        divisions=[division(players=["cy"])],
        division_stats=[make_standing(at(-5), 1)],
        games=[existing_game],
        # The second response simulates an error page.
        import_runs=[run(1, make_league_response()), run(2, "<html>")],
        standings_pages=[
            first_page,
            make_page(2, 3, make_standings_html(("ann", 4, 1))),
        ],
        game_archives=[
            make_archive(1, 1, make_entry("stored"), make_entry("a")),
            make_archive(2, 3, make_entry("b")),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(importer, "game_writes", lambda *_: 1 / 0)
        importer.run_import(warehouse, landing)
    warehouse = Warehouse(spark, warehouse.root)
    assert [warehouse.read(table).count() for table in ("division_stats", "games")] == [
        3,
        1,
    ]

    # Run 3 is older than run 1 and arrives after its page and archive.
    write_input_files(
        landing,
        import_runs=[run(3, make_league_response(week=12), fetched_at=at(-5))],
        standings_pages=[
            first_page,
            make_page(3, 1, make_standings_html(("ann", 6, 1))),
        ],
    )
    for _ in range(2):
        report = importer.run_import(warehouse, landing)
        assert values(report, "run_id", "status", "standings_added", "games_added") == [
            (1, "loaded", 2, 1),
            (2, "rejected", 0, 0),
            (3, "loaded", 1, 1),
        ]
    ids = values(warehouse.read("division_stats"), "id")
    assert len(set(ids)) == len(ids) == 4
    assert dict(values(warehouse.read("games"), "id", "white_rating")) == {
        "a": 1500,
        "b": 1500,
        "stored": 1,
    }
    assert values(warehouse.read("divisions"), "description", "players") == [
        ("Jade League - 2024 Week 13", ["cy"])
    ]
    assert values(warehouse.read(QUARANTINE), "record_id", "raw_text") == [
        (2, "<html>")
    ]


def test_fill_gaps_is_idempotent_and_assigns_unique_ids(warehouse):
    rows = [make_standing(at(0), 0), make_standing(at(20), 8)]
    commit_rows(
        warehouse, warehouse.replacing, divisions=[division()], division_stats=rows
    )
    divisions = warehouse.read("divisions")
    assert [fill_gaps(warehouse, divisions).count() for _ in range(2)] == [3, 0]
    stored_rows = warehouse.read("division_stats").orderBy("id").toArrow().to_pylist()
    assert stored_rows[:2] == rows and len({row["id"] for row in stored_rows}) == 5


def test_overview_refresh_matches_full_rebuild_and_skips_unchanged_divisions(warehouse):
    names = ["quiet", "busy", "ending", "starting"]
    commit_rows(
        warehouse,
        warehouse.replacing,
        divisions=[division(name, is_active=name != "starting") for name in names],
        division_stats=[make_standing(at(0), 1, division=name) for name in names],
    )
    # Mark the stored rows with a sentinel value to detect which ones are recomputed.
    marked = refresh_overview(warehouse).replace(0, -1, "downtime")
    partition_map = DivisionPartitionMap(
        warehouse, "standings_overview", warehouse.read("divisions")
    )
    warehouse.commit(
        warehouse.replacing(
            "standings_overview", partition_map.placed(marked), PARTITION_COLUMN
        )
    )

    commit_rows(
        warehouse,
        warehouse.appending,
        division_stats=[make_standing(at(60), 9, division="busy")],
    )
    commit_rows(
        warehouse,
        warehouse.replacing,
        divisions=[division(name, is_active=name != "ending") for name in names],
    )
    refreshed = refresh_overview(warehouse)
    assert values(refreshed.where("downtime = -1"), "division") == [("quiet",)]
    rebuilt = build_overview(
        warehouse.read("division_stats"), warehouse.read("divisions")
    )
    assert_same_rows(refreshed.replace(-1, 0, "downtime").toArrow(), rebuilt.toArrow())

    folders = warehouse.folders("standings_overview")
    refresh_overview(warehouse)
    assert warehouse.folders("standings_overview") == folders


def test_refresh_does_not_rewrite_unaffected_week_partitions(warehouse):
    weeks = [
        division(f"w{n}", start_time=WEEK_START - timedelta(weeks=n)) for n in range(4)
    ]
    stats = [
        make_standing(week["start_time"], 1, division=week["id"]) for week in weeks
    ]
    commit_rows(warehouse, warehouse.replacing, divisions=weeks, division_stats=stats)
    refresh_overview(warehouse)
    folders_before = set(warehouse.folders("standings_overview"))

    # The division that gains a row also moves to another week. No stale rows may remain.
    commit_rows(
        warehouse,
        warehouse.replacing,
        divisions=[division("w0", start_time=at(0)), *weeks[1:]],
    )
    commit_rows(
        warehouse,
        warehouse.appending,
        division_stats=[make_standing(at(0), 9, division="w0")],
    )
    rebuilt = build_overview(
        warehouse.read("division_stats"), warehouse.read("divisions")
    )
    assert_same_rows(refresh_overview(warehouse).toArrow(), rebuilt.toArrow())
    assert (
        len(folders_before) == 4
        and len(folders_before & set(warehouse.folders("standings_overview"))) == 3
    )


def test_refresh_does_not_rescan_to_find_divisions_and_partitions(spark, warehouse):
    def count_refresh_scans(division_id):
        rows = [
            make_standing(at(5 * poll), poll, division=division_id)
            for poll in range(2000)
        ]
        commit_rows(warehouse, warehouse.appending, division_stats=rows)
        _, stages = run_with_stage_metrics(spark, lambda: refresh_overview(warehouse))
        return round(rows_read(stages) / len(rows))

    commit_rows(
        warehouse, warehouse.replacing, divisions=[division("old"), division("new")]
    )
    # Summarising, shuffling and partitioning the rows take one scan each. Incremental loads
    # need an extra scan first to find the affected divisions.
    assert [count_refresh_scans(name) for name in ("old", "new")] == [3, 4]


def test_refresh_of_empty_overview_handles_nulls_and_duplicate_ids(warehouse):
    divisions = [division(), division("undated", start_time=None)]
    commit_rows(warehouse, warehouse.replacing, divisions=divisions, division_stats=[])
    assert refresh_overview(warehouse).isEmpty()
    rows = [
        make_standing(at(0), 1, division=name)
        for name in ("d", "undated", "unlisted", None)
    ]
    commit_rows(
        warehouse,
        warehouse.appending,
        division_stats=[*rows, *rows, make_standing(None, None, None)],
    )
    assert values(
        refresh_overview(warehouse), "division", "username", "is_most_recent"
    ) == [("d", None, 0), *[("d", "ann", 1)] * 2, *[("undated", "ann", 1)] * 2]


def test_merge_stage_count_is_independent_of_partition_count(spark, warehouse):
    def count_merge_stages(table, num_partitions):
        def make_partitioned_df(*keys):
            rows = [
                (key, f"{partition:02d}")
                for key in keys
                for partition in range(num_partitions)
            ]
            return checkpoint(
                make_df(spark, f"key int, {PARTITION_COLUMN} string", rows)
            )

        warehouse.commit(
            warehouse.replacing(
                table, make_partitioned_df(1, 2, None), PARTITION_COLUMN
            )
        )
        merge_write = warehouse.merging(
            table,
            make_partitioned_df(3),
            make_partitioned_df(2, None),
            PARTITION_COLUMN,
        )
        _, stages = run_with_stage_metrics(spark, lambda: warehouse.commit(merge_write))
        assert values(warehouse.read(table, ["01"]), "key") == [(1,), (3,)]
        return len(stages)

    assert count_merge_stages("many", 8) == count_merge_stages("few", 2)


def test_late_arriving_loss_splits_existing_streak_once(warehouse):
    games = [make_game(at(minute)) for minute in range(5)] + [
        make_game(white="bob", division="ending")
    ] * 2
    commit_rows(
        warehouse,
        warehouse.replacing,
        divisions=[division(), division("ending")],
        games=games,
    )
    refresh_streaks(warehouse)
    commit_rows(warehouse, warehouse.appending, games=[make_game(at(2, 30), "timeout")])
    commit_rows(warehouse, warehouse.replacing, divisions=[division()])
    assert values(
        refresh_streaks(warehouse), "change", "username", "old_streak", "new_streak"
    ) == [
        ("added", "ann", None, 3),
        ("changed", "ann", 5, 3),
        ("removed", "bob", 2, None),
    ]
    assert refresh_streaks(warehouse).isEmpty()
    rebuilt = count_streaks(warehouse.read("games"), warehouse.read("divisions"))
    assert_same_rows(warehouse.read("win_streaks").toArrow(), rebuilt.toArrow())


def test_streak_refresh_skips_loads_that_predate_affected_divisions(
    warehouse, monkeypatch
):
    def load_two_wins(division_id):
        commit_rows(
            warehouse,
            warehouse.appending,
            games=[make_game(at(m), division=division_id) for m in (0, 1)],
        )
        return values(
            refresh_streaks(warehouse), "division", "old_streak", "new_streak"
        )

    def scan_spy(self, table, folders):
        scanned_folders.update(folders)
        return original_scan(self, table, folders)

    commit_rows(
        warehouse, warehouse.replacing, divisions=[division("old"), division("new")]
    )
    load_two_wins("old")
    load_two_wins("new")
    original_scan = Warehouse._scan
    scanned_folders = set()
    monkeypatch.setattr(Warehouse, "_scan", scan_spy)
    assert load_two_wins("new") == [("new", 2, 4)]
    assert [folder in scanned_folders for folder in warehouse.folders("games")] == [
        False,
        True,
        True,
    ]
    assert load_two_wins("old") == [("old", 2, 4)]


def test_late_arriving_division_is_closed_from_previously_processed_standings(
    spark, warehouse
):
    rows = [make_standing(at(5), 3, division="late"), make_standing(at(99), 1)]
    commit_rows(warehouse, warehouse.replacing, divisions=[division()])
    assert close_divisions(warehouse, make_df(spark, "division_stats", rows)).isEmpty()

    # The only new row has an old timestamp, so the latest event time must persist across runs.
    rows.append(make_standing(at(0), 2, "bob", division="late"))
    commit_rows(
        warehouse, warehouse.appending, divisions=[division("late", end_time=at(10))]
    )
    final_standings = close_divisions(warehouse, make_df(spark, "division_stats", rows))
    assert values(final_standings, "username", "trophy", "in_last_snapshot") == [
        ("ann", 3, True),
        ("bob", 2, False),
    ]


def test_close_divisions_is_idempotent_and_records_state_at_close(spark, warehouse):
    ended_divisions = [division(name, end_time=at(10)) for name in ("d", "unpolled")]
    commit_rows(
        warehouse,
        warehouse.replacing,
        divisions=[*ended_divisions, division("running")],
    )
    stats = make_df(
        spark, "division_stats", [make_standing(at(10), 3), make_standing(at(11), 4)]
    )
    for _ in range(2):
        assert values(close_divisions(warehouse, stats), "trophy", "was_active") == [
            (3, True)
        ]
    assert values(warehouse.read("divisions").where("is_active"), "id") == [
        ("running",)
    ]


def test_snapshots_arriving_after_close_update_final_standings(spark, warehouse):
    ended_divisions = [division(name, end_time=at(10)) for name in ("d", "unpolled")]
    commit_rows(warehouse, warehouse.replacing, divisions=ended_divisions)
    rows = [make_standing(at(5), 3), make_standing(at(99), 1, division="running")]
    close_divisions(warehouse, make_df(spark, "division_stats", rows))
    rows += [make_standing(at(10), 9), make_standing(at(10), 2, "bob")]
    rows += [make_standing(at(0), 4, division="unpolled")]
    final_standings = close_divisions(warehouse, make_df(spark, "division_stats", rows))
    assert values(final_standings, "division", "username", "trophy", "was_active") == [
        ("d", "ann", 9, True),
        ("d", "bob", 2, True),
        ("unpolled", "ann", 4, True),
    ]


def test_compaction_quarantines_incomplete_rows_and_is_idempotent(spark, warehouse):
    rows = [
        make_standing(at(0, 50), 1),
        make_standing(at(0, 10), 2),
        make_standing(at(0, 20), None),
    ]
    compacted = compact_standings(warehouse, make_df(spark, "division_stats", rows))
    assert warehouse.read("rejected_standings").toArrow().to_pylist() == rows[2:]
    assert compact_standings(warehouse, compacted).toArrow().to_pylist() == rows[1:2]


def test_backfill_changes_only_the_division_of_assigned_games(spark, warehouse):
    rows = [
        make_game(division=None),
        make_game(white="stranger", division=None),
        make_game(division="other"),
    ]
    tables = {
        "games": rows,
        "divisions": [division(players=["ANN"])],
        "division_stats": [],
    }
    backfill_games(warehouse, *(make_df(spark, *table) for table in tables.items()))
    stored_rows = warehouse.read("games").orderBy("id").toArrow().to_pylist()
    assert stored_rows == [rows[0] | {"division": "d"}, *rows[1:]]


def test_quality_checks_split_rows_into_passing_and_failing_tables(spark, warehouse):
    rows = [
        make_game(id="good", division=None),
        make_game(id="bad", rules="go", url=None),
    ]
    violations = split_by_tests(warehouse, {"games": make_df(spark, "games", rows)})
    assert values(violations, "column_name", "bad_value") == [
        ("rules", "go"),
        ("url", None),
    ]
    assert values(warehouse.read("games_passing"), "id") == [("good",)]
    assert values(warehouse.read("games_failing"), "id") == [("bad",)]


def test_final_standings_sort_respects_rows_per_task_limit(spark, warehouse):
    rows = [
        make_standing(at(5 * poll), poll, f"p{n}")
        for poll in range(30)
        for n in range(100)
    ]
    stats = make_df(spark, "division_stats", rows).coalesce(1)
    commit_rows(
        warehouse, warehouse.replacing, divisions=[division(end_time=at(5 * 28))]
    )
    with session_settings(spark, {"spark.rungwise.rowsPerTask": "500"}):
        final_standings, stages = run_with_stage_metrics(
            spark, lambda: close_divisions(warehouse, stats)
        )
    assert values(final_standings, "trophy") == [(28,)] * 100
    assert max(stage.rows_fetched for stage in stages) == 29 * 100
    assert max_rows_per_task(stages) <= 500
