"""Tests for the import/export cycle, named warehouse views, and edits to tracked players."""

from random import Random

import pytest

from rungwise.cli import main
from rungwise.plans.models import dashboard
from rungwise.plans.models.views import open_warehouse
from rungwise.plans.upkeep.players import apply_edits, change_players
from rungwise.sources.csv_files import publish_csv
from rungwise.sources.warehouse import Warehouse
from tests.costs import rows_read, run_with_stage_metrics
from tests.rows import (
    at,
    division,
    make_game,
    make_league_response,
    make_page,
    run,
    make_standing,
    make_standings_html,
)
from tests.support import make_df, write_input_files, commit_rows, values


def test_failed_export_preserves_import_and_retry_completes_cycle(
    spark, landing, warehouse, tmp_path, monkeypatch
):
    def write_poll_files(run_id):
        page_html = make_standings_html(("ann", run_id, 1), ("bob", 0, 2))
        write_input_files(
            landing,
            import_runs=[run(run_id, make_league_response())],
            standings_pages=[
                make_page(run_id, run_id, page_html, fetched_at=at(5 * run_id))
            ],
        )

    cycle_args = [
        "cycle",
        f"--data={landing}",
        f"--warehouse={warehouse.root}",
        f"--target={tmp_path}",
    ]
    write_poll_files(1)
    main(cycle_args)
    write_poll_files(2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(dashboard, "export_overview", lambda *_: 1 / 0)
        main(cycle_args)
    assert Warehouse(spark, warehouse.root).read("division_stats").count() == 4
    assert spark.read.csv(f"{tmp_path}/current", header=True).count() == 2

    main(cycle_args)
    reports_df = Warehouse(spark, warehouse.root).read(dashboard.CYCLE_REPORTS)
    assert values(
        reports_df, "cycle", "first_id", "last_id", "exported_rows", "latest_ts"
    ) == [
        (1, 1, 2, 2, "2024-03-31T03:05:00"),
        (2, 3, 4, 4, "2024-03-31T03:10:00"),
    ]


def test_report_scans_export_once_and_skips_standings_predating_first_import(
    spark, warehouse, tmp_path
):
    stats = [make_standing(at(0), 1) for _ in range(2000)]
    divisions = [division(), division("blank"), division("unseen")]
    commit_rows(
        warehouse,
        warehouse.replacing,
        divisions=divisions,
        division_stats=stats,
        games=[],
    )
    reported_version = dashboard._get_reported_version(warehouse)
    imported_df = make_df(
        spark, "id long, division string, page_id long", [(10**9, "d", 1)]
    )
    warehouse.commit(
        warehouse.appending("division_stats", imported_df),
        warehouse.replacing("win_streaks", make_df(spark, "division string", [])),
    )
    export_rows = [
        (None, "x", 1),
        ("blank", None, None),
        *(("d", f"t{n % 3}", 5) for n in range(2000)),
    ]
    export_df = make_df(
        spark, "division string, ts string, downtime_1d long", export_rows
    )
    sort_keys = "division", "ts"
    publish_csv(
        export_df.repartitionByRange(3, *sort_keys).sortWithinPartitions(*sort_keys),
        tmp_path,
    )

    def collect_report():
        columns = (
            "division",
            "first_id",
            "exported_rows",
            "first_line",
            "latest_ts",
            "downtime_sum",
        )
        return values(
            dashboard._build_cycle_report(warehouse, 1, reported_version, tmp_path),
            *columns,
        )

    actual, stages = run_with_stage_metrics(spark, collect_report)
    assert actual == [
        ("blank", None, 1, 2, None, None),
        ("d", 10**9, 2000, 3, "t2", 10_000),
        ("unseen", None, 0, None, None, None),
    ]
    assert rows_read(stages) < 1.1 * len(export_rows)


def test_another_session_sees_rebuild_after_reopening_warehouse(
    spark, landing, warehouse
):
    def collect_scorecard():
        columns = "username", "trophy", "games", "wins", "longest_streak"
        return values(dashboard.build_scorecard(reader_session), *columns)

    reader_session = spark.newSession()
    write_input_files(
        landing,
        divisions=[division()],
        division_stats=[
            make_standing(at(0), 1),
            make_standing(at(0), 2),
            make_standing(at(0), 0, None),
        ],
        games=[
            make_game(at(1), white="ANN"),
            make_game(at(2), white="ANN"),
            make_game(at(3), "timeout"),
        ],
    )
    dashboard.publish_warehouse(warehouse, landing)
    open_warehouse(reader_session, warehouse.root)
    write_input_files(landing, division_stats=[make_standing(at(5), 7, "bob")])
    dashboard.publish_warehouse(warehouse, landing)
    assert collect_scorecard() == [("ann", 2, 3, 2, 2)]
    open_warehouse(reader_session, warehouse.root)
    assert collect_scorecard() == [("bob", 7, 0, 0, None)]


def test_apply_edits_matches_sequential_replay(spark):
    rng = Random(1)
    names = ["ann", "ANN", " ann", "Straße", "STRASSE", "bob"]
    player_lists = {
        f"d{n}": rng.choices([*names, None], k=n % 5) if n % 3 else None
        for n in range(90)
    }
    divisions_df = make_df(
        spark,
        "divisions",
        [
            division(division_id, players=players)
            for division_id, players in player_lists.items()
        ],
    )
    edits = [
        (rng.choice([*player_lists]), rng.choice(names), n % 5 < 3, n)
        for n in range(300)
    ]
    for division_id, name, is_add, _ in edits:
        players = player_lists[division_id] or []
        other_players = [
            player
            for player in players
            if player is None or player.casefold() != name.casefold()
        ]
        if is_add and other_players == players:
            player_lists[division_id] = [*players, name]
        elif not is_add and players:
            player_lists[division_id] = other_players
    edits = make_df(
        spark, "division string, name string, adds boolean, order int", edits[::-1] * 2
    )
    assert (
        dict(values(apply_edits(divisions_df, edits), "id", "players")) == player_lists
    )


def test_import_preserves_players_set_via_cli(spark, landing, warehouse, capsys):
    commit_rows(
        warehouse,
        warehouse.replacing,
        divisions=[division(players=["old"]), division("other")],
    )
    with pytest.raises(ValueError, match="no division"):
        change_players(warehouse, "unknown", add=["ann"])
    warehouse_arg = f"--warehouse={warehouse.root}"
    main(
        [
            "players",
            warehouse_arg,
            "d",
            "--set",
            "ann",
            "bob",
            "--remove",
            "ANN",
            "--add",
            "cy",
            "Bob",
        ]
    )
    write_input_files(landing, import_runs=[run(1, make_league_response())])
    main(["follow", "runs", f"--data={landing}", warehouse_arg])
    capsys.readouterr()
    main(["sql", warehouse_arg, "SELECT level, players FROM divisions WHERE id = 'd'"])
    assert "jade|[bob, cy]" in capsys.readouterr().out
