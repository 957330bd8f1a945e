"""Tests for parsing and loading the raw feeds. The malformed responses below are synthetic."""

import re

import pytest

from rungwise import jobs
from rungwise.plans.ingest import importer
from rungwise.plans.ingest.games import LOADED_ARCHIVES
from rungwise.plans.ingest.standings import LOADED_PAGES
from rungwise.sources.feeds import parse_archives, parse_pages, parse_runs
from rungwise.sources.tables import read_table
from tests.rows import (
    make_archive,
    at,
    make_entry,
    make_league_response,
    make_page,
    run,
    make_standing,
    make_standings_html,
    make_standings_json,
)
from tests.support import write_input_files, session_settings, values


def shuffled_columns(plan):
    """Return the names of all columns that pass through an Exchange node in a physical plan."""
    children = [plan.children().apply(n) for n in range(plan.children().size())]
    node_columns = (
        re.findall(r"(\w+)#", plan.output().toString())
        if plan.nodeName() == "Exchange"
        else []
    )
    return set(node_columns).union(*map(shuffled_columns, children))


def test_large_page_with_unescaped_quotes_is_quarantined(spark, landing):
    unescaped_json = make_standings_json(*((f"p{n}", n, n) for n in range(2000)))
    malformed_page = make_page(
        1, 1, f'<div data-json="{unescaped_json}" id="leagues-division"></div>'
    )
    write_input_files(
        landing,
        standings_pages=[
            malformed_page,
            malformed_page,
            make_page(2, 1, make_standings_html(("ann", 1, 1))),
        ],
    )
    assert len(unescaped_json) > 130_000
    quarantined_df = jobs.payload_quarantine(spark, landing)
    assert values(quarantined_df, "record_id", "reason") == [(1, "unreadable")]


def test_duplicate_json_key_uses_last_value_in_new_session(spark, landing):
    archive = make_archive(1, 1, make_entry("a"), make_entry("b"))
    archive["body"] = archive["body"].replace('"rules"', '"rules": "old", "rules"')
    write_input_files(
        landing, import_runs=[run(1, make_league_response())], game_archives=[archive]
    )
    for job in (jobs.games_insert_if_absent, jobs.stream_games_insert):
        games_df = job(spark.newSession(), landing)
        assert values(games_df, "id", "rules") == [("a", "chess"), ("b", "chess")]


@pytest.mark.parametrize(
    "feed, parse",
    [
        ("import_runs", parse_runs),
        ("standings_pages", parse_pages),
        ("game_archives", parse_archives),
    ],
)
def test_valid_payloads_are_not_shuffled(spark, landing, feed, parse):
    query_execution = parse(read_table(spark, landing, feed))._jdf.queryExecution()
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert not shuffled_columns(query_execution.executedPlan()) & {
            "html",
            "body",
            "document",
            "games",
        }


@pytest.mark.parametrize("partitions", ["1", "5"])
def test_appended_ids_continue_sequence_in_page_order(spark, landing, partitions):
    write_input_files(landing, division_stats=[make_standing(at(0), 1, id=100)])
    for page_id in (4, 9, 1, 6, 3, 8):
        page_html = make_standings_html(*[("ann", 1, 1)] * (page_id % 4))
        write_input_files(landing, standings_pages=[make_page(page_id, 1, page_html)])
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        appended_df = jobs.standings_append(spark, landing)
    assert values(appended_df, "id", "page_id", "position") == [
        (101, 1, 1),
        (102, 3, 1),
        (103, 3, 2),
        (104, 3, 3),
        (105, 6, 1),
        (106, 6, 2),
        (107, 9, 1),
    ]


def test_import_logs_responses_as_loaded_unless_their_run_is_missing(
    landing, warehouse
):
    page_html = make_standings_html(("ann", 1, 1))
    write_input_files(
        landing,
        import_runs=[run(1, make_league_response())],
        standings_pages=[
            make_page(1, 1, None),
            make_page(2, 1, page_html),
            make_page(3, 1, page_html),
            make_page(4, 2, page_html),
        ],
        game_archives=[make_archive(1, 1), make_archive(2, 2)],
    )
    assert values(importer.run_import(warehouse, landing), "standings_added") == [(1,)]
    assert values(warehouse.read(LOADED_PAGES), "page_id") == [(1,), (2,), (3,)]
    assert values(warehouse.read(LOADED_ARCHIVES), "archive_id") == [(1,)]
