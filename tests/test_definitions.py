"""Check each batch job against its SQL definition, if any, on sample tables with edge cases."""

import pytest

from rungwise import jobs
from rungwise.definitions import has_sql_definition
from tests.rows import at, division, make_standing
from tests.support import assert_matches_sql_definition, write_input_files

# Streaming jobs are checked against their SQL definitions in the micro-batch tests.
BATCH_JOBS = [
    name
    for name in jobs.__all__
    if has_sql_definition(name) and not name.startswith("stream_")
]

# Together, these cover every operator with a separate code path for hot keys or large lookups.
SKEW_SENSITIVE_JOBS = [
    "standings_overview",
    "standings_gap_fill",
    "win_streaks",
    "nearest_trophy_deltas",
    "downtime_by_clock",
    "rival_overtakes",
    "division_close_out",
    "division_games",
    "archive_fetch_plan",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_sql_definition(spark, sample_dir, name):
    assert_matches_sql_definition(
        getattr(jobs, name)(spark, sample_dir), name, sample_dir
    )


@pytest.mark.parametrize("name", SKEW_SENSITIVE_JOBS)
def test_large_scale_plan_matches_sql_definition(spark, sample_dir, at_scale, name):
    assert_matches_sql_definition(
        getattr(jobs, name)(spark, sample_dir), name, sample_dir
    )


@pytest.mark.parametrize("name", ["standings_overview", "standings_gap_fill"])
def test_hot_key_duplicate_fan_out_matches_sql_definition(
    spark, landing, at_scale, name
):
    rows = [make_standing(at(minute), 3) for minute in (0, 10, 30, 75)]
    rows += [make_standing(ts, i % 5) for ts in (at(15), None) for i in range(20)]
    write_input_files(landing, divisions=[division()], division_stats=rows)
    assert_matches_sql_definition(getattr(jobs, name)(spark, landing), name, landing)


def test_appended_standings_match_valid_page_entries(spark, sample_dir):
    appended_df = jobs.standings_append(spark, sample_dir)
    assert_matches_sql_definition(appended_df.drop("id"), "snapshot_rows", sample_dir)
