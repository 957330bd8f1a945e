"""Tests for the scan, shuffle and checkpoint costs and the output of the repaired overview."""

from rungwise.plans.upkeep.repair import build_repaired_overview
from rungwise.sources.tables import read_tables
from tests.costs import rows_read, run_with_stage_metrics
from tests.rows import at, division, make_standing
from tests.support import make_df, write_input_files, values


def test_repaired_overview_does_not_checkpoint_full_standings(spark, monkeypatch):
    def checkpoint_spy(self):
        checkpointed_df = original_checkpoint(self)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    polls = [poll for poll in range(401) if poll % 4 != 1]
    rows = [
        make_standing(at(5 * poll), poll, f"p{n}") for poll in polls for n in range(20)
    ]
    stats = make_df(spark, "division_stats", rows)
    divisions = make_df(spark, "divisions", [division()])
    original_checkpoint = type(stats).checkpoint
    row_counts = []
    monkeypatch.setattr(type(stats), "checkpoint", checkpoint_spy)
    assert build_repaired_overview(stats, divisions).count() == 401 * 20
    assert sum(row_counts) < len(rows) / 10


def test_standings_are_read_three_times_and_shuffled_once(spark, landing):
    polls = [poll for poll in range(100) if poll != 50]
    rows = [
        make_standing(at(5 * poll), poll, f"p{n}") for poll in polls for n in range(120)
    ]
    write_input_files(landing, divisions=[division()], division_stats=rows)
    tables = read_tables(spark, landing, "division_stats", "divisions")
    _, stages = run_with_stage_metrics(spark, lambda: build_repaired_overview(*tables))
    assert rows_read(stages) < 3.5 * len(rows)
    assert sum(stage.rows_shuffled for stage in stages) < 1.5 * len(rows)


def test_gaps_are_interpolated_between_last_written_complete_rows(spark, either_way):
    rows = [make_standing(at(0, 50), 90) for _ in range(15)]
    rows += [
        make_standing(at(0, 10), 10),
        make_standing(at(0, 20), None),
        make_standing(None, 7),
    ]
    rows += [make_standing(at(5), 3, None), make_standing(at(5), 3, division=None)]
    rows += [make_standing(at(10), 20)] * 2
    rows += [make_standing(at(20), 40), make_standing(at(25), 50, ranking=None)]
    stats = make_df(spark, "division_stats", rows)
    divisions = make_df(spark, "divisions", [division()])
    overview = build_repaired_overview(stats, divisions)
    assert values(overview, "ts", "trophy", "is_filled", "is_most_recent") == [
        (at(60), 10, False, 0),
        (at(65), 15, True, 0),
        (at(70), 20, False, 0),
        (at(75), 30, True, 0),
        (at(80), 40, False, 1),
    ]
