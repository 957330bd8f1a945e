"""End-to-end tests that run CLI commands in the order an operator would."""

from pathlib import Path

import pytest

from rungwise.cli import main
from rungwise.sources.warehouse import Warehouse
from tests.rows import (
    at,
    make_league_response,
    make_page,
    run,
    make_standing,
    make_standings_html,
)
from tests.support import write_input_files


def test_ingested_page_appears_in_export_and_models(spark, landing, tmp_path, capsys):
    write_input_files(
        landing,
        division_stats=[make_standing(at(-10), 1)],
        import_runs=[run(1, make_league_response())],
        standings_pages=[make_page(1, 1, make_standings_html(("ann", 5, 1)))],
    )
    warehouse_dir = tmp_path / "warehouse"
    main(["import", f"--data={landing}", f"--warehouse={warehouse_dir}"])
    assert "loaded" in capsys.readouterr().out
    main(["repair", f"--warehouse={warehouse_dir}"])

    main(
        [
            f"--output={tmp_path}/coverage",
            "run",
            "active_division_coverage",
            f"--data={warehouse_dir}",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/coverage").first().coverage == 1

    main(["export", f"--data={warehouse_dir}", f"--target={tmp_path}/export"])
    (csv_file,) = Path(capsys.readouterr().out.splitlines()[-1]).glob("*.csv")
    assert [line.split(",")[:4] for line in csv_file.read_text().splitlines()] == [
        ["division", "ts", "username", "trophy"],
        ["d", "2024-03-31T03:00:00", "ann", "5"],
        ["d", "2024-03-31T02:55:00", "ann", "3"],
        ["d", "2024-03-31T02:50:00", "ann", "1"],
    ]

    for command in ("close", "refresh"):
        main([command, f"--warehouse={warehouse_dir}"])
    main(
        [
            "build",
            f"--data={warehouse_dir}",
            f"--openings={landing}",
            f"--root={tmp_path}",
        ]
    )
    for root in (warehouse_dir, tmp_path / "dev"):
        assert Warehouse(spark, root).read("standings_overview").count() == 3


def test_unknown_job_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data=anywhere"])
    assert "standings_overview" in capsys.readouterr().err
