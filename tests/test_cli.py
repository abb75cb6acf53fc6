import csv
import io
import os
import subprocess
import sys
from pathlib import Path

import pytest

import caseatlas
from caseatlas import cli
from tests.compare import assert_rows
from tests.samples import day, report, write_data_folder, write_reports


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces ``{}`` in the command with ``tmp_path``."""
    write_reports(
        tmp_path / "landing" / "snapshot.parquet", [report(1, 1), report(9, 9)]
    )
    return lambda command: cli.run(command.replace("{}", str(tmp_path)).split(), spark)


def test_invalid_arguments_exit_with_status_2():
    repo_root = Path(caseatlas.__file__).parents[1]
    command = [sys.executable, "-m", "caseatlas", "daily"]
    result = subprocess.run(
        command, cwd=repo_root, capture_output=True, timeout=120, check=False
    )
    assert result.returncode == 2
    assert b"--start-date" in result.stderr


def test_nightly_ingests_each_snapshot_once_and_updates_dashboard(
    spark, run, tmp_path, capsys
):
    path_args = "--input {}/landing --warehouse {}/tables"
    run(f"backfill {path_args}")
    run(f"nightly {path_args} --run-date 2024-01-09")
    run(f"nightly {path_args} --run-date 2024-01-10")
    snapshot_path = write_reports(
        tmp_path / "landing" / "snapshot.parquet", [report(1, 5), report(9, 50)]
    )
    os.utime(snapshot_path, (0, snapshot_path.stat().st_mtime + 60))
    run(f"nightly {path_args} --run-date 2024-01-11")
    assert capsys.readouterr().out.split()[1::2] == ["taken", "skipped", "taken"]

    view_args = "--country Arda --run-date 2024-01-11 --days 30"
    run(f"dashboard --warehouse {{}}/tables {view_args} --output {{}}/panels")
    trend_df = spark.read.parquet(str(tmp_path / "panels")).filter(
        "panel = 'trend_confirmed'"
    )
    assert_rows(trend_df.select("time", "metric"), [(day(1), 1), (day(9), 50)])


def test_follow_target_supports_compaction_and_inventory(spark, run, tmp_path, capsys):
    follow_command = "follow daily --input {}/landing --target {}/tables/daily"
    run(follow_command)
    write_reports(tmp_path / "landing" / "late.parquet", [report(1, 5)])
    run(follow_command)
    run("compact --input {}/tables/daily")
    run(follow_command)
    assert "days compacted: 1" in capsys.readouterr().out

    run("inventory --warehouse {}/tables --output {}/stock")
    expected = [("daily", day(1), 2, 6, 0), ("daily", day(9), 1, 9, 0)]
    assert_rows(spark.read.parquet(str(tmp_path / "stock")), expected)


def printed_rows(capsys) -> list[dict]:
    return list(csv.DictReader(io.StringIO(capsys.readouterr().out)))


def test_previews_filter_by_day_and_default_to_all_days(run, tmp_path, capsys):
    write_data_folder(tmp_path, reports=[report(1), report(2)])
    for query_name in ("preview_daily", "preview_regional", "limit_preview"):
        run(f"query {query_name} --data {{}} --day 2024-01-02")
        assert [row["updated"] for row in printed_rows(capsys)] == ["2024-01-02"]
        run(f"query {query_name} --data {{}}")
        assert len(printed_rows(capsys)) == 2
