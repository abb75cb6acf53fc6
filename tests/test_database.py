"""Tests for the JDBC sink, using a Derby database embedded in the Spark session's JVM."""

import os
import shutil
import subprocess
import sys
import zipfile
from pathlib import Path

import pytest

from caseatlas.days import ALL_DAYS, DayRange
from caseatlas.operators.filters import for_country
from caseatlas.schema import REGIONAL
from caseatlas.sinks.database import (
    URL_SETTING,
    Database,
    DatabaseTable,
    ConstraintViolationError,
)
from tests.compare import assert_rows, sorted_rows
from tests.samples import NAN, day, make_dataframe, regional_row, report, write_reports


def points(spark, *rows):
    return make_dataframe(spark, list(rows), "regional_based").drop("id")


def read_rows(table, days=ALL_DAYS):
    return sorted_rows(table.read(days).select("updated", "confirmed"))


def table_count(database) -> int:
    with database.transaction() as txn:
        return txn.number("SELECT COUNT(*) FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'")


@pytest.fixture
def table(spark):
    """Create a table with days 1 to 3, where each case count equals the day number."""
    table = DatabaseTable(Database.embedded(spark), REGIONAL).create()
    table.append(points(spark, *(regional_row(n, n) for n in (1, 2, 3))))
    return table


def test_append_matches_columns_by_name_and_generates_ids(spark, table):
    df = points(spark, regional_row(1, 5, death=2))
    table.append(df.select(*reversed(df.columns)))
    stored_rows = table.read().collect()
    assert len({row.id for row in stored_rows}) == 4
    assert (max(stored_rows).death, max(stored_rows).confirmed) == (2, 5)


def test_round_trip_preserves_values(spark, table):
    names = ["", "Arda ", "arda", 'L\'Isle "%"', "Veldo\u0301ria", "\U0001d538" * 128]
    df = points(
        spark, *(regional_row(70, 1, name, (NAN, -179.1234567891)) for name in names)
    )
    table.replace(df)
    assert_rows(table.read().drop("id"), sorted_rows(df))


def test_replace_clears_days_without_new_rows_and_is_idempotent(spark, table):
    for _ in range(2):
        table.replace(
            points(spark, regional_row(2, 20), regional_row(9, 90)), DayRange(day(2))
        )
    assert read_rows(table) == [(day(1), 1), (day(2), 20), (day(9), 90)]
    assert table_count(table.database) == 1


def test_replace_single_day_preserves_later_days(spark, table):
    table.replace(points(spark), DayRange.single(day(2)))
    assert read_rows(table) == [(day(1), 1), (day(3), 3)]


def test_failed_insert_rolls_back_delete(spark, table):
    before = read_rows(table)
    duplicate_id_df = make_dataframe(
        spark,
        [regional_row(2, 20, id=99), regional_row(3, 30, id=99)],
        "regional_based",
    )
    with pytest.raises(Exception, match="duplicate key"):
        table.replace(duplicate_id_df, DayRange(day(2)))
    assert read_rows(table) == before
    assert table_count(table.database) == 1


def test_constraint_violation_rejects_entire_load(spark, table):
    before = read_rows(table)
    invalid_rows = {
        "name_too_long": regional_row(4, 4, "x" * 128 + " "),
        "bad_coordinate": regional_row(4, 4, at=(-10_000.0, 0.0)),
        "no_sum": regional_row(4, 4, death=None),
        "no_date": regional_row(4, 4, updated=None),
    }
    for reason, row in invalid_rows.items():
        for load in (table.append, table.replace):
            with pytest.raises(ConstraintViolationError, match=f"1 {reason}"):
                load(points(spark, regional_row(5, 5), row))
    assert read_rows(table) == before


@pytest.mark.skipif(not shutil.which("javac"), reason="needs a Java compiler")
def test_mariadb_url_works_with_driver_loaded_from_spark_jars(tmp_path):
    tests_dir = Path(__file__).parent
    jar = tmp_path / "driver.jar"
    subprocess.check_call(
        ["javac", "-d", tmp_path, tests_dir / "BacktickDriver.java"], timeout=300
    )
    with zipfile.ZipFile(jar, "w") as archive:
        archive.write(tmp_path / "BacktickDriver.class", "BacktickDriver.class")
    write_reports(tmp_path / "landing" / "snapshot.parquet", [report(9, 90)])
    database_args = "--database jdbc:mariadb://nowhere/cases --driver BacktickDriver"
    common_args = f"{database_args} --warehouse tables --run-date 2024-01-09"
    refresh_command = f"refresh {common_args} --input landing"
    commands = [
        f"create-tables {database_args}",
        refresh_command,
        refresh_command,
        f"dashboard {common_args} --country Arda",
    ]
    script = (
        "from caseatlas import cli, session\n"
        f"spark = session.local_session(2, {{'spark.jars': '{jar}'}})\n"
        f"for call in {commands}: cli.run(call.split(), spark)"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": str(tests_dir.parent)},
        text=True,
        timeout=600,
    )
    assert stdout.splitlines().count("trend_confirmed,Arda,2024-01-09,,,90") == 1


def test_replace_rejects_rows_outside_date_range(spark, table):
    before = read_rows(table)
    with pytest.raises(ValueError, match="outside"):
        table.replace(points(spark, regional_row(1, 10)), DayRange(day(2)))
    assert read_rows(table) == before


def test_task_retry_after_commit_does_not_duplicate_rows(spark, table, monkeypatch):
    original_write = DatabaseTable._write
    pending_retries = [True]

    def write_with_retry(self, df, name, mode):
        original_write(self, df, name, mode)
        if mode == "append" and pending_retries and pending_retries.pop():
            original_write(self, df, name, mode)

    monkeypatch.setattr(DatabaseTable, "_write", write_with_retry)
    table.append(points(spark, regional_row(4, 4)))
    assert not pending_retries
    assert read_rows(table, DayRange(day(4))) == [(day(4), 4)]


def test_late_commit_from_zombie_task_fails_load_without_duplicates(
    spark, table, monkeypatch
):
    before = read_rows(table)
    original_fill = DatabaseTable._fill

    def fill_with_late_commit(self, df, staging):
        original_fill(self, df, staging)
        self._write(df, staging.name, "append")

    monkeypatch.setattr(DatabaseTable, "_fill", fill_with_late_commit)
    with pytest.raises(RuntimeError, match="changed during the load"):
        table.replace(points(spark, regional_row(4, 4)))
    assert read_rows(table) == before


def test_large_day_is_read_in_parallel_with_predicate_pushdown(spark, table, capsys):
    table.append(points(spark, *(regional_row(2, 0) for _ in range(99))))
    df = table.read(DayRange.single(day(2)))
    df.explain()
    assert "*GreaterThanOrEqual(updated,2024-01-02)" in capsys.readouterr().out
    assert (df.rdd.getNumPartitions(), df.count()) == (table.database.connections, 100)


def test_name_filter_is_exact_when_database_ignores_trailing_spaces(spark, table):
    table.replace(
        points(
            spark,
            regional_row(1, 1, "Arda"),
            regional_row(1, 2, "Arda "),
            regional_row(1, 3, "arda"),
        )
    )
    assert_rows(for_country(table.read(), "Arda", "region").select("confirmed"), [(1,)])


def test_rejects_sql_injection_in_table_name(spark):
    # The SQL injection payload is synthetic test input.
    with pytest.raises(ValueError, match="plain table name"):
        DatabaseTable(Database(spark, "jdbc:derby:unused"), REGIONAL, "t; DROP TABLE t")


def test_reads_url_from_spark_conf_and_credentials_from_env(
    spark, settings, monkeypatch
):
    assert Database.configured(spark) is None
    settings({URL_SETTING: Database.embedded(spark).url})
    # Dummy credentials for testing only.
    monkeypatch.setenv("CASEATLAS_DB_USER", "loader")
    monkeypatch.setenv("CASEATLAS_DB_PASSWORD", "not-a-secret")
    table = DatabaseTable(Database.configured(spark), REGIONAL).create()
    table.append(points(spark, regional_row(1, 1)))
    # Derby stores each user's tables in a schema named after that user.
    other_user_db = Database(spark, table.database.url)
    assert (
        DatabaseTable(other_user_db, REGIONAL, "loader.regional_based").read().count()
        == 1
    )
