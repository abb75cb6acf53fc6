import re
import threading
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caseatlas.days import DayRange
from caseatlas.locations import Location
from caseatlas.schema import PLACE, SchemaError
from caseatlas.sinks.day_table import DayTable
from tests.compare import assert_rows, sorted_rows
from tests.samples import day, make_dataframe, report, write_reports


def read_rows(table: DayTable) -> list[tuple]:
    return sorted_rows(table.read().select("updated", "confirmed_change"))


def data_files(root: Path) -> set[Path]:
    return set(root.glob("updated=*/*.parquet"))


def is_sorted_by_place(file: Path) -> bool:
    places = pq.ParquetFile(file).read(list(PLACE))
    return [tuple(place.values()) for place in places.to_pylist()] == sorted_rows(
        places
    )


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with days 1 to 3, where each case count equals the day number."""
    table = DayTable(spark, tmp_path)
    table.append(make_dataframe(spark, [report(n, n) for n in (1, 2, 3)]))
    return table


def test_replace_preserves_earlier_partitions_and_drops_empty_ones(
    spark, table, tmp_path
):
    first_day_files = set(tmp_path.glob("updated=2024-01-01/*.parquet"))
    table.replace(
        make_dataframe(spark, [report(2, 20), report(9, 90)]), DayRange(day(2))
    )
    assert read_rows(table) == [(day(1), 1), (day(2), 20), (day(9), 90)]
    assert first_day_files <= data_files(tmp_path)
    assert not (tmp_path / "updated=2024-01-03").exists()


def test_replace_with_empty_dataframe_clears_date_range(spark, table):
    table.replace(make_dataframe(spark, []), DayRange(day(2)))
    assert read_rows(table) == [(day(1), 1)]


def test_superseded_files_are_archived(spark, table, tmp_path):
    before = {file.name for file in data_files(tmp_path)}
    table.replace(make_dataframe(spark, []))
    assert {file.name for file in tmp_path.glob("_history/**/*.parquet")} == before


def test_replace_rejects_rows_outside_date_range(spark, table):
    before = read_rows(table)
    with pytest.raises(ValueError, match="updated=2024-01-01"):
        table.replace(make_dataframe(spark, [report(1), report(2)]), DayRange(day(2)))
    assert read_rows(table) == before


def test_null_date_partition_is_replaced_only_by_full_overwrite(spark, table):
    table.append(make_dataframe(spark, [report(None, 7)]))
    table.replace(make_dataframe(spark, []), DayRange(day(1)))
    assert read_rows(table) == [(None, 7)]
    table.replace(make_dataframe(spark, []))
    assert read_rows(table) == []


def test_partition_with_five_digit_year_is_stored_and_replaced(spark, table):
    mistyped_year_df = make_dataframe(spark, [report(1, 7)]).withColumn(
        "updated", F.expr("DATE '20240-01-01'")
    )
    for _ in range(2):
        table.replace(mistyped_year_df, DayRange(day(2)))
    assert_rows(table.read().select(F.year("updated")), [(2024,), (20240,)])


def test_task_failure_leaves_table_unchanged(spark, table):
    before = read_rows(table)
    failing_df = make_dataframe(spark, [report(2)]).withColumn(
        "note", F.raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert read_rows(table) == before


@pytest.mark.parametrize("moves_before_crash", range(6))
def test_replace_is_atomic_when_any_rename_fails(
    spark, table, monkeypatch, moves_before_crash
):
    old_rows = read_rows(table)
    new_rows = [(day(1), 1), (day(2), 20), (day(4), 40)]
    original_move_to = Location.move_to
    move_counter = count()

    def move_until_crash(source, target):
        if next(move_counter) == moves_before_crash:
            raise OSError("crashed")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crashed"):
        patch.setattr(Location, "move_to", move_until_crash)
        table.replace(
            make_dataframe(spark, [report(2, 20), report(4, 40)]), DayRange(day(2))
        )

    expected = new_rows if moves_before_crash else old_rows
    assert read_rows(table) == expected
    table.append(make_dataframe(spark, [report(5, 50)]))
    assert read_rows(table) == [*expected, (day(5), 50)]


def test_append_adds_files_and_skips_duplicate_load_id(spark, table, tmp_path):
    before = data_files(tmp_path)
    for load_id in ("first", "first", "second"):
        table.append(make_dataframe(spark, [report(1, 5)]), load_id)
    assert read_rows(table)[:3] == [(day(1), 1), (day(1), 5), (day(1), 5)]
    assert len(data_files(tmp_path) - before) == 2
    assert before <= data_files(tmp_path)


def test_read_ignores_unrelated_files(table, tmp_path):
    before = read_rows(table)
    for unrelated_path in (
        "stray.parquet",
        "backup/copy.parquet",
        "updated=2024-01-01.old/copy.parquet",
        "updated=2024-01-01/backup/copy.parquet",
        "updated=2024-01-01/half.parquet.tmp",
    ):
        write_reports(tmp_path / unrelated_path, [report(1)])
    (tmp_path / "updated=2024-01-01" / "notes.txt").write_text("not data")
    assert read_rows(table) == before


def make_unsorted_reports(day_of_year: int, num_rows: int) -> list[dict]:
    admin_regions = [None, "North", "East", ""]
    return [
        report(day_of_year, i, "BA"[i % 2], admin_regions[i % 4], admin_regions[i % 3])
        for i in range(num_rows)
    ]


def test_files_respect_row_limit_and_are_sorted_by_place(spark, tmp_path):
    DayTable(spark, tmp_path, max_rows_per_file=100).append(
        make_dataframe(spark, make_unsorted_reports(1, 250))
    )
    files = data_files(tmp_path)
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [50, 100, 100]
    assert all(map(is_sorted_by_place, files))


def test_compaction_minimises_file_count_and_preserves_rows(spark, tmp_path):
    table = DayTable(spark, tmp_path, max_rows_per_file=10)
    table.append(make_dataframe(spark, make_unsorted_reports(3, 4)))
    already_compact_files = data_files(tmp_path)
    for num_rows in (13, 8, 9):
        table.append(
            make_dataframe(
                spark, make_unsorted_reports(1, num_rows) + make_unsorted_reports(2, 11)
            )
        )
    before = sorted_rows(spark.read.parquet(str(tmp_path)))

    assert table.compact() == {day(1), day(2)}

    assert sorted_rows(spark.read.parquet(str(tmp_path))) == before
    assert_rows(
        table.files().groupBy("updated").count(),
        [(day(1), 3), (day(2), 4), (day(3), 1)],
    )
    assert already_compact_files <= data_files(tmp_path)
    assert all(map(is_sorted_by_place, data_files(tmp_path)))
    assert table.compact() == set()


def test_compaction_preserves_column_added_by_later_load(spark, tmp_path):
    table = DayTable(spark, tmp_path)
    df = make_dataframe(spark, [report(1), report(2)])
    table.append(df)
    table.append(df.filter("id = 1"))
    table.append(df.filter("id = 2").withColumn("tests", F.lit(9)))
    table.compact()
    stored_df = spark.read.parquet(str(tmp_path), mergeSchema=True)
    assert_rows(
        stored_df.select("id", "tests"), [(1, None), (1, None), (2, None), (2, 9)]
    )


def test_null_date_partition_can_be_compacted_alone(spark, table):
    for _ in range(2):
        table.append(make_dataframe(spark, [report(None, 7)]))
    before = read_rows(table)
    assert table.compact() == {None}
    assert read_rows(table) == before


def make_single_day_duplicates(spark, num_rows: int):
    columns = F.lit(day(1)).alias("updated"), F.lit(1).alias("cases")
    return spark.range(0, num_rows, 1, 16).select(*columns)


def test_query_plan_is_independent_of_load_size(spark, tmp_path):
    def get_plan_tokens(num_rows: int) -> list[str]:
        repartitioned_df = DayTable(spark, tmp_path, sort_by=())._spread(
            make_single_day_duplicates(spark, num_rows)
        )
        return re.findall(
            "[A-Za-z_]+",
            repartitioned_df._jdf.queryExecution().optimizedPlan().toString(),
        )

    assert get_plan_tokens(20) == get_plan_tokens(10**12)


def test_large_compressible_partition_is_written_by_multiple_tasks(spark, tmp_path):
    table = DayTable(spark, tmp_path, schema=None, sort_by=())
    table.append(make_single_day_duplicates(spark, 3_000_000))
    task_ids = {file.name.split("-")[1] for file in data_files(tmp_path)}
    assert len(task_ids) >= 3
    assert table.read().count() == 3_000_000


@pytest.mark.parametrize("large_day", ["2024-01-02", "20240-01-02", "0000-01-02", None])
def test_row_count_bounds_split_only_large_partition_for_any_date(
    spark, tmp_path, monkeypatch, large_day
):
    monkeypatch.setattr("caseatlas.sinks.day_table._ROWS_PER_TASK", 100)
    large_day_df = make_single_day_duplicates(spark, 800).withColumn(
        "updated", F.lit(large_day).cast("date")
    )
    df = large_day_df.union(make_single_day_duplicates(spark, 100))
    table = DayTable(spark, tmp_path, schema=None, sort_by=())
    table.replace(df, at_most=table.days_in(df))
    small_day_files = set(tmp_path.glob("updated=2024-01-01/*.parquet"))
    assert (len(small_day_files), table.read().count()) == (1, 900)
    assert len(data_files(tmp_path) - small_day_files) >= 3


def test_partition_capacity_is_file_count_times_row_limit(spark, tmp_path):
    table = DayTable(spark, tmp_path, max_rows_per_file=10)
    table.append(
        make_dataframe(
            spark,
            [report(1), *make_unsorted_reports(2, 21), *make_unsorted_reports(3, 10)],
        )
    )
    assert table.capacity(DayRange(day(2))) == {day(2): 30, day(3): 10}


def test_large_compaction_uses_more_tasks_than_configured_shuffle_partitions(
    spark, settings, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "1"})
    make_single_day_duplicates(spark, 2_000_000).write.parquet(
        str(tmp_path), "append", "updated"
    )
    table = DayTable(spark, tmp_path, schema=None, sort_by=())
    table.compact()
    files = data_files(tmp_path)
    assert len({file.name.split("-")[1] for file in files}) >= 3
    assert (len(files), table.read().count()) == (8, 2_000_000)


def test_append_moves_files_concurrently(spark, table, monkeypatch):
    original_move_to = Location.move_to
    barrier = threading.Barrier(3, timeout=60)

    def move_after_barrier(source, target):
        if str(source).endswith(".parquet"):
            barrier.wait()
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", move_after_barrier)
    table.append(make_dataframe(spark, [report(1), report(2), report(3)]))
    assert len(read_rows(table)) == 6


def test_schema_evolution_allows_added_missing_reordered_and_widened_columns(
    spark, tmp_path
):
    table = DayTable(spark, tmp_path, schema=None, sort_by=())
    initial_df = spark.createDataFrame(
        [(day(1), 1, "old")], "updated date, cases int, note string"
    )
    table.append(initial_df)
    before = data_files(tmp_path)
    table.append(
        spark.createDataFrame(
            [(7, 2**40, day(1))], "tests int, cases long, updated date"
        )
    )
    table.append(spark.createDataFrame([(day(2), 3)], "updated date, cases short"))
    assert before <= data_files(tmp_path)
    with pytest.raises(SchemaError, match="cases"):
        table.append(
            spark.createDataFrame([(day(2), "many")], "updated date, cases string")
        )

    expected = [
        (day(1), 1, "old", None),
        (day(1), 2**40, None, 7),
        (day(2), 3, None, None),
    ]
    assert_rows(DayTable(spark, tmp_path, schema=None).read(), expected)
    assert table.compact() == {day(1)}
    assert_rows(table.read(), expected)


def test_compaction_preserves_columns_of_externally_written_partitions(spark, tmp_path):
    external_df = make_dataframe(spark, [report(None)]).withColumn("tests", F.lit(9))
    for _ in range(2):
        external_df.write.partitionBy("updated").parquet(str(tmp_path), mode="append")
    table = DayTable(spark, tmp_path, schema=None)
    assert table.compact() == {None}
    assert_rows(table.read().select("updated", "tests"), [(None, 9)] * 2)
