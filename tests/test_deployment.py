"""Tests for deployment-dependent jobs that need a reachable database or storage to reclaim."""

import pytest

from caseatlas.days import DayRange
from caseatlas.plans.expiry import expire, superseded
from caseatlas.session import ScratchSpace
from caseatlas.sinks.day_table import DayTable
from caseatlas.sinks.versioned_table import VersionedTable
from tests.compare import sorted_rows
from tests.samples import day, make_dataframe, report


def stores_loaded_twice(spark, root) -> dict:
    daily_table = DayTable(spark, root / "daily")
    snapshot_table = VersionedTable(spark, root / "snapshot")
    first_df = make_dataframe(spark, [report(1), report(2)])
    second_df = make_dataframe(spark, [report(2, 20)])
    daily_table.append(first_df, load_id="batch_0")
    daily_table.replace(second_df, DayRange(day(2)))
    snapshot_table.publish(first_df)
    snapshot_table.publish(second_df)
    return {"daily": daily_table, "snapshot": snapshot_table}


def test_expiry_preserves_current_data_and_batch_idempotency(spark):
    with ScratchSpace(spark) as scratch:
        tables = stores_loaded_twice(spark, scratch.folder)
        before = [sorted_rows(table.read()) for table in tables.values()]
        assert [expire(tables, scratch), expire(tables, scratch)] == [2, 0]
        tables["daily"].append(make_dataframe(spark, [report(1)]), load_id="batch_0")
        assert [sorted_rows(table.read()) for table in tables.values()] == before


def test_tables_outside_scratch_space_are_listed_but_not_expired(spark, tmp_path):
    tables = stores_loaded_twice(spark, tmp_path)
    with ScratchSpace(spark) as scratch, pytest.raises(PermissionError):
        expire(tables, scratch)
    assert [name for name, folder in superseded(tables) if folder.exists()] == list(
        tables
    )
