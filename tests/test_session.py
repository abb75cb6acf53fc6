from pathlib import Path
from types import SimpleNamespace

import pytest

from caseatlas.days import ALL_DAYS, DATED, DayRange
from caseatlas.operators.filters import filter_date_range
from caseatlas.session import (
    SHARED_FOLDER_SETTING,
    ScratchSpace,
    materialize,
    new_workspace,
    shared_folder,
)
from tests.samples import day, make_dataframe, report


def test_workspaces_and_materialized_data_use_configured_shared_folder(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    first, second = (str(new_workspace(spark)) for _ in range(2))
    assert first.startswith(str(shared_dir))
    assert first != second
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert {str(shared_dir) in file for file in materialized_df.inputFiles()} == {True}


def test_scratch_space_deletes_only_its_own_folder(spark):
    other_workspace = new_workspace(spark).make()
    with ScratchSpace(spark) as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
        parent = scratch.folder / ".."
        for external_path in (
            other_workspace,
            parent,
            parent / Path(str(other_workspace)).name,
        ):
            with pytest.raises(PermissionError):
                scratch.remove(external_path)
    assert not scratch.folder.exists()
    assert other_workspace.exists()


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        (ALL_DAYS, [None, 1, 2, 5, 8, 9]),
        (DATED, [1, 2, 5, 8, 9]),
        (DayRange.single(day(2)), [2]),
        (DayRange.ending(day(8)), [2, 5, 8]),
        (DayRange.looking_back(day(8)), [5, 8, 9]),
    ],
)
def test_date_range_selects_same_days_in_python_and_spark(spark, days, expected):
    rows = [report(d) for d in (None, 1, 2, 5, 8, 9)]
    selected = [
        row.updated
        for row in filter_date_range(make_dataframe(spark, rows), days).collect()
    ]
    assert selected == [row["updated"] for row in rows if row["updated"] in days]
    assert selected == [d and day(d) for d in expected]
