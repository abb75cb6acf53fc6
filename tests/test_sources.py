import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from caseatlas.plans.ingest import Download, SnapshotStore
from caseatlas.schema import REPORT_SCHEMA, SchemaError
from caseatlas.sources.files import (
    EPOCH,
    modification_time,
    read_if_modified,
    read_partitioned,
    read_snapshot,
)
from tests.compare import assert_rows
from tests.samples import arrow_table, make_timestamp, report, write_reports

MODIFIED = datetime(2024, 3, 10, 2, 30, 0, 250_000)


def test_read_snapshot_reads_only_top_level_parquet_files(spark, tmp_path):
    write_reports(tmp_path / "a.parquet", [report(1, 1)])
    write_reports(tmp_path / "b.parquet", [report(1, 2)])
    (tmp_path / "notes.txt").write_text("not data")
    for ignored_path in ("c.parquet.part", "older/d.parquet", "night=1/e.parquet"):
        write_reports(tmp_path / ignored_path, [report(1, 99)])
        assert_rows(
            read_snapshot(spark, tmp_path).select("confirmed_change"), [(1,), (2,)]
        )


def test_read_partitioned_reads_only_paths_matching_partition_keys_in_order(
    spark, tmp_path
):
    for cases, folder in enumerate(
        ["a=1/b=x", "a=2/b=y", "b=x/a=1", "a=1/c=x", "a=3", "."]
    ):
        write_reports(tmp_path / folder / "part.parquet", [report(1, cases)])
    df = read_partitioned(spark, tmp_path, ["a", "b"])
    assert_rows(df.select("confirmed_change", "a", "b"), [(0, 1, "x"), (1, 2, "y")])


@pytest.mark.parametrize(
    ("milliseconds_later", "rows"), [(None, 1), (-1, 1), (0, 0), (1, 0)]
)
def test_reads_only_files_strictly_newer_than_watermark(
    spark, tmp_path, milliseconds_later, rows
):
    file = write_reports(tmp_path / "snapshot.parquet", [report(1)])
    os.utime(file, (0, MODIFIED.replace(tzinfo=timezone.utc).timestamp()))
    assert modification_time(spark, tmp_path) == MODIFIED
    watermark = None
    if milliseconds_later is not None:
        watermark = MODIFIED + timedelta(milliseconds=milliseconds_later)
    assert read_if_modified(spark, tmp_path, REPORT_SCHEMA, watermark).count() == rows


def test_modification_time_ignores_subdirectories(spark, tmp_path):
    assert modification_time(spark, tmp_path) is None
    os.utime(write_reports(tmp_path / "snapshot.parquet", [report(1)]), (0, 60))
    write_reports(tmp_path / "night=1" / "newer.parquet", [report(1)])
    assert modification_time(spark, tmp_path) == EPOCH + timedelta(minutes=1)


def test_newer_snapshot_replaces_current_and_persists_watermark(spark, tmp_path):
    def ingest_snapshot(cases, modified_at, is_complete=True):
        landing_file = write_reports(
            tmp_path / f"landing_{cases}.parquet", [report(1, cases)]
        )
        download = Download(landing_file, modified_at, is_complete)
        return SnapshotStore(spark, tmp_path / "source").ingest_if_newer(download)

    newer_timestamp = make_timestamp(5, microseconds=1)
    assert ingest_snapshot(1, None) == "skipped"
    assert ingest_snapshot(2, make_timestamp(5)) == "taken"
    assert ingest_snapshot(3, make_timestamp(5)) == "skipped"
    assert ingest_snapshot(4, newer_timestamp, is_complete=False) == "failed"
    assert ingest_snapshot(5, newer_timestamp) == "taken"
    assert ingest_snapshot(6, make_timestamp(4), is_complete=False) == "skipped"

    store = SnapshotStore(spark, tmp_path / "source")
    assert store.mark() == newer_timestamp
    assert_rows(store.read().select("confirmed_change"), [(5,)])


def test_invalid_snapshot_does_not_advance_watermark(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path / "source")
    # Synthetic invalid inputs: a truncated file and a file with a missing column.
    truncated_file = tmp_path / "cut.parquet"
    missing_column_file = tmp_path / "narrow.parquet"
    truncated_file.write_bytes(
        write_reports(tmp_path / "whole.parquet", [report(1)]).read_bytes()[:200]
    )
    pq.write_table(
        arrow_table("reports", [report(1)]).drop_columns("latitude"),
        missing_column_file,
    )

    with pytest.raises(Exception, match="cut.parquet"):
        store.ingest_if_newer(Download(truncated_file, make_timestamp(5)))
    with pytest.raises(SchemaError, match="latitude is missing"):
        store.ingest_if_newer(Download(missing_column_file, make_timestamp(5)))
    assert (store.exists(), store.mark()) == (False, EPOCH)
