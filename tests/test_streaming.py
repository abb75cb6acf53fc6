"""Test streaming jobs one micro-batch at a time: late data, duplicates and batch replays."""

from hashlib import sha256
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from caseatlas.days import DATED
from caseatlas.schema import FEED_SCHEMA
from caseatlas.sinks.day_table import DayTable
from caseatlas.streaming import alerts, reports, status, totals
from caseatlas.streaming.runner import run_available_now, read_file_stream, start
from tests.compare import assert_rows
from tests.samples import (
    arrow_table,
    day,
    make_dataframe,
    make_timestamp,
    report,
    write_reports,
)
from tests.work import work_done


class StreamHarness:
    """Feed rows to a streaming job, restarting it from its checkpoint for each batch."""

    def __init__(self, spark, folder, follow, table="reports"):
        self.spark = spark
        self.folder = folder
        self.follow = follow
        self.table = table
        self.numbers = count()
        (folder / "inbox").mkdir(parents=True)

    def deliver(self, *rows):
        file = self.folder / "inbox" / f"{next(self.numbers)}.parquet"
        pq.write_table(arrow_table(self.table, list(rows)), file)
        self.resume()

    def resume(self):
        schema = make_dataframe(self.spark, [], self.table).schema
        stream = read_file_stream(self.spark, self.folder / "inbox", schema)
        run_available_now(self.spark, self.follow(stream), self.folder / "progress")

    def deliver_with_crash_after(self, table, method_name, *rows):
        """Force a batch replay by failing after the sink write but before the checkpoint commit."""
        original_write = getattr(table, method_name)

        def write_then_crash(*args, **kwargs):
            original_write(*args, **kwargs)
            raise OSError("crashed")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(table, method_name, write_then_crash)
            with pytest.raises(StreamingQueryException, match="crashed"):
                self.deliver(*rows)
        self.resume()


def test_daily_stream_preserves_source_duplicates_and_replays_idempotently(
    spark, tmp_path
):
    table = DayTable(spark, tmp_path / "daily")
    harness = StreamHarness(
        spark, tmp_path, lambda stream: reports.follow_daily(stream, table, DATED)
    )
    harness.deliver(report(9, 1), report(9, -1))
    harness.deliver_with_crash_after(table, "append", report(9, 1), report(1, 2))
    assert_rows(table.read().select("confirmed_change"), [(1,), (1,), (2,)])


def test_streams_with_separate_checkpoints_share_sink_without_data_loss(
    spark, tmp_path
):
    table = DayTable(spark, tmp_path / "daily")
    for cases, name in enumerate(("first", "second"), 1):
        harness = StreamHarness(
            spark, tmp_path / name, lambda stream: reports.follow_daily(stream, table)
        )
        harness.deliver(report(9, cases))
    assert_rows(table.read().select("confirmed_change"), [(1,), (2,)])


def test_late_report_updates_historical_total_exactly_once(spark, tmp_path):
    table = totals.country_totals_table(spark, tmp_path / "totals")
    harness = StreamHarness(
        spark, tmp_path, lambda stream: totals.follow_country_totals(stream, table)
    )
    harness.deliver(report(1, 1), report(2, 2), report(90, 3))
    harness.deliver_with_crash_after(table, "replace", report(1, 10))
    expected = [(day(1), 11), (day(2), 2), (day(90), 3)]
    assert_rows(table.read().select("updated", "confirmed"), expected)


def test_query_uses_rocksdb_state_store_and_leaves_session_config_unchanged(
    spark, tmp_path
):
    table = totals.country_totals_table(spark, tmp_path / "totals")
    original_conf = spark.conf.getAll
    write_reports(tmp_path / "inbox" / "first.parquet", [report(1, 1)])
    stream = read_file_stream(spark, tmp_path / "inbox", FEED_SCHEMA)
    query = start(
        spark, totals.follow_country_totals(stream, table), tmp_path / "progress", 2
    )
    try:
        query.processAllAvailable()
        second_file = write_reports(tmp_path / "second.parquet", [report(1, 2)])
        second_file.rename(tmp_path / "inbox" / second_file.name)
        query.processAllAvailable()
        (state,) = query.lastProgress.stateOperators
    finally:
        query.stop()
    assert_rows(table.read().select("confirmed"), [(3,)])
    assert (state.numShufflePartitions, "rocksdbPutCount" in state.customMetrics) == (
        2,
        True,
    )
    assert spark.conf.getAll == original_conf


def test_out_of_order_record_does_not_overwrite_newer_record(spark, tmp_path):
    table = reports.latest_table(spark, tmp_path / "latest")
    harness = StreamHarness(
        spark, tmp_path, lambda stream: reports.follow_latest_reports(stream, table)
    )
    harness.deliver(report(1, 1, id=1, load_time=make_timestamp(5)), report(2, 2, id=2))
    harness.deliver(
        report(1, 3, id=3, load_time=make_timestamp(4)),
        report(1, 4, id=4),
        report(2, -5, id=5),
    )
    assert_rows(table.read().select("id", "confirmed_change"), [(1, 1), (5, -5)])


def test_batch_scans_affected_date_partitions_once(spark, tmp_path):
    table = reports.latest_table(spark, tmp_path / "latest")
    harness = StreamHarness(
        spark, tmp_path, lambda stream: reports.follow_latest_reports(stream, table)
    )
    harness.deliver(
        *(report(d, 1, "Arda", f"Shire {n}") for d in (1, 2) for n in range(1000))
    )
    with work_done(spark) as metrics:
        harness.deliver(report(1, 1, "Borea"))
    assert 1000 < metrics["rows_read"] < 1100
    assert table.read().count() == 2001


def test_latest_reports_handle_nulls_duplicates_and_empty_or_replayed_batches(
    spark, tmp_path
):
    table = reports.latest_table(spark, tmp_path / "latest")
    harness = StreamHarness(
        spark, tmp_path, lambda stream: reports.follow_latest_reports(stream, table)
    )
    national = report(1, None, "Arda", id=1)
    empty_division = report(1, -2, "Arda", "", id=2)
    harness.deliver(report(None, id=8), report(1, 1, None, id=9))
    harness.deliver(
        national, national, empty_division, report(1, 3, "Arda", None, "", id=3)
    )
    harness.deliver()
    newer_report = report(1, 4, "Arda", None, "", id=0, load_time=make_timestamp(2))
    harness.deliver_with_crash_after(table, "replace", empty_division, newer_report)
    assert_rows(
        table.read().select("id", "confirmed_change"), [(0, 4), (1, None), (2, -2)]
    )


def test_region_outside_top_k_enters_ranking_with_full_total(spark, tmp_path):
    table = totals.ranking_table(spark, tmp_path / "ranking")
    harness = StreamHarness(
        spark, tmp_path, lambda stream: totals.follow_top_regions(stream, table, k=1)
    )
    harness.deliver(report(1, 5, "Arda"), report(1, 4, "Borea"), report(8, 1, "Arda"))
    assert_rows(table.read(), [(day(1), 1, "Arda", 5), (day(8), 1, "Arda", 1)])
    harness.deliver_with_crash_after(table, "publish", report(7, 2, "Borea"))
    assert_rows(table.read(), [(day(1), 1, "Borea", 6), (day(8), 1, "Arda", 1)])


def test_late_report_retracts_alert_for_following_week(spark, tmp_path):
    table = alerts.alert_table(spark, tmp_path / "alerts")
    harness = StreamHarness(
        spark, tmp_path, lambda stream: alerts.follow_band_alerts(stream, table)
    )

    def read_alerts():
        return table.read().select("country_region", "updated", "confirmed_7d", "band")

    harness.deliver(report(9, 100, "Arda"), report(9, 1000, "Borea"))
    assert_rows(read_alerts(), [("Arda", day(9), 100, 1), ("Borea", day(9), 1000, 2)])
    harness.deliver(report(2, 150, "Arda"))
    assert_rows(read_alerts(), [("Arda", day(2), 150, 1), ("Borea", day(9), 1000, 2)])


def test_redelivered_record_does_not_change_status(spark, tmp_path):
    log = status.StatusLog(spark, tmp_path / "status")
    harness = StreamHarness(
        spark, tmp_path, lambda stream: status.follow_place_status(stream, log)
    )
    arda = report(5, 10, "Arda", id=1)
    borea = report(5, 1, "Borea", id=2)
    harness.deliver(arda, arda, borea)
    harness.deliver_with_crash_after(
        log, "append", arda, borea, report(1, 3, "Arda", id=3)
    )
    assert_rows(
        log.read().drop("admin_region_1", "admin_region_2"),
        [("Arda", 2, day(1), day(5), 13, 10), ("Borea", 1, day(5), day(5), 1, 1)],
    )
    assert (
        spark.read.parquet(str(log.root)).filter("country_region = 'Borea'").count()
        == 1
    )


def test_status_shuffle_compresses_names_for_date_ordered_input(
    spark, settings, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "1"})
    log = status.StatusLog(spark, tmp_path / "status")
    harness = StreamHarness(
        spark, tmp_path, lambda stream: status.follow_place_status(stream, log)
    )
    # Use hashes as synthetic names so that they only compress when repeated.
    towns = [sha256(str(i).encode()).hexdigest() for i in range(1000)]
    rows = [report(d, 1, "Arda", "North", town) for d in range(1, 9) for town in towns]
    with work_done(spark) as metrics:
        harness.deliver(*rows)
    assert (
        0 < metrics["bytes_shuffled"] < sum(len(row["admin_region_2"]) for row in rows)
    )
    assert_rows(
        log.read().select("admin_region_2", "records"), [(town, 8) for town in towns]
    )


def test_status_distinguishes_null_from_empty_divisions_and_keeps_first_row_per_id(
    spark, tmp_path
):
    log = status.StatusLog(spark, tmp_path / "status")
    harness = StreamHarness(
        spark, tmp_path, lambda stream: status.follow_place_status(stream, log)
    )
    harness.deliver(report(None, id=1), report(1, None, id=2), report(1, 1, None, id=3))
    harness.deliver(
        report(2, 1, "Borea", id=1),
        report(1, 9, "Arda", id=1),
        report(2, 2, "Borea", "", id=2),
        report(2, 4, "Borea", None, "", id=4),
        report(2, 3, "Borea", None, "", id=3),
    )
    assert_rows(
        log.read().drop("first_day", "last_day"),
        [
            ("Borea", None, None, 1, 1, 1),
            ("Borea", "", None, 1, 2, 2),
            ("Borea", None, "", 2, 7, 4),
        ],
    )


def test_status_log_compaction_keeps_one_row_per_place_without_data_loss(
    spark, tmp_path
):
    log = status.StatusLog(spark, tmp_path / "status")
    harness = StreamHarness(
        spark, tmp_path, lambda stream: status.follow_place_status(stream, log, 2)
    )
    harness.deliver(report(5, 10, "Arda", id=1), report(5, 1, "Borea", id=2))
    harness.deliver_with_crash_after(
        log._compacted, "publish", report(6, 3, "Arda", id=3)
    )
    assert log.root.names("*.parquet") == []
    assert (log._compacted.read().count(), len(log.superseded())) == (2, 2)
    harness.deliver(report(7, 4, "Borea", id=4))
    running_totals_df = log.read().select("country_region", "records", "confirmed")
    assert_rows(running_totals_df, [("Arda", 2, 13), ("Borea", 2, 5)])


def test_only_higher_precedence_snapshot_fully_overwrites_totals(spark, tmp_path):
    file_metadata = {
        1: (5, True),
        2: (4, True),
        3: (9, False),
        4: (6, True),
        5: (6, True),
        6: (9, True),
    }
    files = [
        {
            "file_id": file_id,
            "modified_at": make_timestamp(modified_day),
            "is_complete": is_complete,
        }
        for file_id, (modified_day, is_complete) in file_metadata.items()
    ]
    files_df = make_dataframe(spark, files, "snapshot_files")
    table = totals.snapshot_totals_table(spark, tmp_path / "totals")
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda stream: totals.follow_snapshots(stream, files_df, table),
        "snapshot_rows",
    )

    harness.deliver(report(1, 10, file_id=1))
    harness.deliver(report(2, file_id=2), report(3, file_id=3), report(4, file_id=99))
    assert_rows(table.read(), [(day(1), "Arda", 0, 10, 1)])
    harness.deliver(report(5, 50, file_id=5))
    assert_rows(table.read(), [(day(5), "Arda", 0, 50, 5)])
    harness.deliver(report(4, -1, file_id=4))
    assert_rows(table.read(), [])
