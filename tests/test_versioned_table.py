import pytest
from pyspark.sql import functions as F

from caseatlas.sinks.versioned_table import VersionedTable
from tests.compare import assert_rows


def test_new_version_can_be_derived_from_previous_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.publish(spark.range(2), step=1)
    previous_df = table.read()
    table.publish(previous_df.withColumn("id", F.col("id") + 10), step=2)

    reopened = VersionedTable(spark, tmp_path)
    assert (reopened.version(), reopened.notes()) == (2, {"step": 2})
    assert_rows(reopened.read(), [(10,), (11,)])
    assert_rows(previous_df, [(0,), (1,)])


def test_failed_write_preserves_current_version_and_metadata(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.publish(spark.range(1), step=1)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.publish(spark.range(4).select((1 / F.col("id")).alias("id")), step=2)
    assert table.notes() == {"step": 1}
    assert_rows(table.read(), [(0,)])


def test_unpublished_table_reads_as_empty_only_if_schema_is_provided(spark, tmp_path):
    assert VersionedTable(spark, tmp_path, spark.range(1).schema).read().collect() == []
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, tmp_path).read()
