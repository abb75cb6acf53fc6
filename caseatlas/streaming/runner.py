"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from caseatlas.locations import Location
from caseatlas.session import cached, overridden
from caseatlas.sources.files import DATA_FILES

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_file_stream(
    spark: SparkSession, input_dir: str | Location, schema: StructType, **options: str
) -> DataFrame:
    """Stream Parquet files moved into ``input_dir``, individually or as whole directories.

    ``options``, such as ``maxBytesPerTrigger``, are passed to Spark's file source.
    """
    reader = spark.readStream.schema(schema).options(**options)
    return reader.parquet(
        str(input_dir), recursiveFileLookup=True, pathGlobFilter=DATA_FILES
    )


def foreach_cached_batch(
    stream: DataFrame, func: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Call ``func`` with each micro-batch's new or updated rows, cached for reuse."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            func(batch_df)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str | Location,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from ``checkpoint``.

    State never expires, so it is kept on disk in RocksDB unless the session sets another provider.
    ``state_partitions`` defaults to the session's shuffle partition count and cannot be changed
    once the checkpoint exists.
    """
    settings = {_STATE_STORE_SETTING: spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB)}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with overridden(spark, settings):
        return writer.start(checkpointLocation=str(checkpoint))


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str | Location,
    state_partitions: int | None = None,
) -> None:
    """Process all data that has arrived since the last run, then stop."""
    start(
        spark, writer.trigger(availableNow=True), checkpoint, state_partitions
    ).awaitTermination()
