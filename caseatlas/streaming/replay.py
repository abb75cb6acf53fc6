"""Replay a stored table through a streaming job for backfills or testing."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caseatlas.locations import Location
from caseatlas.session import run_concurrently
from caseatlas.streaming.runner import run_available_now, read_file_stream


def replay(
    df: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    workspace: Location,
    arrival_col: str = "load_time",
    num_batches: int = 3,
    state_partitions: int | None = None,
) -> None:
    """Replay ``df`` as a file stream in roughly equal batches, ordered by ``arrival_col``.

    Rows with the same arrival value share a batch, and nulls go in the last batch. The job stops
    after each batch and resumes from its checkpoint for the next. ``state_partitions`` defaults to
    the session's shuffle partition count.
    """
    spark = df.sparkSession
    staging_dir = workspace / "outbox"
    input_dir = (workspace / "inbox").make()
    batch_names = [f"delivery_{index}" for index in range(num_batches)]
    batch_number = _batch_number(df, arrival_col, num_batches)

    def stage_batch(index: int) -> None:
        df.filter(batch_number == index).write.parquet(
            str(staging_dir / batch_names[index])
        )

    run_concurrently(
        spark, *(partial(stage_batch, index) for index in range(num_batches))
    )
    for name in batch_names:
        (staging_dir / name).move_to(input_dir / name)
        writer = build_writer(read_file_stream(spark, input_dir, df.schema))
        run_available_now(spark, writer, workspace / "progress", state_partitions)


def _batch_number(df: DataFrame, arrival_col: str, num_batches: int) -> Column:
    quantiles = [(index + 1) / num_batches for index in range(num_batches)]
    # Collect the bounds as strings to avoid time zone conversion in Python.
    bounds = df.select(
        F.percentile_approx(arrival_col, quantiles, 100).cast("array<string>")
    ).first()[0]
    candidate_batches = (
        F.when(
            F.col(arrival_col) <= F.lit(bound).cast(df.schema[arrival_col].dataType),
            index,
        )
        for index, bound in enumerate(bounds or [])
    )
    return F.coalesce(*candidate_batches, F.lit(num_batches - 1))
