"""Collect Spark stage metrics for a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Sum input records and shuffle write bytes across the stages run in the block.

    The yielded counter is populated when the block exits.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    tracker = spark.sparkContext.statusTracker()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if tracker.getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics["rows_read"] += stage.inputRecords()
            metrics["bytes_shuffled"] += stage.shuffleWriteBytes()
