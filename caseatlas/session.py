"""Utilities for Spark sessions, shared intermediate storage and concurrent job execution."""

import math
import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from caseatlas.locations import Location, unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With thousands of partitions, Spark would track only average block sizes, hiding date skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ROWS_PER_TASK = 250_000

_CONF_OVERRIDE_LOCK = threading.RLock()

Result = TypeVar("Result")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master comes from ``spark-submit``."""
    builder = SparkSession.builder.appName("caseatlas")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session that lists partitions without launching a Spark job."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            **(settings or {}),
        }
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A lock ensures each thread restores the originals."""
    with _CONF_OVERRIDE_LOCK:
        originals = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in originals.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate how many partitions are needed for each to fit in memory, at least one per core."""
    return max(
        math.ceil(row_count / _ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run as threads in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
        )
    sc.setCheckpointDir("file://" + tempfile.mkdtemp(prefix="caseatlas-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession) -> Location:
    """Return a unique path in the shared directory for the tables written by one run."""
    return Location(spark, shared_folder(spark)) / f"caseatlas_{unique_name()}"


def materialize(rows: DataFrame, location: Location | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so the result survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size
    statistics, so a later join can avoid shuffling its large side.
    """
    path = str(location or new_workspace(rows.sparkSession))
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """A temporary directory for intermediate results, deleted when the context exits.

    The path is always generated, never supplied by the caller, so cleanup cannot delete
    pre-existing data.
    """

    def __init__(self, spark: SparkSession):
        self.folder = new_workspace(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.remove(self.folder)

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in the scratch directory. The result is valid until context exit."""
        return materialize(rows, self.folder / unique_name())

    def remove(self, location: Location) -> None:
        """Recursively delete ``location``, rejecting paths outside the scratch directory."""
        if not f"{location.uri}/".startswith(f"{self.folder.uri}/"):
            raise PermissionError(
                f"{location} lies outside the scratch folder {self.folder}"
            )
        location._fs.delete(location._hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Spark recomputes any lost partitions."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently. All finish before the first failure is raised."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
