"""Run this package's Arrow and NumPy code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Hashable, Iterator
from functools import cache
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import caseatlas
from caseatlas.llm.frames import unique_column_name
from caseatlas.locations import unique_name
from caseatlas.session import new_workspace

# Text is processed in blocks of about this size to keep intermediate arrays small.
BLOCK_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Helper = TypeVar("Helper")


class WorkerCache:
    """Cache one expensive object across a worker's tasks, evicting it if a batch does not use it."""

    def __init__(self):
        self._made, self._used = {}, False

    def get(self, factory: Callable[..., Helper], *args: Hashable) -> Helper:
        key, self._used = (factory, args), True
        if key not in self._made:
            self._made.clear()
            self._made[key] = factory(*args)
        return self._made[key]

    def drop_if_unused(self) -> None:
        if not self._used:
            self._made.clear()
        self._used = False


WORKER_CACHE = WorkerCache()


def configure_session(spark: SparkSession) -> None:
    """Configure a session to run this package's Python tasks.

    Several copies of each text batch are held off-heap, so the Arrow batch size is lowered from
    Spark's default unless the session sets it explicitly.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    _ship_package(spark)


@cache
def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors as a zip archive in the shared workspace."""
    root = Path(caseatlas.__file__).parent
    if not root.is_dir():
        return  # Imported from an archive that ``--py-files`` has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in root.rglob("*.py"):
            archive.writestr(str(module.relative_to(root.parent)), module.read_bytes())
    archive_path = new_workspace(spark) / f"caseatlas_{unique_name()}.zip"
    archive_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.uri)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices that each total less than ``limit``, excluding their last item."""
    block_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    bounds = [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(sizes)]
    return map(slice, bounds, bounds[1:])


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices that split a batch of texts into blocks, then release unused memory."""
    yield from split_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, block_bytes
    )
    WORKER_CACHE.drop_if_unused()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_documents(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of documents and return the resulting rows."""
    configure_session(docs.sparkSession)

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"], block_bytes):
                yield func(batch[block])

    return docs.mapInArrow(process_blocks, schema)


def with_text_columns(
    docs: DataFrame, func: Callable[[pa.Array], pa.RecordBatch], schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes from a block of texts, one row per text.

    Only the text column is sent to Python; the other columns stay in the JVM.
    """
    configure_session(docs.sparkSession)
    result_type = StructType.fromDDL(schema)

    def process_blocks(texts: pa.Array) -> pa.Array:
        blocks = [
            func(texts[block]).to_struct_array() for block in iter_text_blocks(texts)
        ]
        return pa.concat_arrays(blocks)

    # Mark the UDF nondeterministic so that a filter on an added column does not evaluate it twice.
    text_udf = F.arrow_udf(process_blocks, result_type).asNondeterministic()
    result_col = unique_column_name(docs, "result")
    new_columns = {name: F.col(result_col)[name] for name in result_type.names}
    return (
        docs.withColumn(result_col, text_udf("text"))
        .withColumns(new_columns)
        .drop(result_col)
    )


def pack_arrays(arrays: list[np.ndarray]) -> pa.Array:
    """Serialize arrays to a binary column, so Spark moves each as one value, not per element."""
    return pa.array([array.tobytes() for array in arrays], pa.binary())


def unpack_arrays(column: pa.Array | pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(value, dtype) for value in column.to_pylist()]
