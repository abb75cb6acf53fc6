"""Parquet readers that ignore unrelated files and subdirectories."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseatlas.locations import Location

DATA_FILES = "*.parquet"

# Modification times are naive UTC datetimes, computed as offsets from the Unix epoch.
EPOCH = datetime(1970, 1, 1)


def _reader(spark: SparkSession, schema: StructType | None) -> DataFrameReader:
    reader = spark.read.option("pathGlobFilter", DATA_FILES)
    return reader if schema is None else reader.schema(schema)


def _snapshot_read_path(spark: SparkSession, path: str | Location) -> str:
    source = Location(spark, path)
    # When reading a directory, Spark ignores subdirectories unless they look like partitions.
    return str(source / DATA_FILES if source.names("*=*") else source)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any query plan."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).filter(F.lit(False))


def read_snapshot(
    spark: SparkSession,
    path: str | Location,
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read a Parquet file or a directory's top-level files, inferring the schema by default."""
    return (
        _reader(spark, schema)
        .options(**options)
        .parquet(_snapshot_read_path(spark, path))
    )


def read_if_modified(
    spark: SparkSession,
    path: str | Location,
    schema: StructType,
    watermark: datetime | None,
) -> DataFrame:
    """Read snapshot files modified strictly after ``watermark``, or all if it is ``None``."""
    options = (
        {}
        if watermark is None
        else {"modifiedAfter": watermark.isoformat(), "timeZone": "UTC"}
    )
    return read_snapshot(spark, path, schema, **options)


def modification_time(spark: SparkSession, path: str | Location) -> datetime | None:
    """Return the snapshot's latest file modification time, or ``None`` if it has no files."""
    files_df = (
        _reader(spark, None).format("binaryFile").load(_snapshot_read_path(spark, path))
    )
    micros = files_df.agg(F.max(F.unix_micros("modificationTime"))).first()[0]
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def read_partition_folders(
    spark: SparkSession,
    root: Location,
    partitions: Sequence[str],
    schema: StructType | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read the given partition directories non-recursively, with partition keys as columns.

    No other directories are listed, so the cost depends only on the requested partitions.
    """
    if not partitions:
        if schema is None:
            raise FileNotFoundError(f"no partitions under {root}")
        return empty_dataframe(spark, schema)
    reader = _reader(spark, schema).options(basePath=str(root), **options)
    df = reader.parquet(*(str(root / name) for name in partitions))
    # Exclude nested directories, which Spark would also read. The filter prunes the file listing.
    last_key = PurePosixPath(partitions[0]).name.partition("=")[0]
    return df.filter(
        F.substring_index("_metadata.file_path", "/", -2).startswith(f"{last_key}=")
    )


def read_partitioned(
    spark: SparkSession,
    path: str | Location,
    keys: Sequence[str],
    schema: StructType | None = None,
) -> DataFrame:
    """Read only the ``key1=*/key2=*/...`` directories matching the partition ``keys`` in order."""
    root = Location(spark, path)
    partitions = [""]
    for key in keys:
        partitions = [
            f"{parent}{name}/"
            for parent in partitions
            for name in (root / parent).names(f"{key}=*")
        ]
    return read_partition_folders(spark, root, partitions, schema)
