"""Read tables from a data directory with one ``NAME.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_downloads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the download log and the report rows from each download."""
    files = read_table(spark, data_dir, "snapshot_files")
    return files, read_table(spark, data_dir, "snapshot_rows")
