"""A versioned Parquet table where every write is a full overwrite."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caseatlas.locations import Location, unique_name
from caseatlas.session import new_workspace
from caseatlas.sources.files import empty_dataframe

_METADATA_FILE = "_version.json"


class VersionedTable:
    """A table stored as numbered version directories under ``root``; the highest is current.

    Each version is staged with its metadata and committed by a single rename. Readers therefore
    never see a partial write, and a new version can be computed from the current one. Earlier
    versions are retained. If ``schema`` is given, an unpublished table reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | Location,
        schema: StructType | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.schema = schema

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been published."""
        return max((int(name[1:]) for name in self.root.names("v[0-9]*")), default=0)

    def folder(self) -> Location:
        """Return the directory of the current version."""
        version = self.version()
        if not version:
            raise FileNotFoundError(f"nothing has been published under {self.root}")
        return self._folder_of(version)

    def notes(self) -> dict[str, Any]:
        """Return the current version's custom metadata, or an empty dict if there is none."""
        return (
            (self.folder() / _METADATA_FILE).read_json()["notes"]
            if self.version()
            else {}
        )

    def read(self) -> DataFrame:
        if self.schema is not None and not self.version():
            return empty_dataframe(self.spark, self.schema)
        version_dir = self.folder()
        schema = StructType.fromJson(
            (version_dir / _METADATA_FILE).read_json()["schema"]
        )
        return self.spark.read.schema(schema).parquet(str(version_dir))

    def publish(self, df: DataFrame, **metadata: Any) -> None:
        """Publish ``df`` as the next version. ``metadata`` must be JSON-serializable."""
        staging_dir = self.root / "_staging" / unique_name()
        df.write.parquet(str(staging_dir))
        (staging_dir / _METADATA_FILE).write_json(
            {"schema": df.schema.jsonValue(), "notes": metadata}
        )
        staging_dir.move_to(self._folder_of(self.version() + 1))

    def history(self) -> list[tuple[Location, dict[str, Any]]]:
        """Return the directory and custom metadata of each retained version, oldest first."""
        version_dirs = [self.root / name for name in self.root.names("v[0-9]*")]
        return [
            (path, (path / _METADATA_FILE).read_json()["notes"])
            for path in version_dirs
        ]

    def superseded(self) -> list[Location]:
        """List earlier version directories, which are no longer needed for reads or recovery."""
        return [self.root / name for name in self.root.names("v[0-9]*")[:-1]]

    def _folder_of(self, version: int) -> Location:
        return self.root / f"v{version:08d}"


def published(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a versioned table in a new workspace and read it back."""
    table = VersionedTable(df.sparkSession, new_workspace(df.sparkSession) / name)
    table.publish(df)
    return table.read()
