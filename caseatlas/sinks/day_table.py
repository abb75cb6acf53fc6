"""A date-partitioned Parquet table with atomic date range overwrites.

Spark's dynamic partition overwrite is insufficient: it retains existing partitions that have no
rows in the new data, and it deletes a partition before its replacement is in place. Loads use a
three-step commit protocol instead::

    _staging/LOAD/    Spark writes the new partitions, which are invisible to readers.
    _pending/         A single rename commits the load and makes it visible to readers.
    _history/LOAD/    The new partitions are in place, and the superseded ones are archived here.

A load interrupted before the commit leaves the table unchanged. One interrupted after the commit
is completed by the next load. Concurrent loads into the same table are not supported.

A load that adds or widens a column also commits the evolved schema, which is stored under
``_schemas``. Files in other partitions are not rewritten.
"""

import math
import re
from collections import Counter
from collections.abc import Container, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseatlas.days import ALL_DAYS
from caseatlas.functions.dates import day_literal, format_day
from caseatlas.locations import Location, move_all, unique_name
from caseatlas.operators.series import cumulative_window, unbounded_window
from caseatlas.schema import DAY, PLACE, REPORT_SCHEMA, merged_schema
from caseatlas.session import materialize, shuffle_partitions, estimate_num_partitions
from caseatlas.sources.files import DATA_FILES, read_partition_folders

MAX_ROWS_PER_FILE = 262_144
_ROWS_PER_TASK = 2 * MAX_ROWS_PER_FILE

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DAY_PARTITION_PATTERN = re.compile(
    rf"\w+=({_NULL_PARTITION}|[+-]?[0-9]{{4,}}-[0-9]{{2}}-[0-9]{{2}})"
)
_PLAN, _SCHEMA = "_plan.json", "_schema.json"

Days = Container[date | None]
RowsPerDay = Counter[date | None]


def _parse_day(text: str | None) -> date | None:
    """Parse a Spark date string, clamping out-of-range years to ``date.min`` or ``date.max``."""
    if text in (None, _NULL_PARTITION):
        return None
    if text.startswith("+"):
        return date.max
    if text.startswith(("-", "0000")):
        return date.min
    return date.fromisoformat(text)


def _parse_partition_day(name: str) -> date | None:
    return _parse_day(name.partition("=")[2])


class DayTable:
    """A table under ``root`` with ``key=YYYY-MM-DD`` partitions and files sorted by ``sort_by``.

    Loads store all input columns; reads return the columns of ``schema``. If ``schema`` is
    ``None``, reads use the merged schema of all loads and fill missing columns with nulls.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | Location,
        schema: StructType | None = REPORT_SCHEMA,
        *,
        key: str = DAY,
        sort_by: Sequence[str] = PLACE,
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self._schema = schema
        self.key = key
        self.sort_by = sort_by
        self.max_rows_per_file = max_rows_per_file
        self._pending = self.root / "_pending"
        self._superseded = self._pending / "superseded"
        self._history = self.root / "_history"
        self._schemas = self.root / "_schemas"

    @property
    def schema(self) -> StructType:
        return self._schema or self.stored_schema()

    def stored_schema(self) -> StructType:
        """Return the merged schema of all loads, using the widest type for each column."""
        if (self._pending / _SCHEMA).exists():
            return StructType.fromJson((self._pending / _SCHEMA).read_json())
        if schema_files := self._schemas.names("*.json"):
            return StructType.fromJson((self._schemas / schema_files[-1]).read_json())
        # Externally written partitions have no recorded schema, so infer it from their files.
        partitions = self._folders(self.root, ALL_DAYS)
        if not partitions:
            return StructType()
        df = read_partition_folders(self.spark, self.root, partitions, mergeSchema=True)
        # Spark cannot infer that the key is a date when only the null partition exists.
        return df.withColumn(self.key, F.col(self.key).cast("date")).schema

    def exists(self) -> bool:
        """Return whether the table has ever been loaded. A missing table reads as empty."""
        has_commits = self._history.exists() or self._pending.exists()
        return has_commits or bool(self._folders(self.root, ALL_DAYS))

    def days_in(self, df: DataFrame) -> RowsPerDay:
        """Return the row count for each partition date in ``df``."""
        counts_df = (
            df.groupBy(self.key).count().select(format_day(F.col(self.key)), "count")
        )
        rows_per_day = Counter()
        for date_str, count in counts_df.collect():
            rows_per_day[_parse_day(date_str)] += count
        return rows_per_day

    def capacity(self, days: Days) -> RowsPerDay:
        """Return an upper bound on the row count for each of ``days``, without opening files."""
        max_rows = Counter()
        for name in self._folders(self.root, days):
            files = (self.root / name).names(DATA_FILES)
            max_rows[_parse_partition_day(name)] += len(files) * self.max_rows_per_file
        return max_rows

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        """Read the partitions for ``days``. Call again after a load, since loads move files."""
        partitions = self._folders(self.root, days)
        if not self._pending.exists():
            return self._scan(self.root, partitions)
        to_archive = self._still_to_supersede()
        retained_df = self._scan(
            self.root, [name for name in partitions if name not in to_archive]
        )
        return retained_df.unionByName(
            self._scan(self._pending, self._folders(self._pending, days))
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append ``df`` as new files, skipping the load if ``load_id`` is already committed."""
        self._complete_pending_load()
        if load_id is None or not (self._history / load_id).exists():
            self._load(self._spread(df), None, load_id or unique_name())

    def replace(
        self, df: DataFrame, days: Days = ALL_DAYS, at_most: RowsPerDay | None = None
    ) -> None:
        """Overwrite the partitions for ``days`` with ``df``, clearing any that have no new rows.

        ``df`` is evaluated twice, first to count rows, unless ``at_most`` gives an upper bound per
        day. These bounds only affect write parallelism, never which rows are stored.
        """
        self._complete_pending_load()
        self._load(self._spread(df, at_most), days, unique_name())

    def superseded(self) -> list[Location]:
        """List archived partition directories, which are no longer needed for reads or recovery."""
        archives = (
            self._history / load_id / "superseded" for load_id in self._history.names()
        )
        return [
            parent / name
            for parent in archives
            for name in self._folders(parent, ALL_DAYS)
        ]

    def files(self) -> DataFrame:
        """Return the partition date, ``path`` and ``row_count`` of each data file."""
        partitions = self._folders(self.root, ALL_DAYS)
        path = F.col("_metadata.file_path") if partitions else F.lit("")
        df = read_partition_folders(self.spark, self.root, partitions, self.schema)
        return df.groupBy(self.key, path.alias("path")).agg(
            F.count("*").alias("row_count")
        )

    def compact(self) -> set[date | None]:
        """Compact partitions that have more files than necessary, and return their dates.

        Rows are numbered from their file's offset within the partition and bucketed into full
        files, so a large partition is rewritten in parallel and still yields the fewest files.
        """
        self._complete_pending_load()
        window = Window.partitionBy(self.key).orderBy("path")
        min_files = F.ceil(
            F.sum("row_count").over(unbounded_window(window)) / self.max_rows_per_file
        )
        files_df = self.files().select(
            self.key,
            "row_count",
            F.col("path").alias("_path"),
            (
                F.sum("row_count").over(cumulative_window(window)) - F.col("row_count")
            ).alias("_offset"),
            (F.count("*").over(unbounded_window(window)) > min_files).alias(
                "_too_many"
            ),
        )
        files_df = materialize(files_df.filter("_too_many"))
        days = set(self.days_in(files_df))
        if not days:
            return days

        # Read with the full stored schema so that columns outside ``schema`` are preserved.
        partitions = self._folders(self.root, days)
        df = read_partition_folders(
            self.spark, self.root, partitions, self.stored_schema()
        )
        metadata = {
            "_path": F.col("_metadata.file_path"),
            "_row": F.col("_metadata.row_index"),
        }
        indexed_df = df.withColumns(metadata).join(
            files_df.select("_path", "_offset"), "_path", "left"
        )
        file_index = F.floor(
            (F.col("_offset") + F.col("_row")) / self.max_rows_per_file
        )
        row_count = files_df.agg(F.sum("row_count")).first()[0]
        num_tasks = max(
            shuffle_partitions(self.spark),
            estimate_num_partitions(self.spark, row_count),
        )
        compacted_df = indexed_df.repartition(num_tasks, self.key, file_index)
        self._load(compacted_df.select(*df.columns), days, unique_name())
        return days

    def _folders(self, parent: Location, days: Days) -> list[str]:
        names = filter(_DAY_PARTITION_PATTERN.fullmatch, parent.names(f"{self.key}=*"))
        return [name for name in names if _parse_partition_day(name) in days]

    def _scan(self, parent: Location, partitions: Sequence[str]) -> DataFrame:
        return read_partition_folders(
            self.spark, parent, partitions, self.schema
        ).select(*self.schema.names)

    def _spread(self, df: DataFrame, at_most: RowsPerDay | None = None) -> DataFrame:
        """Repartition by date to avoid small files, salting large partitions across tasks.

        Tasks are sized by row count, not bytes, because identical rows compress to almost nothing.
        The salt includes the source partition ID so that rows with the same sort key can be split.
        """
        num_tasks = (
            self._tasks_by_count(df)
            if at_most is None
            else self._tasks_by_bound(at_most)
        )
        salt_hash = F.xxhash64(F.spark_partition_id(), *self.sort_by)
        # The salt is null for partitions small enough for a single task.
        salted_df = df.withColumn("_task", F.pmod(salt_hash, num_tasks))
        return salted_df.repartition(
            shuffle_partitions(self.spark), self.key, "_task"
        ).drop("_task")

    def _tasks_by_count(self, df: DataFrame) -> Column:
        day_hash = F.xxhash64(self.key)
        counts_df = df.groupBy(self.key).count().filter(F.col("count") > _ROWS_PER_TASK)
        map_entry = F.struct(day_hash, F.ceil(F.col("count") / _ROWS_PER_TASK))
        tasks_per_day = counts_df.select(
            F.map_from_entries(F.collect_list(map_entry))
        ).scalar()
        return F.try_element_at(tasks_per_day, day_hash)

    def _tasks_by_bound(self, at_most: RowsPerDay) -> Column:
        map_args = []
        for day, count in at_most.items():
            if count > _ROWS_PER_TASK:
                day_col = day_literal(day) if day else F.lit(None)
                map_args += [
                    F.xxhash64(day_col),
                    F.lit(math.ceil(count / _ROWS_PER_TASK)),
                ]
        tasks_per_day = F.create_map(map_args).cast("map<long, long>")
        # Clamp out-of-range years to Python's date range to match the keys of ``at_most``.
        key = F.col(self.key)
        min_date = day_literal(date.min)
        max_date = day_literal(date.max)
        clamped_key = (
            F.when(key < min_date, min_date)
            .when(key > max_date, max_date)
            .otherwise(key)
        )
        return F.try_element_at(tasks_per_day, F.xxhash64(clamped_key))

    def _write(self, df: DataFrame, staging_dir: Location) -> None:
        writer = df.sortWithinPartitions(self.key, *self.sort_by).write.partitionBy(
            self.key
        )
        writer.option("maxRecordsPerFile", self.max_rows_per_file).parquet(
            str(staging_dir)
        )

    def _load(self, df: DataFrame, replace_days: Days | None, load_id: str) -> None:
        old_schema = self.stored_schema()
        schema = merged_schema(
            StructType() if replace_days == ALL_DAYS else old_schema, df.schema
        )
        staging_dir = self.root / "_staging" / unique_name()
        self._write(df, staging_dir)
        to_archive = []
        if replace_days is not None:
            for name in self._folders(staging_dir, ALL_DAYS):
                if _parse_partition_day(name) not in replace_days:
                    raise ValueError(f"rows outside the days to replace: {name}")
            to_archive = self._folders(self.root, replace_days)
        (staging_dir / _PLAN).write_json({"load_id": load_id, "supersedes": to_archive})
        if schema != old_schema or not self._schemas.exists():
            (staging_dir / _SCHEMA).write_json(schema.jsonValue())
        staging_dir.move_to(self._pending)
        self._complete_pending_load()

    def _still_to_supersede(self) -> set[str]:
        planned_partitions = (self._pending / _PLAN).read_json()["supersedes"]
        return set(planned_partitions) - set(self._superseded.names())

    def _complete_pending_load(self) -> None:
        """Move a committed load into place. Idempotent, so it can resume after an interruption."""
        if not self._pending.exists():
            return
        if to_archive := self._still_to_supersede():
            self._superseded.make()
            move_all((self.root / name, self._superseded / name) for name in to_archive)
        existing_partitions, new_paths = set(self._folders(self.root, ALL_DAYS)), []
        for name in self._folders(self._pending, ALL_DAYS):
            if name in existing_partitions:
                new_paths += [
                    f"{name}/{file}"
                    for file in (self._pending / name).names(DATA_FILES)
                ]
            else:
                new_paths.append(name)
        move_all((self._pending / path, self.root / path) for path in new_paths)
        if (self._pending / _SCHEMA).exists():
            schema_version = len(self._schemas.make().names("*.json"))
            (self._pending / _SCHEMA).move_to(
                self._schemas / f"{schema_version:08}.json"
            )
        load_id = (self._pending / _PLAN).read_json()["load_id"]
        self._pending.move_to(self._history.make() / load_id)
