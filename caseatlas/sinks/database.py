"""JDBC sink for serving tables in a relational database.

Spark's JDBC writer commits each partition independently and retries a partition after executor
loss. Executors therefore write to a staging table in parallel, and the database copies the staged
rows into the serving table in a single transaction.
"""

from __future__ import annotations

import math
import os
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseatlas.days import ALL_DAYS, DayRange
from caseatlas.operators.conform import reject_reason
from caseatlas.operators.filters import filter_date_range
from caseatlas.schema import DAY, MEASURES, ServingSchema
from caseatlas.session import is_local_mode

URL_SETTING = "spark.caseatlas.database.url"
DRIVER_SETTING = "spark.caseatlas.database.driver"

# Read credentials from the environment to keep them out of process lists and job logs.
_CREDENTIALS = {"user": "CASEATLAS_DB_USER", "password": "CASEATLAS_DB_PASSWORD"}

_STAGING_ATTEMPTS = 3
_TABLE_NAME = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", re.ASCII)

# Loads validate label lengths in code points. The column is wider because databases measure
# length in bytes or UTF-16 code units.
_TEXT = "VARCHAR(2048)"
# SQL has no NaN, so coordinate columns are nullable and store NaN as NULL.
_SQL_TYPES = {
    "date": "DATE NOT NULL",
    "string": f"{_TEXT} NOT NULL",
    "double": "DOUBLE PRECISION",
    "int": "INTEGER NOT NULL",
}


class ConstraintViolationError(ValueError):
    """An entire load was rejected because some rows violate the serving table's constraints."""


class _StagingTable(NamedTuple):
    """A staging table's name, columns and expected row count."""

    name: str
    columns: list[str]
    row_count: int


def _generate_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _as_mysql_url(mariadb_url: str) -> str:
    """Convert a MariaDB URL to the MySQL scheme so that Spark quotes identifiers correctly.

    The MariaDB driver accepts this scheme when the URL includes ``permitMysqlScheme``.
    """
    url = mariadb_url.replace("jdbc:mariadb:", "jdbc:mysql:", 1)
    return f"{url}{'&' if '?' in url else '?'}permitMysqlScheme"


class Transaction:
    """Runs statements on one open connection. Dates are bound as parameters, never interpolated."""

    def __init__(self, jvm, connection):
        self._jvm = jvm
        self._connection = connection
        self._quote = connection.getMetaData().getIdentifierQuoteString()

    def quoted(self, *columns: str) -> str:
        return ", ".join(f"{self._quote}{name}{self._quote}" for name in columns)

    def within(self, days: DayRange) -> tuple[str, list[date]]:
        """Return a SQL predicate and its bind parameters for the date range ``days``."""
        bounds = {op: day for op, day in ((">=", days.first), ("<=", days.last)) if day}
        predicate = " AND ".join(f"{self.quoted(DAY)} {op} ?" for op in bounds)
        return predicate or "1 = 1", list(bounds.values())

    def execute(self, sql: str, params: Sequence[date] = ()) -> int:
        """Execute a statement and return the number of affected rows."""
        with closing(self._prepare(sql, params)) as statement:
            return statement.executeLargeUpdate()

    def number(self, sql: str, params: Sequence[date] = ()) -> int:
        """Execute a scalar query and return its integer result, or 0 for NULL."""
        return self.numbers(sql, params)[0]

    def numbers(self, sql: str, params: Sequence[date] = ()) -> list[int]:
        with closing(self._prepare(sql, params)) as statement:
            result = statement.executeQuery()
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def _prepare(self, sql: str, params: Sequence[date]):
        statement = self._connection.prepareStatement(sql)
        for position, day in enumerate(params, 1):
            statement.setDate(
                position, self._jvm.java.sql.Date.valueOf(day.isoformat())
            )
        return statement


class Database:
    """A JDBC database accessed through at most ``max_connections`` concurrent connections.

    ``options`` holds connection properties such as ``user``, ``password`` and ``driver`` (the JDBC
    driver class). ``driver`` is required if its JAR is supplied via ``--jars`` or ``spark.jars``.
    """

    def __init__(
        self, spark: SparkSession, url: str, max_connections: int = 8, **options: str
    ):
        if url.startswith("jdbc:mariadb:"):
            url = _as_mysql_url(url)
            options = {"driver": "org.mariadb.jdbc.Driver", **options}
        self.spark = spark
        self.url = url
        self.connections = max_connections
        self.options = options

    @classmethod
    def at(cls, spark: SparkSession, url: str, **options: str | None) -> Database:
        """Return the database at ``url``. Unless set in ``options``, ``driver`` comes from the
        session config, and ``user`` and ``password`` come from the environment."""
        defaults = {
            key: os.environ.get(env_var) for key, env_var in _CREDENTIALS.items()
        }
        defaults["driver"] = spark.conf.get(DRIVER_SETTING, None)
        provided = (
            item
            for item in (*defaults.items(), *options.items())
            if item[1] is not None
        )
        return cls(spark, url, **dict(provided))

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """Return the database configured by ``spark.caseatlas.database.url``, if any."""
        url = spark.conf.get(URL_SETTING, None)
        return cls.at(spark, url) if url else None

    @classmethod
    def available(cls, spark: SparkSession) -> Database:
        """Return the configured database, falling back to a new embedded one."""
        return cls.configured(spark) or cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database in the driver JVM for testing loads locally."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"executors cannot reach an embedded database: set {URL_SETTING}"
            )
        db_dir = tempfile.mkdtemp(prefix="caseatlas-derby-")
        properties = spark._jvm.java.lang.System.getProperties()
        properties.putIfAbsent("derby.stream.error.file", f"{db_dir}/derby.log")
        url = f"jdbc:derby:{db_dir}/serving;create=true"
        return cls(spark, url, driver="org.apache.derby.iapi.jdbc.AutoloadedDriver")

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on failure."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(self.options)
        if driver := properties.remove("driver"):
            # Java only finds drivers on the classpath; Spark's registry also searches added JARs.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver
            )
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(jvm, connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def require_reachable(self) -> None:
        """Test the connection to fail fast on an invalid URL, driver or password."""
        with self.transaction():
            pass

    def spark_options(self, table: str) -> dict[str, str | int]:
        """Return the Spark JDBC options for reading or writing ``table``."""
        return {
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections,
            "batchsize": 10_000,
            "fetchsize": 10_000,
            **self.options,
        }


class DatabaseTable:
    """A serving table with the columns of ``schema`` and a database-generated ``id``."""

    def __init__(
        self, database: Database, schema: ServingSchema, name: str | None = None
    ):
        self.database = database
        self.schema = schema
        self.name = name or schema.name
        if not _TABLE_NAME.fullmatch(self.name):
            raise ValueError(f"not a plain table name: {self.name!r}")

    @classmethod
    def new(cls, database: Database, schema: ServingSchema) -> DatabaseTable:
        """Create an empty table with a unique name."""
        return cls(database, schema, _generate_unique_name(schema.name)).create()

    def create(self) -> DatabaseTable:
        """Create the table and index its date column for range reads and overwrites."""
        is_mysql = self.database.url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))
        identity_clause = (
            "AUTO_INCREMENT" if is_mysql else "GENERATED BY DEFAULT AS IDENTITY"
        )
        with self.database.transaction() as txn:
            columns = [
                f"{txn.quoted('id')} BIGINT NOT NULL {identity_clause} PRIMARY KEY"
            ] + [
                f"{txn.quoted(field.name)} {_SQL_TYPES[field.dataType.simpleString()]}"
                for field in self.schema.struct
            ]
            index_name = f"{self.name.rpartition('.')[2]}_{DAY}"
            txn.execute(f"CREATE TABLE {self.name} ({', '.join(columns)})")
            txn.execute(f"CREATE INDEX {index_name} ON {self.name} ({txn.quoted(DAY)})")
        return self

    def read(self, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read the rows within ``days``, including ids, pushing the filter down to the database.

        The read is partitioned by id to avoid skew, since a single date can hold most of the rows.
        """
        with self.database.transaction() as txn:
            predicate, params = txn.within(days)
            aggs = f"MIN({txn.quoted('id')}), MAX({txn.quoted('id')})"
            min_id, max_id = txn.numbers(
                f"SELECT {aggs} FROM {self.name} WHERE {predicate}", params
            )
        df = self.database.spark.read.load(
            format="jdbc",
            partitionColumn="id",
            lowerBound=min_id,
            upperBound=max_id,
            **self.database.spark_options(self.name),
        )
        null_to_nan = {
            name: F.coalesce(name, F.lit(math.nan)) for name in self.schema.coordinates
        }
        return (
            filter_date_range(df, days)
            .withColumns(null_to_nan)
            .select("id", *self.schema.columns)
        )

    def totals(self, measure: str) -> list[int]:
        """Return the row count and the sum of ``measure``, computed in the database."""
        if measure not in MEASURES:
            raise ValueError(f"not a measure: {measure!r}")
        with self.database.transaction() as txn:
            decimal_expr = f"CAST({txn.quoted(measure)} AS DECIMAL(19))"
            return txn.numbers(f"SELECT COUNT(*), SUM({decimal_expr}) FROM {self.name}")

    def append(self, df: DataFrame) -> None:
        """Insert all rows exactly once, matching columns by name.

        Raises ``ConstraintViolationError`` if any row is invalid. Explicit ``id`` values are
        preserved, but not every database advances its identity counter past them.
        """
        staging_context = self._staged(df, self._count_fit(df))
        with staging_context as staging, self.database.transaction() as txn:
            self._insert(txn, staging)

    def restore(self, df: DataFrame) -> None:
        """Insert a serving table copy without validation, as older loads may have had other limits."""
        with self._staged(
            df, df.count()
        ) as staging, self.database.transaction() as txn:
            self._insert(txn, staging)

    def replace(self, df: DataFrame, days: DayRange = ALL_DAYS) -> None:
        """Overwrite the date range ``days`` with ``df``, deleting and inserting atomically."""
        staging_context = self._staged(df, self._count_fit(df))
        with staging_context as staging, self.database.transaction() as txn:
            predicate, params = txn.within(days)
            if txn.number(
                f"SELECT COUNT(*) FROM {staging.name} WHERE NOT ({predicate})", params
            ):
                raise ValueError("rows outside the days to replace")
            txn.execute(f"DELETE FROM {self.name} WHERE {predicate}", params)
            self._insert(txn, staging)

    def _count_fit(self, df: DataFrame) -> int:
        """Count and validate rows in a single pass, raising on any constraint violation."""
        # NaN coordinates are valid: they are stored as NULL.
        nan_to_zero = {
            name: F.nanvl(name, F.lit(0.0)) for name in self.schema.coordinates
        }
        counts = dict(
            df.withColumns(nan_to_zero)
            .groupBy(reject_reason(self.schema))
            .count()
            .collect()
        )
        valid_count = counts.pop(None, 0)
        if counts:
            violations = ", ".join(
                f"{count} {reason}" for reason, count in sorted(counts.items())
            )
            raise ConstraintViolationError(f"rows do not fit {self.name}: {violations}")
        return valid_count

    def _insert(self, txn: Transaction, staging: _StagingTable) -> None:
        columns = txn.quoted(*staging.columns)
        insert_sql = (
            f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging.name}"
        )
        # Recheck the row count: a zombie task can still commit to the staging table at any time.
        if txn.execute(insert_sql) != staging.row_count:
            raise RuntimeError(
                f"the staged rows for {self.name} changed during the load"
            )

    @contextmanager
    def _staged(self, df: DataFrame, row_count: int) -> Iterator[_StagingTable]:
        """Write ``df`` to a dedicated staging table, verify its row count and drop it on exit."""
        columns = (
            ["id", *self.schema.columns] if "id" in df.columns else self.schema.columns
        )
        df = df.select(*columns).withColumns(
            {
                name: F.when(~F.isnan(name), F.col(name))
                for name in self.schema.coordinates
            }
        )
        staging = _StagingTable(
            _generate_unique_name(f"{self.name}_load"), columns, row_count
        )
        self._write(df.filter(F.lit(False)), staging.name, "errorifexists")
        try:
            self._fill(df, staging)
            yield staging
        finally:
            with self.database.transaction() as txn:
                txn.execute(f"DROP TABLE {staging.name}")

    def _fill(self, df: DataFrame, staging: _StagingTable) -> None:
        """Stage ``df``, retrying on a count mismatch: tasks rerun after a commit duplicate rows."""
        for _ in range(_STAGING_ATTEMPTS):
            self._write(df, staging.name, "append")
            with self.database.transaction() as txn:
                if (
                    txn.number(f"SELECT COUNT(*) FROM {staging.name}")
                    == staging.row_count
                ):
                    return
                txn.execute(f"DELETE FROM {staging.name}")
        raise RuntimeError(
            f"could not stage exactly {staging.row_count} rows for {self.name}"
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.save(
            format="jdbc",
            mode=mode,
            createTableColumnTypes=f"{self.schema.label} {_TEXT}",
            **self.database.spark_options(table),
        )
