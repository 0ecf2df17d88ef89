"""Publish tables to a relational database over JDBC.

Executors write to a staging table in parallel. The database then renames it, or merges its rows into the
existing target table in one transaction, so readers never see a partial export. The merge uses standard
DELETE and INSERT statements to avoid vendor-specific upsert syntax.
"""

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.functions.text import digest
from skilltide.session import checkpoint, is_local

URL_SETTING = "spark.skilltide.jdbc.url"
CONNECTIONS_SETTING = "spark.skilltide.jdbc.connections"
CREDENTIAL_VARIABLES = {
    "user": "SKILLTIDE_JDBC_USER",
    "password": "SKILLTIDE_JDBC_PASSWORD",
}

MODES = ("upsert", "overwrite")
ROW_KEY_COLUMN = "row_key"
DEFAULT_CONNECTIONS = 8
JDBC_BATCH_SIZE = 10_000
MAX_STAGING_ATTEMPTS = 3
USUAL_RENAME = "ALTER TABLE {old} RENAME TO {new}"
DERBY_RENAME = "RENAME TABLE {old} TO {new}"


class Database:
    """A database that every executor can reach at a JDBC URL."""

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ) -> None:
        self._spark = spark
        self.url = url
        self._properties = dict(properties or {})

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Create an instance for the given or configured URL, with credentials from the environment.

        Without a URL, a local session falls back to a new embedded Derby database for trying out the export.
        That database is only visible to its own process, so a cluster requires a URL.
        """
        if url := url or spark.conf.get(URL_SETTING, None):
            credentials = {
                key: os.environ[name]
                for key, name in CREDENTIAL_VARIABLES.items()
                if name in os.environ
            }
            return cls(spark, url, credentials)
        if not is_local(spark):
            raise ValueError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        derby_dir = tempfile.mkdtemp(prefix="skilltide-database-")
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{derby_dir}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{derby_dir}/silver;create=true")

    def read(self, table: str) -> DataFrame:
        """Read a published table, dropping the internal row key."""
        return self._spark.read.jdbc(self.url, table, properties=self._properties).drop(
            ROW_KEY_COLUMN
        )

    def publish(
        self, rows: DataFrame, table: str, keys: Sequence[str], mode: str
    ) -> tuple[int, int]:
        """Upsert into or overwrite the table, creating it if needed, and return (rows written, total rows).

        The unique key is a hash of the key columns, so it fits in an index regardless of their length.
        Columns missing from an existing target table are dropped.
        """
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
        rows = _to_jdbc_types(rows).withColumn(
            ROW_KEY_COLUMN, digest(rows.select(*keys))
        )
        with closing(
            _Connection(self._spark, self.url, self._properties)
        ) as connection:
            target_columns = connection.columns(table)
            columns = [
                column
                for column in target_columns or rows.columns
                if column in rows.columns
            ]
            with self._staged(checkpoint(rows.select(*columns)), connection) as (
                staging_table,
                staged_count,
            ):
                if target_columns:
                    connection.move_rows(
                        staging_table, table, columns, keep_others=mode == "upsert"
                    )
                else:
                    connection.adopt(staging_table, table)
            return staged_count, connection.row_count(table)

    @contextmanager
    def _staged(
        self, rows: DataFrame, connection: "_Connection"
    ) -> Iterator[tuple[str, int]]:
        """Yield the name and row count of a new staging table that contains each row exactly once.

        A task retried after committing inserts duplicates. The row count check detects this, and the load
        is retried with a new staging table.
        """
        expected_count = rows.count()
        for _ in range(MAX_STAGING_ATTEMPTS):
            staging_table = f"staging_{uuid.uuid4().hex}"
            try:
                self._send(rows, staging_table)
                if connection.row_count(staging_table) == expected_count:
                    yield staging_table, expected_count
                    return
            finally:
                if connection.columns(staging_table):
                    connection.transaction(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Repeated tasks doubled staged rows in each of {MAX_STAGING_ATTEMPTS} attempts"
        )

    def _send(self, rows: DataFrame, staging_table: str) -> None:
        rows.write.options(
            createTableColumnTypes=f"{ROW_KEY_COLUMN} CHAR(64)",
            batchsize=JDBC_BATCH_SIZE,
            numPartitions=self._spark.conf.get(
                CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS)
            ),
        ).jdbc(
            self.url, staging_table, mode="errorifexists", properties=self._properties
        )


class _Connection:
    """A driver-side JDBC connection for running SQL directly. No table data passes through it."""

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str]
    ) -> None:
        jvm = spark._jvm
        java_properties = jvm.java.util.Properties()
        for key, value in properties.items():
            java_properties.setProperty(key, value)
        self._connection = jvm.java.sql.DriverManager.getConnection(
            url, java_properties
        )
        self._dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        self._rename = DERBY_RENAME if url.startswith("jdbc:derby:") else USUAL_RENAME
        self._key = self._dialect.quoteIdentifier(ROW_KEY_COLUMN)

    def close(self) -> None:
        self._connection.close()

    def adopt(self, staging_table: str, table: str) -> None:
        """Create the target table by adding a unique index to the staging table and renaming it."""
        index_sql = (
            f"CREATE UNIQUE INDEX {staging_table}_key ON {staging_table} ({self._key})"
        )
        self.transaction(index_sql, self._rename.format(old=staging_table, new=table))

    def move_rows(
        self, staging_table: str, table: str, columns: Sequence[str], keep_others: bool
    ) -> None:
        """Upsert the staged rows into the target table, or overwrite it if ``keep_others`` is false."""
        column_list = ", ".join(map(self._dialect.quoteIdentifier, columns))
        where_clause = (
            f" WHERE {self._key} IN (SELECT {self._key} FROM {staging_table})"
            if keep_others
            else ""
        )
        insert_sql = f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"
        self.transaction(f"DELETE FROM {table}{where_clause}", insert_sql)

    def columns(self, table: str) -> list[str]:
        """Return the table's column names, or an empty list if it doesn't exist."""
        try:
            with self._query(self._dialect.getSchemaQuery(table)) as result_set:
                metadata = result_set.getMetaData()
                return [
                    metadata.getColumnName(index + 1)
                    for index in range(metadata.getColumnCount())
                ]
        except Py4JJavaError as error:
            if self._dialect.isObjectNotFoundException(error.java_exception):
                return []
            raise

    def row_count(self, table: str) -> int:
        with self._query(f"SELECT COUNT(*) FROM {table}") as result_set:
            result_set.next()
            return result_set.getLong(1)

    def transaction(self, *sql_statements: str) -> None:
        """Execute the statements in a single transaction, rolling back on failure."""
        self._connection.setAutoCommit(False)
        try:
            with closing(self._connection.createStatement()) as statement:
                for sql in sql_statements:
                    statement.executeUpdate(sql)
            self._connection.commit()
        except BaseException:
            self._connection.rollback()
            raise
        finally:
            self._connection.setAutoCommit(True)

    @contextmanager
    def _query(self, sql: str) -> Iterator:
        with closing(self._connection.createStatement()) as statement:
            yield statement.executeQuery(sql)


def _to_jdbc_types(rows: DataFrame) -> DataFrame:
    """Convert arrays to JSON strings and NaN to null, since most databases support neither."""
    array_cols = {
        name: F.to_json(name)
        for name, data_type in rows.dtypes
        if data_type.startswith("array")
    }
    double_cols = {
        name: F.nanvl(name, F.lit(None))
        for name, data_type in rows.dtypes
        if data_type == "double"
    }
    return rows.withColumns(array_cols | double_cols)
