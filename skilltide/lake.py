"""Data lake access, and the ingest and silver job types used by every source.

An *input folder* holds each input table as ``NAME.parquet``, either a file or a directory. A *lake* holds
job output in the ``bronze``, ``silver`` and ``gold`` layers. Reports accept either: they read stored
tables from a lake, or clean an input folder's rows on the fly.

Each bronze table has two parts: ``given`` holds rows copied from an input folder, and ``landed`` holds
rows ingested from downloads, with additional lineage columns.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.functions.dates import utc_instant
from skilltide.operators.ranking import top_n_per_group
from skilltide.operators.unions import create_literal_df
from skilltide.session import new_scratch_path
from skilltide.sources.files import Folder
from skilltide.sources.readers import (
    find_empty_or_unreadable_files,
    read_parquet,
    stream_parquet,
)
from skilltide.sources.rules import Rules
from skilltide.sources.schemas import BRONZE_SCHEMAS, CONTROL_SCHEMAS, INPUT_SCHEMAS
from skilltide.sources.tables import Table, TableSpec

log = logging.getLogger(__name__)

AS_OF_SETTING = "spark.skilltide.asOf"
DEFAULT_AS_OF = "2025-01-01"
PREVIEW_ROWS = 10

CLEANING_RULES = TableSpec(
    "control", "cleaning_rules", CONTROL_SCHEMAS["cleaning_rules"]
)
# Each job run logs one row when it starts and a second row with the same ``log_id`` when it ends.
RUN_EVENTS = TableSpec(
    "control",
    "run_logs",
    CONTROL_SCHEMAS["run_logs"] + ", attempt_no int, written_lines bigint",
)


class MissingTableError(FileNotFoundError):
    """Raised when a requested lake table has never been loaded, as opposed to being empty."""


def copied_table_spec(bronze_table: str) -> TableSpec:
    """Return the spec for the part of a bronze table that is copied from an input folder."""
    return TableSpec("bronze", f"{bronze_table}/given", BRONZE_SCHEMAS[bronze_table])


def ingested_table_spec(
    bronze_table: str, schema: str | None = None, **table_options: object
) -> TableSpec:
    """Return the spec for the ingested part of a bronze table. ``schema`` defaults to the base bronze schema."""
    return TableSpec(
        "bronze",
        f"{bronze_table}/landed",
        schema or BRONZE_SCHEMAS[bronze_table],
        **table_options,
    )


class Lake:
    """A directory of stored tables. Defaults to a new, empty scratch directory on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark, "lake")

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to the table described by ``spec``, whether or not it exists yet."""
        return Table(self.spark, self.path, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's current rows, or return an empty DataFrame if it doesn't exist."""
        return self.table(spec).read()

    def read_loaded(
        self, spec: TableSpec, partition_filter: Column | None = None
    ) -> DataFrame:
        """Read the current rows of a table that must exist, optionally pruning with ``partition_filter``."""
        if not self.table(spec).exists():
            raise MissingTableError(
                f"No job has loaded {spec.layer}/{spec.name} in the lake {self.path}"
            )
        return self.table(spec).read(partition_filter)

    def bronze_parts(self, name: str) -> list[Table]:
        """Return the copied and ingested parts of a bronze table, both with the base bronze schema."""
        return [
            self.table(copied_table_spec(name)),
            self.table(ingested_table_spec(name)),
        ]

    def read_bronze(self, name: str, skip_unreadable: bool = False) -> DataFrame:
        """Return the union of a bronze table's copied and ingested rows."""
        copied_df, ingested_df = (
            part.read(skip_unreadable=skip_unreadable)
            for part in self.bronze_parts(name)
        )
        return copied_df.unionByName(ingested_df)

    def read_run_log(self) -> DataFrame:
        """Return the latest log record for each job run started by a refresh."""
        return top_n_per_group(
            self.read(RUN_EVENTS), ["log_id"], [F.desc("end_datetime")]
        )

    def store_report(
        self, name: str, report_df: DataFrame, level: int = logging.INFO
    ) -> None:
        """Overwrite ``reports/NAME`` with a job's full report as Parquet, and log its path and a preview."""
        schema = ", ".join(
            f"{column} {data_type}" for column, data_type in report_df.dtypes
        )
        table = self.table(TableSpec("reports", name, schema, plain=True))
        if (row_count := table.overwrite(report_df)) and log.isEnabledFor(level):
            preview = [
                row.asDict(recursive=True) for row in table.read().take(PREVIEW_ROWS)
            ]
            log.log(
                level,
                "%s holds %d rows, beginning with %s",
                table.path,
                row_count,
                preview,
            )


class DataFolder:
    """A job's data source: either an input folder or a lake populated by upstream jobs.

    Reading a lake table that was never loaded is an error, except for the silver tables listed in ``may_lack``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        skip_unreadable: bool = False,
        may_lack: Collection[str] = (),
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.skip_unreadable = skip_unreadable
        self.may_lack = may_lack
        self.path = self._folder.path
        if not self._folder.exists():
            raise FileNotFoundError(f"The data folder {self.path} doesn't exist")
        self.lake = (
            Lake(spark, self.path)
            if self._folder.last_name("{bronze,silver,gold,control}")
            else None
        )

    @cached_property
    def rules(self) -> Rules:
        """The cleaning rules; a lake has them once a refresh has stored them."""
        return Rules.from_table(self.read("cleaning_rules"))

    @cached_property
    def as_of(self) -> datetime:
        """The as-of time, read from the Spark config instead of the system clock so runs are reproducible."""
        return utc_instant(self.spark.conf.get(AS_OF_SETTING, DEFAULT_AS_OF))

    def has_files(self, name: str) -> bool:
        """Return whether this is an input folder that contains the table."""
        return self._folder.exists(f"{name}.parquet")

    def files(self, name: str) -> dict[str, str]:
        """Return an input table's file paths, keyed by an ID that changes if a file is replaced or redelivered."""
        return self._folder.data_files(f"{name}.parquet")

    def read_files(self, name: str, files: Mapping[str, str]) -> DataFrame:
        """Read a non-empty subset of the table's ``files``."""
        schema = INPUT_SCHEMAS[name]
        return read_parquet(
            self.spark,
            self._folder,
            f"{name}.parquet",
            schema,
            only_files=list(files.values()),
        )

    def read(self, name: str) -> DataFrame:
        """Read an input table with its declared schema. ``skip_unreadable`` applies to bronze tables only."""
        if not self.lake or self.has_files(name):
            skip_unreadable = self.skip_unreadable and name in BRONZE_SCHEMAS
            return read_parquet(
                self.spark,
                self._folder,
                f"{name}.parquet",
                INPUT_SCHEMAS[name],
                skip_unreadable,
            )
        if name == "cleaning_rules":
            return self.lake.read_loaded(CLEANING_RULES)
        if name == "run_logs":
            return self.lake.read_run_log()
        if name in BRONZE_SCHEMAS and (
            self.skip_unreadable or any(map(Table.exists, self.lake.bronze_parts(name)))
        ):
            return self.lake.read_bronze(name, self.skip_unreadable)
        raise MissingTableError(f"The lake {self.path} holds no {name}")

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read an input folder's table as a file stream."""
        schema = INPUT_SCHEMAS[name]
        return stream_parquet(
            self.spark, self._folder, f"{name}.parquet", schema, files_per_batch
        )


@dataclass(frozen=True)
class IngestJob:
    """A job that ingests one table of raw downloads into the bronze layer.

    ``land`` takes the downloads, the data folder (for rules), the lake (for reports) and the target table, and
    returns the number of rows written. If it overwrites earlier loads, a refresh uses ``accumulate`` instead.
    Both are idempotent. For jobs that read stored API responses, ``endpoints`` selects which ones to ingest.
    """

    source: str
    table: TableSpec
    land: Callable[[DataFrame, DataFolder, Lake, Table], int]
    endpoints: tuple[str, ...] = ()
    accumulate: Callable[[DataFrame, DataFolder, Lake, Table], int] | None = None

    def downloads(self, data_folder: DataFolder) -> DataFrame:
        """Read the job's raw downloads, including invalid ones."""
        df = data_folder.read(self.source)
        return (
            df.filter(F.col("endpoint").isin(*self.endpoints)) if self.endpoints else df
        )

    def load(self, data_folder: DataFolder, lake: Lake) -> int:
        """Ingest the downloads into the lake and return the number of rows written."""
        rows_written = self.land(
            self.downloads(data_folder), data_folder, lake, lake.table(self.table)
        )
        log.info("%s: wrote %d rows", self.table.name, rows_written)
        return rows_written

    def catch_up(self, data_folder: DataFolder, lake: Lake) -> int:
        """Ingest the downloads only if the folder has new files, preserving all earlier loads.

        Previously processed files are read too, because a crawl or survey can span multiple files.
        """
        table = lake.table(self.table)
        if not (
            new_files := data_folder.files(self.source).keys() - table.batches_taken()
        ):
            return 0
        rows_written = (self.accumulate or self.land)(
            self.downloads(data_folder), data_folder, lake, table
        )
        table.add(batches=new_files)
        return rows_written

    def run(
        self, spark: SparkSession, data_dir: str, lake_dir: str | None
    ) -> DataFrame:
        """Load from ``data_dir`` into ``lake_dir`` and return all rows ingested so far."""
        lake = Lake(spark, lake_dir)
        self.load(DataFolder(spark, data_dir), lake)
        return lake.read(self.table)


@dataclass(frozen=True)
class SilverJob:
    """A job that cleans one bronze table and merges it into a silver table.

    ``clean`` takes the bronze rows and the data folder (for rules and the as-of time). ``store`` is the
    ``Table`` method that merges the result; both ``insert_new`` and ``upsert`` are idempotent.
    """

    source: str
    table: TableSpec
    clean: Callable[[DataFrame, DataFolder], DataFrame]
    store: Callable[[Table, DataFrame], int]
    report: Callable[[DataFrame], DataFrame] | None = None
    backup: TableSpec | None = None

    def rows(
        self, data_folder: DataFolder, partition_filter: Column | None = None
    ) -> DataFrame:
        """Return silver rows for a report, either read from a lake or cleaned on the fly from an input folder.

        ``partition_filter`` optionally prunes stored partitions that the report's filters cannot match.
        """
        if not data_folder.lake:
            return self.clean(data_folder.read(self.source), data_folder)
        if self.table.name in data_folder.may_lack:
            return data_folder.lake.table(self.table).read(partition_filter)
        return data_folder.lake.read_loaded(self.table, partition_filter)

    def load(self, data_folder: DataFolder, lake: Lake) -> int:
        """Clean all bronze rows, merge them into the lake and return the number of rows inserted or updated."""
        bronze_df = data_folder.read(self.source)
        if data_folder.skip_unreadable and (
            skipped_files := find_empty_or_unreadable_files(
                data_folder.spark, bronze_df.inputFiles()
            )
        ):
            report_df = create_literal_df(
                data_folder.spark,
                [{"file": uri} for uri in skipped_files],
                "file string",
            )
            lake.store_report(
                f"{self.source}_skipped_files", report_df, logging.WARNING
            )
        return self._merge(bronze_df, data_folder, lake)

    def catch_up(self, lake_folder: DataFolder) -> int:
        """Run an incremental load within a lake, cleaning only unprocessed bronze writes."""
        parts = lake_folder.lake.bronze_parts(self.source)
        if not any(map(Table.exists, parts)):
            return 0
        table = lake_folder.lake.table(self.table)
        if not (
            new_writes := set().union(*map(Table.writes, parts)) - table.batches_taken()
        ):
            return table.add()
        copied_df, ingested_df = (part.read_writes(new_writes) for part in parts)
        return self._merge(
            copied_df.unionByName(ingested_df),
            lake_folder,
            lake_folder.lake,
            new_writes,
        )

    def run(
        self, spark: SparkSession, data_dir: str, lake_dir: str | None
    ) -> DataFrame:
        """Load from ``data_dir`` into ``lake_dir`` and return the silver table. Skip and report unreadable files."""
        lake = Lake(spark, lake_dir)
        self.load(DataFolder(spark, data_dir, skip_unreadable=True), lake)
        return lake.read(self.table)

    def _merge(
        self,
        bronze_df: DataFrame,
        data_folder: DataFolder,
        lake: Lake,
        batches: Collection[str] = (),
    ) -> int:
        table = lake.table(self.table)
        rows_written = self.store(table, self.clean(bronze_df, data_folder))
        log.info("%s: wrote %d rows", self.table.name, rows_written)
        if rows_written and self.backup:
            lake.table(self.backup).overwrite(table.read())
        if rows_written and self.report:
            lake.store_report(self.table.name, self.report(table.read()))
        table.add(batches=batches)
        return rows_written
