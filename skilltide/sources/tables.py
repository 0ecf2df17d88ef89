"""Versioned Parquet tables with atomic commits, so jobs can be safely interrupted at any point.

Spark's built-in overwrite clears the directory before writing, and its append duplicates rows when a job
is rerun. Instead, each write goes to a new subdirectory and becomes visible only once a numbered manifest
lists it among the table's current directories::

    silver/repos_silver/write=w3f.../id_range=17/part-....snappy.parquet
    silver/repos_silver/_versions/0000000002.json

Readers see either the old or the new version, never a mix. Superseded directories are never deleted;
``unused_folders`` lists them. Each table supports only one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skilltide.operators.joins import BROADCAST_BYTES
from skilltide.operators.merge import (
    INCOMING_COLUMN,
    get_existing_keys,
    get_new_rows,
    upsert_rows,
)
from skilltide.session import checkpoint
from skilltide.sources.files import Folder, StagingFolder
from skilltide.sources.partitioning import UNPARTITIONED, Partitioning
from skilltide.sources.readers import (
    HIVE_DEFAULT_PARTITION,
    SKIP_UNREADABLE_OPTIONS,
    empty_table,
)

log = logging.getLogger(__name__)

# Parquet readers ignore names that start with an underscore.
SUPERSEDED_COLUMN = "_superseded"
WRITE_PREFIX = "write=w"


@dataclass(frozen=True)
class TableSpec:
    """The location, schema and write behavior of a table in the data lake.

    ``keys``, ``version`` and ``set_once`` control merges as described in ``operators.merge``. A merge scans
    only the partitions affected by its batch, so the first partition column must be derived from the keys,
    unless ``keys_move`` is set to force a scan of all partitions.

    A ``plain`` table's directory can also be read by any Parquet reader: after each commit, unreferenced
    writes are moved to ``_superseded``. Other tables leave them in place for concurrent readers.
    """

    layer: str
    name: str
    schema: str
    keys: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    set_once: tuple[str, ...] = ()
    partitioning: Partitioning = UNPARTITIONED
    keys_move: bool = False
    plain: bool = False


class StagedWrite(NamedTuple):
    """An uncommitted write and its number of incoming rows. ``folders`` is empty if that number is zero."""

    folders: list[str]
    row_count: int


class TableVersion(NamedTuple):
    """A manifest of the directories in a table version and the batch IDs committed with it."""

    number: int
    folders: list[str]
    batches: list[str]


class Table:
    """A versioned Parquet table. Write methods return the number of rows added or replaced."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.layer}/{spec.name}"
        self._folder = Folder(spark, self.path)
        self._schema = StructType.fromDDL(spec.schema)

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self._current().number > 0

    def read(
        self, partition_filter: Column | None = None, skip_unreadable: bool = False
    ) -> DataFrame:
        """Read the current version with optional partition pruning. A nonexistent table reads as empty."""
        return self._read(self._current().folders, partition_filter, skip_unreadable)

    def writes(self) -> set[str]:
        """Return the IDs of the writes in the current version. Write IDs are unique across tables."""
        return {folder.partition("/")[0] for folder in self._current().folders}

    def read_writes(self, write_ids: Collection[str]) -> DataFrame:
        """Read the current rows that belong to the given writes."""
        return self._read(
            [
                folder
                for folder in self._current().folders
                if folder.partition("/")[0] in write_ids
            ]
        )

    def batches_taken(self) -> set[str]:
        """Return the IDs of all batches ever committed to the table."""
        return {
            batch
            for name in self._folder.names("_versions/*.json")
            for batch in self._version(name).batches
        }

    def read_last_partition(self) -> DataFrame:
        """Read the top-level partition with the highest value, which is found without scanning data."""
        partitions = self._partition_values(self._current().folders)
        max_value = max(partitions.values(), default=None)
        return self._read(
            [folder for folder, value in partitions.items() if value == max_value]
        )

    def read_partitions_of(self, batch_df: DataFrame) -> DataFrame:
        """Read the partitions that may contain the batch's keys."""
        return self._read(self._partitions_touched(self._current(), batch_df)[0])

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        """Read a staged write so it can be validated before publishing."""
        return self._read(staged.folders)

    def draft(self, rows: DataFrame, arranged: Column | None = None) -> StagedWrite:
        """Stage ``rows`` in the table's schema without committing them.

        ``arranged`` optionally selects rows read from files partitioned like this table; these skip the shuffle.
        """
        return self._write(
            rows, StagingFolder(self.spark, self.path, WRITE_PREFIX), arranged
        )

    def publish(self, staged: StagedWrite) -> int:
        """Commit a staged write, replacing the table's entire contents."""
        self._commit(self._current(), staged.folders)
        return staged.row_count

    def add(
        self, staged: StagedWrite = StagedWrite([], 0), batches: Collection[str] = ()
    ) -> int:
        """Atomically append a staged write and record ``batches`` as committed, creating the table if needed."""
        current = self._current()
        if staged.folders or batches or not current.number:
            self._commit(current, current.folders + staged.folders, batches)
        return staged.row_count

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the table, even if ``rows`` is empty. Passing the table's own rows compacts its files."""
        return self.publish(self.draft(rows))

    def overwrite_unless_empty(self, rows: DataFrame) -> int:
        """Overwrite the table, or leave it unchanged if ``rows`` is empty."""
        staged = self.draft(rows)
        return self.publish(staged) if staged.row_count else 0

    def append(self, rows: DataFrame, batch_id: str | None = None) -> int:
        """Append all rows, unless ``batch_id`` has already been committed."""
        if batch_id is not None and batch_id in self.batches_taken():
            log.warning(
                "%s has already taken the batch %r; it is skipped", self.path, batch_id
            )
            return 0
        staged = self.draft(rows)
        return (
            self.add(staged, [] if batch_id is None else [batch_id])
            if staged.row_count
            else 0
        )

    def replace_partitions(self, rows: DataFrame) -> int:
        """Overwrite only the top-level partitions present in ``rows`` (dynamic partition overwrite)."""
        current = self._current()
        staged = self.draft(rows)
        replaced = set(self._partition_values(staged.folders).values())
        retained = [
            path
            for path, value in self._partition_values(current.folders).items()
            if value not in replaced
        ]
        self._commit(current, retained + staged.folders)
        return staged.row_count

    def insert_new(self, rows: DataFrame) -> int:
        """Insert rows whose keys aren't in the table yet, without rewriting existing files.

        The batch is staged first and only its keys are read back. It is restaged if any of them already exist.
        """
        current = self._current()
        staging_folder = StagingFolder(self.spark, self.path, WRITE_PREFIX)
        staged = self._write(rows, staging_folder)
        if current.folders and staged.folders:
            affected, _ = self._partitions_among(
                current, lambda: self._partition_values(staged.folders).values()
            )
            if (
                affected
                and (deduplicated := self._without_known(self._read(affected), staged))
                is not staged
            ):
                staging_folder.discard()
                staged = deduplicated
        return self._extend(current, staged)

    def upsert(self, rows: DataFrame) -> int:
        """Update existing keys and insert new ones, rewriting only the affected partitions."""
        current = self._current()
        rows, affected, unaffected = self._prepare_merge(current, rows)
        if affected:
            rows = upsert_rows(
                self._read(affected),
                rows,
                self.spec.keys,
                self.spec.version,
                self.spec.set_once,
            )
        return self._extend(current._replace(folders=unaffected), self.draft(rows))

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted writes, for a retention job to delete."""
        superseded = [
            f"{SUPERSEDED_COLUMN}/{name}"
            for name in self._folder.names(f"{SUPERSEDED_COLUMN}/*")
        ]
        return [f"{self.path}/{name}" for name in self._unused_writes() + superseded]

    def _unused_writes(self) -> list[str]:
        return sorted(set(self._folder.names("write=*")) - self.writes())

    def _conformed(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        """Cast ``rows`` to the table schema and add the partition columns and ``extra_exprs``."""
        casts = {
            column.name: f"CAST({column.name} AS {column.dataType.simpleString()})"
            for column in self._schema
        }
        columns = {**casts, **self.spec.partitioning.columns}
        return rows.selectExpr(
            *[f"{sql} AS {name}" for name, sql in columns.items()], *extra_exprs
        )

    def _write(
        self, rows: DataFrame, target: StagingFolder, arranged: Column | None = None
    ) -> StagedWrite:
        partition_columns = list(self.spec.partitioning.columns)
        metrics = Observation()
        incoming_expr = (
            INCOMING_COLUMN
            if INCOMING_COLUMN in rows.columns
            else f"true AS {INCOMING_COLUMN}"
        )
        unpartitioned_df = (
            rows if arranged is None else rows.filter(~arranged.eqNullSafe(True))
        )
        df = self.spec.partitioning.arrange(
            self._conformed(unpartitioned_df, incoming_expr), partition_columns
        )
        if arranged is not None:
            df = df.union(self._conformed(rows.filter(arranged), incoming_expr))
        df.observe(metrics, F.expr(f"count_if({INCOMING_COLUMN}) AS row_count")).drop(
            INCOMING_COLUMN
        ).write.parquet(
            target.path, partitionBy=partition_columns, compression="snappy"
        )
        if row_count := metrics.get["row_count"]:
            return StagedWrite([target.name], row_count)
        target.discard()
        return StagedWrite([], 0)

    def _without_known(
        self, existing_df: DataFrame, staged: StagedWrite
    ) -> StagedWrite:
        """Restage the rows whose keys aren't in ``existing_df``, or return ``staged`` itself if no keys match."""
        batch_df = self.read_draft(staged)
        keys = self.spec.keys
        matched_keys_df, size_bytes = get_existing_keys(
            existing_df, batch_df, keys, staged.row_count
        )
        if not size_bytes:
            return staged
        if size_bytes <= BROADCAST_BYTES:
            return self.draft(
                get_new_rows(F.broadcast(matched_keys_df), batch_df, keys, sift=False),
                arranged=F.lit(True),
            )
        return self.draft(get_new_rows(matched_keys_df, batch_df, keys, sift=False))

    def _prepare_merge(
        self, current: TableVersion, batch_df: DataFrame
    ) -> tuple[DataFrame, list[str], list[str]]:
        """Return the batch (checkpointed unless the table is empty) and the affected and unaffected directories."""
        if not current.folders:
            return batch_df, [], []
        batch_df = checkpoint(self._conformed(batch_df))
        return batch_df, *self._partitions_touched(current, batch_df)

    def _partitions_touched(
        self, version: TableVersion, batch_df: DataFrame
    ) -> tuple[list[str], list[str]]:
        """Split the version's directories into those that may contain the batch's keys and the rest."""

        def collect_partition_values() -> list[int]:
            partition_expr = next(iter(self.spec.partitioning.columns.values()))
            values_df = (
                batch_df.select(*self.spec.keys)
                .selectExpr(f"bigint({partition_expr})")
                .distinct()
            )
            return [value for (value,) in values_df.collect()]

        return self._partitions_among(version, collect_partition_values)

    def _partitions_among(
        self, version: TableVersion, get_values: Callable[[], Iterable[int]]
    ) -> tuple[list[str], list[str]]:
        """Split the version's directories into those matching a batch's partition values and the rest.

        ``get_values`` is called only if partition pruning is possible; otherwise all directories match.
        """
        if self.spec.keys_move or not self.spec.partitioning.columns:
            return version.folders, []
        batch_values, partitions = set(get_values()), self._partition_values(
            version.folders
        )
        if cycle := self.spec.partitioning.cycle:
            partitions = {folder: value % cycle for folder, value in partitions.items()}
        affected = [
            folder for folder, value in partitions.items() if value in batch_values
        ]
        return affected, [
            folder for folder, value in partitions.items() if value not in batch_values
        ]

    def _partition_values(self, folders: Sequence[str]) -> dict[str, int | None]:
        """Expand ``folders`` to top-level partition directories and map each to its partition value."""
        partitions = []
        for folder in folders:
            if "/" in folder:
                partitions.append(folder)
            else:
                partitions += [
                    f"{folder}/{name}" for name in self._folder.names(f"{folder}/*=*")
                ]
        values = {folder: folder.rpartition("=")[2] for folder in partitions}
        return {
            folder: None if value == HIVE_DEFAULT_PARTITION else int(value)
            for folder, value in values.items()
        }

    def _extend(self, base: TableVersion, staged: StagedWrite) -> int:
        """Commit the staged write on top of ``base``, skipping the commit if there are no new rows."""
        if staged.row_count:
            self._commit(base, base.folders + staged.folders)
        return staged.row_count

    def _read(
        self,
        folders: Sequence[str],
        partition_filter: Column | None = None,
        skip_unreadable: bool = False,
    ) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.spec.schema)
        options = {
            "basePath": self.path,
            **(SKIP_UNREADABLE_OPTIONS if skip_unreadable else {}),
        }
        reader = self.spark.read.schema(self.spec.schema).options(**options)
        df = reader.parquet(*[f"{self.path}/{folder}" for folder in folders])
        return (
            df if partition_filter is None else df.filter(partition_filter)
        ).selectExpr(*self._schema.names)

    def _current(self) -> TableVersion:
        name = self._folder.last_name("_versions/*.json")
        return TableVersion(0, [], []) if name is None else self._version(name)

    def _version(self, name: str) -> TableVersion:
        return TableVersion(**json.loads(self._folder.read_text(f"_versions/{name}")))

    def _commit(
        self, base: TableVersion, folders: list[str], batches: Collection[str] = ()
    ) -> None:
        version = TableVersion(base.number + 1, folders, sorted(batches))
        self._folder.create_text(
            f"_versions/{version.number:010}.json", json.dumps(version._asdict())
        )
        if self.spec.plain:
            for name in self._unused_writes():
                self._folder.set_aside(name, SUPERSEDED_COLUMN)
