"""Incremental refresh of a lake from an input folder: bronze, silver and gold for all sources.

Bronze ingests only new files, silver cleans only new bronze data, and gold is rebuilt only if silver has
changed. Every step is idempotent, so an interrupted refresh can safely be rerun.
"""

import hashlib
import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skilltide.functions.lookups import map_value
from skilltide.lake import CLEANING_RULES, DataFolder, Lake, copied_table_spec
from skilltide.operators.unions import count_rows_by_table, union_all
from skilltide.plans.catalog import FLOWS, SOURCES, Flow
from skilltide.plans.run_log import SUCCESS, Job, JobRun, RunLog
from skilltide.session import map_concurrently, get_shared_dir
from skilltide.sources.tables import Table
from skilltide.warehouse import inputs
from skilltide.warehouse.build import build_warehouse, read_warehouse_tables
from skilltide.warehouse.facts import JOB_DETAILS, TECH_ACTIVITY

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
WAREHOUSE_JOB = "gold/warehouse"


class RefreshIncomplete(RuntimeError):
    """Raised at the end of a refresh if any job did not succeed. ``runs`` holds the status of every job."""

    def __init__(self, runs: list[JobRun]) -> None:
        failed_jobs = (
            f"{run.script_name} ({run.run_status})"
            for run in runs
            if run.run_status != SUCCESS
        )
        super().__init__(
            f"The refresh is incomplete: {', '.join(failed_jobs)}. The lake's run log has the errors."
        )
        self.runs = runs


@dataclass(frozen=True)
class Scope:
    """The layers, sources and jobs to include in a refresh; all of them by default."""

    skip_layers: Collection[str] = ()
    only_layer: str | None = None
    skip_sources: Collection[str] = ()
    only_jobs: Collection[str] | None = None

    def __post_init__(self) -> None:
        if unknown := {*self.skip_layers, self.only_layer} - {*LAYERS, None}:
            raise ValueError(f"Unknown layers {sorted(unknown)}; choose from {LAYERS}")
        if unknown := set(self.skip_sources) - set(SOURCES):
            raise ValueError(
                f"Unknown sources {sorted(unknown)}; choose from {SOURCES}"
            )
        if not any(map(self._has_layer, LAYERS)):
            raise ValueError("The switches leave no layer to run")

    def covers(self, job_name: str, after: str | None = None) -> bool:
        """Return whether the job ``layer/table`` should run. Selecting its upstream job ``after`` also selects it."""
        is_selected = (
            self.only_jobs is None
            or job_name in self.only_jobs
            or after in self.only_jobs
        )
        return is_selected and self._has_layer(job_name.partition("/")[0])

    def _has_layer(self, layer: str) -> bool:
        return layer not in self.skip_layers and self.only_layer in (None, layer)


def refresh(
    data: DataFolder, lake: Lake, scope: Scope = Scope(), run_log: RunLog | None = None
) -> list[JobRun]:
    """Run the jobs in scope and return their results; raise ``RefreshIncomplete`` at the end if any failed.

    Sources run concurrently, with each layer reading the previous layer's output. A failed source keeps
    its existing tables and doesn't block the others; the warehouse is built from the available silver data.
    """
    _validate_settings(data, lake)
    lake.table(CLEANING_RULES).overwrite(data.read("cleaning_rules"))
    lake_data, run_log = DataFolder(lake.spark, lake.path), run_log or RunLog(lake)

    def run_flow(flow: Flow) -> bool:
        bronze_job = _create_bronze_job(flow, data, lake)
        silver_job = _create_silver_job(flow, lake_data)
        if flow.source in scope.skip_sources:
            return False
        should_run_silver = scope.covers(silver_job.name, after=bronze_job.name)
        if scope.covers(bronze_job.name) and not run_log.attempt(bronze_job):
            if should_run_silver:
                run_log.cancel(silver_job)
            return False
        return not should_run_silver or run_log.attempt(silver_job)

    flow_results = map_concurrently(lake.spark, run_flow, FLOWS)
    if scope.covers(WAREHOUSE_JOB):
        unrefreshed_tables = {
            flow.silver.table.name
            for flow, succeeded in zip(FLOWS, flow_results)
            if not succeeded
        }
        run_log.attempt(_create_warehouse_job(lake, unrefreshed_tables))
    if any(run.run_status != SUCCESS for run in run_log.runs):
        raise RefreshIncomplete(run_log.runs)
    return run_log.runs


def get_table_row_counts(lake: Lake) -> DataFrame:
    """Return ``layer``, ``table_name`` and ``row_count`` for every table that a refresh writes."""
    tables_by_layer = {
        "bronze": {
            flow.bronze_table: lake.read_bronze(flow.bronze_table) for flow in FLOWS
        },
        "silver": {
            flow.silver.table.name: lake.read(flow.silver.table) for flow in FLOWS
        },
        "gold": read_warehouse_tables(lake),
    }
    layer_by_table = {
        name: layer for layer, tables in tables_by_layer.items() for name in tables
    }
    counts_df = count_rows_by_table(
        {name: tables_by_layer[layer][name] for name, layer in layer_by_table.items()}
    )
    return counts_df.select(
        map_value("table_name", layer_by_table).alias("layer"),
        "table_name",
        "row_count",
    )


def _validate_settings(data: DataFolder, lake: Lake) -> None:
    """Fail fast on invalid settings, before anything is written."""
    if data.lake or data.path == lake.path:
        raise ValueError(
            f"A refresh reads an input folder apart from the lake, which {data.path} isn't"
        )
    get_shared_dir(lake.spark)
    if missing_rule_sets := data.rules.missing_sets():
        log.warning(
            "No cleaning rules for %s; these sets will match nothing", missing_rule_sets
        )
    log.info("Refreshing %s from %s as of %s", lake.path, data.path, data.as_of)


def _create_bronze_job(flow: Flow, data: DataFolder, lake: Lake) -> Job:
    """Create a job that appends new table files and ingests downloads. At least one of the two inputs must exist."""
    table_name = flow.bronze_table
    has_table_files = data.has_files(table_name)
    has_downloads = flow.ingest and data.has_files(flow.ingest.source)

    def count_input() -> int:
        file_row_count = data.read(table_name).count() if has_table_files else 0
        return file_row_count + (
            flow.ingest.downloads(data).count() if has_downloads else 0
        )

    def append_new_files() -> int:
        table = lake.table(copied_table_spec(table_name))
        ingested_files = table.batches_taken()
        new_files = {
            file: path
            for file, path in data.files(table_name).items()
            if file not in ingested_files
        }
        return (
            table.add(table.draft(data.read_files(table_name, new_files)), new_files)
            if new_files
            else table.add()
        )

    def run() -> int:
        if not has_table_files and not has_downloads:
            raise FileNotFoundError(f"{data.path} holds no input for {table_name}")
        return (append_new_files() if has_table_files else 0) + (
            flow.ingest.catch_up(data, lake) if has_downloads else 0
        )

    return Job(
        f"bronze/{table_name}",
        data.path,
        count_input,
        run,
        lambda: lake.read_bronze(table_name).count(),
    )


def _create_silver_job(flow: Flow, lake_data: DataFolder) -> Job:
    return Job(
        f"silver/{flow.silver.table.name}",
        f"bronze/{flow.bronze_table}",
        lambda: lake_data.lake.read_bronze(flow.bronze_table).count(),
        lambda: flow.silver.catch_up(lake_data),
        lambda: lake_data.lake.read(flow.silver.table).count(),
    )


def _create_warehouse_job(lake: Lake, unrefreshed_tables: Collection[str]) -> Job:
    """Create the gold job. ``unrefreshed_tables`` may be missing, provided one of the five silver inputs exists."""
    silver_tables = [lake.table(job.table) for job, _ in inputs.SOURCES.values()]
    activity_table = lake.table(TECH_ACTIVITY.table)
    job_details_table = lake.table(JOB_DETAILS.table)

    def compute_fingerprint() -> str:
        writes = sorted(
            name
            for table in (*silver_tables, activity_table, job_details_table)
            for name in table.writes()
        )
        return hashlib.sha256(" ".join(writes).encode()).hexdigest()

    def run() -> int:
        if compute_fingerprint() in activity_table.batches_taken():
            return 0
        optional_tables = (
            unrefreshed_tables if any(map(Table.exists, silver_tables)) else ()
        )
        build_result = build_warehouse(
            DataFolder(lake.spark, lake.path, may_lack=optional_tables), lake
        )
        activity_table.add(batches=[compute_fingerprint()])
        return build_result.rows_written

    return Job(
        WAREHOUSE_JOB,
        "silver",
        lambda: _count_total_rows(map(Table.read, silver_tables)),
        run,
        lambda: _count_total_rows(read_warehouse_tables(lake).values()),
    )


def _count_total_rows(dfs: Iterable[DataFrame]) -> int:
    return union_all(df.select() for df in dfs).count()
