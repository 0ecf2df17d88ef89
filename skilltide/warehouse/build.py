"""Build and persist the warehouse from the silver layer."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.lake import DataFolder, Lake
from skilltide.session import checkpoint, map_concurrently
from skilltide.sources.tables import StagedWrite
from skilltide.warehouse.audit import key_audit
from skilltide.warehouse.dimensions import DIMENSIONS, Dimension
from skilltide.warehouse.facts import (
    FACTS,
    JOB_DETAILS,
    JOB_TECHNOLOGIES,
    TECH_ACTIVITY,
    Fact,
    build_job_fact_without_shuffle,
    build_job_technology_bridge,
)
from skilltide.warehouse.inputs import SOURCES, SilverInputs
from skilltide.warehouse.reports import build_headline_report
from skilltide.warehouse.star import StoredStarSchema

log = logging.getLogger(__name__)


class ForeignKeyViolationError(RuntimeError):
    """Raised when new fact rows reference a parent row that doesn't exist."""


class BuildResult(NamedTuple):
    """The number of rows a successful build wrote, and its audit results (one row per foreign key)."""

    rows_written: int
    key_audit: DataFrame


def build_warehouse(data: DataFolder, lake: Lake) -> BuildResult:
    """Append new dimension members and rebuild the fact tables.

    Dimensions are append-only, so the previous build's facts stay valid during the build. The new facts
    are staged and published only after all three are written and their foreign keys are validated.
    Nothing is written if a source lake is missing one of its silver tables.
    """
    silver = SilverInputs(data, reused=SOURCES)
    star = StoredStarSchema(lake)
    jobs = build_job_fact_without_shuffle(silver)
    fact_dfs = {
        TECH_ACTIVITY: TECH_ACTIVITY.rows(silver),
        JOB_DETAILS: jobs,
        JOB_TECHNOLOGIES: build_job_technology_bridge(jobs),
    }
    # Trend points read from a lake are already partitioned by month, matching the fact table.
    prepartitioned = (
        {TECH_ACTIVITY: F.col("source_name") == "trends"} if data.lake else {}
    )

    def extend_dimension(dimension: Dimension) -> int:
        return dimension.extend(lake.table(dimension.table), dimension.members(silver))

    def stage_fact(fact: Fact) -> StagedWrite:
        return lake.table(fact.table).draft(
            star.with_ids(fact_dfs[fact], fact.dimensions), prepartitioned.get(fact)
        )

    rows_written = dict(
        zip(DIMENSIONS, map_concurrently(lake.spark, extend_dimension, DIMENSIONS))
    )
    staged_writes = dict(zip(FACTS, map_concurrently(lake.spark, stage_fact, FACTS)))
    audit = _validate_foreign_keys(
        {dimension.table.name: star.dimension(dimension) for dimension in DIMENSIONS}
        | {
            fact.table.name: lake.table(fact.table).read_draft(staged)
            for fact, staged in staged_writes.items()
        }
    )
    rows_written |= {
        fact: lake.table(fact.table).publish(staged)
        for fact, staged in staged_writes.items()
    }
    log.info(
        "Warehouse rows written: %s",
        {model.table.name: count for model, count in rows_written.items()},
    )
    lake.store_report("warehouse_headline", build_headline_report(star))
    return BuildResult(sum(rows_written.values()), audit)


def read_warehouse_tables(lake: Lake) -> dict[str, DataFrame]:
    """Read all nine warehouse tables from the lake, keyed by table name."""
    return {model.table.name: lake.read(model.table) for model in (*DIMENSIONS, *FACTS)}


def _validate_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    audit = checkpoint(key_audit(tables))
    if violations := audit.filter("orphan_rows > 0").collect():
        messages = [
            f"{row.orphan_rows} rows of {row.child_table} lack their {row.parent_table}"
            for row in violations
        ]
        raise ForeignKeyViolationError("; ".join(messages))
    return audit
