"""End-to-end lake tests covering full refreshes, reruns, report queries and job failures."""

import re
import shutil
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from skilltide.lake import DataFolder, Lake
from skilltide.monitoring.queries import run_log_latest
from skilltide.plans.queries import (
    full_refresh_run,
    job_detail_lookup,
    lake_table_sizes,
)
from skilltide.plans.refresh import Scope, refresh
from skilltide.registry import get_entry_points
from skilltide.warehouse.audit import key_audit
from skilltide.warehouse.build import (
    ForeignKeyViolationError,
    build_warehouse,
    read_warehouse_tables,
)
from skilltide.warehouse.dimensions import CALENDAR, DIMENSIONS, Dimension
from skilltide.warehouse.facts import FACTS
from tests.support import (
    get_final_plan,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def filled(spark, small_dir, tmp_path_factory):
    lake = Lake(spark, tmp_path_factory.mktemp("filled") / "lake")
    full_refresh_run(spark, small_dir, lake.path)
    return lake


@pytest.fixture
def copy(filled, lake):
    shutil.copytree(filled.path, lake.path)
    return lake


def test_refresh_rerun_preserves_row_counts_and_ids(spark, filled, copy, small_dir):
    assert collect_sorted_tuples(
        full_refresh_run(spark, small_dir, copy.path)
    ) == collect_sorted_tuples(lake_table_sizes(spark, filled.path))
    for dimension in DIMENSIONS:
        assert collect_sorted_tuples(
            copy.read(dimension.table)
        ) == collect_sorted_tuples(filled.read(dimension.table))


def test_warehouse_build_from_lake_does_not_checkpoint_postings(
    spark, copy, checkpointed
):
    build_warehouse(DataFolder(spark, copy.path), copy)
    assert checkpointed and not any("url" in df.columns for df in checkpointed)


def test_refresh_without_new_files_writes_no_data(spark, copy, small_dir):
    def list_data_files():
        return {
            file
            for layer in ("bronze", "silver", "gold")
            for file in Path(copy.path, layer).rglob("*.parquet")
        }

    files_before = list_data_files()
    assert {
        run.written_lines for run in refresh(DataFolder(spark, small_dir), copy)
    } == {0}
    assert list_data_files() == files_before


@pytest.mark.parametrize("name", ["gold_activity_list_page", "gold_jobs_filtered_list"])
def test_warehouse_lists_prune_month_partitions(spark, filled, name):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        plan = get_final_plan(
            get_entry_points()[name](
                spark, filled.path, year=2024, date_from="2024-03-15"
            )
        )
    assert re.search(
        r"PartitionFilters: \[[^]]*year_month#\d+ >= 202403[^]]*div 100\) = 2024", plan
    )
    assert "SortMergeJoin" not in plan


def test_key_audit_detects_orphan_rows(filled):
    tables = read_warehouse_tables(filled)
    tables["dim_data_source"] = tables["dim_data_source"].filter(
        F.col("source_name") != "board"
    )
    violations_df = key_audit(tables).filter(
        "orphan_rows > 0 AND child_table = 'fact_job_details'"
    )
    assert collect_sorted_tuples(violations_df, "parent_table", "orphan_rows") == [
        ("dim_data_source", tables["fact_job_details"].count())
    ]


def test_facts_with_foreign_key_violations_are_not_published(spark, copy):
    files_before = [set(copy.read(fact.table).inputFiles()) for fact in FACTS]
    copy.table(CALENDAR.table).overwrite(
        copy.read(CALENDAR.table).filter("cal_year < 2024")
    )
    with mock.patch.object(Dimension, "extend", return_value=0), pytest.raises(
        ForeignKeyViolationError, match="dim_calendar"
    ):
        build_warehouse(DataFolder(spark, copy.path), copy)
    assert [set(copy.read(fact.table).inputFiles()) for fact in FACTS] == files_before


@pytest.mark.parametrize(
    "switches",
    [
        {"only_layer": "platinum"},
        {"skip_sources": ["news"]},
        {"only_layer": "gold", "skip_layers": ["gold"]},
    ],
)
def test_refresh_scope_rejects_invalid_options(switches):
    with pytest.raises(ValueError):
        Scope(**switches)


def test_refresh_rejects_same_input_and_lake_path(spark, small_dir):
    with pytest.raises(ValueError, match="apart from the lake"):
        full_refresh_run(spark, small_dir, small_dir)
