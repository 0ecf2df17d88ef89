"""Test that queries without reference SQL also handle empty inputs."""

import pytest

from skilltide.monitoring.queries import run_log_latest
from skilltide.plans.queries import full_refresh_run
from skilltide.registry import get_entry_points
from tests.support import create_input_folder, collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    return create_input_folder(tmp_path_factory.mktemp("empty"), small_dir)


@pytest.mark.parametrize(
    ("name", "row_count"),
    [
        ("board_location_fuzzy_match", 0),
        ("board_distinct_counts_approx", 0),
        ("survey_sampled_technology_share", 0),
        ("survey_salary_quantiles_approx", 0),
        ("survey_salary_model", 0),
    ],
)
def test_all_counts_are_zero(spark, empty_dir, name, row_count):
    rows = collect_dicts(get_entry_points()[name](spark, empty_dir))
    assert len(rows) == row_count
    assert all(
        value == 0
        for row in rows
        for value in row.values()
        if not isinstance(value, str)
    )


def test_full_refresh_succeeds_and_populates_only_data_source_dimension(
    spark, empty_dir, lake
):
    row_counts = collect_sorted_tuples(
        full_refresh_run(spark, empty_dir, lake.path), "table_name", "row_count"
    )
    assert len(row_counts) == 23
    assert [(name, count) for name, count in row_counts if count] == [
        ("dim_data_source", 5)
    ]
    assert set(
        collect_sorted_tuples(run_log_latest(spark, lake.path), "run_status")
    ) == {("SUCCESS",)}
