"""Compare queries with their reference SQL, where available, on sample, edge-case and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skilltide.registry import get_entry_points
from skilltide.sources.schemas import INPUT_SCHEMAS
from skilltide.sql_twins import REFERENCE_SQL_FILES
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    create_input_folder,
    read_rows,
    run_reference_sql,
)

QUERIES = get_entry_points()

# The reference SQL can't reproduce surrogate keys, so these queries cover all other columns.
REFERENCE_QUERIES_WITHOUT_IDS = {
    "gold_dim_country": ("country_members", "id_country"),
    "gold_dim_technology": ("technology_members", "id_technology"),
    "gold_dim_company": ("company_members", "id_company"),
    "gold_dim_job_role": ("role_members", "id_job_role"),
    "gold_fact_job_details": ("job_facts", "id_job"),
    "gold_company_refresh": ("companies_by_load", "id_company", "first_id"),
}
QUERY_NAMES = [
    name
    for name in QUERIES
    if name in REFERENCE_SQL_FILES or name in REFERENCE_QUERIES_WITHOUT_IDS
]


@pytest.fixture(scope="module", params=["awkward", "empty"])
def outcomes(request, spark, small_dir, tmp_path_factory):
    """Run the selected queries in a thread pool and yield the input directory and futures keyed by query name."""
    input_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "empty":
        create_input_folder(input_dir, small_dir)
    else:
        for table in INPUT_SCHEMAS:
            add_parquet_file(input_dir, table, read_rows(small_dir, table))
            add_parquet_file(input_dir, table, EDGE_CASE_ROWS.get(table, []))
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["outcomes"] == request.param
    ]

    def run_query(name):
        return QUERIES[name](spark, str(input_dir)).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield input_dir, {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_sql(outcomes, name):
    input_dir, futures = outcomes
    actual = futures[name].result()
    reference_name, *id_columns = REFERENCE_QUERIES_WITHOUT_IDS.get(name, [name])
    if id_columns:
        assert len(set(actual[id_columns[0]].to_pylist()) - {None}) == actual.num_rows
        actual = actual.drop_columns(id_columns)
    expected = run_reference_sql(input_dir, reference_name)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
