"""Test helpers for building small inputs and comparing results regardless of row order."""

import itertools
import math
import re
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skilltide.functions.dates import utc_instant
from skilltide.functions.text import WHITE_SPACE
from skilltide.sources.files import Folder
from skilltide.sources.schemas import INPUT_SCHEMAS
from skilltide.sql_twins import load_reference_sql

at = utc_instant


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts (which may omit columns); ``schema`` is DDL or an input table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect rows as sorted tuples with nulls last, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row.values()) for row in collect_dicts(selected_df)]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply ``function``, which takes a column name, to ``values`` and return the results in order."""
    df = make_dataframe(spark, f"value {data_type}", [(value,) for value in values])
    return [
        row["result"]
        for row in collect_dicts(df.select(function("value").alias("result")))
    ]


def read_rows(input_dir, table_name):
    return pq.read_table(Path(input_dir) / f"{table_name}.parquet").to_pylist()


def add_parquet_file(input_dir, table_name, rows, below=""):
    """Atomically add a Parquet file to an input table, so a running stream never reads a partial file."""
    target_dir = Path(input_dir) / f"{table_name}.parquet" / below
    target_dir.mkdir(parents=True, exist_ok=True)
    final_path = target_dir / f"part-{len(list(target_dir.iterdir()))}.parquet"
    temp_path = target_dir / ".incoming"
    pq.write_table(make_arrow_table(table_name, rows), temp_path)
    temp_path.rename(final_path)


def create_input_folder(input_dir, rules_dir, **tables):
    """An input folder with the given rows, another folder's cleaning rules, and all other tables empty."""
    tables.setdefault("cleaning_rules", read_rows(rules_dir, "cleaning_rules"))
    for table_name in INPUT_SCHEMAS:
        add_parquet_file(input_dir, table_name, tables.get(table_name, []))
    return str(input_dir)


def run_reference_sql(input_dir, query_name):
    """Run a query's reference SQL in DuckDB against ``input_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_SCHEMAS:
            path = Path(input_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(load_reference_sql(query_name)).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts contain the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert _is_close(left, right) or left == right


def assert_matches_reference_sql(df, input_dir, query_name):
    expected = run_reference_sql(input_dir, query_name)
    assert df.columns == expected.column_names
    assert_same_rows(collect_dicts(df), expected.to_pylist())


def get_final_plan(df):
    """Execute ``df`` and return the final AQE physical plan for the query and its subqueries."""
    df.collect()
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .replace(WHITE_SPACE, "white space")
    )
    return re.sub(r"(?m)^(.*)\+- == Initial Plan ==\n(?:\1 .*\n)*", "", plan)


@contextmanager
def settings(spark, values):
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_at_commit(number):
    """Fail the n-th table commit, leaving its data written but uncommitted, and expect the enclosed job to raise."""
    original_create_text = Folder.create_text
    commit_counter = itertools.count(1)

    def create_text_or_fail(*args):
        if next(commit_counter) == number:
            raise RuntimeError("stopped for the test")
        original_create_text(*args)

    with mock.patch.object(Folder, "create_text", create_text_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def _normalize_value(value):
    if isinstance(value, dict):
        return [(name, _normalize_value(item)) for name, item in sorted(value.items())]
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_key(row):
    """Sort by non-float columns first, so rounding error can't misalign the rows being compared."""
    return [
        repr(value)
        for _, value in sorted(row, key=lambda field: isinstance(field[1], float))
    ]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
