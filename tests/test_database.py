"""Tests for the JDBC export, using a database embedded in the test JVM."""

import json
from unittest import mock

import pytest
from skilltide.sources import database as database_module
from skilltide.sources.database import Database
from tests.support import make_dataframe, collect_sorted_tuples

SCHEMA = "url string, score double"


@pytest.fixture(scope="module")
def database(spark):
    return Database.from_settings(spark)


@pytest.mark.parametrize(
    ("mode", "survivors"), [("upsert", [("a", 1.0)]), ("overwrite", [])]
)
def test_upsert_keeps_unmatched_rows_and_overwrite_removes_them(
    spark, database, mode, survivors
):
    long_url = "b" * 40_000
    database.publish(
        make_dataframe(spark, SCHEMA, [("a", 1.0), (long_url, 2.0)]),
        f"by_{mode}",
        ["url"],
        mode,
    )
    database.publish(
        make_dataframe(spark, SCHEMA, [(long_url, float("nan")), ("c", 3.0)]),
        f"by_{mode}",
        ["url"],
        mode,
    )
    assert collect_sorted_tuples(database.read(f"by_{mode}")) == [
        *survivors,
        (long_url, None),
        ("c", 3.0),
    ]


def test_drops_columns_missing_from_target_table(spark, database):
    database.publish(
        make_dataframe(spark, "url string", [("a",)]), "narrow", ["url"], "upsert"
    )
    database.publish(
        make_dataframe(spark, SCHEMA, [("b", 1.0)]), "narrow", ["url"], "upsert"
    )
    assert collect_sorted_tuples(database.read("narrow")) == [("a",), ("b",)]


def test_failed_overwrite_leaves_table_unchanged(spark, database):
    database.publish(
        make_dataframe(spark, SCHEMA, [("a", 1.0)]), "guarded", ["url"], "upsert"
    )
    with pytest.raises(Exception, match="duplicate key"):
        database.publish(
            make_dataframe(spark, SCHEMA, [("b", 1.0), ("b", 2.0)]),
            "guarded",
            ["url"],
            "overwrite",
        )
    assert collect_sorted_tuples(database.read("guarded")) == [("a", 1.0)]


def test_restages_rows_duplicated_by_task_retry(spark, database):
    database.publish(make_dataframe(spark, SCHEMA, []), "retried", ["url"], "upsert")
    original_send, send_calls = Database._send, []

    def send_duplicates_on_first_call(self, rows, table):
        original_send(self, rows if send_calls else rows.union(rows), table)
        send_calls.append(table)

    with mock.patch.object(Database, "_send", send_duplicates_on_first_call):
        assert database.publish(
            make_dataframe(spark, SCHEMA, [("a", 1.0)]), "retried", ["url"], "upsert"
        ) == (1, 1)
    assert len(send_calls) == 2


def test_jdbc_url_is_required_on_cluster(spark):
    with mock.patch.object(database_module, "is_local", return_value=False):
        with pytest.raises(ValueError, match="jdbc.url"):
            Database.from_settings(spark)
