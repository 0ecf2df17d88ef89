"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from skilltide import session
from skilltide.operators import joins, merge
from skilltide.operators.joins import LookupTable, broadcast_if_small, join_lookup
from skilltide.registry import get_entry_points
from skilltide.trends.queries import trends_silver_load, trends_summary
from tests.support import get_final_plan, settings, collect_sorted_tuples

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "name",
    [
        "trends_keyword_analysis",
        "trends_by_country",
        "trends_technology_growth",
        "salary_top_paying",
        "repos_most_popular",
        "survey_summary",
        "survey_by_role",
        "survey_by_technology",
        "survey_language_demand",
        "board_summary",
        "board_by_company",
        "remote_by_title",
        "remote_by_company",
    ],
)
def test_report_scans_table_once_without_python_udfs_or_cross_joins(
    spark, small_dir, name
):
    plan = get_final_plan(get_entry_points()[name](spark, small_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["gold_fact_job_details", "gold_fact_tech_activity", "trends_fetch_plan"]
)
def test_all_joins_are_equi_joins(spark, small_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop",
        get_final_plan(get_entry_points()[name](spark, small_dir)),
    )


@pytest.mark.parametrize(
    "name", ["board_time_series", "repos_by_activity", "remote_time_series"]
)
def test_partial_deduplication_runs_before_shuffle(spark, small_dir, name):
    plan = get_final_plan(get_entry_points()[name](spark, small_dir))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*row_number\(\), 1, Partial",
        plan,
    )


@pytest.mark.parametrize(
    "name",
    [
        "gold_fact_tech_activity",
        "gold_fact_job_details",
        "gold_bridge_job_technologies",
    ],
)
def test_small_dimension_joins_do_not_shuffle_facts(spark, small_dir, name):
    with settings(spark, NO_BROADCAST):
        assert not re.search(
            "SortMergeJoin|ShuffledHashJoin",
            get_final_plan(get_entry_points()[name](spark, small_dir)),
        )


@pytest.mark.parametrize(
    "name",
    [
        "gold_by_company",
        "gold_by_country",
        "gold_market_summary",
        "gold_headline_report",
    ],
)
def test_cleaned_postings_are_materialized_before_reuse(spark, small_dir, name):
    assert "scraped_at" not in get_final_plan(
        get_entry_points()[name](spark, small_dir)
    )


def test_hot_and_null_keys_are_salted_for_large_dimension(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    jobs_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS company"
    )
    companies_df = spark.range(20_000).selectExpr("id AS company", "-id AS code")
    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = LookupTable(companies_df).attach(jobs_df, "company")
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            join_lookup(jobs_df, companies_df, ["company"])
        )
        assert max(
            collect_sorted_tuples(
                joined_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        ) < (9_000,)


@pytest.mark.parametrize("name", ["repos_most_popular", "salary_top_paying"])
def test_large_top_n_is_prefiltered_in_parallel(spark, small_dir, name):
    query = get_entry_points()[name]
    assert re.search(
        r"hashpartitioning\(\w+#\d+, _w\d",
        get_final_plan(query(spark, small_dir, limit=5_000)),
    )
    assert collect_sorted_tuples(
        query(spark, small_dir, limit=5_000)
    ) == collect_sorted_tuples(query(spark, small_dir, limit=1_000))


def test_small_batch_upsert_skips_ranking_unmatched_existing_rows(spark):
    existing_df, batch_df = (
        spark.range(size).selectExpr("id AS key", f"{size} AS value")
        for size in (1_000, 10)
    )
    merged_df = merge.upsert_rows(existing_df, batch_df, ["key"])
    assert re.search("BroadcastHashJoin.*LeftAnti", get_final_plan(merged_df))
    assert collect_sorted_tuples(
        merged_df.groupBy("value", merge.INCOMING_COLUMN).count()
    ) == [(10, True, 10), (1_000, False, 990)]


def test_unused_columns_are_pruned(spark, small_dir):
    assert "job_excerpt" not in get_final_plan(
        get_entry_points()["remote_summary"](spark, small_dir)
    )


def test_filters_are_pushed_down_to_lake_scan(spark, small_dir, lake):
    trends_silver_load(spark, small_dir, lake.path)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            trends_summary(spark, lake.path, country="de", date_from="2024-03-01")
        )
    assert (
        "In(country_code, [DE,de])" in plan
        and "GreaterThanOrEqual(point_date,2024-03-01)" in plan
    )
    assert re.search(r"PartitionFilters: \[[^]]*year_month#\d+ >= 202403", plan)


def test_month_partition_pruning_keeps_boundary_dates(spark, small_dir, lake):
    trends_silver_load(spark, small_dir, lake.path)
    date_range = dict(date_from="2022-12-15", date_to="2024-01-20")
    assert collect_sorted_tuples(
        trends_summary(spark, lake.path, **date_range)
    ) == collect_sorted_tuples(trends_summary(spark, small_dir, **date_range))


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    key_counts_df = df.groupBy("key").agg(F.count("*").alias("size"))
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, NO_BROADCAST | skew_conf):
        assert "skew=true" in get_final_plan(
            join_lookup(df, key_counts_df, ["key"]).agg(F.max("load"), F.sum("size"))
        )


@pytest.mark.parametrize(("size", "broadcast"), [(10, True), (11, False)])
def test_broadcast_if_small_respects_max_rows(spark, size, broadcast):
    with settings(spark, NO_BROADCAST):
        plan = get_final_plan(
            spark.range(50).join(
                broadcast_if_small(spark.range(size), max_rows=10), "id"
            )
        )
    assert ("BroadcastHashJoin" in plan) == broadcast


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert session.new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(mock_spark)
