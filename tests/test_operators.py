import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skilltide.operators import identifiers, merge, paging
from skilltide.operators.components import find_component_roots
from skilltide.operators.filters import (
    Filters,
    at_least,
    containing,
    equal_to,
    equal_to_code,
)
from skilltide.operators.identifiers import with_ids
from skilltide.operators.joins import with_group_aggregates
from skilltide.operators.profiles import (
    Count,
    CountDistinct,
    Distribution,
    MostCommon,
    SortedValues,
    TopValues,
    profile_groups,
    profile_top_groups,
)
from skilltide.operators.quantiles import compute_upper_median
from skilltide.operators.sampling import simple_random_sample
from skilltide.operators.sparsity import drop_sparse_rows
from tests.support import (
    assert_same_rows,
    at,
    get_final_plan,
    make_dataframe,
    collect_dicts,
    settings,
    collect_sorted_tuples,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_group_profiles_match_python_reference(spark):
    rng = random.Random(5)
    labels = [None, "", "a", "B", "c", "é", "🚀"]
    rows = [
        (
            rng.choice(labels),
            rng.choice(labels),
            rng.choices(labels, k=rng.randrange(3)),
            size,
        )
        for size in range(150)
    ]
    df = make_dataframe(
        spark, "kind string, colour string, tags array<string>, size int", rows
    )
    aggregations = dict(
        total=Count(),
        largest=F.max("size"),
        colours=CountDistinct("colour"),
        favourite=MostCommon("colour"),
        leading=TopValues("colour", 2, with_null=True),
        split=Distribution("colour", count_as="n"),
        first_tags=SortedValues("tags", 3),
    )
    expected = []
    for kind in labels:
        group = [row for row in rows if row[0] == kind]
        counts = Counter(row[1] for row in group)
        ranking = sorted(
            counts, key=lambda colour: (-counts[colour], colour is not None, colour)
        )
        non_null = [colour for colour in ranking if colour is not None]
        tags = sorted({tag for row in group for tag in row[2]} - {None})
        distribution = [{"label": colour, "n": counts[colour]} for colour in non_null]
        values = [
            kind,
            len(group),
            group[-1][3],
            len(non_null),
            non_null[0],
            ranking[:2],
            distribution,
            tags[:3],
        ]
        expected.append(dict(zip(["kind", *aggregations], values)))
    assert_same_rows(
        collect_dicts(profile_groups(df, ["kind"], **aggregations)), expected
    )
    sorted_by_largest = sorted(expected, key=lambda profile: -profile["largest"])
    assert (
        collect_dicts(profile_top_groups(df, "kind", "largest", 6, **aggregations))
        == sorted_by_largest[:6]
    )


def test_profile_groups_rejects_conflicting_rankings_of_same_column(spark):
    with pytest.raises(ValueError, match="same way"):
        profile_groups(
            spark.range(1), [], frequent=TopValues("id", 1), first=SortedValues("id", 1)
        )


@pytest.mark.parametrize("bucket_width", [1, 7, 1000])
def test_upper_median_matches_sort_based_reference(spark, bucket_width):
    rng = random.Random(6)
    groups = {
        size: [rng.randrange(-20, 20) for _ in range(size)]
        for size in [*range(12), 200]
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = compute_upper_median(
        make_dataframe(spark, "key int, value int", rows),
        ["key"],
        "value",
        bucket_width,
        "median",
    )
    assert collect_sorted_tuples(medians_df) == [
        (size, sorted(values)[size // 2]) for size, values in groups.items() if values
    ]


def test_paginate_numbers_rows_across_partitions_with_ties_in_first_sort_key(spark):
    df = spark.range(3000, numPartitions=5).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 7) AS score"
    )
    with settings(spark, NO_COALESCING):
        actual = collect_sorted_tuples(
            paging.paginate(df, [F.desc("score"), "id"]),
            "list_position",
            "page_no",
            "id",
        )
    sorted_ids = sorted(
        range(3000), key=lambda key: (-(key % 7 if key % 3 else 0), key)
    )
    assert actual == [
        (index + 1, index // 100 + 1, key) for index, key in enumerate(sorted_ids)
    ]


@pytest.mark.parametrize(
    "page", [1, *[paging.MAX_TOP_N_ROWS // 100 + offset for offset in range(4)]]
)
def test_get_page_is_consistent_for_early_and_deep_pages(spark, page):
    row_count = paging.MAX_TOP_N_ROWS + 150
    expected = [
        (index + 1, row_count - 1 - index, row_count) for index in range(row_count)
    ][(page - 1) * 100 : page * 100]
    assert (
        collect_sorted_tuples(
            paging.get_page(spark.range(row_count), [F.desc("id")], page)
        )
        == expected
    )


def test_get_page_rejects_page_zero(spark):
    with pytest.raises(ValueError, match="page must be at least 1"):
        paging.get_page(spark.range(1), ["id"], 0)


def test_ids_stay_unique_when_hashes_collide(spark):
    first_batch_df = with_ids(spark.range(100).toDF("key"), "key", "id", slots=3)
    second_batch_df = with_ids(
        spark.range(100, 200).toDF("key"), "key", "id", taken=first_batch_df, slots=3
    )
    ids = collect_sorted_tuples(first_batch_df.union(second_batch_df), "id")
    assert len(set(ids)) == 200
    assert collect_sorted_tuples(
        with_ids(spark.range(100).repartition(7).toDF("key"), "key", "id", slots=3)
    ) == collect_sorted_tuples(first_batch_df)


@pytest.mark.parametrize(
    ("slots", "broadcast_rows"), [(identifiers.HASH_SLOTS, 100), (150, 100), (150, 0)]
)
def test_low_shuffle_ids_match_standard_ids_even_when_hashes_collide(
    spark, monkeypatch, slots, broadcast_rows
):
    monkeypatch.setattr(identifiers, "BROADCAST_ROWS", broadcast_rows)
    df = spark.range(100).selectExpr("string(nullif(id, 0)) AS key", "id AS value")
    result_df = identifiers.with_ids_low_shuffle(df, "key", "id", slots)
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        with_ids(df, "key", "id", slots=slots)
    )
    assert ("Exchange" in get_final_plan(result_df)) == (
        slots != identifiers.HASH_SLOTS
    )


def test_upsert_replaces_all_rows_for_key_unless_batch_is_older(spark):
    schema = "key string, version int, value string"
    existing = [
        ("a", 1, "old"),
        ("a", 1, "old too"),
        ("b", 5, "kept"),
        (None, 1, "old"),
        ("c", 1, "untouched"),
    ]
    batch = [("a", 1, "new"), ("b", 4, "stale"), (None, 2, None), ("d", 1, "added")]
    merged_df = merge.upsert_rows(
        make_dataframe(spark, schema, existing),
        make_dataframe(spark, schema, batch),
        ["key"],
        ["version"],
    )
    expected = [
        ("a", "new"),
        ("b", "kept"),
        ("c", "untouched"),
        ("d", "added"),
        (None, None),
    ]
    assert collect_sorted_tuples(merged_df, "key", "value") == expected


@pytest.mark.parametrize("small_batch_rows", [0, 1000])
def test_get_new_rows_is_consistent_for_small_and_large_batches(
    spark, monkeypatch, small_batch_rows
):
    monkeypatch.setattr(merge, "SMALL_BATCH_ROWS", small_batch_rows)
    assert collect_sorted_tuples(
        merge.get_new_rows(spark.range(500), spark.range(498, 502), ["id"])
    ) == [(500,), (501,)]


def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        result = with_group_aggregates(df, ["key"], "id", size=F.count("*"))
        result = result.select("size", F.spark_partition_id()).collect()
    assert Counter(size for size, _ in result) == {10_000: 10_000, 1: 20_000}
    assert max(Counter(partition_id for _, partition_id in result).values()) < 7_000


def test_connected_components_match_python_reference(spark):
    rng = random.Random(7)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(400, 600)],
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_sorted_tuples(
            find_component_roots(make_dataframe(spark, "a int, b int", edges))
        )
        == expected
    )


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(50_000)
    sample = collect_sorted_tuples(simple_random_sample(df, "id", 2000, 50_000))
    assert len(set(sample)) == 2000
    assert all(
        140 < count < 260
        for count in Counter(key // 5000 for (key,) in sample).values()
    )
    assert (
        collect_sorted_tuples(
            simple_random_sample(df.repartition(3), "id", 2000, 50_000)
        )
        == sample
    )


def test_row_exactly_at_sparsity_threshold_is_dropped(spark):
    rows = [(1, "", 0.0, "nan"), (2, None, 0.0, "x"), (3, None, float("nan"), "x")]
    df = make_dataframe(spark, "id int, a string, b double, c string", rows)
    assert collect_sorted_tuples(drop_sparse_rows(df, 0.5), "id") == [(1,), (2,)]


def test_filters_accept_strings_for_any_type_and_skip_none(spark):
    filters = Filters(
        name=containing("name"),
        code=equal_to_code("code"),
        since=at_least("seen"),
        paid=equal_to("paid"),
    )
    df = make_dataframe(
        spark,
        "id int, name string, code string, seen timestamp, paid boolean",
        [
            (1, "50% Off", "DE", at("2024-01-01"), True),
            (2, None, "unknown", at("2023-12-31T23:59"), False),
        ],
    )
    cases = [
        ({"name": "% oFF"}, [1]),
        ({"name": "_"}, []),
        ({"code": "de"}, [1]),
        ({"code": "Unknown"}, [2]),
    ]
    cases += [
        ({"since": "2024-01-01"}, [1]),
        ({"paid": "false"}, [2]),
        ({"paid": False}, [2]),
    ]
    cases += [({"name": None}, [1, 2])]
    for values, expected in cases:
        assert [
            key for (key,) in collect_sorted_tuples(filters.apply(df, **values), "id")
        ] == expected
    with pytest.raises(ValueError, match="Unknown filters"):
        filters.apply(df, colour="red")
