import csv
import io
import json
import random
import sys
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skilltide.functions import dates, lookups, numbers, text
from tests.support import (
    at,
    evaluate_column_function,
    make_dataframe,
    collect_sorted_tuples,
)


def test_trimming_and_regex_use_same_whitespace_set(spark):
    characters = [chr(code) for code in range(1, 0x3100)]
    is_whitespace = [character in text.WHITE_SPACE for character in characters]
    assert [
        not has_text
        for has_text in evaluate_column_function(spark, text.has_text, characters)
    ] == is_whitespace
    assert [
        trimmed == ""
        for trimmed in evaluate_column_function(spark, text.trimmed, characters)
    ] == is_whitespace


@pytest.mark.parametrize("as_expression", [False, True])
def test_trimming_matches_python_strip(spark, as_expression):
    rng = random.Random(1)
    values = [
        "".join(rng.choices("a~é工🚀 \t\n\xa0　\x7f", k=rng.randrange(6)))
        for _ in range(500)
    ]
    trimmed = evaluate_column_function(
        spark,
        lambda column: text.trimmed(F.col(column) if as_expression else column),
        [*values, None],
    )
    assert trimmed == [*(value.strip() for value in values), None]


def test_split_list_items_trims_and_keeps_duplicates(spark):
    values = [" a ;;b c;\xa0a\n; ", "", None, ";" + " " * 100_000]
    assert evaluate_column_function(
        spark, lambda column: text.split_list_items(column, ";"), values
    ) == [["a", "b c", "a"], [], None, []]


def test_digest_distinguishes_rows_that_collide_when_concatenated(spark):
    timestamp = at("2024-01-01T00:00:00.000001")
    rows = [
        ("a", None, None),
        (None, "a", None),
        ("a", "", None),
        ("a", "", timestamp),
        ("a", "", at("2024-01-01")),
    ]
    df = make_dataframe(spark, "x string, y string, z timestamp", rows * 2)
    assert df.select(text.digest(df)).distinct().count() == len(rows)


def test_finite_number_parses_only_finite_decimal_strings(spark):
    valid = {
        "5": 5.0,
        " -.5\t": -0.5,
        "+1.e3": 1000.0,
        "1E-2": 0.01,
        "1.7976931348623157e308": sys.float_info.max,
    }
    invalid = [
        None,
        "",
        "NaN",
        "inf",
        "1e999",
        "5d",
        "0x10",
        "60,000",
        "1_0",
        "٣",
        "1 2",
    ]
    assert evaluate_column_function(
        spark, numbers.finite_number, [*valid, *invalid]
    ) == [*valid.values(), *[None] * len(invalid)]


def test_equal_decimal_means_produce_identical_doubles(spark):
    rows = [
        ("one", Decimal("100.10")),
        *[("three", Decimal("100.10"))] * 3,
        ("none", None),
    ]
    means_df = (
        make_dataframe(spark, "key string, pay decimal(10,2)", rows)
        .groupBy("key")
        .agg(numbers.mean_amount("pay"))
    )
    assert collect_sorted_tuples(means_df) == [
        ("none", None),
        ("one", 100.1),
        ("three", 100.1),
    ]


def test_quality_level_lower_bounds_are_inclusive(spark):
    levels = evaluate_column_function(
        spark, numbers.quality_level, [59, 60, 79, 80], "int"
    )
    assert levels == ["low", "medium", "medium", "high"]


def test_parse_iso_time_defaults_to_utc(spark):
    # The first value falls in a daylight saving gap in the session time zone.
    valid = [
        "2024-03-10T02:30:00",
        "2024-03-10",
        "2024-03-10 02:30",
        "2024-03-10T02:30Z",
        "2024-03-10T02:30:00.5+02:00",
    ]
    valid += ["2024-03-10T02:30:00-0130", "2024-03-10T02:30+02"]
    invalid = [
        None,
        "",
        "NaT",
        "now",
        "2024",
        "12:30:00",
        "2024-02-30T00:00:00",
        "2024-03-10T02:30:00 Europe/Paris",
    ]
    assert evaluate_column_function(spark, dates.parse_iso_time, valid + invalid) == [
        *map(at, valid),
        *[None] * len(invalid),
    ]


def test_timestamps_convert_to_dates_and_strings_in_utc(spark):
    timestamps = [at("2024-03-10T02:30:00.000007"), at("1969-12-31T23:59:59.5")]
    assert evaluate_column_function(spark, dates.utc_date, timestamps, "timestamp") == [
        date(2024, 3, 10),
        date(1969, 12, 31),
    ]
    formatted = evaluate_column_function(
        spark, dates.format_iso_time, timestamps, "timestamp"
    )
    assert formatted == ["2024-03-10T02:30:00.000007", "1969-12-31T23:59:59.500000"]


def test_full_days_between_rounds_down(spark):
    start_times = [
        at("2024-01-01"),
        at("2024-01-01T00:00:00.000001"),
        at("2024-01-02T00:00:01"),
    ]
    days = evaluate_column_function(
        spark,
        lambda column: dates.full_days_between(column, F.lit(at("2024-01-02"))),
        start_times,
        "timestamp",
    )
    assert days == [1, 0, -1]


def test_each_timestamp_matches_exactly_one_time_range(spark):
    timestamps = [at("2023-12-31T23:59:59"), at("2024-01-01"), at("2024-07-01")]

    def build_range_flags(column):
        return F.array(
            *dates.time_range_conditions(F.col(column), ["2024-07-01", "2024-01-01"])
        )

    expected = [[True, False, False], [False, True, False], [False, False, True]]
    assert (
        evaluate_column_function(spark, build_range_flags, timestamps, "timestamp")
        == expected
    )


def test_lookups_use_first_substring_match_and_last_regex_match(spark):
    mapping = {"b": "first", "a": "second"}
    values = ["ab", "a", "B", None]
    first_matches = evaluate_column_function(
        spark, lambda column: lookups.map_first_substring_match(column, mapping), values
    )
    last_matches = evaluate_column_function(
        spark, lambda column: lookups.map_last_regex_match(column, mapping), values
    )
    assert (first_matches, last_matches) == (
        ["first", "second", None, None],
        ["second", "second", "first", None],
    )


@pytest.mark.parametrize(
    "pattern",
    [r"back[\s\-]*end", "ml.*ops|systems?", "Back", r"\Send", "(?-i)back", "prüf"],
)
def test_regex_case_folding_is_consistent_for_ascii_and_non_ascii_text(spark, pattern):
    values = [
        "BACK - End",
        "backend",
        "bac\u212a\xa0end",
        "ML\rOps",
        "ML\nOps",
        "\u017fystem",
        "PRÜFER",
        "",
        None,
    ]
    actual = evaluate_column_function(
        spark,
        lambda column: lookups.map_last_regex_match(column, {pattern: "hit"}),
        values,
    )
    assert actual == evaluate_column_function(
        spark,
        lambda column: F.when(F.rlike(column, F.lit(f"(?iUd){pattern}")), "hit"),
        values,
    )


def test_lookup_terms_are_not_interpreted_as_sql(spark):
    terms = ["o'brien", "back\\slash", "${spark.app.name}", "50%_", "-- ü\n"]
    mapping = {term: term for term in terms}
    assert (
        evaluate_column_function(
            spark,
            lambda column: lookups.map_first_substring_match(column, mapping),
            terms,
        )
        == terms
    )


def test_empty_mappings_match_nothing(spark):
    assert evaluate_column_function(
        spark, lambda column: lookups.map_value_or_keep(column, {}), ["a"]
    ) == ["a"]
    assert evaluate_column_function(
        spark, lambda column: lookups.map_first_substring_match(column, {}), ["a"]
    ) == [None]


@pytest.mark.parametrize(
    ("whole_words", "found"), [(False, ["java", "c++", "go"]), (True, ["c++"])]
)
def test_find_contained_terms_supports_whole_word_matching(spark, whole_words, found):
    def find_terms(column):
        return lookups.find_contained_terms(
            column, ["java", "c++", "go", "rust"], whole_words
        )

    assert evaluate_column_function(
        spark, find_terms, ["mongodb, javascript (c++)"]
    ) == [found]
