"""Check that approximate queries stay within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import fmean

import pytest

from skilltide.board.queries import board_distinct_counts_approx
from skilltide.survey import queries, salary_model
from tests.support import (
    make_dataframe,
    collect_dicts,
    collect_sorted_tuples,
    run_reference_sql,
)

RESPONSE_SCHEMA = "survey_year int, country string, primary_role string, education string, reported_salary_usd decimal(10,2)"


@pytest.fixture(scope="module")
def responses(large_dir):
    return run_reference_sql(large_dir, "cleaned_responses").to_pylist()


def compute_technology_shares(responses):
    stacks = [
        set(row["technologies_used"].split(";"))
        for row in responses
        if row["technologies_used"]
    ]
    user_counts = Counter(technology for stack in stacks for technology in stack)
    return len(stacks), {
        technology: 100 * count / len(stacks)
        for technology, count in user_counts.items()
    }


def profile(row):
    return tuple(row[name] for name in salary_model.FEATURE_COLUMNS)


def test_sampled_shares_are_close_to_exact_shares(spark, large_dir, responses):
    population_size, shares = compute_technology_shares(responses)
    sampled = collect_dicts(queries.survey_sampled_technology_share(spark, large_dir))
    assert {(row["sample_size"], row["total_responses"]) for row in sampled} == {
        (5000, population_size)
    }
    assert all(
        abs(row["share_pct"] - shares[row["technology"]]) <= 4 for row in sampled
    )
    assert {name for name, share in shares.items() if share >= 1} <= {
        row["technology"] for row in sampled
    }


def test_sampled_shares_are_exact_for_small_population(spark, small_dir):
    _, shares = compute_technology_shares(
        run_reference_sql(small_dir, "cleaned_responses").to_pylist()
    )
    sampled_df = queries.survey_sampled_technology_share(spark, small_dir)
    assert dict(
        collect_sorted_tuples(sampled_df, "technology", "share_pct")
    ) == pytest.approx(shares)


def test_approx_quantiles_are_observed_salaries_within_rank_tolerance(
    spark, large_dir, responses
):
    groups = defaultdict(list)
    for row in responses:
        if row["has_own_salary"]:
            groups[row["survey_year"], row["country"].lower()].append(row["salary_usd"])
    estimates = collect_dicts(queries.survey_salary_quantiles_approx(spark, large_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        salaries = sorted(groups[row["survey_year"], row["country"]])
        assert row["salary_count"] == len(salaries)
        for percentile in (25, 50, 75, 90):
            min_rank = bisect_left(salaries, row[f"p{percentile}"]) + 1
            max_rank = bisect_right(salaries, row[f"p{percentile}"])
            tolerance = 0.01 * len(salaries) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(salaries)
                <= max_rank + tolerance
            )


def test_approx_distinct_counts_are_within_five_percent_at_every_grouping_level(
    spark, large_dir
):
    groups = defaultdict(list)
    for posting in run_reference_sql(large_dir, "board_silver_load").to_pylist():
        for country in (posting["country_code"], "all"):
            for period in (f"{posting['processed_at']:%Y-%m}", "all"):
                groups[country, period].append(posting)
    estimates = collect_dicts(board_distinct_counts_approx(spark, large_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        postings = groups[row["country_code"], row["period_label"]]
        assert row["job_count"] == len(postings)
        for estimate_column, source_column in {
            "approx_companies": "company",
            "approx_titles": "job_title",
        }.items():
            exact_count = len({posting[source_column].lower() for posting in postings})
            assert abs(row[estimate_column] - exact_count) <= max(2, 0.05 * exact_count)


def test_salary_model_outperforms_mean_baseline_on_holdout_years(
    spark, large_dir, responses
):
    predictions = {
        profile(row): row
        for row in collect_dicts(queries.survey_salary_model(spark, large_dir))
    }
    labeled_rows = [row for row in responses if row["has_own_salary"]]
    training_rows = [row for row in labeled_rows if row["survey_year"] < 2024]
    holdout_rows = [row for row in labeled_rows if row["survey_year"] >= 2024]
    assert {key: row["response_count"] for key, row in predictions.items()} == Counter(
        map(profile, responses)
    )
    assert Counter(
        {key: row["training_count"] for key, row in predictions.items()}
    ) == Counter(map(profile, training_rows))
    mean_salary = fmean(row["salary_usd"] for row in training_rows)
    pairs = [
        (float(row["salary_usd"]), predictions[profile(row)]["predicted_salary"])
        for row in holdout_rows
    ]
    model_mae = fmean(abs(actual - predicted) for actual, predicted in pairs)
    baseline_mae = fmean(abs(actual - mean_salary) for actual, _ in pairs)
    assert model_mae <= 0.8 * baseline_mae


def test_salary_model_separates_correlated_features_and_ignores_holdout_salaries(spark):
    rng = random.Random(9)

    def compute_true_salary(country, role):
        return 30_000 * {"low": 1, "high": 2}[country] * {"junior": 1, "lead": 3}[role]

    feature_pairs = rng.choices(
        [("low", "junior"), ("high", "lead"), ("low", "lead")], [5, 5, 2], k=6000
    )
    training_rows = [
        (2023, country, role, "", Decimal(compute_true_salary(country, role)))
        for country, role in feature_pairs
    ]

    def predict(holdout_salary, num_partitions):
        holdout_rows = [
            (2024, "high", "junior", "", holdout_salary),
            (2024, "new", "new", "new", holdout_salary),
        ]
        df = make_dataframe(
            spark, RESPONSE_SCHEMA, training_rows + holdout_rows
        ).repartition(num_partitions)
        return collect_sorted_tuples(
            salary_model.predict_by_profile(df, 2024),
            "country",
            "primary_role",
            "predicted_salary",
        )

    *known, unseen = predictions = predict(None, 1)
    assert all(
        math.isclose(salary, compute_true_salary(country, role), rel_tol=0.05)
        for country, role, salary in known
    )
    assert 30_000 < unseen[2] < 180_000
    assert predict(Decimal(1_000_000), 5) == predictions


def test_salary_model_predicts_null_without_training_rows(spark):
    df = make_dataframe(
        spark,
        RESPONSE_SCHEMA,
        [(2024, "a", "b", "c", Decimal(5000)), (2020, "a", "b", "c", None)],
    )
    assert collect_sorted_tuples(salary_model.predict_by_profile(df, 2024)) == [
        ("a", "b", "c", 2, 0, None)
    ]


def test_salary_model_warns_when_not_converged(spark, caplog):
    rows = [
        (2023, country, "", "", Decimal(salary))
        for country, salary in (("low", 20_000), ("high", 90_000))
    ] * 20
    salary_model.predict_by_profile(
        make_dataframe(spark, RESPONSE_SCHEMA, rows), 2024, max_sweeps=1
    )
    assert "hasn't converged after 1 sweeps" in caplog.text
