"""Salary prediction by country, role and education.

Salary is modelled as a baseline multiplied by one factor per feature. On the log scale this is an
additive model, fitted by backfitting with a ridge penalty (Hastie and Tibshirani, "Generalized Additive
Models", 1986). Responses are first aggregated to one row per profile (feature combination), and the
factors stay in DataFrames, so there is no limit on row count or feature cardinality.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.functions.numbers import mean_amount
from skilltide.operators.joins import join_lookup
from skilltide.session import checkpoint
from skilltide.sources.scratch import scratch_tables
from skilltide.survey.silver import HIGHEST_SALARY, LOWEST_SALARY

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ("country", "primary_role", "education")
INPUT_COLUMNS = (*FEATURE_COLUMNS, "survey_year", "reported_salary_usd")
# Shrink each category's factor towards 1, as if this many additional responses had shown no effect.
PRIOR_WEIGHT = 3
MAX_ITERATIONS = 20
# Stop once an iteration changes the training predictions by less than this fraction on average.
TOLERANCE = 0.005


def predict_by_profile(
    responses: DataFrame, held_out_from: int, max_sweeps: int = MAX_ITERATIONS
) -> DataFrame:
    """Return one ``predicted_salary`` per profile, trained on salaries reported before year ``held_out_from``.

    Categories unseen in training have no effect. Predictions are null if the training set is empty.
    """
    training_salary = _training_salary(held_out_from)
    profiles = responses.groupBy(*FEATURE_COLUMNS).agg(
        F.count("*").alias("response_count"),
        F.count(training_salary).alias("training_count"),
        F.coalesce(_exact_sum(F.log(training_salary)), F.lit(0.0)).alias("log_total"),
    )
    clamped_salary = F.expr(
        f"round(least(greatest(exp(fitted), {LOWEST_SALARY}), {HIGHEST_SALARY}), 2)"
    )
    predicted_salary = F.when(F.isnotnull("fitted"), clamped_salary).alias(
        "predicted_salary"
    )
    with scratch_tables(responses.sparkSession) as materialize:
        fitted = _fit(materialize(profiles), materialize, max_sweeps)
        return checkpoint(
            fitted.select(
                *FEATURE_COLUMNS, "response_count", "training_count", predicted_salary
            )
        )


def evaluate_holdout(
    responses: DataFrame, predictions: DataFrame, held_out_from: int
) -> DataFrame:
    """Compute the mean absolute error of the model and of the training mean on reported holdout salaries."""
    training_mean = responses.agg(mean_amount(_training_salary(held_out_from))).scalar()
    holdout = responses.filter(
        (F.col("survey_year") >= held_out_from) & F.isnotnull("reported_salary_usd")
    )
    scored = join_lookup(holdout, predictions, FEATURE_COLUMNS).withColumn(
        "training_mean", training_mean
    )
    return scored.selectExpr(
        "count(*) AS held_out_responses",
        "avg(abs(reported_salary_usd - predicted_salary)) AS model_error",
        "avg(abs(reported_salary_usd - training_mean)) AS training_mean_error",
    )


def _fit(
    profiles: DataFrame, materialize: Callable[[DataFrame], DataFrame], max_sweeps: int
) -> DataFrame:
    """Fit the model and add each profile's ``fitted`` log salary, which is null if the training set is empty."""
    intercept = _mean_per_training_row(profiles, "log_total")
    initial_effects = {f"{feature}_effect": F.lit(0.0) for feature in FEATURE_COLUMNS}
    profiles = profiles.withColumns(
        {"fitted": F.lit(intercept).cast("double"), **initial_effects}
    )
    if intercept is None:
        return profiles
    for iteration in range(1, max_sweeps + 1):
        profiles = materialize(
            _run_backfit_iteration(
                profiles.withColumn("fitted_before", F.col("fitted"))
            )
        )
        mean_change = _mean_per_training_row(
            profiles, "training_count * abs(fitted - fitted_before)"
        )
        log.info(
            "Salary model, sweep %d: predictions moved by %.2f%%",
            iteration,
            100 * mean_change,
        )
        if mean_change < TOLERANCE:
            return profiles
    log.warning(
        "The salary model hasn't converged after %d sweeps; raise max_sweeps",
        max_sweeps,
    )
    return profiles


def _mean_per_training_row(profiles: DataFrame, total_expr: str) -> float | None:
    return profiles.agg(
        F.try_divide(_exact_sum(F.expr(total_expr)), F.sum("training_count"))
    ).first()[0]


def _run_backfit_iteration(profiles: DataFrame) -> DataFrame:
    """Refit each feature's effect in turn to its partial residuals."""
    for feature in FEATURE_COLUMNS:
        effect_col = f"{feature}_effect"
        partial_fit = profiles.withColumn(
            "fitted", F.expr(f"fitted - {effect_col}")
        ).drop(effect_col)
        residual = _exact_sum(F.expr("log_total - training_count * fitted"))
        effects = partial_fit.groupBy(feature).agg(
            (residual / (F.sum("training_count") + PRIOR_WEIGHT)).alias(effect_col)
        )
        profiles = join_lookup(partial_fit, effects, [feature]).withColumn(
            "fitted", F.expr(f"fitted + {effect_col}")
        )
    return profiles


def _training_salary(held_out_from: int) -> Column:
    return F.when(F.col("survey_year") < held_out_from, F.col("reported_salary_usd"))


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, the result doesn't depend on row order."""
    return F.sum(value.cast("decimal(28,9)")).cast("double")
