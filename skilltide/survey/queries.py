"""Entry points for the developer survey. See ``reports.FILTERS`` for the supported ``filters``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from skilltide.lake import DataFolder, Lake
from skilltide.session import checkpoint
from skilltide.survey import reports, salary_model
from skilltide.survey.silver import SURVEY_SILVER

log = logging.getLogger(__name__)


def survey_silver_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean the raw answers, append new responses to the silver table and return its contents."""
    return SURVEY_SILVER.run(spark, data_dir, lake_dir).drop(
        "response_id", "reported_salary_usd"
    )


def survey_summary(spark: SparkSession, data_dir: str, **filters: object) -> DataFrame:
    """Return the response count, mean and median salary, and distinct country, role and technology counts."""
    return reports.summary(_load_filtered_responses(spark, data_dir, **filters))


def survey_by_role(
    spark: SparkSession, data_dir: str, limit: int = 20, **filters: object
) -> DataFrame:
    """Return the most common roles with their salaries, top technologies and countries."""
    return reports.summarize_by_role(
        _load_filtered_responses(spark, data_dir, **filters), limit
    )


def survey_by_technology(
    spark: SparkSession, data_dir: str, limit: int = 30, **filters: object
) -> DataFrame:
    """Return the most used technologies with their usage share, mean salary, and top roles and countries."""
    return reports.summarize_by_technology(
        _load_filtered_responses(spark, data_dir, **filters), limit
    )


def survey_salary_bands(
    spark: SparkSession, data_dir: str, **filters: object
) -> DataFrame:
    """Return the share of developers in each salary band, with their roles and top technologies."""
    return reports.summarize_by_salary_band(
        _load_filtered_responses(spark, data_dir, **filters)
    )


def survey_by_country(
    spark: SparkSession, data_dir: str, limit: int = 20, **filters: object
) -> DataFrame:
    """Return the top countries by response count, with their mean salary, technologies, roles and languages."""
    return reports.summarize_by_country(
        _load_filtered_responses(spark, data_dir, **filters), limit
    )


def survey_filtered_list(
    spark: SparkSession, data_dir: str, **filters: object
) -> DataFrame:
    """Return the responses that match the filters, latest first."""
    return reports.list_responses(_load_filtered_responses(spark, data_dir, **filters))


def survey_language_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the developers who use, want to use and want to keep using each language, per year."""
    return reports.compute_language_demand(
        DataFolder(spark, data_dir).read("survey_answers")
    )


def survey_sampled_technology_share(
    spark: SparkSession, data_dir: str, sample_size: int = 5_000, **filters: object
) -> DataFrame:
    """Estimate each technology's usage share from a reproducible random sample."""
    return reports.estimate_technology_share(
        _load_filtered_responses(spark, data_dir, **filters), sample_size
    )


def survey_salary_quantiles_approx(
    spark: SparkSession, data_dir: str, **filters: object
) -> DataFrame:
    """Return the approximate quartiles and 90th percentile of reported salaries per year and country."""
    return reports.compute_salary_quantiles(
        _load_filtered_responses(spark, data_dir, **filters)
    )


def survey_salary_model(
    spark: SparkSession,
    data_dir: str,
    held_out_from: int = 2024,
    max_sweeps: int = salary_model.MAX_ITERATIONS,
) -> DataFrame:
    """Predict each profile's salary, as a better imputation for missing salaries than the overall mean.

    Years from ``held_out_from`` onward are excluded from training, and the holdout error is logged. Logs
    a warning if the model hasn't converged after ``max_sweeps`` iterations.
    """
    responses = checkpoint(
        _load_filtered_responses(spark, data_dir).select(*salary_model.INPUT_COLUMNS)
    )
    predictions = salary_model.predict_by_profile(responses, held_out_from, max_sweeps)
    log.info(
        "Salary model: %s",
        salary_model.evaluate_holdout(responses, predictions, held_out_from)
        .first()
        .asDict(),
    )
    return predictions


def _load_filtered_responses(
    spark: SparkSession, data_dir: str, **filters: object
) -> DataFrame:
    return reports.FILTERS.apply(
        SURVEY_SILVER.rows(DataFolder(spark, data_dir)), **filters
    )
