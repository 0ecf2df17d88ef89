"""Entity resolution for company names that belong to the same employer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.text import folded, has_text
from skilltide.operators.components import find_component_roots
from skilltide.operators.joins import join_lookup
from skilltide.session import checkpoint


def cluster_companies_by_logo(postings: DataFrame) -> DataFrame:
    """Cluster the company names in the bronze postings by shared logo, returning one row per name.

    Employers rarely change their name and logo at the same time, so connected components over shared logos
    track them across renames. Each name is linked only to the minimum company key for its logo, which yields
    the same components as linking all pairs.
    """
    logo = F.when(has_text("company_logo"), F.col("company_logo"))
    company_postings = checkpoint(
        postings.filter(has_text("company_name"))
        .select(
            folded("company_name").alias("company_key"), logo.alias("logo"), "job_id"
        )
        .distinct()
    )
    logos = (
        company_postings.filter("logo IS NOT NULL")
        .select("logo", "company_key")
        .distinct()
    )
    min_keys = logos.groupBy("logo").agg(F.min("company_key").alias("smallest_key"))
    roots = find_component_roots(
        join_lookup(logos, min_keys, ["logo"]).drop("logo")
    ).toDF("company_key", "cluster_key")

    jobs = checkpoint(
        join_lookup(
            company_postings.select("company_key", "job_id").distinct(),
            roots,
            ["company_key"],
        ).withColumn("cluster_key", F.coalesce("cluster_key", "company_key"))
    )
    company_counts = jobs.groupBy("company_key", "cluster_key").agg(
        F.count("*").alias("job_count")
    )
    cluster_counts = jobs.groupBy("cluster_key").agg(
        F.count_distinct("company_key").alias("cluster_names"),
        F.count_distinct("job_id").alias("cluster_jobs"),
    )
    return join_lookup(company_counts, cluster_counts, ["cluster_key"]).select(
        "company_key", "cluster_key", "cluster_names", "job_count", "cluster_jobs"
    )
