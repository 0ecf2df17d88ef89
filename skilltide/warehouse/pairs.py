"""Technology co-occurrence in job adverts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.lookups import map_value_or_keep
from skilltide.functions.text import UNKNOWN, folded
from skilltide.operators.joins import LookupTable
from skilltide.session import checkpoint
from skilltide.sources.rules import Rules


def compute_pair_demand(
    adverts: DataFrame, remote_jobs: DataFrame, rules: Rules
) -> DataFrame:
    """Compute the joint and individual job counts and the ``lift`` for each co-occurring technology pair.

    A lift above 1 means the pair co-occurs more often than expected by chance. Jobs with the same
    technology stack are pre-aggregated before the pairs are generated.
    """
    raw_tags = adverts.select(F.split("technologies", ",").alias("written")).union(
        remote_jobs.select("job_tags")
    )
    names = F.transform(
        F.transform("written", folded),
        lambda name: map_value_or_keep(name, rules["tech_alias"]),
    )
    stack = F.sort_array(
        F.array_distinct(F.filter(names, lambda name: ~name.isin("", UNKNOWN)))
    )
    stack_counts = checkpoint(
        raw_tags.groupBy(stack.alias("stack")).agg(F.count("*").alias("jobs"))
    ).filter("size(stack) > 0")

    pair_counts = (
        stack_counts.selectExpr("*", "posexplode(stack) AS (place, technology_a)")
        .selectExpr(
            "jobs",
            "technology_a",
            "explode(slice(stack, place + 2, size(stack))) AS technology_b",
        )
        .groupBy("technology_a", "technology_b")
        .agg(F.sum("jobs").alias("pair_jobs"))
    )
    tech_counts = (
        stack_counts.selectExpr("explode(stack) AS name", "jobs")
        .groupBy("name")
        .agg(F.sum("jobs"))
    )
    for side in ("a", "b"):
        pair_counts = LookupTable(
            tech_counts.toDF(f"technology_{side}", f"jobs_{side}")
        ).attach(pair_counts, f"technology_{side}")
    total_jobs = stack_counts.agg(F.sum("jobs").cast("double")).scalar()
    return pair_counts.select(
        *("technology_a", "technology_b", "pair_jobs", "jobs_a", "jobs_b"),
        (
            F.col("pair_jobs")
            * total_jobs
            / (F.col("jobs_a").cast("double") * F.col("jobs_b"))
        ).alias("lift"),
    )
