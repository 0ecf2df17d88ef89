"""Deterministic simple random sampling with an exact sample size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_RANGE = 2**53
UNDERSAMPLING_PROBABILITY = 1e-18


def simple_random_sample(
    df: DataFrame, id_column: str, sample_size: int, population_size: int
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly, or return all rows if ``population_size`` is no larger.

    Selects the rows with the lowest hashes of the unique ``id_column``, so the sample is independent of
    row order and partitioning. Hashes above a threshold are filtered out before the shuffle, so only
    slightly more than ``sample_size`` rows are sorted (Meng, "Scalable Simple Random Sampling and
    Stratified Sampling", ICML 2013).
    """
    if population_size <= sample_size:
        return df
    margin = -math.log(UNDERSAMPLING_PROBABILITY)
    oversample_size = (
        sample_size + margin + math.sqrt(margin**2 + 2 * margin * sample_size)
    )
    id_hash = F.pmod(F.xxhash64(id_column), F.lit(HASH_RANGE))
    return (
        df.filter(id_hash < HASH_RANGE * oversample_size / population_size)
        .orderBy(id_hash, id_column)
        .limit(sample_size)
    )
