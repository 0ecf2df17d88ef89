"""Numeric parsing, exact monetary averages and score banding."""

import sys
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = (
    r"(?U)^\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)

# Minimum data quality score for each level; anything lower is "low".
QUALITY_LEVELS = {"medium": 60, "high": 80}


def extract_number_text(text: Column | str) -> Column:
    """Return the trimmed text if it is a decimal number, otherwise an empty string."""
    return F.regexp_extract(text, DECIMAL_NUMBER, 1)


def finite_number(text: Column | str) -> Column:
    """Parse text as a double, or return null. Unlike a cast, this rejects ``NaN``, ``inf``, ``5d`` and ``1e999``."""
    number = extract_number_text(text).try_cast("double")
    return F.when(F.abs(number) <= sys.float_info.max, number)


def mean_amount(amount: Column | str) -> Column:
    """Return the unrounded mean of a decimal column with scale 2.

    ``avg`` would round to six decimal places. Dividing whole cents also ensures that equal means produce
    the same double, which preserves ties in rankings.
    """
    return (F.sum(amount) * 100).cast("double") / (F.count(amount) * 100)


def assign_band(column: str, lower_bounds: Mapping[str, float]) -> Column:
    """Return the name of the highest band whose inclusive lower bound the value meets, or null if there is none."""
    bands_desc = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return F.coalesce(
        *[
            F.when(F.expr(f"{column} >= {lower_bounds[name]}"), name)
            for name in bands_desc
        ]
    )


def quality_level(score: str = "data_quality_score") -> Column:
    """Classify a data quality score as ``high``, ``medium`` or ``low``."""
    return F.coalesce(assign_band(score, QUALITY_LEVELS), F.lit("low"))


def quality_score(penalties: Mapping[str, int], start: int = 100) -> Column:
    """Subtract the penalty for each true SQL condition from ``start``, capping the result at 100."""
    deductions = "".join(
        f" - if({condition}, {points}, 0)" for condition, points in penalties.items()
    )
    return F.expr(f"least({start}{deductions}, 100)")
