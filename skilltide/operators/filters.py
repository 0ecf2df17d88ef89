"""Optional, named filters for reports and lists."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from skilltide.functions.dates import utc_instant

Condition = Callable[[DataFrame, object], Column]


class Filters:
    """The filters a table supports, keyed by parameter name."""

    def __init__(self, **conditions: Condition) -> None:
        self._conditions = conditions

    def apply(self, rows: DataFrame, **values: object) -> DataFrame:
        """Return rows matching all given filters. Filters set to ``None`` are skipped, and nulls never match."""
        if unknown := values.keys() - self._conditions.keys():
            raise ValueError(
                f"Unknown filters {sorted(unknown)}; choose from {sorted(self._conditions)}"
            )
        for name, value in values.items():
            if value is not None:
                rows = rows.filter(self._conditions[name](rows, value))
        return rows


def containing(column: str) -> Condition:
    """Build a case-insensitive substring filter."""
    return lambda rows, value: F.contains(F.lower(column), F.lit(str(value).lower()))


def equal_to_ignore_case(column: str) -> Condition:
    """Build a case-insensitive equality filter."""
    return lambda rows, value: F.lower(column) == str(value).lower()


def equal_to_code(column: str) -> Condition:
    """Like ``equal_to_ignore_case`` for all-lowercase or all-uppercase codes, but with Parquet predicate pushdown."""
    return lambda rows, value: F.col(column).isin(
        str(value).lower(), str(value).upper()
    )


def in_year(column: str) -> Condition:
    """Build a year filter, expressed as a date range to allow Parquet predicate pushdown."""
    return lambda rows, value: F.col(column).between(
        date(int(value), 1, 1), date(int(value), 12, 31)
    )


def in_month(column: str) -> Condition:
    """Build a month filter (1 to 12) that matches any year."""
    return lambda rows, value: F.month(column) == int(value)


def equal_to(column: str) -> Condition:
    """Build an equality filter."""
    return lambda rows, value: F.col(column) == _cast_to_column_type(
        value, rows, column
    )


def at_least(column: str) -> Condition:
    """Build an inclusive lower-bound filter."""
    return lambda rows, value: F.col(column) >= _cast_to_column_type(
        value, rows, column
    )


def at_most(column: str) -> Condition:
    """Build an inclusive upper-bound filter."""
    return lambda rows, value: F.col(column) <= _cast_to_column_type(
        value, rows, column
    )


def truth(text: str) -> bool:
    """Parse ``true`` or ``false`` as a boolean, ignoring case."""
    if text.lower() not in ("true", "false"):
        raise ValueError(f"Expected true or false, not {text!r}")
    return text.lower() == "true"


def _cast_to_column_type(value: object, rows: DataFrame, column: str) -> Column:
    """Convert ``value`` to a literal of the column's type to avoid casting the column. Timestamps are read as UTC.

    Strings are parsed in Python rather than by Spark, so invalid values fail before any job starts.
    """
    data_type = rows.schema[column].dataType
    if isinstance(data_type, TimestampType):
        return F.lit(utc_instant(value))
    if not isinstance(value, str):
        return F.lit(value)
    parsers = {
        "string": str,
        "integer": int,
        "long": int,
        "date": date.fromisoformat,
        "boolean": truth,
    }
    return F.lit(parsers.get(data_type.typeName(), float)(value)).cast(
        data_type.simpleString()
    )
