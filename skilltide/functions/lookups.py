"""Small dictionary lookups built as column expressions to avoid joins and shuffles.

The search functions reference their input once per term, so they take the name of a precomputed column.
"""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches patterns of lowercase letters, digits, spaces and wildcards, with no case-sensitive range, group or escape.
CASELESS_PATTERN = re.compile(r"(?:[a-z0-9 .*+?|\[\]]|\\[s.\-])*")


def typed_literal(value: object, data_type: str) -> Column:
    """Build a single typed literal from a list or dictionary of any size, including an empty one."""
    return F.from_json(F.lit(json.dumps(value, default=datetime.isoformat)), data_type)


def map_value(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping`` by exact match, returning null if it is missing."""
    return F.try_element_at(typed_literal(dict(mapping), "map<string,string>"), key)


def map_value_or_keep(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping`` by exact match, falling back to the key itself."""
    return F.coalesce(map_value(key, mapping), key)


def map_first_substring_match(
    column: str, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Return the value of the first key in ``mapping`` that the text contains, or ``default`` if none match."""
    cases = [
        (f"contains({column}, {_quote_sql_string(term)})", value)
        for term, value in mapping.items()
    ]
    return _build_case_expression(cases, default)


def map_last_regex_match(
    column: str, patterns: Mapping[str, str], default: str | None = None
) -> Column:
    """Return the value of the last pattern that matches case-insensitively, or ``default`` if none match.

    Case-insensitive mode disables Java's skip-ahead optimization, so ASCII text is lowercased where equivalent.
    """

    def build_lookup(is_ascii: bool) -> Column:
        def build_condition(pattern: str) -> str:
            if is_ascii and CASELESS_PATTERN.fullmatch(pattern):
                return f"lower({column}) RLIKE {_quote_sql_string('(?Ud)' + pattern)}"
            return f"{column} RLIKE {_quote_sql_string('(?iUd)' + pattern)}"

        return _build_case_expression(
            reversed(
                [
                    (build_condition(pattern), value)
                    for pattern, value in patterns.items()
                ]
            ),
            default,
        )

    return F.when(
        F.rlike(column, F.lit(r"^\p{ASCII}*+\z")), build_lookup(True)
    ).otherwise(build_lookup(False))


def find_contained_terms(
    column: str, terms: Sequence[str], whole_words: bool = False
) -> Column:
    """Return the terms found in the text, in ``terms`` order. ``whole_words`` excludes matches inside a word."""

    def contains_term(term: Column) -> Column:
        is_whole_word = F.rlike(
            column, F.concat(F.lit(r"(?U)(?<!\w)\Q"), term, F.lit(r"\E(?!\w)"))
        )
        return (
            F.contains(column, term) & is_whole_word
            if whole_words
            else F.contains(column, term)
        )

    return F.filter(typed_literal(list(terms), "array<string>"), contains_term)


def _build_case_expression(
    cases: Iterable[tuple[str, str]], default: str | None
) -> Column:
    """Build one SQL CASE expression. Chaining dozens of Column calls would take longer than running a small job."""
    branches = " ".join(
        f"WHEN {condition} THEN {_quote_sql_string(value)}"
        for condition, value in cases
    )
    return F.expr(
        f"CASE {branches} ELSE {_quote_sql_string(default)} END"
        if branches
        else _quote_sql_string(default)
    )


def _quote_sql_string(text: str | None) -> str:
    """Quote text as a SQL string literal. Also escape braces to prevent Spark's ``${name}`` variable substitution."""
    return (
        "string(NULL)"
        if text is None
        else "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"
    )
