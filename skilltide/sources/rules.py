"""Lookup rules for data cleaning: country names, aliases, title patterns, etc."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

MAX_RULES = 10_000

RULE_SETS = (
    # Exact, case-sensitive matches.
    *(
        "salary_country",
        "iso_country",
        "survey_country",
        "survey_role",
        "board_job_type",
        "tech_alias",
    ),
    # Lowercase terms matched within the text.
    *("board_country", "remote_country", "tech_keyword", "company_suffix"),
    # Case-insensitive regular expressions matched anywhere in the text.
    *("title_category", "education"),
    # Languages in priority order, and the CSV column names for each answer field.
    *("tech_priority", "survey_header"),
)


class Rules:
    """Ordered term-to-value mappings, keyed by rule set name."""

    def __init__(self, rule_sets: Mapping[str, Mapping[str, str]]) -> None:
        self._rule_sets = rule_sets

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> "Rules":
        """Load a ``cleaning_rules`` table in ``rule_no`` order, keeping the first rule for duplicate terms.

        Rules are manually maintained configuration that is inlined into query plans, so a size limit is
        enforced.
        """
        rows = rules_df.select("rule_no", "rule_set", "term", "mapped_to").take(
            MAX_RULES + 1
        )
        if len(rows) > MAX_RULES:
            raise ValueError(
                f"More than {MAX_RULES} cleaning rules; keep data of that size in a table to join"
            )
        rule_sets: dict[str, dict[str, str]] = {}
        for _, rule_set, term, mapped_to in sorted(rows):
            rule_sets.setdefault(rule_set, {}).setdefault(term, mapped_to)
        return cls(rule_sets)

    def __getitem__(self, rule_set: str) -> Mapping[str, str]:
        """Return the named rule set, or an empty mapping if it has no rules."""
        return self._rule_sets.get(rule_set, {})

    def missing_sets(self) -> list[str]:
        """Return the names in ``RULE_SETS`` that have no rules."""
        return [rule_set for rule_set in RULE_SETS if not self[rule_set]]
