"""Group totals, distinct counts and top-N lists computed in a single scan.

Most reports need a few measures per group plus, for example, a distinct company count and the top five
technologies. A separate aggregation for each would rescan the input. Instead, the profiled columns are
unpivoted and aggregated by (group, column, value), and all outputs are derived from those aggregates.
Partial aggregation runs before the shuffle, and hot groups are distributed across partitions by value.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skilltide.operators.joins import filter_to_top_groups
from skilltide.operators.ranking import top_n_per_group

ROW_COUNT_COLUMN = "_rows"


@dataclass(frozen=True)
class Count:
    """The row count, optionally filtered by a boolean column; 0 rather than null for empty input."""

    where: str = "true"


@dataclass(frozen=True)
class CountDistinct:
    """The number of distinct non-null values in a column."""

    column: str


@dataclass(frozen=True)
class TopValues:
    """Up to ``limit`` values of a column (all by default), most frequent first.

    Set ``by`` to rank by a measure instead. Ties are broken by ascending string value, nulls first.
    """

    column: str
    limit: int | None = None
    with_null: bool = False
    by: str | None = ROW_COUNT_COLUMN

    def shown(self, entries: Column) -> Column:
        """Build the output column from the sorted (rank key, label, count) entries."""
        return entries.label


@dataclass(frozen=True)
class SortedValues(TopValues):
    """Up to ``limit`` distinct values of a column in code point order."""

    by: str | None = None


@dataclass(frozen=True)
class MostCommon(TopValues):
    """The most frequent value of a column; null if there is none."""

    limit: int | None = 1

    def shown(self, entries: Column) -> Column:
        return F.get(entries.label, 0)


@dataclass(frozen=True)
class Distribution(TopValues):
    """Like ``TopValues``, but each entry is a struct of the value (``label``) and its row count."""

    count_as: str = "jobs"

    def shown(self, entries: Column) -> Column:
        pairs = F.arrays_zip(entries.label, entries[ROW_COUNT_COLUMN])
        return pairs.cast(f"array<struct<label:string,{self.count_as}:bigint>>")


ProfileOutput = Column | Count | CountDistinct | TopValues


def profile_groups(
    rows: DataFrame, by: Sequence[str], **outputs: ProfileOutput
) -> DataFrame:
    """Return one row per group (exactly one if ``by`` is empty) with the named outputs, in the given order.

    Each output is an aggregate expression or one of the specs above. Specs on an array column apply to
    its elements. Lists with a limit are truncated before they are collected; omit the limit only for
    columns with a fixed set of values.
    """
    builder = _ProfileBuilder(by, outputs)
    return builder.answers(
        builder.with_leaders(
            _aggregate_grouping_sets(rows, by, builder.columns, builder.measures)
        ),
        outputs,
    )


def profile_top_groups(
    rows: DataFrame, by: str, rank_by: str, limit: int, **outputs: ProfileOutput
) -> DataFrame:
    """Profile the ``limit`` groups with the highest ``rank_by`` output, breaking ties by ascending key.

    Intended for high-cardinality columns: the top groups are selected from the aggregates first, and
    lists are built only for those groups.
    """
    builder = _ProfileBuilder([by], outputs)
    aggregated_df = _aggregate_grouping_sets(
        rows, [by], builder.columns, builder.measures
    )
    metrics = {
        name: output
        for name, output in outputs.items()
        if name in {*builder.measures, rank_by}
    }
    scores_df = builder.answers(aggregated_df, {**metrics, ROW_COUNT_COLUMN: Count()})
    # The key already breaks all ties. Also sorting by the metrics stops Spark from pruning them, so this
    # branch has the same aggregation as the others and reuses their shuffle instead of rescanning the input.
    top_groups_df = filter_to_top_groups(
        aggregated_df, scores_df, [by], [F.desc(rank_by), *scores_df.columns], limit
    )
    return (
        builder.answers(builder.with_leaders(top_groups_df), outputs)
        .orderBy(F.desc(rank_by), by)
        .limit(limit)
    )


def build_leaderboards(
    rows: DataFrame,
    sections: Mapping[str, str],
    rank_by: str,
    limit: int,
    **measures: Column,
) -> DataFrame:
    """Return the overall measures, followed by the top ``limit`` values of each section's column.

    Rows are (``section``, ``rank_no``, ``label``, measures); the overall row has the label ``all``.
    Values with a null ``rank_by`` measure rank last. Ties are broken by ascending label, nulls first.
    """
    aggregated_df = _aggregate_grouping_sets(
        rows, [], list(sections.values()), measures
    )
    top_values_df = top_n_per_group(
        aggregated_df,
        ["_section"],
        [F.desc(rank_by), "label"],
        limit,
        rank_as="rank_no",
    )
    return top_values_df.orderBy("_section", "rank_no").select(
        F.get(F.lit(["overall", *sections]), "_section").alias("section"),
        "rank_no",
        F.expr("if(_section = 0, 'all', label) AS label"),
        *measures,
    )


def _aggregate_grouping_sets(
    rows: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute the row count and measures per group (section 0) and per group and column value (sections 1+)."""
    array_columns = {
        field.name for field in rows.schema if isinstance(field.dataType, ArrayType)
    } & set(columns)
    if array_columns:
        value_exprs = [
            column if column in array_columns else f"array(string({column}))"
            for column in ["NULL", *columns]
        ]
        unpivoted_df = rows.selectExpr(
            "*", f"posexplode(array({', '.join(value_exprs)})) AS (_section, _labels)"
        )
        unpivoted_df = unpivoted_df.selectExpr("*", "explode(_labels) AS label")
    else:
        value_exprs = [f"string({column})" for column in ["NULL", *columns]]
        unpivoted_df = rows.selectExpr(
            "*", f"posexplode(array({', '.join(value_exprs)})) AS (_section, label)"
        )
    return unpivoted_df.groupBy(*by, "_section", "label").agg(
        F.expr(f"count(*) AS {ROW_COUNT_COLUMN}"),
        *[measure.alias(name) for name, measure in measures.items()],
    )


class _ProfileBuilder:
    """Builds the requested outputs from grouping set aggregates."""

    def __init__(self, by: Sequence[str], outputs: Mapping[str, ProfileOutput]) -> None:
        self.by = by
        self.measures = {
            name: (
                F.expr(f"count_if({output.where})")
                if isinstance(output, Count)
                else output
            )
            for name, output in outputs.items()
            if isinstance(output, Column | Count)
        }
        column_specs = [
            output for name, output in outputs.items() if name not in self.measures
        ]
        self.columns = list(dict.fromkeys(spec.column for spec in column_specs))
        self.lists = [spec for spec in column_specs if isinstance(spec, TopValues)]

    def with_leaders(self, aggregated_df: DataFrame) -> DataFrame:
        """Add ``_rank_key`` and append a copy of the top-ranked rows with their section number negated.

        Both union branches need the same columns, so Spark aggregates once and reuses the shuffle.
        """
        rank_measures = {spec.column: spec.by for spec in self.lists}
        if any(rank_measures[spec.column] != spec.by for spec in self.lists):
            raise ValueError(
                "All lists of one column must rank its values in the same way"
            )
        rank_exprs = [
            f"if(_section = {self._section(column)}, -{by}, NULL)"
            for column, by in rank_measures.items()
            if by
        ]
        aggregated_df = aggregated_df.withColumn(
            "_rank_key", F.expr(f"coalesce({', '.join([*rank_exprs, '0'])})")
        )
        limits = [spec.limit for spec in self.lists if spec.limit is not None]
        if not limits:
            return aggregated_df
        # Keep one more than the largest limit, since a null among the top values may be filtered out later.
        top_values_df = top_n_per_group(
            aggregated_df,
            [*self.by, "_section"],
            ["_rank_key", "label"],
            max(limits) + 1,
        )
        return aggregated_df.union(
            top_values_df.withColumn("_section", F.negative("_section"))
        )

    def answers(
        self, aggregated_df: DataFrame, outputs: Mapping[str, ProfileOutput]
    ) -> DataFrame:
        """Return one row per group with the requested outputs."""
        columns = [
            self._answer(name, output).alias(name) for name, output in outputs.items()
        ]
        return aggregated_df.groupBy(*self.by).agg(*columns)

    def _answer(self, name: str, output: ProfileOutput) -> Column:
        total = f"max({name}) FILTER (WHERE _section = 0)"
        if isinstance(output, Column):
            return F.expr(total)
        if isinstance(output, Count):
            return F.expr(f"coalesce({total}, 0)")
        section = self._section(output.column)
        if isinstance(output, CountDistinct):
            return F.expr(f"count(label) FILTER (WHERE _section = {section})")
        predicate = f"_section = {section if output.limit is None else -section}"
        if not output.with_null:
            predicate += " AND label IS NOT NULL"
        entries = f"sort_array(collect_list(struct(_rank_key, label, {ROW_COUNT_COLUMN})) FILTER (WHERE {predicate}))"
        return output.shown(
            F.expr(
                entries
                if output.limit is None
                else f"slice({entries}, 1, {output.limit})"
            )
        )

    def _section(self, column: str) -> int:
        return self.columns.index(column) + 1
