"""Star schema interface for reports, backed by a stored warehouse or derived from silver tables on the fly."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.lake import DataFolder, Lake
from skilltide.operators.joins import LookupTable, join_lookup
from skilltide.session import checkpoint, map_concurrently
from skilltide.warehouse.dimensions import (
    DATA_SOURCE,
    TECHNOLOGY,
    Dimension,
    with_technology_attributes,
)
from skilltide.warehouse.facts import FACTS, JOB_DETAILS, JOB_TECHNOLOGIES, Fact
from skilltide.warehouse.inputs import SilverInputs


class StarSchema(ABC):
    """Read access to dimension and fact tables.

    A dimension joined to a full fact table is computed and sized once, then reused as a ``LookupTable``.
    The fact is shuffled only if the dimension is large, in which case skewed join keys are split.
    """

    def __init__(self) -> None:
        self._lookups: dict[Dimension, LookupTable] = {}

    @abstractmethod
    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return the dimension members with their surrogate ids."""

    @abstractmethod
    def fact(
        self, fact: Fact, *dimensions: Dimension, months: Column | None = None
    ) -> DataFrame:
        """Return fact rows with the natural keys of at least the given ``dimensions``.

        ``months`` is an optional predicate that prunes stored partitions the caller's filters cannot match.
        """

    @abstractmethod
    def resolved(self, fact: Fact) -> DataFrame:
        """Return fact rows with both surrogate ids and natural keys. Keys missing from their dimension are null."""

    def described(self, fact_df: DataFrame, dimension: Dimension) -> DataFrame:
        """Join dimension attributes to fact rows on the natural key."""
        lookup = self._lookup(dimension)
        attributes = [
            name
            for name in lookup.table.columns
            if name not in (dimension.key, dimension.id_column)
        ]
        return lookup.attach(fact_df, dimension.key, *attributes)

    def named(self, totals: DataFrame, dimension: Dimension) -> DataFrame:
        """Join dimension attributes to per-key aggregates, which are too small to justify sizing the dimension."""
        return join_lookup(
            totals, self.dimension(dimension).drop(dimension.id_column), [dimension.key]
        )

    def with_ids(self, df: DataFrame, dimensions: Iterable[Dimension]) -> DataFrame:
        """Add each dimension's surrogate id, looked up by natural key. No rows are dropped or duplicated."""
        return self._translated(
            df,
            {
                d: (d.key, d.id_column)
                for d in dimensions
                if d.id_column not in df.columns
            },
        )

    def with_keys(self, df: DataFrame, dimensions: Iterable[Dimension]) -> DataFrame:
        """Add each dimension's natural key, looked up by surrogate id."""
        return self._translated(
            df, {d: (d.id_column, d.key) for d in dimensions if d.key not in df.columns}
        )

    def _translated(
        self, df: DataFrame, column_pairs: dict[Dimension, tuple[str, str]]
    ) -> DataFrame:
        map_concurrently(
            df.sparkSession, self._lookup, column_pairs.keys() - {DATA_SOURCE}
        )
        for dimension, (from_col, to_col) in column_pairs.items():
            if dimension is DATA_SOURCE:
                # The five sources fit in a map. A single-source fact has a constant join key,
                # which Spark would plan as a nested loop join.
                map_df = self.dimension(dimension).agg(
                    F.map_from_entries(F.collect_list(F.struct(from_col, to_col)))
                )
                df = df.withColumn(to_col, F.try_element_at(map_df.scalar(), from_col))
            else:
                df = self._lookup(dimension).attach(df, from_col, to_col)
        return df

    def _lookup(self, dimension: Dimension) -> LookupTable:
        if dimension not in self._lookups:
            self._lookups[dimension] = LookupTable(self._computed(dimension))
        return self._lookups[dimension]

    def _computed(self, dimension: Dimension) -> DataFrame:
        return self.dimension(dimension)


class StoredStarSchema(StarSchema):
    """Star schema persisted by a warehouse build. Its facts reference dimensions by surrogate id only."""

    def __init__(self, lake: Lake) -> None:
        super().__init__()
        self._lake = lake

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self._lake.read(dimension.table)

    def fact(
        self, fact: Fact, *dimensions: Dimension, months: Column | None = None
    ) -> DataFrame:
        df = self._lake.table(fact.table).read(months)
        if fact is JOB_TECHNOLOGIES:
            df = df.join(
                self._lake.read(JOB_DETAILS.table).select("id_job", "url"), "id_job"
            )
        return self.with_keys(df, dimensions)

    def resolved(self, fact: Fact) -> DataFrame:
        return self.fact(fact, *fact.dimensions)


class DerivedStarSchema(StarSchema):
    """Star schema derived from silver, equivalent to an initial build. Its facts retain their natural keys."""

    def __init__(self, silver: SilverInputs) -> None:
        super().__init__()
        self._silver = silver

    def dimension(self, dimension: Dimension) -> DataFrame:
        return dimension.identified(dimension.members(self._silver))

    def fact(
        self, fact: Fact, *dimensions: Dimension, months: Column | None = None
    ) -> DataFrame:
        return fact.rows(self._silver)

    def resolved(self, fact: Fact) -> DataFrame:
        df = self.with_ids(self.fact(fact), fact.dimensions)
        key_exprs = {
            d.key: f"if({d.id_column} IS NULL, NULL, {d.key}) AS {d.key}"
            for d in fact.dimensions
        }
        return df.selectExpr(*[key_exprs.get(column, column) for column in df.columns])

    def named(self, totals: DataFrame, dimension: Dimension) -> DataFrame:
        if dimension is TECHNOLOGY:
            return with_technology_attributes(totals, self._silver)
        return super().named(totals, dimension)

    def _computed(self, dimension: Dimension) -> DataFrame:
        return checkpoint(self.dimension(dimension))


def open_star_schema(
    data_folder: DataFolder, reused: Collection[str] = ()
) -> StarSchema:
    """Return the stored star schema if the folder is a lake with all fact tables; otherwise derive it from silver."""
    if data_folder.lake and all(
        data_folder.lake.table(fact.table).exists() for fact in FACTS
    ):
        return StoredStarSchema(data_folder.lake)
    return DerivedStarSchema(SilverInputs(data_folder, reused))
