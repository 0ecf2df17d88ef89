"""Referential integrity checks for the warehouse, since Parquet can't enforce foreign keys."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.operators.unions import create_literal_df, union_all
from skilltide.warehouse.facts import FACTS, JOB_DETAILS, JOB_TECHNOLOGIES


class ForeignKey(NamedTuple):
    """A column in a child table that references a parent table."""

    child_table: str
    parent_table: str
    column: str


FOREIGN_KEYS = (
    *(
        ForeignKey(fact.table.name, parent.table.name, parent.id_column)
        for fact in FACTS
        for parent in fact.dimensions
    ),
    ForeignKey(JOB_TECHNOLOGIES.table.name, JOB_DETAILS.table.name, "id_job"),
)


def key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null keys, orphaned rows, and referenced and unreferenced parent rows for each foreign key.

    Each table is scanned once for all of its keys. Child and parent rows are counted per id in a single
    aggregation instead of one join per key, so heavily skewed ids add no extra cost.
    """
    key_values = union_all(
        _extract_key_values(table_name, df) for table_name, df in tables.items()
    )
    counts_by_id = key_values.groupBy("key_no", "id").agg(
        F.count_if("is_child").alias("children"),
        F.expr("count_if(NOT is_child) AS parents"),
    )
    totals = counts_by_id.groupBy("key_no").agg(
        F.sum("children").alias("child_rows"),
        F.expr("sum(children) FILTER (WHERE id IS NULL) AS null_keys"),
        F.expr(
            "sum(children) FILTER (WHERE id IS NOT NULL AND parents = 0) AS orphan_rows"
        ),
        F.expr("sum(parents) FILTER (WHERE children > 0) AS used_parents"),
        F.expr("sum(parents) FILTER (WHERE children = 0) AS unused_parents"),
    )
    key_rows = [
        {"key_no": key_no, **key._asdict()} for key_no, key in enumerate(FOREIGN_KEYS)
    ]
    keys_df = create_literal_df(
        totals.sparkSession,
        key_rows,
        "key_no int, child_table string, parent_table string",
    )
    return keys_df.join(F.broadcast(totals), "key_no", "left").drop("key_no").fillna(0)


def _extract_key_values(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot the table to (``key_no``, ``id``, ``is_child``) for each foreign key it is the child or parent of."""
    dtypes, stack_rows = dict(df.dtypes), []
    for key_no, key in enumerate(FOREIGN_KEYS):
        if table_name in (key.child_table, key.parent_table):
            id_expr = (
                f"unix_date({key.column})"
                if dtypes[key.column] == "date"
                else key.column
            )
            stack_rows.append(
                f"{key_no}, bigint({id_expr}), {table_name == key.child_table}"
            )
    return df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (key_no, id, is_child)"
    )
