"""Parse stored API responses whose payload is a JSON object containing an array of items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.evaluation import with_pushdown_barrier
from skilltide.functions.json_text import parse_whole

HTTP_OK = 200


def with_item_list(responses_df: DataFrame, list_key: str) -> DataFrame:
    """Replace ``payload`` with ``item_list``, an array of the items under ``list_key`` as JSON strings.

    ``item_list`` is null if the response has a non-200 status, contains invalid JSON or lacks that array.
    """
    items = parse_whole("payload", f"struct<{list_key}:array<string>>")[list_key]
    return responses_df.withColumn(
        "item_list", F.when(F.col("http_status") == HTTP_OK, items)
    ).drop("payload")


def explode_items(responses_df: DataFrame, item_schema: str) -> DataFrame:
    """Explode ``item_list`` into ``item`` and a 1-based ``item_no``, keeping items with an integer ``id``.

    Items are parsed individually, so a malformed item doesn't affect the others.
    """
    # With a plain posexplode, Spark would infer a non-empty filter that parses each payload again.
    items_df = responses_df.selectExpr(
        "*", "posexplode_outer(item_list) AS (item_no, item_text)"
    ).drop("item_list")
    item = with_pushdown_barrier(F.from_json("item_text", f"id bigint, {item_schema}"))
    return (
        items_df.withColumns({"item": item, "item_no": F.expr("item_no + 1")})
        .filter("item.id IS NOT NULL")
        .drop("item_text")
    )
