"""Global row numbering and pagination for totally ordered results of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.operators.ranking import SortOrder, rank_top_n
from skilltide.session import checkpoint

PAGE_SIZE = 100
# Maximum number of rows per partition that a top-N query may send to a single task.
MAX_TOP_N_ROWS = 1_000


def with_list_position(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort the rows and add a 1-based ``list_position`` without moving them to a single partition.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row count of
    the preceding partitions. The first checkpoint avoids recomputing the input after the range bounds
    are sampled. The second fixes those bounds, so counts and rows stay consistent across task retries.
    """
    sorted_df = checkpoint(
        checkpoint(df)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per shuffle partition, which bounds the size of both the window and the broadcast.
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    last_position = F.sum("size").over(Window.orderBy("_range"))
    offsets = partition_stats.select(
        "_range", (last_position - F.col("last_serial")).alias("_shift")
    )
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        F.expr("_serial + _shift AS list_position"), *df.columns
    )


def paginate(df: DataFrame, order: SortOrder, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add ``list_position`` and the corresponding ``page_no`` to every row."""
    _require_positive(page_size=page_size)
    return with_list_position(df, order).withColumn(
        "page_no", F.ceil(F.col("list_position") / page_size)
    )


def get_page(
    df: DataFrame, order: SortOrder, page: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page, with ``list_position`` as the first column and ``total_matches`` as the last.

    Early pages need only the top rows of each partition; later pages require a full sort.
    """
    _require_positive(page=page, page_size=page_size)
    last_position = page * page_size
    if last_position <= MAX_TOP_N_ROWS:
        ranked_df = rank_top_n(df, order, last_position, rank_as="list_position")
    else:
        ranked_df = with_list_position(df, order)
    position = F.col("list_position")
    return ranked_df.filter(
        position.between(last_position - page_size + 1, last_position)
    ).withColumns(
        {
            "list_position": position.cast("bigint"),
            "total_matches": df.agg(F.count("*")).scalar(),
        }
    )


def _require_positive(**values: int) -> None:
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")
