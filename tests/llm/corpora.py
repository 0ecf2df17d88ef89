"""Small synthetic corpora for tests."""

import random

SCHEMA = "doc_id long, text string"

# Null and blank texts, a duplicate row, an id with conflicting texts, and a null id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "same row twice"),
    (4, "same row twice"),
    (5, "a lesser text"),
    (5, "the greater text"),
    (None, "nobody's text"),
]
EDGE_CASE_TEXTS = {
    1: None,
    2: "",
    3: " \t\n",
    4: "same row twice",
    5: "the greater text",
}


def documents(spark, rows, **extra_columns):
    """Build a DataFrame from (doc_id, text) rows or an id-to-text mapping, with constant ``extra_columns``."""
    rows = list(rows.items()) if isinstance(rows, dict) else rows
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), SCHEMA
    ).checkpoint()
    return df.selectExpr(
        "*", *(f"{value!r} AS `{name}`" for name, value in extra_columns.items())
    )


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def edited(rng: random.Random, items: list, num_edits: int, make_item) -> list:
    """Return a copy with ``num_edits`` random insertions, deletions or substitutions of items from ``make_item``."""
    items = list(items)
    for _ in range(num_edits):
        index, (removed, added) = rng.randrange(len(items) + 1), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        items[index : index + removed] = [make_item()] * added
    return items


def edit_distance(pattern, text, anywhere: bool = False) -> int:
    """Return the Levenshtein distance to ``text`` or, if ``anywhere`` is set, to its best-matching substring."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for a in pattern:
        prev_row, row = row, [row[0] + 1]
        for column, b in enumerate(text):
            row.append(
                min(row[-1] + 1, prev_row[column + 1] + 1, prev_row[column] + (a != b))
            )
    return min(row) if anywhere else row[-1]


def index_by_doc_id(df, *columns):
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
