"""Trimming, case normalization and list splitting with full Unicode whitespace support."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Characters with the Unicode White_Space property. Equivalent to (?U)\s in a Java regex.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes plain spaces only.

    For a column name, values with visible ASCII at both ends (the common case) skip the much slower
    trim. Column expressions don't use this fast path because the check would re-evaluate them.
    """
    if isinstance(text, Column):
        return F.btrim(text, F.lit(WHITE_SPACE))
    edge_bytes = [f"substr(binary({text}), {position}, 1)" for position in (1, -1)]
    has_visible_edges = " AND ".join(
        f"{byte} > X'20' AND {byte} < X'7F'" for byte in edge_bytes
    )
    return F.expr(f"if({has_visible_edges}, {text}, btrim({text}, '{WHITE_SPACE}'))")


def folded(text: Column | str) -> Column:
    """Trim and lowercase text to normalize names for comparison."""
    return F.lower(trimmed(text))


def has_text(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return F.rlike(text, F.lit(r"(?U)\S"))


def null_as_unknown(text: Column | str) -> Column:
    """Replace nulls with the placeholder ``unknown``."""
    return F.coalesce(text, F.lit(UNKNOWN))


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def split_list_items(text: Column | str, separator: str) -> Column:
    """Split text on a single-character separator into trimmed, non-empty items, keeping duplicates."""
    escaped_sep = re.escape(separator)
    return F.regexp_extract_all(
        text,
        F.lit(rf"(?U)[^{escaped_sep}\s](?:[^{escaped_sep}]*[^{escaped_sep}\s])?"),
        0,
    )


def digest(df: DataFrame) -> Column:
    """Return a SHA-256 row hash over all columns, as 64 hexadecimal digits."""
    timestamp_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    return F.sha2(
        F.to_json(
            F.struct(*df.columns), {"ignoreNullFields": "false", **timestamp_options}
        ),
        256,
    )
