"""Batch and streaming Parquet readers with explicit schemas.

All files under a table's directory are read recursively, regardless of layout. A Hive-style
``column=value`` directory in the path supplies that column for files that don't contain it.
"""

import logging
import re
from collections.abc import Collection, Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from skilltide.sources.files import Folder

log = logging.getLogger(__name__)

SKIP_UNREADABLE_OPTIONS = {"ignoreCorruptFiles": True, "ignoreMissingFiles": True}
# By default a stream ignores files over a week older than the newest, such as a backfill moved into place.
UNLIMITED_FILE_AGE = "1000000d"
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .selectExpr(f"inline(CAST(NULL AS array<struct<{schema}>>))")
        .limit(0)
    )


def read_parquet(
    spark: SparkSession,
    folder: Folder,
    name: str,
    schema: str,
    skip_unreadable: bool = False,
    only_files: Sequence[str] = (),
) -> DataFrame:
    """Read a Parquet file or directory, optionally restricted to ``only_files``.

    With ``skip_unreadable``, corrupt and missing files are skipped, and a nonexistent input is treated as
    empty. Otherwise each of these raises an error.
    """
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    if skip_unreadable:
        if not folder.exists(name):
            log.warning("%s/%s doesn't exist and is read as empty", folder.path, name)
            return empty_table(spark, schema)
        reader = reader.options(**SKIP_UNREADABLE_OPTIONS)
    df = reader.parquet(
        *(map(_escape_glob, only_files) if only_files else [f"{folder.path}/{name}"])
    )
    # Only derive columns that appear in a path, to preserve predicate pushdown on the others.
    partition_columns = {
        column for path in df.inputFiles() for column in re.findall(r"/(\w+)=", path)
    }
    return _with_partition_columns(df, name, partition_columns)


def stream_parquet(
    spark: SparkSession, folder: Folder, name: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read a Parquet file or directory as a stream that picks up new files regardless of their age."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNLIMITED_FILE_AGE,
        recursiveFileLookup=True,
    )
    # The file stream source requires a directory or glob, so wrap a single file name in a glob.
    pattern = f"{{{name}}}" if folder.is_file(name) else name
    df = reader.parquet(f"{folder.path}/{pattern}")
    return _with_partition_columns(df, name, df.columns)


def find_empty_or_unreadable_files(
    spark: SparkSession, uris: Sequence[str]
) -> list[str]:
    """Return the URIs of the files that are empty or unreadable. Only Parquet footers are read."""
    if not uris:
        return []
    reader = spark.read.schema("nothing int").options(**SKIP_UNREADABLE_OPTIONS)
    paths_df = (
        reader.parquet(*(_escape_glob(unquote(uri)) for uri in uris))
        .select("_metadata.file_path")
        .distinct()
    )
    non_empty_paths = {urlsplit(uri).path for (uri,) in paths_df.collect()}
    return [uri for uri in uris if urlsplit(uri).path not in non_empty_paths]


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _with_partition_columns(
    df: DataFrame, table_name: str, columns: Collection[str]
) -> DataFrame:
    def percent_decode(text: Column) -> Column:
        return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    def extract_partition_value(column: str) -> Column:
        # Decode twice: the path is URI-encoded, and the directory name may already have been escaped.
        relative_path = percent_decode(
            F.substring_index("_metadata.file_path", f"/{table_name}", -1)
        )
        value = F.regexp_substr(
            relative_path,
            F.lit(f"(?<=/{column}=)(?!{HIVE_DEFAULT_PARTITION}/)[^/]+(?=/)"),
        )
        return F.coalesce(percent_decode(value), value)

    partition_exprs = {
        field.name: F.coalesce(
            field.name, extract_partition_value(field.name).try_cast(field.dataType)
        )
        for field in df.schema
        if field.name in columns and isinstance(field.dataType, AtomicType)
    }
    return df.withColumns(partition_exprs) if partition_exprs else df
