"""Test that streaming results match batch results regardless of file splits, ordering, duplicates or restarts."""

import os
import random
import time
from pathlib import Path

import pytest

from skilltide.lake import DataFolder
from skilltide.streaming.jobs import TRENDS_STREAM
from skilltide.streaming.queries import (
    board_stream_daily_jobs,
    remote_stream_ingest,
    trends_stream_upsert,
)
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import (
    add_parquet_file,
    assert_matches_reference_sql,
    create_input_folder,
    read_rows,
    stopped_at_commit,
)

STREAMS = {
    "trend_points": trends_stream_upsert,
    "api_responses": remote_stream_ingest,
    "board_postings": board_stream_daily_jobs,
}


@pytest.mark.parametrize("source", STREAMS)
def test_interrupted_stream_resumes_and_processes_late_files(
    spark, source, small_dir, tmp_path, lake
):
    rows = read_rows(small_dir, source) + EDGE_CASE_ROWS[source]
    random.Random(8).shuffle(rows)
    query = STREAMS[source]
    input_dir = create_input_folder(
        tmp_path / "input", small_dir, **{source: rows[0::3]}
    )
    add_parquet_file(input_dir, source, rows[1::3])
    with stopped_at_commit(2):
        query(spark, input_dir, lake.path, files_per_batch=1)
    add_parquet_file(input_dir, source, rows[2::3] + rows[:50])
    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        Path(input_dir, f"{source}.parquet", "part-2.parquet"),
        (one_year_ago, one_year_ago),
    )
    add_parquet_file(input_dir, source, [])
    assert_matches_reference_sql(
        query(spark, input_dir, lake.path, files_per_batch=1), input_dir, query.__name__
    )


def test_running_stream_processes_new_files(spark, small_dir, tmp_path, lake):
    input_dir = create_input_folder(tmp_path / "input", small_dir)
    stream = TRENDS_STREAM.start(
        DataFolder(spark, input_dir), lake, every="200 milliseconds"
    )
    try:
        add_parquet_file(input_dir, "trend_points", EDGE_CASE_ROWS["trend_points"])
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert_matches_reference_sql(
        lake.read(TRENDS_STREAM.table), input_dir, "trends_stream_upsert"
    )


def test_single_file_source_is_streamed_and_not_reprocessed(spark, small_dir, lake):
    first_run_df = trends_stream_upsert(spark, small_dir, lake.path)
    assert_matches_reference_sql(first_run_df, small_dir, "trends_stream_upsert")
    assert set(trends_stream_upsert(spark, small_dir, lake.path).inputFiles()) == set(
        first_run_df.inputFiles()
    )
