"""Run log for a refresh: each job's status is recorded when it starts and again when it ends."""

import itertools
import logging
import threading
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.lake import RUN_EVENTS, Lake
from skilltide.operators.unions import create_literal_df

log = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
ERROR = "ERROR"
RUNNING = "RUNNING"
CANCELLED = "CANCELLED"


class Job(NamedTuple):
    """A refresh step, named ``layer/table``. ``run`` returns the number of rows inserted or updated."""

    name: str
    reads: str
    count_input: Callable[[], int]
    run: Callable[[], int]
    count_output: Callable[[], int]


@dataclass
class JobRun:
    """A single job execution. Fields map to the columns of the lake's run log."""

    log_id: int
    attempt_no: int
    script_name: str
    input_source: str
    output_destination: str
    start_datetime: datetime
    run_status: str = RUNNING
    end_datetime: datetime | None = None
    execution_time_seconds: float | None = None
    input_lines: int = 0
    output_lines: int | None = None
    written_lines: int | None = None
    error_message: str | None = None


class RunLog:
    """Runs the jobs of one attempt and records their status in the lake's run log. Thread-safe."""

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        self._table = lake.table(RUN_EVENTS)
        self._attempt_no = (
            self._table.read().agg(F.max("attempt_no")).first()[0] or 0
        ) + 1
        self._ids = itertools.count(time.time_ns() // 1_000)
        self._one_writer = threading.Lock()
        self.runs: list[JobRun] = []

    def attempt(self, job: Job) -> bool:
        """Run a job and return whether it succeeded. Job failures are logged, not raised.

        The job is marked RUNNING before it writes any data, and keeps that status if the process is killed.
        """
        run = self._begin(job)
        try:
            run.input_lines = job.count_input()
            self._store(run)
            run.written_lines = job.run()
            run.output_lines, run.run_status = job.count_output(), SUCCESS
        except Exception as error:
            log.exception("%s failed", job.name)
            run.run_status, run.error_message = (
                ERROR,
                f"{type(error).__name__}: {error}",
            )
        run.end_datetime = datetime.now(timezone.utc)
        run.execution_time_seconds = (
            run.end_datetime - run.start_datetime
        ).total_seconds()
        self._store(run)
        log.info(
            "%s: %s, %s rows in %.1f s",
            job.name,
            run.run_status,
            run.written_lines,
            run.execution_time_seconds,
        )
        return run.run_status == SUCCESS

    def cancel(self, job: Job) -> None:
        """Record a job as cancelled, without running it, because its upstream job failed."""
        run = self._begin(job)
        run.run_status = CANCELLED
        self._store(run)
        log.warning("%s: %s, since %s failed", job.name, CANCELLED, job.reads)

    def _begin(self, job: Job) -> JobRun:
        destination = f"{self._lake.path}/{job.name.partition('/')[0]}"
        run = JobRun(
            next(self._ids),
            self._attempt_no,
            job.name,
            job.reads,
            destination,
            datetime.now(timezone.utc),
        )
        self.runs.append(run)
        return run

    def _store(self, run: JobRun) -> None:
        row = {"created_at": run.start_datetime, **asdict(run)}
        draft = self._table.draft(
            create_literal_df(self._lake.spark, [row], RUN_EVENTS.schema)
        )
        with self._one_writer:
            self._table.add(draft)


def read_run_history(lake: Lake) -> DataFrame:
    """Return one row per attempt and job, with its status and its input and output row counts."""
    return lake.read_run_log().selectExpr(
        "attempt_no",
        "substring_index(script_name, '/', 1) AS layer",
        "substring_index(script_name, '/', -1) AS job_name",
        "run_status",
        "input_lines",
        "output_lines",
        "end_datetime IS NOT NULL AS has_ended",
        "error_message IS NOT NULL AS has_error",
    )


def get_unfinished_jobs(lake: Lake) -> set[str]:
    """Return the names of the jobs whose latest run failed, was cancelled or was interrupted."""
    latest = (
        lake.read_run_log()
        .groupBy("script_name")
        .agg(F.max_by("run_status", "attempt_no").alias("run_status"))
    )
    return {name for name, status in latest.collect() if status != SUCCESS}
