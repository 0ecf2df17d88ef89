"""The silver tables and columns used to build the warehouse."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from skilltide.board.silver import BOARD_SILVER
from skilltide.lake import DataFolder
from skilltide.repos.silver import REPOS_SILVER
from skilltide.salaries.silver import SALARY_SILVER
from skilltide.session import checkpoint, map_concurrently
from skilltide.survey.silver import SURVEY_SILVER
from skilltide.trends.silver import TRENDS_SILVER

SOURCES = {
    "trends": (
        TRENDS_SILVER,
        "point_date keyword country_code search_frequency data_quality_score",
    ),
    "survey": (SURVEY_SILVER, "primary_role primary_language processed_at"),
    "salaries": (SALARY_SILVER, "point_date country_code"),
    "repos": (
        REPOS_SILVER,
        "technology stars_count forks_count popularity_score processed_at data_quality_score",
    ),
    "board": (
        BOARD_SILVER,
        """url job_title job_title_category company country_code primary_technology job_type processed_at
        data_quality_score""",
    ),
}


class SilverInputs:
    """Lazily loaded silver DataFrames for the five ``SOURCES``, keyed by source name.

    The ``reused`` sources feed several tables. Unless already stored in a lake, they are cleaned eagerly
    and checkpointed to the shared directory to avoid recomputing them for each table.
    """

    def __init__(self, data: DataFolder, reused: Collection[str] = ()) -> None:
        self.spark = data.spark
        self._data = data
        self._rows = dict(
            zip(reused, map_concurrently(self.spark, self._open_for_reuse, reused))
        )

    def __getitem__(self, source: str) -> DataFrame:
        if source not in self._rows:
            self._rows[source] = self._open(source)
        return self._rows[source]

    def _open(self, source: str) -> DataFrame:
        job, columns = SOURCES[source]
        return job.rows(self._data).selectExpr(*columns.split())

    def _open_for_reuse(self, source: str) -> DataFrame:
        return self._open(source) if self._data.lake else checkpoint(self._open(source))
