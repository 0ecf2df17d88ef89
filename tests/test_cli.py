import json
from unittest import mock

import pytest

from skilltide import cli
from skilltide.registry import get_entry_points
from skilltide.repos.queries import repos_most_popular


@pytest.fixture(autouse=True)
def shared_session(spark):
    with mock.patch.object(cli, "build_session", return_value=spark):
        yield


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(get_entry_points())


def test_run_writes_report_as_json(small_dir, tmp_path):
    output = tmp_path / "report"
    assert (
        cli.main(
            [
                "run",
                "salary_by_country",
                small_dir,
                "limit=2",
                f"--output={output}",
                "--format=json",
            ]
        )
        == 0
    )
    rows = [
        json.loads(line)
        for file in output.glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert len(rows) == 2 and "most_common_job" in rows[0]


@pytest.mark.parametrize(
    "words",
    [
        ["nothing"],
        ["salary_summary", "colour=red"],
        ["salary_summary", "min_salary=abc"],
        ["run_log_stats", "limit=1"],
    ],
)
def test_invalid_arguments_return_exit_code_two(small_dir, words):
    assert cli.main(["run", words[0], small_dir, *words[1:]]) == 2
