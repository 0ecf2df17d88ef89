"""Test the operator CLI in a subprocess whose executors can't import the package."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

import skilltide

CLI_BOOTSTRAP_CODE = "import sys; sys.path.insert(0, sys.argv.pop(1)); from skilltide.llm.__main__ import main; main()"


def test_cli_writes_all_result_rows(small_dir, tmp_path):
    package_root = Path(skilltide.__file__).parent.parent
    args = [
        package_root,
        "--master=local[2]",
        "page_texts",
        small_dir,
        tmp_path / "texts",
    ]
    env = os.environ | {"PYTHONPATH": ""}
    subprocess.run(
        [sys.executable, "-c", CLI_BOOTSTRAP_CODE, *args],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=300,
    )
    assert (
        pq.read_table(tmp_path / "texts").num_rows
        == pq.read_table(f"{small_dir}/pages.parquet").num_rows
    )
