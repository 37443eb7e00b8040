"""Test the CLI and the README."""

import re
from pathlib import Path

import pytest

from panelcast import cli
from panelcast.jobs import JOBS


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_missing_input_logs_error_and_exits_nonzero(spark, tmp_path, caplog):
    assert cli.main(["run_end_to_end", str(tmp_path)]) == 1
    assert "load stage" in caplog.text and "readings.parquet" in caplog.text


def test_readme_lists_every_job_and_example_runs(spark, tiny_dir, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
    exec(re.search("```python(.*?)```", readme, re.DOTALL)[1], {"data_dir": tiny_dir})
    assert "target_date" in capsys.readouterr().out
