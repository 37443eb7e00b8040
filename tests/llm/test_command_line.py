import runpy

import pytest


@pytest.mark.parametrize(
    ("job", "flag"),
    [
        ("manifest_report", "--published-root"),
        ("manifest_report", "--out-dir"),
        ("token_report", "--tokenizer"),
    ],
)
def test_help_lists_job_options(monkeypatch, capsys, job, flag):
    monkeypatch.setattr("sys.argv", ["panelcast.llm", job, "--help"])
    with pytest.raises(SystemExit):
        runpy.run_module("panelcast.llm", run_name="__main__")
    assert flag in capsys.readouterr().out
