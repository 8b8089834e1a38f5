"""Tests for running jobs from the command line."""

import pandas as pd
import pytest

from cohortloom import __main__ as command_line
from cohortloom.jobs import JOBS


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("x=3", 3),
        ("x=false", False),
        ("x=csv", "csv"),
        ("x=2020-01-01", "2020-01-01"),
        ("x=[]", []),
    ],
)
def test_options_are_parsed_as_json_with_string_fallback(text, value):
    assert command_line.parse_option(text) == ("x", value)


def test_job_runs_with_options_and_writes_result(
    spark, small_data, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    path_args = ["--source", str(small_data), "--output", str(tmp_path)]
    command_line.main(["onset_by_year", *path_args, "--set", "horizon_years=0"])
    onsets = pd.read_parquet(tmp_path / "results/onset_by_year")
    assert onsets["n_later"].sum() > 0 and onsets["n_within_five_years"].sum() == 0
    assert "onset_year" in capsys.readouterr().out
