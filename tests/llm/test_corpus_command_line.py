"""Tests for the corpus command-line interface."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from cohortloom.llm import __main__ as command_line
from tests.llm.corpora import stored_rows


@pytest.fixture
def run(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    return lambda job: command_line.main(
        [job, "--source", str(small_data), "--output", str(tmp_path)]
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in command_line.JOBS)


def test_job_writes_result_and_files_and_refuses_to_overwrite(
    run, small_data, tmp_path
):
    run("archived_pages")
    with pytest.raises(AnalysisException, match="already exists"):
        run("page_texts")
    assert len(pq.read_table(tmp_path / "result")["record_type"]) == len(
        stored_rows(small_data, "pages")
    )
    assert list((tmp_path / "files").glob("*.warc.gz"))
