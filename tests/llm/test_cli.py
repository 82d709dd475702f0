"""Tests for the corpus job CLI."""

import pytest

import corpus_pipeline
from neighborframe.llm.cli import main
from neighborframe.llm.jobs import JOBS
from neighborframe.sources.tables import read_table


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_prints_parquet_path_and_writes_job_artifacts(spark, data_dir, output, capsys):
    assert main(["archived_captures", data_dir, "--output", output.path]) == 0
    output_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert output_df.count() == read_table(spark, data_dir, "pages").count()
    assert (output / "archives").versions()


def test_pipeline_rejects_output_folder_from_different_input(data_dir, output, capsys):
    output.claim(tables="elsewhere")
    assert main(["run", data_dir, "--output", output.path], [corpus_pipeline.run]) == 1
    assert "holds results for" in capsys.readouterr().err
