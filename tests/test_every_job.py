"""Tests for behaviour common to all jobs: handling empty tables and running from the CLI."""

import pytest

from airledger import cli
from tests.compare import assert_same, run_sql
from tests.statements import JOBS, SQL


def test_help_lists_every_job():
    assert all(job in cli.build_parser().format_help() for job in JOBS)


def test_cli_runs_streaming_job(spark, odd_dir, tmp_path, target):
    output = str(tmp_path / "result")
    cli.main(
        [
            "log_file_routing",
            odd_dir,
            "--target",
            target,
            "--files-per-batch",
            "1",
            "--output",
            output,
        ]
    )
    assert_same(spark.read.parquet(output), run_sql(SQL["log_file_routing"], odd_dir))


def test_cli_exposes_job_parameters_as_options(spark, odd_dir, capsys):
    cli.main(
        [
            "log_errors_in_period",
            odd_dir,
            "--since",
            "2025-01-01",
            "--until",
            "2026-01-01",
        ]
    )
    stdout = capsys.readouterr().out
    assert "just too late" in stdout and "first second" not in stdout


def test_cli_parses_boolean_and_float_options():
    parse = cli.build_parser().parse_args
    options = parse(
        ["ae31_compile", "in", "--target", "out", "--incremental", "--no-distinct"]
    )
    assert (options.incremental, options.distinct) == (True, False)
    assert (
        parse(
            ["black_carbon_sources", "in", "--biomass-exponent", "1.8"]
        ).biomass_exponent
        == 1.8
    )
