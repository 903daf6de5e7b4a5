"""Tests for the command-line interface."""

import datetime as dt

from ledgermill import cli
from tests.support import assert_same_rows, run_sql_definition, read_report


def test_every_job_has_a_subcommand_with_typed_options():
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in cli.JOBS)
    args = parser.parse_args(
        [
            "point_in_time_revenue",
            "data",
            "--first-month",
            "2024-01-01",
            "--n-months",
            "3",
        ]
    )
    assert (args.data_dir, args.first_month, args.n_months) == (
        "data",
        dt.date(2024, 1, 1),
        3,
    )


def test_job_writes_outputs_and_saves_result(
    spark, awkward_dir, tmp_path, out_dir, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    input_paths = [
        f"{awkward_dir}/{name}.parquet" for name in ("raw_facts", "failure_log")
    ]
    cli.main(["audit_store", *input_paths, out_dir, "--save", f"{tmp_path}/result"])
    expected = run_sql_definition("audit_coverage", awkward_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected)
    assert read_report(out_dir)["incomplete"] == expected.num_rows
    assert "last_reason" in capsys.readouterr().out
