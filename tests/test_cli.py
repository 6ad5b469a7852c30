"""Check that the CLI exposes every job and its options."""

import pyarrow.parquet as pq
import pytest

from tastemill.catalog import all_jobs
from tastemill.cli import build_parser, main
from tests import datasets


def test_every_job_has_subcommand_with_help(capsys):
    parser = build_parser()
    for name in all_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_option_types_match_job_parameter_types():
    options = build_parser().parse_args(
        "als_select_and_test data --ranks 2 4 --regs 1 --output out".split()
    )
    assert (options.ranks, options.regs, options.k, options.output) == (
        [2, 4],
        [1.0],
        500,
        "out",
    )


def test_job_that_writes_results_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["als_fit_factors", "data"])
    assert "required: --output" in capsys.readouterr().err


def test_missing_column_exits_with_clear_error(spark, tmp_path):
    pq.write_table(
        datasets.to_arrow("plays_train", []).drop_columns("count"),
        tmp_path / "plays_train.parquet",
    )
    with pytest.raises(
        SystemExit, match="plays_train.parquet: column count is missing"
    ):
        main(["user_dictionary", str(tmp_path)])
