from datetime import UTC, datetime, timedelta
from fractions import Fraction

import pytest

from tests.comparing import assert_results_equal, run_sql
from tests.statements import STATEMENTS
from tillstream import cli


def parse_command_line(line):
    return cli.build_parser().parse_args(line.split())


def test_option_types_are_inferred_from_job_parameters():
    options = parse_command_line(
        "expire_dead_letters --data-dir in --now 2024-05-01 --lifetime 3600"
    )
    assert (options.now, options.lifetime, options.work_dir) == (
        datetime(2024, 5, 1, tzinfo=UTC),
        timedelta(hours=1),
        None,
    )
    assert parse_command_line(
        "settle_pending --data-dir in --share 1/3"
    ).share == Fraction(1, 3)
    assert parse_command_line(
        "merchant_revenue_stream --data-dir in --end-of-input"
    ).end_of_input
    assert parse_command_line("load_payment_files --data-dir in --loads a b").loads == [
        "a",
        "b",
    ]


def test_help_lists_every_job_and_data_dir_is_required():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.get_jobs())
    with pytest.raises(SystemExit):
        parse_command_line("table_row_counts")


def test_job_writes_result_to_output_path(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_, **__: spark)
    cli.main(
        ["table_row_counts", "--data-dir", sample_dir, "--output", f"{tmp_path}/counts"]
    )
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/counts"),
        run_sql(sample_dir, STATEMENTS["table_row_counts"]),
    )
