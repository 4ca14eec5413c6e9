from datetime import date

import pyarrow.parquet as pq
import pytest

from quotemill import cli
from tests.support import make_daily_rows, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda: spark)


def test_options_are_parsed_using_job_parameter_types():
    parse_args = cli.build_parser().parse_args
    args = parse_args(["refresh_recent_quotes", "in", "--as-of", "2024-08-31"])
    assert (args.as_of, args.months, args.warehouse_dir) == (date(2024, 8, 31), 6, None)
    assert parse_args(
        ["rollback_production_model", "in", "--series-ids", "4", "5"]
    ).series_ids == [4, 5]


def test_result_is_written_to_output_path_or_printed(tmp_path, capsys):
    data_dir = write_tables(tmp_path / "in", quote_history=make_daily_rows([1, 2, 3]))
    cli.main(["lag_matrix", data_dir, "--lags", "2", "--output", str(tmp_path / "out")])
    assert pq.read_table(tmp_path / "out").to_pylist() == [
        dict(series_id=1, quote_date=date(2024, 1, 3), y=3.0, lag_1=2.0, lag_2=1.0)
    ]
    cli.main(["dashboard_history_summary", data_dir])
    assert "2024-01-03" in capsys.readouterr().out
