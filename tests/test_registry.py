from datetime import datetime

import pytest

from quotemill.plans import registry
from quotemill.sources.warehouse import read_table
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    crash_before_publish,
    write_tables,
)

CREATED_AT = datetime(2024, 1, 7, 9)
SERVED = "price_forecast"
TRAINED = "six_month_forecast"


def run(run_id: str, series_id: int, rmse: float, experiment: str = TRAINED) -> tuple:
    return (
        run_id,
        series_id,
        1,
        experiment,
        "SARIMAX",
        "FINISHED",
        CREATED_AT,
        rmse,
        rmse,
    )


def with_created_at(versions: list[tuple]) -> list[tuple]:
    return [(*version, CREATED_AT) for version in versions]


def read_versions(spark, warehouse_dir: str) -> list[tuple]:
    return collect_sorted_rows(
        read_table(spark, warehouse_dir, "model_versions").drop("created_at")
    )


def test_rollback_changes_only_selected_series(spark, tmp_path, warehouse_dir):
    run_stages = [
        ("a", "Archived"),
        ("b", "Production"),
        ("c", "Archived"),
        ("c", "Production"),
    ]
    versions = [
        (series_id, model_name, version_number, *run_stage)
        for series_id in (1, 2)
        for model_name in (SERVED, TRAINED)
        for version_number, run_stage in enumerate(run_stages, start=1)
    ]
    data_dir = write_tables(tmp_path, model_versions=with_created_at(versions))
    rollback_df = registry.rollback_production_model(
        spark, data_dir, warehouse_dir=warehouse_dir, series_ids=[1]
    )
    assert collect_sorted_rows(rollback_df) == [(1, 4, 1, "a", 2)]
    updated_versions = read_versions(spark, warehouse_dir)
    assert [version[-1] for version in updated_versions[:4]] == ["Production"] + [
        "Archived"
    ] * 3
    assert updated_versions[4:] == versions[4:]
