from collections import defaultdict
from datetime import date
from statistics import median

import pytest
from quotemill.plans.training import train_and_register_models
from tests import by_hand
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_daily_rows,
    random_walk,
    read_input,
    read_stored_rows,
    write_tables,
)

MODEL_FAMILIES = {"MovingAverage": "ma", "SARIMAX": "sarima", "TreeBoost": "boosted"}


def test_stored_models_reproduce_logged_metrics(spark, data_dir, warehouse_dir):
    results = train_and_register_models(
        spark, data_dir, warehouse_dir=warehouse_dir
    ).collect()
    results_by_series = {row.series_id: row for row in results}
    prices_by_series = by_hand.read_series_prices(
        data_dir, "recent_quotes", at_least=45
    )
    existing_runs = read_input(data_dir, "model_runs")
    latest_started_at = max(run["started_at"] for run in existing_runs)
    runs = read_stored_rows(spark, warehouse_dir, "model_runs")
    new_runs = [run for run in runs if run["started_at"] > latest_started_at]
    artifacts = {
        row["run_id"]: row
        for row in read_stored_rows(spark, warehouse_dir, "model_artifacts")
    }
    assert results_by_series.keys() == prices_by_series.keys()
    assert len(new_runs) == len(runs) - len(existing_runs) == 3 * len(prices_by_series)
    for run in new_runs:
        prices, artifact = prices_by_series[run["series_id"]], artifacts[run["run_id"]]
        assert by_hand.is_complete(artifact)
        assert artifact["last_values"] == prices[:-14][-len(artifact["last_values"]) :]
        predictions = by_hand.forecast(artifact)
        if run["model"] == "TreeBoost":
            features = [
                by_hand.build_tree_features(prices, t)
                for t in range(len(prices) - 14, len(prices))
            ]
            predictions = [
                by_hand.sum_tree_predictions(artifact, row) for row in features
            ]
        expected_metrics = by_hand.rmse(predictions, prices[-14:]), by_hand.mae(
            predictions, prices[-14:]
        )
        result = results_by_series[run["series_id"]]
        prefix = MODEL_FAMILIES[run["model"]]
        assert (run["rmse"], run["mae"]) == pytest.approx(expected_metrics, abs=1e-6)
        assert (run["rmse"], run["mae"]) == (
            result[f"{prefix}_rmse"],
            result[f"{prefix}_mae"],
        )
        assert run["mae"] <= run["rmse"]
        assert result.train_rows == len(prices) - 14


def test_registers_best_model_when_rmse_is_within_threshold(
    spark, small_dir, warehouse_dir
):
    results = train_and_register_models(
        spark, small_dir, warehouse_dir=warehouse_dir
    ).collect()
    existing_versions = read_input(small_dir, "model_versions")
    latest_versions = defaultdict(int)
    for version in existing_versions:
        if version["model_name"] == "six_month_forecast":
            latest_versions[version["series_id"]] = max(
                latest_versions[version["series_id"]], version["model_version"]
            )
    expected = []
    for row in results:
        best_rmse, best_model = min(
            (row[f"{prefix}_rmse"], name) for name, prefix in MODEL_FAMILIES.items()
        )
        assert row.best_model == best_model
        assert row.new_version == (
            latest_versions[row.series_id] + 1 if best_rmse <= 500 else None
        )
        if row.new_version:
            expected.append((row.series_id, row.new_version, best_model, "Production"))
    versions = read_stored_rows(spark, warehouse_dir, "model_versions")
    models_by_run = {
        r["run_id"]: r["model"]
        for r in read_stored_rows(spark, warehouse_dir, "model_runs")
    }
    new_versions = [
        (v["series_id"], v["model_version"], models_by_run[v["run_id"]], v["stage"])
        for v in versions
        if v not in existing_versions
    ]
    assert_same_rows(new_versions, expected)
    assert (
        len(versions)
        == len(existing_versions) + len(expected)
        < len(existing_versions) + len(results)
    )
    nonzero_baseline_rows = [row for row in results if row.ma_rmse > 0]
    assert (
        median(row.sarima_rmse / row.ma_rmse for row in nonzero_baseline_rows) <= 1.25
    )
    assert median(row.boosted_rmse / row.ma_rmse for row in nonzero_baseline_rows) <= 1


def test_split_thresholds_never_equal_a_quotable_price(spark, tmp_path, warehouse_dir):
    even_prices = [2 * round(price) for price in random_walk(120)]
    data_dir = write_tables(tmp_path, recent_quotes=make_daily_rows(even_prices))
    train_and_register_models(spark, data_dir, warehouse_dir=warehouse_dir)
    artifacts = read_stored_rows(spark, warehouse_dir, "model_artifacts")
    (trees,) = [artifact["trees"] for artifact in artifacts if artifact["trees"]]
    scaled_thresholds = {
        7 * value for tree in trees for value in tree["thresholds"] if value > 0
    }
    assert scaled_thresholds and all(
        abs(value - round(value)) > 1e-6 for value in scaled_thresholds
    )


def test_rmse_tie_registers_moving_average_in_empty_registry(spark, tmp_path):
    data_dir = write_tables(tmp_path, recent_quotes=make_daily_rows([70.1] * 45))
    assert train_and_register_models(spark, data_dir).collect() == [
        (1, 31, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, "MovingAverage", 1)
    ]
