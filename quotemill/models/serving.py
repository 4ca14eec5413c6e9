"""Generate forecasts from the registry's serving models."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.arrays import tail
from quotemill.functions.numbers import is_finite
from quotemill.models import moving_average, sarima, trees
from quotemill.models.series import forecast_rows, is_trainable
from quotemill.operators.features import PREDICTORS
from quotemill.operators.joins import join_lookup, bloom_filter_by_keys
from quotemill.operators.quotes import has_finite_prices
from quotemill.operators.runs import latest_runs
from quotemill.policy import (
    FINISHED,
    MOVING_AVERAGE,
    SARIMA,
    SEASON,
    TREE_BOOST,
    TREE_DEPTH,
)


def is_complete() -> Column:
    """Check that an artifact has all the values its model family needs to forecast."""

    def is_valid_array(values: Column, expected_size: int) -> Column:
        return (F.size(values) == expected_size) & F.forall(values, is_finite)

    def is_valid_tree(tree: Column) -> Column:
        split_count = 2**TREE_DEPTH - 1
        has_valid_features = F.forall(
            tree["features"], lambda index: index.between(0, len(PREDICTORS) - 1)
        )
        has_valid_values = is_valid_array(
            tree["thresholds"], split_count
        ) & is_valid_array(tree["leaves"], split_count + 1)
        return (
            (F.size(tree["features"]) == split_count)
            & has_valid_features
            & has_valid_values
        )

    model = F.col("model")
    values = F.col("last_values")
    sarima_checks = [
        is_valid_array(values, sarima.STATE_VALUES),
        is_valid_array(F.col("last_errors"), sarima.STATE_ERRORS),
        *[is_finite(f"coefficients.{name}") for name in sarima.COEFFICIENTS],
    ]
    tree_checks = [
        is_valid_array(values, SEASON),
        is_finite("base_score"),
        F.size("trees") > 0,
        F.forall("trees", is_valid_tree),
    ]
    return (
        F.when(
            model == MOVING_AVERAGE, (F.size(values) > 0) & F.forall(values, is_finite)
        )
        .when(model == SARIMA, reduce(and_, sarima_checks))
        .when(model == TREE_BOOST, reduce(and_, tree_checks))
        .eqNullSafe(True)
    )


def get_served_models(
    serving: DataFrame, artifacts: DataFrame, family: str
) -> DataFrame:
    """Return the complete artifacts of one model family, joined to the series they serve."""
    valid_artifacts = (
        _prefilter_served_artifacts(artifacts, serving)
        .filter(F.col("model") == family)
        .filter(is_complete())
    )
    return serving.select("series_id", "run_id").join(valid_artifacts, "run_id")


def filter_served_rows(
    df: DataFrame, serving: DataFrame, artifacts: DataFrame, family: str
) -> DataFrame:
    """Filter to the series served by `family` and add each model's `trained_through`.

    This avoids reading the large artifact columns and cleaning unrelated series.
    """
    training_cutoffs = artifacts.filter(F.col("model") == family).select(
        "run_id", "trained_through"
    )
    series = serving.join(training_cutoffs, "run_id").select(
        "series_id", "trained_through"
    )
    return join_lookup(df, series, ["series_id"])


def predict(
    quotes: DataFrame,
    serving: DataFrame,
    artifacts: DataFrame,
    runs: DataFrame,
    horizon: int,
) -> DataFrame:
    """Return `forecasts` for each quoted or served series, or the `reason` it was skipped."""
    last_dates = (
        quotes.filter(has_finite_prices())
        .groupBy("series_id")
        .agg(F.max("quote_date").alias("last_date"))
    )
    run_statuses = latest_runs(runs).select("series_id", "status")
    model = F.col("model")
    reason = (
        F.when(F.col("last_date").isNull(), "no_quotes")
        .when(F.col("status").isNull(), "never_trained")
        .when(F.col("status") != FINISHED, "training_unfinished")
        .when(F.col("run_id").isNull(), "none_serving")
        .when(model.isNull(), "no_artifact")
        .when(F.col("forecasts").isNull(), "incomplete_artifact")
    )
    forecasts = (
        F.when(~is_complete(), None)
        .when(model == SARIMA, sarima.forecasts(horizon))
        .when(model == TREE_BOOST, trees.forecasts(horizon))
        .otherwise(moving_average.forecasts(F.col("last_values"), horizon))
    )
    # Score artifacts before joining, so the joins shuffle forecasts rather than trees.
    scored = _prefilter_served_artifacts(artifacts, serving).select(
        "run_id", model, forecasts.alias("forecasts")
    )
    return (
        serving.select("series_id", "run_id")
        .join(scored, "run_id", "left")
        .join(last_dates, "series_id", "full")
        .join(run_statuses, "series_id", "left")
        .withColumn("reason", reason)
    )


def update_seasonal_state(models: DataFrame, series: DataFrame) -> DataFrame:
    """Update the state of stored SARIMA models with new `prices`, keeping their coefficients."""
    return (
        models.join(series, "series_id")
        .withColumn("state", sarima.advanced(F.col("prices")))
        .select(
            "series_id",
            "run_id",
            F.element_at("dates", -1).alias("trained_through"),
            "state.*",
            "coefficients",
            F.size("prices").alias("new_quotes"),
        )
    )


def with_serving_family(
    series: DataFrame, serving: DataFrame, runs: DataFrame
) -> DataFrame:
    """Add `model`: the family that serves the series if it can be fitted, else the baseline."""
    families = serving.join(runs.select("run_id", "model"), "run_id").select(
        "series_id", "model"
    )
    model = F.col("model")
    can_fit = is_trainable() & model.isin(SARIMA, TREE_BOOST)
    return series.join(families, "series_id", "left").withColumn(
        "model", F.when(can_fit, model).otherwise(MOVING_AVERAGE)
    )


def refit(series: DataFrame, spike_threshold: float, bin_count: int) -> DataFrame:
    """Refit each series' `model` family on its full history and forecast from its last date."""

    def filter_by_family(family: str) -> DataFrame:
        return series.filter(F.col("model") == family)

    tree_forecasts = trees.with_recursive_forecasts(
        filter_by_family(TREE_BOOST), "prices", bin_count
    )
    fits = [
        (
            filter_by_family(MOVING_AVERAGE),
            moving_average.forecasts(tail(F.col("prices"), SEASON)),
        ),
        (
            sarima.with_model(filter_by_family(SARIMA), "prices", spike_threshold),
            sarima.forecasts(),
        ),
        (tree_forecasts, F.col("tree_forecasts")),
    ]
    last_date = F.element_at("dates", -1)
    forecast_dfs = [
        forecast_rows(fitted, last_date, values, "model") for fitted, values in fits
    ]
    return reduce(DataFrame.unionByName, forecast_dfs)


def _prefilter_served_artifacts(artifacts: DataFrame, serving: DataFrame) -> DataFrame:
    """Drop unserved artifacts at scan time with a Bloom filter. False positives may remain."""
    return bloom_filter_by_keys(artifacts.drop("series_id"), serving, ["run_id"])
