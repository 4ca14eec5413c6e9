"""Feature engineering jobs that prepare quotes for modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.execution import cached, run_concurrently
from quotemill.models import sarima
from quotemill.operators import features
from quotemill.operators.features import PREDICTORS, TEST, TRAIN
from quotemill.operators.quotes import (
    QUOTE_KEY,
    deduplicate_quotes,
    forward_fill_quotes,
)
from quotemill.plans.inputs import read_history_quotes, recent_quotes
from quotemill.policy import HORIZON, SEASON
from quotemill.sources.warehouse import Warehouse


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tree model features for each recent quote: two lags and a seven-quote rolling mean."""
    return features.build_tree_features(recent_quotes(spark, data_dir))


def lag_matrix(spark: SparkSession, data_dir: str, *, lags: int = 12) -> DataFrame:
    """Build a supervised dataset from the history: buy price `y` and the previous `lags` prices."""
    return features.build_lag_table(read_history_quotes(spark, data_dir), lags)


def holdout_split(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Assign the last `horizon` recent quotes of each series to 'test' and the rest to 'train'."""
    split_quotes = features.with_split(recent_quotes(spark, data_dir), horizon)
    return split_quotes.select(*QUOTE_KEY, "buy_price", "split_name", "step")


def build_training_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    horizon: int = HORIZON
) -> DataFrame:
    """Write and return training and test sets, scaled so that all series can share one model.

    `training_set` and `test_set` contain a `label` and a `features` vector, ready for MLlib.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    split_quotes = features.with_split(
        deduplicate_quotes(warehouse.read("recent_quotes")), horizon
    )
    training_table = warehouse.table("training_set")
    test_table = warehouse.table("test_set")
    with cached(features.build_scaled_examples(split_quotes)) as examples:
        assembled = features.assemble_features(examples)
        is_test = F.col("split_name") == TEST
        run_concurrently(
            spark,
            lambda: training_table.replace(assembled.filter(~is_test)),
            lambda: test_table.replace(assembled.filter(is_test)),
        )
    stored = training_table.read().withColumn("split_name", F.lit(TRAIN))
    stored = stored.unionByName(test_table.read().withColumn("split_name", F.lit(TEST)))
    return features.disassemble_features(stored).select(
        *QUOTE_KEY, "split_name", "price_scale", "label", *PREDICTORS
    )


def calendar_filled_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the history to every calendar day so that it aligns with daily forecasts."""
    return forward_fill_quotes(read_history_quotes(spark, data_dir))


def seasonal_autocorrelation(
    spark: SparkSession, data_dir: str, *, lags: int = 2 * SEASON
) -> DataFrame:
    """Compute autocorrelations after first and weekly differencing, to assess the SARIMA orders."""
    return sarima.autocorrelations(read_history_quotes(spark, data_dir), lags)
