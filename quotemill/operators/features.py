"""Feature engineering and time-based train/test splits. Offsets count quotes, not calendar days."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.quotes import QUOTE_KEY, series_date_window, full_series_window
from quotemill.policy import HORIZON, MIN_QUOTES, SEASON

TRAIN = "train"
TEST = "test"

# Tree model features. HOLDOUT_INPUTS depend on the current quote's price; PREDICTORS do not.
HOLDOUT_INPUTS = ["lag1", "lag7", "rolling_mean7"]
PREDICTORS = ["lag1", "lag7", "prior_mean7"]


def lagged_price(offset: int) -> Column:
    """Return the buy price `offset` quotes earlier."""
    return F.lag("buy_price", offset).over(series_date_window())


def rolling_mean(window_size: int) -> Column:
    """Return the mean buy price of up to `window_size` quotes ending with the current one."""
    return F.avg("buy_price").over(series_date_window().rowsBetween(1 - window_size, 0))


def prior_mean(window_size: int) -> Column:
    """Return the mean buy price of up to `window_size` quotes before the current one."""
    return F.avg("buy_price").over(series_date_window().rowsBetween(-window_size, -1))


def with_positions(quotes: DataFrame) -> DataFrame:
    """Add the counts of `earlier` and `later` quotes in the series, using a single sort."""
    row_number = F.row_number().over(series_date_window())
    return quotes.withColumns(
        {
            "earlier": row_number - 1,
            "later": F.count("*").over(full_series_window()) - row_number,
        }
    )


def build_tree_features(quotes: DataFrame) -> DataFrame:
    """Build two lag features and the rolling mean, dropping quotes without enough history."""
    return quotes.select(
        *QUOTE_KEY,
        "buy_price",
        lagged_price(1).alias("lag1"),
        lagged_price(SEASON).alias("lag7"),
        rolling_mean(SEASON).alias("rolling_mean7"),
    ).dropna(subset="lag7")


def build_lag_table(quotes: DataFrame, lags: int) -> DataFrame:
    """Return the buy price `y` with `lags` lag columns, dropping quotes without enough history."""
    lag_columns = [
        lagged_price(offset).alias(f"lag_{offset}") for offset in range(1, lags + 1)
    ]
    lag_table = quotes.select(*QUOTE_KEY, F.col("buy_price").alias("y"), *lag_columns)
    return lag_table.dropna(subset=lag_table.columns[-1])


def with_split(quotes: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Add `split_name` ('test' for the last `horizon` quotes) and the `step` within the split."""
    earlier, later = F.col("earlier"), F.col("later")
    is_test = later < horizon
    return with_positions(quotes).withColumns(
        {
            "split_name": F.when(is_test, TEST).otherwise(TRAIN),
            "step": F.when(is_test, F.least(earlier + 1, horizon - later)).otherwise(
                earlier + 1
            ),
        }
    )


def filter_trainable_series(split_df: DataFrame) -> DataFrame:
    """Keep only the series with at least `MIN_QUOTES` quotes."""
    return split_df.filter(F.col("earlier") + 1 + F.col("later") >= MIN_QUOTES)


def build_scaled_examples(split_df: DataFrame) -> DataFrame:
    """Build labels and predictors scaled by each series' mean absolute training price.

    To avoid leakage, predictors exclude their own label and training rows use no test prices.
    Test rows may still use training quotes as history.
    """
    training_price = F.when(F.col("split_name") == TRAIN, F.abs("buy_price"))
    examples = split_df.select(
        *QUOTE_KEY,
        "split_name",
        F.avg(training_price).over(full_series_window()).alias("price_scale"),
        F.col("buy_price").alias("label"),
        lagged_price(1).alias("lag1"),
        lagged_price(SEASON).alias("lag7"),
        prior_mean(SEASON).alias("prior_mean7"),
    )
    scale = F.col("price_scale")
    return examples.filter(F.col("lag7").isNotNull() & (scale > 0)).withColumns(
        {name: F.try_divide(name, scale) for name in ["label", *PREDICTORS]}
    )


def assemble_features(examples: DataFrame) -> DataFrame:
    """Assemble the predictors into the `features` vector that MLlib estimators expect."""
    assembler = VectorAssembler(inputCols=PREDICTORS, outputCol="features")
    return assembler.transform(examples).drop(*PREDICTORS)


def disassemble_features(examples: DataFrame) -> DataFrame:
    """Unpack the `features` vector into named predictor columns."""
    array_df = examples.withColumn("features", vector_to_array("features"))
    predictor_columns = {
        name: F.col("features")[index] for index, name in enumerate(PREDICTORS)
    }
    return array_df.withColumns(predictor_columns).drop("features")
