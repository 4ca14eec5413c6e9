"""Skew-tolerant top-N selection per key.

Spark plans a filter on `row_number` as a partial window group limit: each input task keeps only
its local top rows per key before the shuffle. Even a skewed key that holds a third of the table
therefore sends just a few rows per task to its reducer. This optimization applies for up to
`spark.sql.optimizer.windowGroupLimitThreshold` rows per key (1,000 by default).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per key, with their 1-based rank in `place`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_key(df, keys, order_by, 1).drop("place")
