"""Running aggregates and exact quantiles over groups that may be too large for one task.

A window sends a whole group to one task, and `percentile` also holds it in memory. When group size
is unbounded, callers detect oversized groups with `find_skewed_keys`. Only those groups are
range-partitioned across the cluster into similarly sized slices, and one summary row per slice is
then merged. All other groups use the standard plan, and both paths give the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.execution import get_partition_count
from quotemill.functions.numbers import interpolate
from quotemill.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.quotemill.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 1_000_000

# Expected sample size for a group at the limit, enough to estimate its size within a few percent.
_SAMPLES_AT_GROUP_LIMIT = 1000


class MergeableAggregate(NamedTuple):
    """An aggregate function paired with a null-safe function that merges two partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


MIN_AGG = MergeableAggregate(F.min, F.least)
MAX_AGG = MergeableAggregate(F.max, F.greatest)
SUM_AGG = MergeableAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)


def find_skewed_keys(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame | None:
    """Return the keys estimated to exceed `spark.quotemill.maxGroupRows`, or None if none do."""
    limit = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    fraction = min(1.0, _SAMPLES_AT_GROUP_LIMIT / limit)
    sample_counts = df.sample(fraction, seed=0).groupBy(*keys).count()
    skewed_keys = sample_counts.filter(F.col("count") > fraction * limit).drop("count")
    return None if skewed_keys.isEmpty() else materialize(skewed_keys)


def apply_with_skew_split(
    df: DataFrame,
    skewed_keys: DataFrame | None,
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply `transform(df, is_skewed)` to skewed and regular keys separately, then union them."""
    if skewed_keys is None:
        return transform(df, False)
    regular_df, skewed_df = (
        df.join(skewed_keys, skewed_keys.columns, how)
        for how in ("left_anti", "left_semi")
    )
    return transform(regular_df, False).unionByName(transform(skewed_df, True))


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    agg: MergeableAggregate,
    value: Column,
    is_skewed: bool,
) -> DataFrame:
    """Add `output_col`: `value` aggregated over preceding rows, null in each group's first row."""
    if not is_skewed:
        return df.withColumn(
            output_col,
            agg.aggregate(value).over(_preceding_rows_window(keys, order_by)),
        )
    slices = _assign_range_slices(df, keys, order_by)
    slice_key = [*keys, "slice"]
    prior_slice_aggs = (
        slices.groupBy(*slice_key)
        .agg(agg.aggregate(value).alias("carried"))
        .withColumn(
            "carried",
            agg.aggregate(F.col("carried")).over(
                _preceding_rows_window(keys, ["slice"])
            ),
        )
    )
    local_agg = agg.aggregate(value).over(_preceding_rows_window(slice_key, order_by))
    return slices.join(prior_slice_aggs, slice_key).select(
        *df.columns, agg.combine(F.col("carried"), local_agg).alias(output_col)
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    is_skewed: bool,
) -> DataFrame:
    """Add the 1-based row number within each group as `output_col`."""
    with_counts = with_preceding_aggregate(
        df, keys, order_by, output_col, SUM_AGG, F.lit(1), is_skewed
    )
    return with_counts.withColumn(output_col, F.coalesce(output_col, F.lit(0)) + 1)


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    value_col: str,
    quantiles: Mapping[str, float],
    skewed_keys: DataFrame | None,
) -> DataFrame:
    """Compute `aggregates`, then the named exact `quantiles` of `value_col`, per non-null key.

    A quantile p is interpolated linearly at position p * (n - 1) of the sorted non-null values.
    """

    def summarize(subset_df: DataFrame, is_skewed: bool) -> DataFrame:
        if is_skewed:
            values = subset_df.select(*keys, F.col(value_col).alias("value")).filter(
                F.isnotnull("value")
            )
            quantiles_df = _quantiles_by_rank(values, keys, quantiles)
            return (
                subset_df.groupBy(*keys)
                .agg(*aggregates)
                .join(quantiles_df, list(keys), "left")
            )
        percentiles = F.percentile(value_col, list(quantiles.values()))
        quantile_columns = [
            percentiles[index].alias(name) for index, name in enumerate(quantiles)
        ]
        return subset_df.groupBy(*keys).agg(*aggregates, *quantile_columns)

    return apply_with_skew_split(df, skewed_keys, summarize)


def _quantiles_by_rank(
    values: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles from slice counts, ranking only slices that contain a target rank."""
    slices = _assign_range_slices(
        values.groupBy(*keys, "value").count(), keys, ["value"]
    )
    slice_key = [*keys, "slice"]
    positions = {name: (F.col("value_count") - 1) * p for name, p in quantiles.items()}
    offset, size = F.col("offset"), F.col("size")
    in_slice = [
        (F.ceil(pos) >= offset) & (F.floor(pos) < offset + size)
        for pos in positions.values()
    ]
    target_slices = (
        slices.groupBy(*slice_key)
        .agg(F.sum("count").alias("size"))
        .withColumn(
            "offset",
            F.coalesce(
                F.sum(size).over(_preceding_rows_window(keys, ["slice"])), F.lit(0)
            ),
        )
        .withColumn("value_count", F.sum(size).over(Window.partitionBy(*keys)))
        .filter(F.array_contains(F.array(*in_slice), True))
    )
    local_rank = F.coalesce(
        F.sum("count").over(_preceding_rows_window(slice_key, ["value"])), F.lit(0)
    )
    ranked = slices.join(target_slices, slice_key).withColumn(
        "first_rank", offset + local_rank
    )

    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("first_rank") <= rank, F.col("value")))

    quantile_columns = [
        interpolate(value_at(F.floor(pos)), value_at(F.ceil(pos)), pos).alias(name)
        for name, pos in positions.items()
    ]
    return (
        ranked.groupBy(*keys, "value_count").agg(*quantile_columns).drop("value_count")
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition `df` and add the partition ID as `slice`.

    The result is materialized so the sampled range boundaries stay fixed across reads.
    """
    partitioned_df = df.repartitionByRange(get_partition_count(df), *keys, *order_by)
    return materialize(partitioned_df.withColumn("slice", F.spark_partition_id()))
