"""A global gradient-boosted tree model, trained on prices scaled per series.

Boosting is initialized with the previous price, so a prediction is `lag1` plus the ensemble output.
This way the trees need not learn each series' price level, which they cannot fit accurately enough.

Huber loss keeps a few outliers from dominating the fit. Trees on binned inputs cannot distinguish
examples within one cell of the bin grid, so a single Spark aggregation reduces all examples to the
count and mean of similar price changes per cell. The trees are then trained on at most
`bin_count` ** 4 rows, regardless of the number of examples.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quotemill.functions.aggregates import rmse
from quotemill.models.boosting import LOWEST_EDGE, Ensembles, grow
from quotemill.models.series import to_arrow
from quotemill.operators.features import PREDICTORS
from quotemill.operators.large_groups import find_skewed_keys, aggregate_with_quantiles
from quotemill.sources.catalog import TREES_TYPE
from quotemill.sources.scratch import materialize

# The feature that the ensemble output is added to. Its name is stored with the model.
OFFSET_INPUT = "lag1"

_ROWS_PER_PREDICTION = 512


def fit(
    train_df: DataFrame,
    depths: Sequence[int],
    tree_count: int,
    bin_count: int,
    huber_quantile: float,
) -> DataFrame:
    """Train one model per depth, returning no rows if there are no training examples.

    The Huber delta is the `huber_quantile` of the absolute non-zero price changes.
    """
    probabilities = [index / bin_count for index in range(1, bin_count)]
    price_changes = train_df.withColumn("move", F.col("label") - F.col(OFFSET_INPUT))
    # All predictors are scaled prices, so they share bin edges from one predictor's quantiles.
    *quantiles, huber_delta = price_changes.agg(
        F.percentile_approx(OFFSET_INPUT, probabilities),
        F.percentile_approx("move", probabilities),
        F.percentile_approx(F.nullif(F.abs("move"), F.lit(0.0)), huber_quantile),
    ).first()
    predictor_edges, change_edges = (
        sorted(set(values or [0.0])) for values in quantiles
    )
    splits = dict.fromkeys(PREDICTORS, predictor_edges) | {"move": change_edges}
    bin_columns = [f"{name}_bin" for name in splits]
    bucketizer = Bucketizer(
        splitsArray=[[-math.inf, *values, math.inf] for values in splits.values()],
        inputCols=list(splits),
        outputCols=bin_columns,
    )
    cell_stats = (
        bucketizer.transform(price_changes)
        .groupBy(*bin_columns)
        .agg(F.count("*").cast("double").alias("weight"), F.avg("move").alias("label"))
    )
    edges = np.tile([LOWEST_EDGE, *predictor_edges], (1, len(PREDICTORS), 1))

    def fit_ensemble(grid: pa.Table) -> pa.Table:
        grid = grid.sort_by([(name, "ascending") for name in bin_columns])
        bins = np.array(
            [[grid[f"{name}_bin"].to_numpy() for name in PREDICTORS]], dtype=int
        )
        labels, weights = (grid[name].to_numpy()[None] for name in ("label", "weight"))
        depth = grid["max_depth"][:1]
        model = grow(
            bins, edges, labels, weights, tree_count, depth[0].as_py(), huber_delta
        )
        return pa.table(
            {
                "max_depth": depth,
                "base_score": model.base_scores,
                "trees": model.trees(),
            }
        )

    return (
        cell_stats.withColumn("max_depth", F.explode(F.lit(sorted(set(depths)))))
        .repartitionById(max(depths) + 1, "max_depth")
        .groupBy("max_depth")
        .applyInArrow(
            fit_ensemble, f"max_depth int, base_score double, trees {TREES_TYPE}"
        )
        .withColumn("offset_input", F.lit(OFFSET_INPUT))
    )


def compute_holdout_scores(
    test_df: DataFrame, models: Sequence[Row], tree_counts: Sequence[int]
) -> DataFrame:
    """Compute the median per-series holdout RMSE for each depth and tree count.

    A smaller ensemble is a prefix of a larger one, so one model per depth covers all tree counts.
    A depth and tree count of 0 identify the baseline, which repeats the last training mean.
    """
    candidates = {
        (model["max_depth"], count): _truncate_ensemble(model, count)
        for model in models
        for count in tree_counts
    }
    ensembles = list(candidates.values())

    @F.arrow_udf("array<double>")
    def predict(*columns: pa.Array) -> pa.Array:
        inputs = np.array([[column.to_numpy() for column in columns]])
        return to_arrow(np.vstack(list(_predict_in_batches(ensembles, inputs))))

    label = F.col("label")
    baseline = F.min_by("prior_mean7", "quote_date")
    errors = {(0, 0): F.sqrt(F.var_pop(label) + (F.avg(label) - baseline) ** 2)}
    errors |= {
        key: rmse(F.col("predicted")[index] - label)
        for index, key in enumerate(candidates)
    }
    score_structs = [
        F.struct(
            F.lit(depth).alias("max_depth"),
            F.lit(count).alias("tree_count"),
            e.alias("rmse"),
        )
        for (depth, count), e in errors.items()
    ]
    series_scores = materialize(
        test_df.withColumn("predicted", predict(*PREDICTORS))
        .groupBy("series_id")
        .agg(F.array(*score_structs).alias("entries"))
        .select(F.inline("entries"))
    )
    series_count = F.count("*").alias("series_count")
    keys = ["max_depth", "tree_count"]
    skewed_keys = find_skewed_keys(series_scores, keys)
    return aggregate_with_quantiles(
        series_scores, keys, [series_count], "rmse", {"score": 0.5}, skewed_keys
    )


def rank_candidates(scores: DataFrame) -> DataFrame:
    """Add the baseline score to each candidate and flag the best, breaking ties by model size."""
    is_baseline = F.col("tree_count") == 0
    candidate = F.when(
        ~is_baseline, F.struct("score", "max_depth", "tree_count", "series_count")
    )
    return (
        scores.agg(
            F.max(F.when(is_baseline, F.col("score"))).alias("baseline_score"),
            F.sort_array(F.collect_list(candidate)).alias("candidates"),
        )
        .select(
            "baseline_score", F.posexplode("candidates").alias("index", "candidate")
        )
        .select("baseline_score", "candidate.*", (F.col("index") == 0).alias("is_best"))
    )


def _truncate_ensemble(model: Row, tree_count: int) -> Ensembles:
    features, thresholds, leaves = (
        np.array([field]) for field in zip(*model["trees"][:tree_count])
    )
    return Ensembles(np.array([model["base_score"]]), features, thresholds, leaves)


def _predict_in_batches(
    ensembles: Sequence[Ensembles], inputs: np.ndarray
) -> Iterator[np.ndarray]:
    for start in range(0, inputs.shape[2], _ROWS_PER_PREDICTION):
        batch = inputs[:, :, start : start + _ROWS_PER_PREDICTION]
        offsets = batch[0, PREDICTORS.index(OFFSET_INPUT)]
        yield np.column_stack(
            [offsets + ensemble.predict(batch)[0] for ensemble in ensembles]
        )
