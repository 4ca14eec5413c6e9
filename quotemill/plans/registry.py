"""Jobs that update the model registry or report on the registry and run log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import utc_now
from quotemill.operators import registry
from quotemill.operators.large_groups import apply_with_skew_split, find_skewed_keys
from quotemill.plans.inputs import read_serving_versions
from quotemill.policy import EXPERIMENT, PROMOTION_ERROR_THRESHOLD, TRAINED_MODEL_NAME
from quotemill.sources.warehouse import Warehouse, read_table


class NoRunsError(LookupError):
    """Raised when promotion is requested before any model has been trained."""


def rollback_production_model(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    series_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Roll back the given series (default: all) to the latest archived version from another run.

    A series with no such version keeps its current model and has a null `to_version` in the result.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    selected_versions = versions = warehouse.read("model_versions")
    if series_ids is not None:
        selected_versions = versions.filter(F.col("series_id").isin(list(series_ids)))
    rollbacks = warehouse.store(
        "rollback_decisions", registry.decide_rollbacks(selected_versions)
    )
    warehouse.store("model_versions", registry.switch_production(versions, rollbacks))
    return rollbacks


def apply_promotions(warehouse: Warehouse) -> None:
    """Apply the stored promotion decisions to the registry. This operation is idempotent."""
    versions_table = warehouse.table("model_versions")
    decisions = warehouse.read("promotion_decisions")
    versions_table.replace(
        registry.apply_promotions(versions_table.read(), decisions, utc_now())
    )
