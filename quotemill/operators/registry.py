"""Model registry operations: serving version lookup, promotion and rollback.

Each change is computed as a table of decisions and applied in a separate step. Applying decisions
is idempotent, so a resumed job never registers a version twice.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import timestamp_ntz_literal
from quotemill.functions.numbers import finite_or_null
from quotemill.operators.joins import join_lookup
from quotemill.operators.large_groups import with_row_number
from quotemill.policy import (
    ARCHIVED,
    PRODUCTION,
    PROMOTION_ERROR_THRESHOLD,
    SERVED_MODEL_NAME,
    STAGING,
    TRAINED_MODEL_NAME,
    TRAINING_ERROR_THRESHOLD,
)

VERSION_KEY = ["series_id", "model_name", "model_version"]


def _is_served(stage: str) -> Column:
    return (F.col("model_name") == SERVED_MODEL_NAME) & (F.col("stage") == stage)


def get_serving_versions(versions: DataFrame) -> DataFrame:
    """Return each series' highest Production version, its run ID and the `in_production` count."""
    latest_version = F.max(F.struct("model_version", "run_id"))
    return (
        versions.filter(_is_served(PRODUCTION))
        .groupBy("series_id")
        .agg(latest_version.alias("serving"), F.count("*").alias("in_production"))
        .select("series_id", "serving.*", "in_production")
    )


def with_last_version(df: DataFrame, versions: DataFrame, model_name: str) -> DataFrame:
    """Add `last_version`: the series' highest version of `model_name`, or 0 if it has none."""
    last_versions = (
        versions.filter(F.col("model_name") == model_name)
        .groupBy("series_id")
        .agg(F.max("model_version").alias("last_version"))
    )
    return join_lookup(df, last_versions, ["series_id"], "left").fillna(
        0, "last_version"
    )


def register(
    versions: DataFrame, entries: DataFrame, model_name: str, created_at: datetime
) -> DataFrame:
    """Append the `entries` (series, version, run, stage) that are not already in the registry."""
    model_entries = entries.withColumns(
        {
            "model_name": F.lit(model_name),
            "created_at": timestamp_ntz_literal(created_at),
        }
    )
    new_entries = model_entries.join(versions, VERSION_KEY, "left_anti")
    return versions.unionByName(new_entries.select(*versions.columns))


def switch_production(versions: DataFrame, transitions: DataFrame) -> DataFrame:
    """Move each series' non-null `to_version` to Production and archive its other Production versions."""
    targets = transitions.select("series_id", "to_version").dropna()
    is_target = (F.col("model_name") == SERVED_MODEL_NAME) & (
        F.col("model_version") == F.col("to_version")
    )
    new_stage = (
        F.when(is_target, PRODUCTION)
        .when(F.col("to_version").isNotNull() & _is_served(PRODUCTION), ARCHIVED)
        .otherwise(F.col("stage"))
    )
    joined = join_lookup(versions, targets, ["series_id"], "left")
    return joined.withColumn("stage", new_stage).drop("to_version")


def apply_promotions(
    versions: DataFrame, decisions: DataFrame, created_at: datetime
) -> DataFrame:
    """Register candidates that passed the quality gate; move promoted ones from Staging to Production."""
    is_promoted = F.col("outcome") == "promoted"
    entries = decisions.filter(F.col("new_version").isNotNull()).select(
        "series_id",
        F.col("new_version").alias("model_version"),
        "run_id",
        F.when(is_promoted, STAGING).otherwise(ARCHIVED).alias("stage"),
    )
    transitions = decisions.filter(is_promoted).withColumnRenamed(
        "new_version", "to_version"
    )
    return switch_production(
        register(versions, entries, SERVED_MODEL_NAME, created_at), transitions
    )


def decide_rollbacks(versions: DataFrame) -> DataFrame:
    """Pick each serving version's rollback target: the highest earlier archived version of another run."""
    serving = get_serving_versions(versions).withColumnsRenamed(
        {"model_version": "from_version", "run_id": "from_run"}
    )
    fallbacks = (
        join_lookup(versions.filter(_is_served(ARCHIVED)), serving, ["series_id"])
        .filter(F.col("model_version") < F.col("from_version"))
        .filter(F.col("run_id") != F.col("from_run"))
        .groupBy("series_id")
        .agg(F.max(F.struct("model_version", "run_id")).alias("fallback"))
    )
    archived_count = F.when(
        F.col("fallback").isNotNull(), F.col("in_production")
    ).otherwise(0)
    return serving.join(fallbacks, "series_id", "left").select(
        "series_id",
        "from_version",
        F.col("fallback.model_version").alias("to_version"),
        F.coalesce("fallback.run_id", "from_run").alias("run_id"),
        archived_count.alias("archived_count"),
    )
