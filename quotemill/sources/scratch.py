"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.paths import StoragePath


def get_checkpoint_dir(spark: SparkSession) -> StoragePath:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotemill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return StoragePath(spark, checkpoint_dir)


def create_scratch_dir(spark: SparkSession) -> StoragePath:
    """Create an empty shared directory that is deleted when the application exits."""
    return get_checkpoint_dir(spark).temporary_folder("quotemill")


def materialize(df: DataFrame) -> DataFrame:
    """Truncate the lineage of `df` by writing it to Parquet, which survives executor loss."""
    spark = df.sparkSession
    path = str(create_scratch_dir(spark) / "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
