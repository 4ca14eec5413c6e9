import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from quotemill.plans.features import build_training_sets
from quotemill.sources.warehouse import read_table
from tests.support import make_daily_rows, write_tables


def test_training_set_is_compatible_with_mllib(spark, tmp_path, warehouse_dir):
    rows = make_daily_rows([100, 104, 97, 109, 101, 94, 102] * 8)
    data_dir = write_tables(tmp_path, recent_quotes=rows)
    build_training_sets(spark, data_dir, warehouse_dir=warehouse_dir)
    model = LinearRegression(regParam=1e-9).fit(
        read_table(spark, warehouse_dir, "training_set")
    )
    holdout_summary = model.evaluate(read_table(spark, warehouse_dir, "test_set"))
    assert holdout_summary.numInstances == 14
    assert holdout_summary.rootMeanSquaredError < 1e-4
