"""Tests for JDBC export and import against an in-memory database in the Spark process."""

import pytest
from pyspark.sql import functions as F
from quotemill.plans.loading import import_series_from_database
from quotemill.sources.database import JDBC_CONFIG_PREFIX, Database
from tests.support import assert_same_rows, make_daily_rows


@pytest.fixture
def database(spark) -> Database:
    return Database.in_process(spark)


def make_series_ids_df(spark, count: int):
    return spark.range(count).select(F.col("id").alias("series_id"))


def test_failed_task_preserves_existing_rows(spark, database):
    database.replace("reporting", "numbers", make_series_ids_df(spark, 3))
    failing_df = make_series_ids_df(spark, 100).filter(
        F.assert_true(F.col("series_id") < 90).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        database.replace("reporting", "numbers", failing_df)
    assert_same_rows(database.read("reporting", "numbers"), [(0,), (1,), (2,)])


def test_failed_insert_rolls_back_delete(spark, database):
    database.replace("reporting", "numbers", make_series_ids_df(spark, 3))
    with pytest.raises(Exception, match="surplus"):
        database.replace(
            "reporting",
            "numbers",
            make_series_ids_df(spark, 9).withColumn("surplus", F.lit(1)),
        )
    assert_same_rows(database.read("reporting", "numbers"), [(0,), (1,), (2,)])


def test_single_series_import_is_idempotent(spark, database, tmp_path, warehouse_dir):
    quotes = [row[:4] for row in make_daily_rows(range(40), series_id=7)]
    schema = "date date, buy_price double, sell_price double"
    database.replace(
        "old", "prices", spark.createDataFrame([row[1:] for row in quotes], schema)
    )
    source_options = dict(
        jdbc_url=database.url, schema="old", table="prices", series_id=7
    )
    for expected in (quotes, []):
        imported_df = import_series_from_database(
            spark, str(tmp_path), warehouse_dir=warehouse_dir, **source_options
        )
        assert_same_rows(imported_df.drop("loaded_at"), expected)


def test_rejects_sql_injection_in_table_name(spark, database):
    with pytest.raises(ValueError, match="identifier"):
        database.replace("reporting", 'numbers"; --', make_series_ids_df(spark, 1))


def test_credentials_are_read_from_session_config(spark, setting, database):
    # Dummy credentials for this test only.
    with setting(f"{JDBC_CONFIG_PREFIX}.user", "ada"), setting(
        f"{JDBC_CONFIG_PREFIX}.password", "secret"
    ):
        authenticated_db = Database(spark, database.url)
    assert authenticated_db.properties == {"user": "ada", "password": "secret"}
    authenticated_db.replace("reporting", "numbers", make_series_ids_df(spark, 1))
    assert_same_rows(authenticated_db.read("reporting", "numbers"), [(0,)])
