from datetime import date

from quotemill.operators.quotes import deduplicate_quotes
from quotemill.plans import loading, quality
from quotemill.sources.warehouse import read_table
from tests.by_hand import finite
from tests.support import (
    NAN,
    assert_same_rows,
    make_timestamp,
    make_daily_rows,
    read_input,
    collect_sorted_rows,
    crash_before_publish,
    write_tables,
)

DAY = date(2024, 8, 31)


def test_load_appends_new_rows_once_and_rejects_invalid_rows(
    spark, odd_dir, warehouse_dir
):
    appended_rows = collect_sorted_rows(
        loading.load_lake_to_history(spark, odd_dir, warehouse_dir=warehouse_dir)
    )
    assert loading.load_lake_to_history(
        spark, odd_dir, warehouse_dir=warehouse_dir
    ).isEmpty()
    existing_rows = [
        tuple(row.values()) for row in read_input(odd_dir, "quote_history")
    ]
    assert_same_rows(
        read_table(spark, warehouse_dir, "quote_history"), existing_rows + appended_rows
    )
    invalid_rows = [
        row.values()
        for row in read_input(odd_dir, "lake_quotes")
        if not (
            row["quote_ts"] and finite(row["buy_price"]) and finite(row["sell_price"])
        )
    ]
    assert_same_rows(
        read_table(spark, warehouse_dir, "rejected_lake_rows"), invalid_rows
    )


def test_load_creates_history_and_tolerates_missing_date(
    spark, tmp_path, warehouse_dir
):
    data_dir = write_tables(
        tmp_path,
        lake_quotes=[
            (1, DAY, make_timestamp(DAY, 5), 1.0, 2.0, make_timestamp(DAY, 6))
        ],
    )

    def load_day(day: date):
        return loading.load_lake_to_history(
            spark, data_dir, warehouse_dir=warehouse_dir, first_day=day, last_day=day
        )

    assert load_day(date(2020, 1, 1)).isEmpty()
    assert_same_rows(load_day(DAY), [(1, DAY, 1.0, 2.0, make_timestamp(DAY, 6))])


def test_load_skips_existing_key_even_if_stored_prices_are_invalid(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        quote_history=[(1, DAY, NAN, None, make_timestamp(DAY))],
        lake_quotes=[(1, DAY, make_timestamp(DAY), 1.0, 2.0, make_timestamp(DAY, 6))],
    )
    assert loading.load_lake_to_history(spark, data_dir).isEmpty()


def test_retention_keeps_clamped_cutoff_date_when_lake_is_empty(spark, tmp_path):
    recent_rows = make_daily_rows([1, 2, 3], start=date(2024, 2, 28))
    data_dir = write_tables(tmp_path, recent_quotes=recent_rows, lake_quotes=[])
    assert_same_rows(
        loading.refresh_recent_quotes(spark, data_dir, as_of=DAY), recent_rows[1:]
    )


def test_refresh_is_idempotent_and_atomic(spark, odd_dir, warehouse_dir):
    def refresh(**options):
        return loading.refresh_recent_quotes(
            spark, odd_dir, warehouse_dir=warehouse_dir, **options
        )

    refreshed_rows = collect_sorted_rows(refresh())
    with crash_before_publish("recent_quotes/_commits"):
        refresh(months=1)
    assert_same_rows(read_table(spark, warehouse_dir, "recent_quotes"), refreshed_rows)
    assert_same_rows(refresh(), refreshed_rows)


def test_upsert_history_corrections_is_idempotent(spark, odd_dir, warehouse_dir):
    first_df = loading.upsert_history_corrections(
        spark, odd_dir, warehouse_dir=warehouse_dir
    )
    rerun_df = loading.upsert_history_corrections(
        spark, odd_dir, warehouse_dir=warehouse_dir
    )
    assert {row.merge_action for row in first_df.collect()} == {
        "inserted",
        "updated",
        "kept",
    }
    assert_same_rows(
        rerun_df, [(*row[:-1], "kept") for row in collect_sorted_rows(first_df)]
    )
    deduplicated_df = deduplicate_quotes(
        read_table(spark, warehouse_dir, "quote_history")
    )
    assert_same_rows(deduplicated_df, first_df.drop("merge_action"))


def test_validation_routes_each_row_to_exactly_one_table(spark, odd_dir, warehouse_dir):
    quality.validate_history(spark, odd_dir, warehouse_dir=warehouse_dir)
    valid_df = read_table(spark, warehouse_dir, "sound_history")
    quarantined_df = read_table(spark, warehouse_dir, "quarantined_history")
    assert all(0 < row.buy_price <= row.sell_price for row in valid_df.collect())
    rejection_reasons = {row.verdict for row in quarantined_df.collect()}
    assert rejection_reasons == {"missing", "not_finite", "not_positive", "crossed"}
    assert_same_rows(
        valid_df.unionByName(quarantined_df.drop("verdict")),
        read_table(spark, odd_dir, "quote_history"),
    )
