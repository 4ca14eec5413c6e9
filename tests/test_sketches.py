import math

from quotemill.plans import analytics
from quotemill.statements import expand_terms
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def assert_near_rank(
    estimate: float, sorted_values: list[float], probability: float, rank_error: float
) -> None:
    count = len(sorted_values)
    min_rank = max(math.floor((probability - rank_error) * count), 1)
    max_rank = min(math.ceil((probability + rank_error) * count) + 1, count)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_price_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT series_id, list(buy_price ORDER BY buy_price)
        FROM quote_history WHERE isfinite(buy_price) GROUP BY series_id
        """,
    )
    estimated = collect_sorted_rows(analytics.approx_series_quantiles(spark, data_dir))
    for (key, count, low, *quartiles, high), exact_row in zip(
        estimated, collect_sorted_rows(exact), strict=True
    ):
        series_id, prices = exact_row
        assert (key, count, low, high) == (
            series_id,
            len(prices),
            prices[0],
            prices[-1],
        )
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_near_rank(estimate, prices, probability, 0.01)


def test_return_quantiles_are_within_rank_error_bounds(spark, data_dir):
    query = """
        SELECT CAST(date_trunc('month', quote_date) AS DATE),
               list(daily_return ORDER BY daily_return)
        FROM {{returns of quote_history}} WHERE daily_return IS NOT NULL GROUP BY 1
    """
    exact = collect_sorted_rows(run_sql(data_dir, expand_terms(query)))
    estimated = collect_sorted_rows(analytics.approx_return_quantiles(spark, data_dir))
    for (key, count, *quantiles), (month, returns) in zip(
        estimated, exact, strict=True
    ):
        assert (key, count) == (month, len(returns))
        for estimate, probability in zip(quantiles, (0.01, 0.5, 0.99), strict=True):
            assert_near_rank(estimate, returns, probability, 0.002)


def test_approx_coverage_is_within_five_percent(spark, small_dir):
    exact = run_sql(
        small_dir,
        """
        SELECT grain, CAST(date_trunc(grain, quote_date) AS DATE), count(*),
               count(DISTINCT series_id), count(DISTINCT (series_id, quote_date))
        FROM (SELECT *, unnest(['month', 'year']) AS grain FROM quote_history) GROUP BY 1, 2
        """,
    )
    estimated = collect_sorted_rows(analytics.approx_monthly_coverage(spark, small_dir))
    for row, exact_row in zip(estimated, collect_sorted_rows(exact), strict=True):
        assert row[:3] == exact_row[:3]
        assert all(
            abs(a - b) <= max(0.05 * b, 2) for a, b in zip(row[3:], exact_row[3:])
        )


def test_heavy_hitters_are_detected_with_exact_counts(spark, small_dir):
    exact = run_sql(
        small_dir,
        """
        SELECT series_id, count(*) AS own, (SELECT count(*) FROM quote_history) AS total
        FROM quote_history GROUP BY series_id HAVING own >= 0.02 * total
        """,
    )
    assert exact.num_rows > 1
    assert_same_rows(analytics.approx_heavy_series(spark, small_dir, share=0.02), exact)
