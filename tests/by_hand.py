"""Unoptimized Python reference implementations of job logic that cannot be expressed in SQL."""

import math
from collections import defaultdict
from datetime import date
from statistics import fmean
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support import read_input

HORIZON = 14


def finite(value) -> bool:
    return value is not None and math.isfinite(value)


def read_series_quotes(
    data_dir: str, table: str
) -> dict[int, list[tuple[date, float]]]:
    """Return each series' deduplicated (date, buy price) pairs, oldest first."""
    rows = read_input(data_dir, table)
    valid_rows = [
        row for row in rows if finite(row["buy_price"]) and finite(row["sell_price"])
    ]
    latest_prices = defaultdict(dict)
    for row in sorted(
        valid_rows, key=lambda r: (r["loaded_at"], r["buy_price"], r["sell_price"])
    ):
        latest_prices[row["series_id"]][row["quote_date"]] = row["buy_price"]
    return {
        series_id: sorted(prices.items()) for series_id, prices in latest_prices.items()
    }


def read_series_prices(
    data_dir: str, table: str, at_least: int = 1
) -> dict[int, list[float]]:
    return {
        series_id: [price for _, price in quotes]
        for series_id, quotes in read_series_quotes(data_dir, table).items()
        if len(quotes) >= at_least
    }


def parse_records(response: dict) -> list[tuple] | None:
    """Return (number, code, date, buy, sell) for each Record, or None if the XML is malformed."""
    try:
        root = minidom.parseString(response["body"] or "").documentElement
    except ExpatError:
        return None
    return [
        (
            record_number,
            node.getAttribute("Code") if node.hasAttribute("Code") else None,
            _parse_date(node.getAttribute("Date")),
            _parse_price(node, "Buy"),
            _parse_price(node, "Sell"),
        )
        for record_number, node in enumerate(_find_children(root, "Record"), start=1)
    ]


def parse_target_metal_records(response: dict) -> list[tuple]:
    return [record for record in parse_records(response) if record[1] == "1"]


def verdict(response: dict) -> str:
    if response["http_status"] != 200:
        return "http_error"
    if parse_records(response) is None:
        return "malformed"
    if not parse_records(response):
        return "no_records"
    if not parse_target_metal_records(response):
        return "other_metals"
    return (
        "bad_record"
        if any(None in record for record in parse_target_metal_records(response))
        else "ok"
    )


def read_responses(data_dir: str) -> list[dict]:
    """Return the responses, deduplicated by ID and sorted by fetch time."""
    responses_by_id = {
        row["response_id"]: row for row in read_input(data_dir, "feed_responses")
    }
    return sorted(
        responses_by_id.values(),
        key=lambda row: (row["fetched_at"], row["response_id"]),
    )


def read_landable_responses(data_dir: str) -> list[dict]:
    valid_responses = [row for row in read_responses(data_dir) if verdict(row) == "ok"]
    return list(
        {
            (row["series_id"], row["request_date"]): row for row in valid_responses
        }.values()
    )


def expected_landed_quotes(data_dir: str) -> list[tuple]:
    return [
        (
            row["series_id"],
            row["request_date"],
            record_number,
            row["response_id"],
            *quote,
        )
        for row in read_landable_responses(data_dir)
        for record_number, _, *quote in parse_target_metal_records(row)
    ]


def get_serving_runs(versions: list[dict]) -> dict[int, str]:
    return {
        row["series_id"]: row["run_id"]
        for row in sorted(versions, key=lambda row: row["model_version"])
        if (row["model_name"], row["stage"]) == ("price_forecast", "Production")
    }


def read_served_artifacts(data_dir: str) -> dict[int, dict]:
    """Return the production model artifacts by series ID, skipping incomplete ones."""
    complete_artifacts = {
        a["run_id"]: a
        for a in read_input(data_dir, "model_artifacts")
        if is_complete(a)
    }
    serving_runs = get_serving_runs(read_input(data_dir, "model_versions"))
    return {
        series_id: complete_artifacts[run_id]
        for series_id, run_id in serving_runs.items()
        if run_id in complete_artifacts
    }


def is_complete(artifact: dict) -> bool:
    def is_valid_array(values, expected_length=None) -> bool:
        return (
            bool(values)
            and all(map(finite, values))
            and expected_length in (None, len(values))
        )

    def is_valid_tree(tree) -> bool:
        has_valid_nodes = (
            tree
            and is_valid_array(tree["thresholds"], 7)
            and is_valid_array(tree["leaves"], 8)
        )
        return (
            has_valid_nodes
            and is_valid_array(tree["features"], 7)
            and set(tree["features"]) <= {0, 1, 2}
        )

    values = artifact["last_values"]
    if artifact["model"] == "SARIMAX":
        coefficients = list((artifact["coefficients"] or {}).values())
        return (
            is_valid_array(values, 16)
            and is_valid_array(artifact["last_errors"], 8)
            and is_valid_array(coefficients, 4)
        )
    if artifact["model"] == "TreeBoost":
        has_valid_trees = bool(artifact["trees"]) and all(
            map(is_valid_tree, artifact["trees"])
        )
        return (
            is_valid_array(values, 7)
            and finite(artifact["base_score"])
            and has_valid_trees
        )
    return artifact["model"] == "MovingAverage" and is_valid_array(values)


def forecast(artifact: dict) -> list[float]:
    """Forecast the next 14 values from a stored model artifact."""
    values = list(artifact["last_values"])
    errors = list(artifact["last_errors"] or [])
    if artifact["model"] == "MovingAverage":
        return [fmean(values)] * HORIZON
    for _ in range(HORIZON):
        if artifact["model"] == "SARIMAX":
            values.append(
                predict_seasonal_step(artifact["coefficients"], values, errors)
            )
            errors.append(0.0)
        else:
            values.append(
                sum_tree_predictions(
                    artifact, [values[-1], values[-7], fmean(values[-7:])]
                )
            )
    return values[-HORIZON:]


def predict_seasonal_step(
    coefficients: dict, values: list[float], errors: list[float]
) -> float:
    """Predict the next value from the model's expanded lag polynomials, assuming zero error."""
    ar_terms = _multiply_polynomials(
        (1, -coefficients["ar"]), (7, -coefficients["sar"]), (1, -1), (7, -1)
    )
    ma_terms = _multiply_polynomials((1, coefficients["ma"]), (7, coefficients["sma"]))
    return sum(weight * errors[-lag] for lag, weight in ma_terms if lag) - sum(
        weight * values[-lag] for lag, weight in ar_terms if lag
    )


def seasonal_errors(prices: list[float], ar, ma, sar, sma) -> list:
    """Return the one-step residuals of the differenced prices. Coefficients may be NumPy arrays."""
    y, w, e = prices, [0.0] * 8, [0.0] * 8
    for t in range(8, len(y)):
        w.append((y[t] - y[t - 1]) - (y[t - 7] - y[t - 8]))
        ar_component = ar * w[t - 1] + sar * w[t - 7] - ar * sar * w[t - 8]
        e.append(
            w[t] - ar_component - ma * e[t - 1] - sma * e[t - 7] - ma * sma * e[t - 8]
        )
    return e[8:]


def sum_tree_predictions(artifact: dict, features: list[float]) -> float:
    total = artifact["base_score"]
    for tree in artifact["trees"]:
        node, num_splits = 0, len(tree["features"])
        while node < num_splits:
            is_below = features[tree["features"][node]] < tree["thresholds"][node]
            node = 2 * node + (1 if is_below else 2)
        total += tree["leaves"][node - num_splits]
    return total


def build_tree_features(prices: list[float], index: int) -> list[float]:
    """Return the lag-1 and lag-7 prices and the seven-price rolling mean that includes `index`."""
    return [
        prices[index - 1],
        prices[index - 7],
        sum(prices[index - 6 : index + 1]) / 7,
    ]


def rmse(forecasts, actuals) -> float:
    return math.sqrt(
        fmean((f - a) ** 2 for f, a in zip(forecasts, actuals, strict=True))
    )


def mae(forecasts, actuals) -> float:
    return fmean(abs(f - a) for f, a in zip(forecasts, actuals, strict=True))


def baseline_rmse(prices: list[float]) -> float:
    """Return the holdout RMSE of always predicting the mean of the last seven training prices."""
    return rmse([fmean(prices[-HORIZON - 7 : -HORIZON])] * HORIZON, prices[-HORIZON:])


def baseline_ratios(
    forecasts: dict[int, list], prices_by_series: dict[int, list]
) -> list[float]:
    """Return each series' ratio of holdout RMSE to baseline RMSE, skipping near-zero baselines."""
    return [
        rmse(forecasts[series_id], prices[-HORIZON:]) / baseline_rmse(prices)
        for series_id, prices in prices_by_series.items()
        if baseline_rmse(prices) > 1e-12 * abs(prices[-1])
    ]


def _multiply_polynomials(*factors: tuple[int, float]) -> list[tuple[int, float]]:
    terms = [(0, 1.0)]
    for lag, weight in factors:
        terms += [(power + lag, value * weight) for power, value in terms]
    return terms


def _find_children(node, name: str) -> list:
    return [child for child in node.childNodes if child.nodeName == name]


def _is_digits(text: str) -> bool:
    return text.isascii() and text.isdigit()


def _parse_date(text: str) -> date | None:
    parts = text.split(".")
    if len(parts) != 3 or not all(map(_is_digits, parts)) or len(parts[2]) != 4:
        return None
    try:
        return date(*map(int, reversed(parts)))
    except ValueError:
        return None


def _parse_price(record, name: str) -> float | None:
    nodes = _find_children(record, name)
    if not nodes or not nodes[0].firstChild:
        return None
    text = nodes[0].firstChild.data.strip(" \t\r\n").replace(",", ".")
    parts = text.removeprefix("-").split(".")
    return float(text) if len(parts) <= 2 and _is_digits("".join(parts)) else None
