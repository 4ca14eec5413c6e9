"""Small input tables with frequent edge cases: nulls, ties, duplicates, gaps and invalid models.

All data is synthetic, including the deliberately corrupted XML.
"""

from datetime import date, timedelta
from pathlib import Path
from random import Random

from tests.support import INF, NAN, make_timestamp, write_tables

LAST_DAY = date(2024, 8, 31)
SERIES_IDS = range(1, 13)
MODELS = ["MovingAverage", "SARIMAX", "TreeBoost"]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    history = _generate_history(rng)
    runs = _generate_runs(rng)
    recent = [
        row for row in history if row[1] >= date(2024, 2, 20) and rng.random() < 0.95
    ]
    recent += [
        (13, _days_before_end(3), 5.0, 6.0, make_timestamp(_days_before_end(2))),
        (1, _days_before_end(9), 1.0, 2.0, make_timestamp(_days_before_end(-9))),
    ]
    currencies = ["AAA", " aaa ", "", None, "BBB", "  "]
    return write_tables(
        data_dir,
        price_series=[
            (
                series_id,
                rng.choice(["Ünï", "same", None]),
                currencies[series_id % 6],
                _days_before_end(series_id - 5),
            )
            for series_id in range(2, 16)
        ],
        feed_responses=_generate_responses(rng),
        lake_quotes=_generate_lake_rows(rng, history),
        quote_history=history,
        recent_quotes=recent,
        model_runs=runs,
        model_versions=_generate_versions(rng, runs),
        model_artifacts=[
            _generate_artifact(rng, run) for run in runs if rng.random() < 0.9
        ],
        forecast_log=_generate_forecasts(rng, runs),
    )


def _days_before_end(days_ago: int) -> date:
    return LAST_DAY - timedelta(days=days_ago)


def _maybe_corrupt(
    rng: Random, value: float, probability: float = 0.04
) -> float | None:
    corrupt_values = [None, NAN, INF, -INF, 0.0, -value, value * 10]
    return rng.choice(corrupt_values) if rng.random() < probability else value


def _generate_history(rng: Random) -> list[tuple]:
    day_offsets_by_series = {
        1: range(420),
        2: range(130),
        3: range(0, 700, 7),
        4: [*range(60), *range(130, 200)],
        5: [4],
        6: range(10),
        7: range(300, 380),
        8: range(44),
        9: range(45),
        10: range(100),
        11: range(90),
    }
    price_functions = {
        2: lambda _: 70.1,
        8: lambda _: 0.0,
        9: lambda days_ago: 200.0 - days_ago + 3 * (days_ago % 7),
    }
    rows = []
    for series_id, day_offsets in day_offsets_by_series.items():
        level = 100.0
        for days_ago in day_offsets:
            level += rng.gauss(0, 1)
            if series_id in price_functions:
                rows.append(
                    (
                        series_id,
                        _days_before_end(days_ago),
                        price_functions[series_id](days_ago),
                        300.0,
                        make_timestamp(_days_before_end(days_ago), 27),
                    )
                )
                continue
            for _ in range(rng.choice([1, 1, 1, 2, 4])):
                buy = round(level, 3) + rng.choice([0, 0, 1])
                prices = _maybe_corrupt(rng, buy), _maybe_corrupt(
                    rng, buy + rng.choice([-1, 1, 2])
                )
                loaded_at = make_timestamp(
                    _days_before_end(days_ago), rng.choice([27, 27, 48, 47.99, 900, -2])
                )
                rows += [
                    (series_id, _days_before_end(days_ago), *prices, loaded_at)
                ] * rng.choice([1, 1, 2])
    # Add key skew: one (series, date) pair accounts for about a third of all rows.
    for tick in range(1000):
        rows.append(
            (
                1,
                _days_before_end(5),
                99.0 + tick % 5 // 2,
                104.0,
                make_timestamp(_days_before_end(5), tick // 3 / 60),
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_lake_rows(rng: Random, history: list[tuple]) -> list[tuple]:
    rows = []
    for _ in range(300):
        load_date = _days_before_end(rng.choice([0, 0, 1, 2, 5, 31, 33]))
        quote_ts = make_timestamp(
            load_date, rng.choice([0, 0, 0, 23.5, 24, -24 * 70, -24 * 184, -24 * 300])
        )
        price = rng.choice([100.0, 101.5, 70.1, 900.0])
        row = (
            rng.choice(SERIES_IDS),
            load_date,
            None if rng.random() < 0.05 else quote_ts,
            _maybe_corrupt(rng, price, 0.1),
            _maybe_corrupt(rng, price + 1, 0.1),
            make_timestamp(load_date, rng.choice([6, 27, 30])),
        )
        rows += [row] * rng.choice([1, 1, 3])
    for series_id, day, buy, sell, loaded_at in history[:60]:
        written_at = loaded_at + timedelta(rng.randint(-1, 1))
        rows.append(
            (series_id, _days_before_end(1), make_timestamp(day), buy, sell, written_at)
        )
    return rows


def _generate_xml_record(rng: Random, day: date) -> str:
    def maybe_replace(default: str, *edge_cases: str) -> str:
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    def make_price_element(tag: str) -> str:
        text = maybe_replace(
            f"{rng.randint(1, 999)},5", "7.25", "\n -3 ", "", "n/a", "1 000,5", "1e3"
        )
        return maybe_replace(
            f"<{tag}>{text}</{tag}>", "", f"<{tag}>8</{tag}><{tag}>x</{tag}>"
        )

    date_text = maybe_replace(
        f"{day:%d.%m.%Y}", "1.9.2024", "31.02.2024", "2024-09-01", "01.09.24", ""
    )
    code_attr = maybe_replace(
        f' Code="{rng.choice("1112")}"', ' Code="01"', ' Code=" 1"', ' Code=""', ""
    )
    children = [
        make_price_element("Buy"),
        make_price_element("Sell"),
        maybe_replace("", "<Note>a &amp; b</Note>"),
    ]
    rng.shuffle(children)
    return f'<Record Date="{date_text}"{code_attr}>{"".join(children)}</Record>'


def _generate_responses(rng: Random) -> list[tuple]:
    rows = []
    for response_id in range(200):
        day = _days_before_end(rng.choice([0, -1, -2, -4]))
        records = "".join(
            _generate_xml_record(rng, day) for _ in range(rng.choice([0, 1, 1, 2, 4]))
        )
        body = f"<Metall>{records}</Metall>"
        invalid_bodies = [
            None,
            "",
            body[:-4],
            body + "junk",
            "<html>closed</html>",
            body.lower(),
        ]
        row = (
            response_id,
            rng.choice(SERIES_IDS),
            day,
            make_timestamp(day, rng.choice([6, 6, 6.1, 6 + 1 / 6, 9])),
            rng.choice([200] * 6 + [None, 503]),
            rng.choice(invalid_bodies) if rng.random() < 0.15 else body,
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_runs(rng: Random) -> list[tuple]:
    rows = []
    for series_id in SERIES_IDS[:-1]:
        rmse_values = [500.0, 500.01, 600.0, 600.01, 900.0, None, NAN, INF]
        rmse_values += [20.0, 20.0, 35.5, 120.0, 400.0] if series_id % 4 else []
        for batch_id in range(6):
            for model in rng.choices(MODELS, k=3):
                rows.append(
                    (
                        f"run-{rng.getrandbits(32):08x}",
                        series_id,
                        batch_id,
                        rng.choice(["six_month_forecast"] * 8 + ["Six_Month_Forecast"]),
                        model,
                        rng.choice(["FINISHED"] * 9 + ["FAILED", "RUNNING"]),
                        make_timestamp(
                            _days_before_end(7 * (6 - batch_id)),
                            rng.choice([47, 47, 49]),
                        ),
                        rng.choice(rmse_values[3:] if series_id == 4 else rmse_values),
                        _maybe_corrupt(rng, 10.0, 0.3),
                    )
                )
    return rows


def _generate_versions(rng: Random, runs: list[tuple]) -> list[tuple]:
    return [
        (
            series_id,
            model_name,
            version,
            rng.choice(
                [run[0] for run in runs if run[1] == series_id][:8] + ["unknown"]
            ),
            rng.choice(
                ["Production", "Production", "Archived", "Archived", "Staging", "None"]
            ),
            make_timestamp(_days_before_end(20)),
        )
        for series_id in [*SERIES_IDS, 20]
        for model_name in ("price_forecast", "six_month_forecast")
        for version in rng.sample(range(1, 12), rng.choice([0, 4, 5, 6, 7, 7]))
    ]


def _generate_artifact(rng: Random, run: tuple) -> dict:
    def sample_normal(count: int, mean: float) -> list[float]:
        return [rng.gauss(mean, 3) for _ in range(count)]

    def generate_tree() -> dict:
        features = rng.choices(range(3), k=7)
        return dict(
            features=features,
            thresholds=sample_normal(7, 100),
            leaves=sample_normal(8, 0),
        )

    run_id, model = run[0], run[4]
    artifact = dict(
        run_id=run_id,
        model=model,
        trained_through=_days_before_end(rng.choice([0, 20, 40])),
    )
    artifact["last_values"] = sample_normal(
        {"SARIMAX": 16, "TreeBoost": 7}.get(model, 3), 100
    )
    if model == "SARIMAX":
        coefficients = {
            name: rng.uniform(-0.9, 0.9) for name in ("ar", "ma", "sar", "sma")
        }
        artifact |= dict(last_errors=sample_normal(8, 0), coefficients=coefficients)
    if model == "TreeBoost":
        artifact |= dict(
            base_score=100.0, trees=[generate_tree() for _ in range(rng.randint(1, 5))]
        )
    if rng.random() < 0.15:
        artifact["last_values"] = rng.choice([None, [], [None, 1.0], [NAN] * 7])
    return artifact


def _generate_forecasts(rng: Random, runs: list[tuple]) -> list[tuple]:
    rows = []
    for series_id in SERIES_IDS:
        run_ids = [run[0] for run in runs if run[1] == series_id][:8] + [None]
        for days_ago, hour in rng.sample(
            [(70, 7), (40, 7), (33, 7), (12, 7), (12, 9), (1, 7)], 5
        ):
            forecast_metadata = (
                series_id,
                make_timestamp(_days_before_end(days_ago - 1), hour),
                rng.choice(run_ids),
                _days_before_end(days_ago),
            )
            for step in range(1, rng.choice([2, 15, 15])):
                forecast = _maybe_corrupt(rng, rng.gauss(100, 10), 0.2)
                rows += [
                    (*forecast_metadata, _days_before_end(days_ago - step), forecast)
                ] * rng.choice([1, 1, 2])
    return rows
