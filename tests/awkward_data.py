"""Generates a small synthetic test dataset with far more edge cases than real data."""

import json
import math
import random
from datetime import date, datetime, timedelta
from itertools import count, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chopcast.functions.times import epoch_ms
from chopcast.schemas import FEATURES, MEAN_METRICS, PARAMETERS, PRICES, SCORE
from tests.support import DAY_MS, HOUR_MS, INF, NAN

COINS = [
    "a",
    "A",
    "a ",
    "b_c_2",
    'quo"te, comma',
    "mønt-币",
    "\U0001f4b0",
    "￮",
    "two\nlines",
]
NULL_AND_NON_FINITE = [None, NAN, INF, -INF]

_START_MS = epoch_ms(datetime(2024, 11, 1))
_COLUMN_TYPES = {
    "attempt": pa.int32(),
    "http_status": pa.int32(),
    "fold": pa.int32(),
    "feature_index": pa.int32(),
    "ewm_vol_30d": pa.float64(),
}

MALFORMED_SNAPSHOTS = [
    None,
    " \n",
    "[ ]",
    "[[1, 2",
    "<html>down</html>",
    '{"error": "x"}',
    "[1, 2, 3, 4, 5]",
    "[[1, 1, 1, 1, 1], null]",
    "[[1, 1, 1, 1, 1]] trailing",
    "[[1, 1, 1, 1, 1]]]",
    "[[1, 1, 1, 1]]",
    "[[1, 1, 1, 1, 1], [1, 1, 1, 1, 1, 1]]",
    '[[1, null, "n/a", "", "NaN"]]',
    "null",
]


def _maybe_edge_case(rng: random.Random, probability: float, default, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_candles(rng: random.Random) -> list[dict]:
    rows, seq_counter = [], count(-50)
    for coin, error_rate in zip(
        [*COINS, "flat", "pegged", "dead"], [0, 0.02, 0.1, 0.4] * 3
    ):
        base_price = 10 ** rng.uniform(-6, 4)
        for offset in sorted(rng.randrange(96 * 4) * 6 * HOUR_MS for _ in range(220)):
            base_price *= math.exp(rng.gauss(0, 0.03))
            prices = [base_price * rng.uniform(0.95, 1.05) for _ in PRICES]
            prices = [
                _maybe_edge_case(
                    rng, error_rate, price, [*NULL_AND_NON_FINITE, 0.0, -price]
                )
                for price in prices
            ]
            price_overrides = {
                "flat": [0.1] * 4,
                "pegged": [1.0, rng.choice([1.0, 1.25, 1.5]), 1.0, 1.0],
                "dead": NULL_AND_NON_FINITE,
            }
            load_date = date(2024, 11, 2) + timedelta(
                offset // DAY_MS + _maybe_edge_case(rng, 0.1, 0, [30])
            )
            row = {
                "coin": coin,
                "timestamp_ms": _maybe_edge_case(rng, 0.02, _START_MS + offset, [None]),
                "seq": next(seq_counter) * 2**34,
                **dict(zip(PRICES, price_overrides.get(coin, prices))),
                "load_date": min(load_date, date(2025, 2, 4)),
            }
            rows += [row] * _maybe_edge_case(rng, 0.05, 1, [2, 3])
    edge_case_timestamps = {"timeless": None, "before the epoch": -1}
    return rows + [
        {**rows[0], "coin": coin, "timestamp_ms": ts}
        for coin, ts in edge_case_timestamps.items()
    ]


def _generate_snapshot(rng: random.Random) -> str:
    rows = []
    for day in range(rng.randrange(70, 80), rng.randrange(115, 120)):
        ts = _START_MS + day * DAY_MS
        base_price = 5 + day * 37 % 11
        edge_case_prices = [
            None,
            "n/a",
            "1,024.5",
            "2d",
            " 3",
            "1e999",
            True,
            [1],
            "7.5",
            "-1E-2",
            0,
        ]
        prices = [
            base_price,
            base_price + 1 + day * 13 % 17,
            base_price - 1,
            base_price + 0.5,
        ]
        row = [
            _maybe_edge_case(rng, 0.05, ts, [None, str(ts), ts + 0.5, ts - DAY_MS]),
            *[_maybe_edge_case(rng, 0.04, price, edge_case_prices) for price in prices],
        ]
        rows.append(row[: _maybe_edge_case(rng, 0.03, 5, [0, 3])])
    return json.dumps(rows, indent=rng.choice([None, 1]))


def _generate_snapshot_files(rng: random.Random) -> list[dict]:
    payloads = {
        f"{coin}_2025-03-0{day}.json": _maybe_edge_case(
            rng, 0.2, _generate_snapshot(rng), MALFORMED_SNAPSHOTS
        )
        for coin, day in product(COINS, (2, 3, 4, 5))
        if rng.random() < 0.9
    }
    payloads |= {
        f"bad{i}_2025-03-05.json": text for i, text in enumerate(MALFORMED_SNAPSHOTS)
    }
    payloads["a_2025-03-04.json"] = "[[null, 1, 1, 1, 1]]"
    invalid_names = [
        "_2025-03-09.json",
        "a_2025-02-30.json",
        "a_2025-03-09.JSON",
        "a_2025-3-9.json",
    ]
    payloads |= dict.fromkeys(
        [*invalid_names, "a_2025-03-09.json\n"], _generate_snapshot(rng)
    )
    modified_at = datetime(2025, 3, 9)
    return [
        {"file_name": name, "modified_at": modified_at, "payload": text}
        for name, text in payloads.items()
    ]


def _generate_fetch_responses(rng: random.Random) -> list[dict]:
    start_times = [
        datetime(2025, 3, 5, 23, 59),
        datetime(2025, 3, 6),
        datetime(2025, 3, 6, 12),
    ]
    bodies = [
        *MALFORMED_SNAPSHOTS,
        '"\U0001f4b0"',
        "0",
        '{"a": 1, "a": 2}',
        "1, 2",
        "['a']",
    ]
    return [
        {
            "response_id": response_id,
            "coin": rng.choice([*COINS, "unlisted"]),
            "run_started_at": rng.choice(start_times),
            "attempt": rng.randint(1, 4),
            "http_status": _maybe_edge_case(rng, 0.4, 200, [None, 399, 400, 429]),
            "body": rng.choice(bodies),
        }
        for response_id in range(150)
    ]


def _generate_coin_universe(rng: random.Random) -> list[dict]:
    coins = [*COINS[1:], "flat", "dead", "never seen", rng.choice(COINS[1:])]
    return [
        {"list_position": 3 * index, "coin": coin} for index, coin in enumerate(coins)
    ]


def _generate_feature_rows(rng: random.Random) -> list[dict]:
    rows = []
    for coin in [*COINS, "", " padded ", "#hash", "back\\slash", "cr\r\nlf"]:
        for day in rng.sample(range(70), 30):
            features = {
                name: _maybe_edge_case(
                    rng, 0.01, round(rng.gauss(3, 2), 1), NULL_AND_NON_FINITE
                )
                for name in FEATURES
            }
            features["ewm_vol_30d"] = None
            features["bb_width"] = _maybe_edge_case(
                rng, 0.6, rng.random(), NULL_AND_NON_FINITE
            )
            features["mom_10d"] = _maybe_edge_case(rng, 0.1, 0.0, [-0.0, None])
            features["macd"] = 1.0 if day < 47 else rng.random()
            row_date = date(2024, 11, 15) + timedelta(day)
            label = _maybe_edge_case(rng, 0.05, int(rng.random() < 0.3), [None, 2])
            rows.append({"coin": coin, "date": row_date, **features, "target": label})
    return rows


def _generate_tuning_trials(rng: random.Random) -> list[dict]:
    return [
        {
            "trial_id": trial,
            "run_id": trial // 4,
            **{
                name: _maybe_edge_case(rng, 0.1, rng.random(), [INF])
                for name in PARAMETERS
            },
        }
        for trial in range(24)
    ]


def _generate_fold_scores(rng: random.Random) -> list[dict]:
    return [
        {
            "trial_id": trial,
            "fold": fold,
            "target": _maybe_edge_case(rng, 0.1, rng.randint(0, 1), [None, -1]),
            "probability": _maybe_edge_case(
                rng,
                0.3,
                round(rng.random(), 2) * (trial < 12),
                [*NULL_AND_NON_FINITE, 0.5, -0.0],
            ),
        }
        for trial, fold in product([*range(1, 18), 99], range(3))
        for _ in range(300 if (trial, fold) == (2, 1) else rng.randrange(8))
    ]


def _generate_fold_importances(rng: random.Random) -> list[dict]:
    rows = [
        {
            "run_id": run,
            "fold": fold,
            "feature": FEATURES[index],
            "feature_index": index // 2,
            "importance": (
                0.1
                if run < 3
                else _maybe_edge_case(rng, 0.3, rng.random(), NULL_AND_NON_FINITE)
            ),
        }
        for run, fold in product(range(1, 7), range(3))
        for index in range(3 * run + 1)
        if run < 3 or rng.random() < 0.8
    ]
    return rows + rng.sample(rows, 10)


def _generate_coin_scores(rng: random.Random) -> list[dict]:
    edge_case_scores = [
        *NULL_AND_NON_FINITE,
        0.9000004,
        0.9000001,
        0.0078125,
        0.0234375,
    ]
    rows = [
        {
            "coin": coin,
            "scored_at": datetime(2025, 1, day, hour),
            "date": date(2025, 1, day),
            SCORE: (
                None
                if day == 9
                else _maybe_edge_case(rng, 0.4, rng.random() * 0.9, edge_case_scores)
            ),
        }
        for day, hour in product(range(1, 15), (0, 23))
        for coin in rng.sample(
            [*COINS, "flat", "pegged", "dead"], rng.choice([0, 1, 9, 12])
        )
    ]
    return rows + rng.sample(rows, 10)


def _generate_model_files(rng: random.Random) -> list[dict]:
    malformed_payloads = [
        None,
        "",
        "{}",
        "[]",
        '[{"mean_f1": 1, "gamma": 1}]',
        '{"mean_f1": 0.5, "gamma": 1',
        '{"mean_f1": 0.5, "gamma": 1}}',
        '{"mean_f1": "0.5", "gamma": true}',
        '{"mean_f1": 0.1, "mean_f1": 0.9, "gamma": 1, "gamma": null}',
        '{"MEAN_F1": 0, "gamma": 0.0}',
        '{"mean_f1": 1e999, "gamma": 2E0, "max_depth": [3]}',
    ]
    keys_by_file = {
        "best_params.json": PARAMETERS,
        "tuned_metrics.json": MEAN_METRICS,
        "feature_importance.json": FEATURES,
    }
    rows = [{"model_id": 0, "file_name": "notes.txt", "payload": '{"mean_f1": 1}'}]
    for file_name, keys in keys_by_file.items():
        subsets = [rng.sample(keys, rng.randint(4, len(keys))) for _ in range(12)]
        valid_payloads = [
            json.dumps({key: rng.choice([0.125, 0.5, 3]) for key in subset})
            for subset in subsets
        ]
        rows += [
            {"model_id": model_id, "file_name": file_name, "payload": text}
            for model_id, text in enumerate(malformed_payloads + valid_payloads, 1)
        ]
    return rows


def _generate_report_files(rng: random.Random) -> list[dict]:
    predictions = [
        {"coin": coin, "volatility_probability": rng.random()} for coin in [*COINS, "a"]
    ]
    base_report = {
        "prediction_date": "any",
        "most_volatile_coin": "a",
        "predictions": predictions,
    }
    overrides = [
        {"model_type": "trees"},
        {"model_type": 7},
        {"predictions": []},
        {"predictions": None},
        {"predictions": predictions[0]},
        {"predictions": [*predictions, None]},
        {"predictions": [*predictions, 3]},
        {"predictions": [{"coin": 1, "volatility_probability": 0.5}]},
        {"predictions": [{"coin": "a", "volatility_probability": "0.5"}]},
        {"predictions": [{"coin": "a", "volatility_probability": 1}]},
        {"prediction_date": 20241101},
        {"most_volatile_coin": None},
    ]
    texts = [json.dumps(base_report | override) for override in overrides]
    texts += [None, json.dumps([base_report]), json.dumps(base_report)[:-1]]
    payloads = {
        f"predictions_2024-11-{day:02}.json": text for day, text in enumerate(texts, 1)
    }
    extra_names = [
        "predictions_2024-12-24.json",
        "predictions_2024-12-32.json",
        "x_2025-01-01.json",
    ]
    payloads |= dict.fromkeys(extra_names, json.dumps(base_report))
    return [{"file_name": name, "payload": text} for name, text in payloads.items()]


_TABLE_GENERATORS = {
    "candles": _generate_candles,
    "snapshot_files": _generate_snapshot_files,
    "fetch_responses": _generate_fetch_responses,
    "coin_universe": _generate_coin_universe,
    "feature_rows": _generate_feature_rows,
    "tuning_trials": _generate_tuning_trials,
    "fold_scores": _generate_fold_scores,
    "fold_importances": _generate_fold_importances,
    "coin_scores": _generate_coin_scores,
    "model_files": _generate_model_files,
    "report_files": _generate_report_files,
}


def write_edge_case_tables(folder: Path, seed: int = 7) -> Path:
    rng = random.Random(seed)
    for name, generate_rows in _TABLE_GENERATORS.items():
        rows = generate_rows(rng)
        rng.shuffle(rows)
        columns = {
            key: pa.array([row[key] for row in rows], _COLUMN_TYPES.get(key))
            for key in rows[0]
        }
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return folder
