"""Small randomized input tables made up mostly of edge cases.

All names, responses and corrupted bodies are synthetic. Values are drawn from short
lists, so ties, boundary values and duplicates are frequent.
"""

from __future__ import annotations

import json
import math
from datetime import timedelta
from decimal import Decimal
from random import Random

from skyledger.schemas import TRACKED_COLUMNS, API_VARIABLE_COLUMNS
from tests.support import (
    make_date,
    make_entry,
    make_timestamp,
    make_payload,
    make_raw_row,
    make_response,
    make_run_row,
)

# Names that differ only in case, whitespace or Unicode normalization; the last two sort differently in UTF-8 and UTF-16.
CITIES = (
    "Aby",
    "aby",
    "Aby ",
    "Café",
    "Café",
    'Q"x, Y|Z',
    "",
    "\U0001f326" * 50,
    "Ａ",
    "\U00010400",
)
LONG_NAME = "L" * 51
COORDINATES = (
    ("0", "179.9"),
    ("0", "-179.9"),
    ("0", "179.7"),
    ("0.3", "179.9"),
    ("89.9", "0"),
    ("89.9", "170"),
)
NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
LAST_DAY = 66


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    raw_rows = _make_raw_rows(rng)
    return {
        "weather_daily": raw_rows,
        "weather_batches": _make_records(rng),
        "weather_history": _make_versions(rng, raw_rows),
        "api_responses": _make_responses(rng),
        "city_registry": _make_entries(),
        "chart_requests": _make_chart_requests(rng),
        "load_runs": _make_runs(),
        "weather_codes": [
            {
                "weather_code": 0,
                "description": ' padded, "quoted"\nand broken ',
                "category": "Fair",
            },
            {"weather_code": 1, "description": "", "category": "fair"},
            {"weather_code": 2, "description": "−5 °C\\\r\n#", "category": ""},
            {"weather_code": 3, "description": "null", "category": "Fair"},
        ],
    }


def _make_readings(rng: Random) -> dict:
    def sample_value(*values: float) -> float | None:
        return rng.choice(NON_FINITE_VALUES if rng.random() < 0.08 else values)

    min_temp = rng.randrange(-30, 90) / 10 + rng.choice([0] * 30 + [40, -40])
    return {
        "temp_max_c": sample_value(
            min_temp + 7.3, min_temp + 4.0, min_temp + 4.0, min_temp, min_temp - 1
        ),
        "temp_min_c": sample_value(min_temp),
        "temp_mean_c": sample_value(
            min_temp + 2.005, min_temp + 2.5, min_temp + 1 / 3, None
        ),
        "precipitation_mm": sample_value(
            *[0.0] * 9, 0.1, 0.999, 1.0, 2.5, 10.0, 31.255, -0.5
        ),
        "rain_mm": sample_value(0.0, 1.5),
        "precipitation_hours": sample_value(0.0, 3.0),
        "wind_speed_max_kmh": sample_value(12.1, 12.1, 30.0),
        "weather_code": rng.choice([0, 1, 2, 3, 9, -1, None]),
    }


def _make_raw_rows(rng: Random) -> list[dict]:
    def make_row(city: str, day: int, coords: tuple[str, str], **overrides) -> dict:
        metadata = {
            "latitude": Decimal(coords[0]) - rng.choice([0, 0, 0, Decimal("0.000001")]),
            "longitude": Decimal(coords[1]),
            "timezone": rng.choice([None, "UTC", "utc", ""]),
            "is_forecast": rng.random() < (0.9 if day > 60 else 0.04),
            "load_run_id": rng.choice([None, "old", "Old"]),
            "loaded_at": rng.choice([None, make_timestamp(60), make_timestamp(61)]),
        }
        return make_raw_row(city, day, **(_make_readings(rng) | metadata | overrides))

    rows = []
    for city in CITIES:
        coords = rng.choice(COORDINATES)
        for day in range(rng.randrange(-70, 0), LAST_DAY - rng.randrange(8)):
            rows += [
                make_row(city, day, coords)
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3]))
            ]
    constants = {
        "temp_max_c": 0.3,
        "temp_min_c": 0.1,
        "temp_mean_c": 0.1,
        "precipitation_mm": 0.0,
        "is_forecast": False,
    }
    for index, coords in enumerate(COORDINATES):
        rows += [
            make_row(f"Flat {index}", day, coords, **constants)
            for day in range(1, 56)
            if day != 9 + index
        ]
        rows += [
            make_row(
                f"Flat {index}", day, coords, **constants | {"temp_mean_c": day**2}
            )
            for day in range(56, 60)
        ]
    rows += [
        make_row("Forecast only", day, COORDINATES[0], is_forecast=True)
        for day in (50, 53)
    ]
    rows += [make_row("Sparse", day, COORDINATES[1]) for day in (-500, 1, 7, 45)]
    rows += [make_row("Long", day, COORDINATES[2]) for day in range(-450, 20)]
    rows += [make_raw_row("Blank", 3), *rng.choices(rows, k=60)]
    rng.shuffle(rows)
    return rows


def _make_runs() -> list[dict]:
    start_days = {
        "b": 62,
        "a": 62,
        "twice": 63,
        "c": 64,
        "empty": 65,
        "long": 66,
        "d": 67,
        "e": 68,
    }
    return [
        *[make_run_row(run_id, day) for run_id, day in start_days.items()],
        make_run_row("old", 60, "loaded"),
        make_run_row("R" * 251, 60, "loaded"),
        make_run_row("f2", 69, "fetched", past_days=3, forecast_days=2),
        make_run_row("f1", 69, "fetched", past_days=0),
        make_run_row("f3", 70, "fetched"),
        make_run_row("silent", 71, "fetched"),
    ]


def _make_records(rng: Random) -> list[dict]:
    readings_pool = [_make_readings(rng) for _ in range(3)]

    def make_city_records(run_id: str, city: str) -> list[dict]:
        first_day = rng.randrange(25, 64)
        metadata = {
            "run_id": run_id,
            "latitude": rng.choice([0.0000005, -12.3456785, 89.95]),
            "longitude": 179.9,
            "timezone": rng.choice([None, "Z" * 50]),
            "fetched_at": make_timestamp(rng.choice([50, 62, 63, 67, 79]))
            + timedelta(microseconds=rng.randrange(2)),
        }
        days = [
            day
            for day in range(first_day, first_day + rng.randrange(1, 30))
            if rng.random() < 0.85
        ]
        return [
            make_raw_row(
                city,
                day,
                **rng.choice(readings_pool),
                **metadata,
                is_forecast=rng.random() < 0.4,
            )
            for day in days
        ]

    rows = []
    for run_id in (
        "a",
        "b",
        "twice",
        "c",
        "long",
        "d",
        "e",
        "old",
        "unknown",
        "R" * 251,
    ):
        for city in rng.sample([*CITIES, "New"], 7):
            rows += make_city_records(run_id, city)
    row_by_run = {row["run_id"]: row for row in rows}
    rows += [
        row_by_run["twice"],
        row_by_run["long"] | {"city": LONG_NAME},
        row_by_run["long"] | {"timezone": LONG_NAME},
    ]
    rows += [
        row_by_run["old"] | {"latitude": value}
        for value in (math.nan, 999.9999996, 999.9999994, -math.inf)
    ]
    rng.shuffle(rows)
    return rows


def _make_versions(rng: Random, raw_rows: list[dict]) -> list[dict]:
    raw_by_key = {(row["city"], row["date"]): row for row in raw_rows}
    versions = []
    for city in (*CITIES, "Gone", "Flat 0"):
        for day in range(40, 62):
            timestamps = sorted(
                rng.sample(
                    [
                        make_timestamp(n, hours)
                        for n in range(48, 60)
                        for hours in (0, 0.01, 12)
                    ],
                    5,
                )
            )
            for index, valid_from in enumerate(timestamps[: rng.randrange(5)]):
                random_state = _make_readings(rng) | {"is_forecast": rng.random() < 0.6}
                state = (
                    raw_by_key.get((city, make_date(day)), random_state)
                    if rng.random() < 0.3
                    else random_state
                )
                valid_to = rng.choice(
                    [timestamps[index + 1]] * 4
                    + [None, None, valid_from, make_timestamp(55, 12)]
                )
                key = {
                    "weather_key": f"{city}|{make_date(day)}",
                    "city": city,
                    "date": make_date(day),
                }
                tracked = {name: state[name] for name in TRACKED_COLUMNS}
                versions.append(
                    key
                    | tracked
                    | {
                        "loaded_at": None,
                        "valid_from": valid_from,
                        "valid_to": valid_to,
                    }
                )
    for version in rng.sample(versions, 12):
        version |= rng.choice([{"date": make_date(2)}, {"city": "Renamed"}])
    return [*versions, versions[0] | {"weather_key": "no date in it"}]


def _make_entries() -> list[dict]:
    invalid_lats = (
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "1,5",
        "1d",
        "0x10",
        "1e",
        ".",
        "1\n",
        "\t1",
        "90.0000001",
        "1e999",
        None,
    )
    valid_lats = ("90", "-90.0", " +1.5 ", "1.", ".5", "1.23456785e1", "-0")
    rows = [
        (city, valid_lats[index % len(valid_lats)], "-180")
        for index, city in enumerate((*CITIES, "New", LONG_NAME))
    ]
    rows += [
        (f"Bad {index}", latitude, "180.1" if index % 2 else "0")
        for index, latitude in enumerate(invalid_lats)
    ]
    rows += [
        ("Twin", "1", "1"),
        ("Twin", "x", "1"),
        (None, "1", "1"),
        (None, None, None),
        ("Blank", "10", "20"),
    ]
    return [
        make_entry(index, *row, timezone=(None, "", "UTC")[index % 3])
        for index, row in enumerate(rows)
    ]


def _make_response_body(rng: Random) -> str | None:
    first_day = rng.randrange(55, 70)
    days = [
        day
        for day in range(first_day, first_day + rng.randrange(9))
        if rng.random() < 0.85
    ]
    rng.shuffle(days)
    payload = make_payload(days, latitude=1.0)
    daily = payload["daily"]
    for variable in API_VARIABLE_COLUMNS:
        daily[variable] = [rng.choice([None, 3, 12.5, 13.0, -2.5, 1e-7]) for _ in days]
    payload |= rng.choice(
        [{}, *[{"timezone": zone} for zone in ("UTC", "UTC", None, LONG_NAME)]]
    )
    payload |= rng.choice(
        [
            {},
            *[
                {"utc_offset_seconds": offset}
                for offset in (-1, -90000, "-1", -1.5, None, [])
            ],
        ]
    )
    if rng.random() < 0.3:
        count = len(days)
        variable = rng.choice(list(API_VARIABLE_COLUMNS))
        bad_arrays = (
            None,
            "[1]",
            {},
            5,
            [1] * (count + 1),
            ["1.5"] * count,
            ["NaN"] * count,
            [True] * count,
            [[1]] * count,
        )
        dates = (
            "2026-02-30",
            "2026-7-01",
            "2026-07-01 ",
            "2026-07-01T00:00",
            20260701,
            None,
            make_date(first_day).isoformat(),
        )
        daily |= rng.choice(
            [
                {variable: rng.choice(bad_arrays)},
                {"time": [*daily["time"][1:], rng.choice(dates)]},
            ]
        )
    payload["daily"] = dict(rng.sample(sorted(daily.items()), len(daily)))
    body = json.dumps(payload, indent=rng.choice([None, 1]))
    malformed = (
        None,
        "",
        "null",
        body[:-1],
        body + "}",
        body + " x",
        body + body,
        f"[{body}]",
        body.replace('"', "'"),
    )
    return (
        rng.choice([*malformed, '{"daily": []}', '{"daily": {"time": "x"}}'])
        if rng.random() < 0.15
        else body
    )


def _make_responses(rng: Random) -> list[dict]:
    rows = []
    for response_id in rng.sample(range(1000), 260):
        metadata = {
            "attempt": rng.choice([0, 1, 1, 2, 3, 4, 5]),
            "fetched_at": make_timestamp(
                rng.choice([62, 65]), rng.choice([0, 0, 1 / 12, 0.08, 23.99])
            ),
            "status": rng.choice([200] * 14 + [None, 429, 500, 204]),
        }
        body = (
            _make_response_body(rng)
            if metadata["status"] != 500
            else "\U0001f326" * 400
        )
        city = rng.choice([*CITIES, "New", "Twin", "Unlisted", LONG_NAME])
        rows.append(
            make_response(
                response_id,
                rng.choice(["f1", "f2", "f3", "old", "unknown"]),
                city,
                body,
                **metadata,
            )
        )
    return rows + rng.choices(rows, k=30)


def _make_chart_requests(rng: Random) -> list[dict]:
    charts = (
        "daily_mean",
        "moving_avg",
        "rolling_rain",
        "anomaly",
        "dry_spell",
        "Anomaly",
    )
    cities = (*CITIES, "Flat 0", "Flat 1", "Sparse", "Blank", "Unknown", None)
    return [
        {
            "request_id": request_id,
            "requested_at": make_timestamp(60),
            "chart": rng.choice(charts),
            "cities": rng.choice(
                [
                    None,
                    [],
                    [None],
                    *[rng.choices(cities, k=size) for size in range(1, 7)],
                ]
            ),
            "start_date": rng.choice(
                [None, make_date(-600), make_date(10), make_date(30), make_date(200)]
            ),
            "end_date": rng.choice([None, None, make_date(10), make_date(31)]),
        }
        for request_id in range(50)
    ]
