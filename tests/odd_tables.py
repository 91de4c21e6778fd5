"""Small, skewed test tables: nearly every row is an edge case, and a third of the rows share a key.

All accounts, card codes and corrupted lines are synthetic test data.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from fareguard.sources.schemas import PCA_COLUMNS, TRANSACTION_FIELDS
from tests.support import add_rows

NUM_ROWS = 400
MISSING_NUMBERS = [None, math.nan, math.inf, -math.inf]
CATEGORIES = [
    "suv",
    "suv",
    "suv",
    "SUV",
    " suv",
    "",
    None,
    "None",
    "coupé",
    "coupé",
    "\U0001f697",
    "～",
    'a,"b"',
]
TIMESTAMP_STRINGS = [
    "2025-03-09T02:30:05",
    "2025-03-04 23:59:59",
    "2025-11-02T01:30:00",
    "2024-02-29T10:00:00",
    "2025-02-30T10:15:00",
    "2025-03-04T24:00:00",
    "2025-3-4T12:30:05",
    "2025-03-04T12:30:05Z",
    "2025-03-04T12:30:05\n",
    "2025-03-04",
    "",
    None,
]
VALID_DATES = ["2025-12-29", "2026-1-5", "2024-02-29", "2025-06-01"]
INVALID_DATES = ["2025-02-29", "2025/01/05", "2025-01-05T00", " 2025-01-05", ""]
NON_OBJECT_INPUTS = [None, "", " \t\r\n", "null", "5", '"text"', '[{"a": 1}]']
MALFORMED_JSON = ['{"a": 1', '{"a": 1} x', '{"a": 1}{"a": 2}', "{'a': 1}", "a=1&b=2"]
JSON_NUMBERS = ["5", "5.0", '"05"', '"-7"', '"1e2"', "-2.5e1", '"12,50"', '" 5"']
JSON_VALUES = ['""', "null", "true", '"true"', *JSON_NUMBERS, "[1]", '{"x": 1, "x": 2}']
MERCHANTS = [
    'a "b", c',
    "back\\slash\\",
    "two\nlines",
    "cr\rcrlf\r\n",
    " padded ",
    "#1",
    '"',
    "null",
]


def write_edge_case_tables(data_dir, seed=1):
    """Write each table as two Parquet files and return the data directory."""
    rng = random.Random(seed)
    for table, build_row in ROW_BUILDERS.items():
        rows = [
            build_row(rng, 3 * i + 1)
            for i in range(NUM_ROWS // 10 if table == "price_plans" else NUM_ROWS)
        ]
        if table in ("booking_updates", "price_requests"):
            rows += rng.choices(rows, k=40) + [rows[0]] * 100
        rng.shuffle(rows)
        add_rows(data_dir, table, rows[::2])
        add_rows(data_dir, table, rows[1::2])
    return str(data_dir)


def _random_number(rng, *typical_values):
    return (
        rng.choice([*MISSING_NUMBERS, 0.0, -3.5])
        if rng.random() < 0.25
        else float(rng.choice(typical_values))
    )


def _random_skewed_key(rng):
    return rng.choice([7, 7, None, *rng.sample(range(1, 40), 3)])


def _random_date(rng):
    return (
        None
        if rng.random() < 0.05
        else date(2024, 12, 20) + timedelta(rng.choice([*range(30), *range(60, 90)]))
    )


def _random_timestamp(rng):
    return datetime(2025, 3, 8, 22) + timedelta(
        minutes=50 * rng.randrange(12), microseconds=rng.choice([0, 123456])
    )


def _random_label(rng):
    return rng.choice([0, 0, 0, 1, 1, None, 2])


def _make_listing(rng):
    ratio = _random_number(rng, 2.7, 7.5, 30, 223.2, 500, round(rng.uniform(0, 40), 3))
    price = _random_number(rng, 16, 28, 49.99, 50, 55, 999)
    return (
        _random_skewed_key(rng),
        _random_date(rng),
        _random_number(rng, 9000, 25000),
        rng.choice(CATEGORIES),
        ratio,
        price,
        _random_label(rng),
    )


def _make_card_transaction(rng, position):
    generators = {
        "bigint": lambda: rng.choice([None, 111, 111, 7]),
        "double": lambda: _random_number(rng, 2, 10, 81, rng.randrange(5000) / 2),
        "boolean": lambda: rng.choice([True, False, False, None]),
        "string": lambda: rng.choice([*CATEGORIES, f"rare {position % 90}"]),
    }
    row = {name: generators[dtype]() for name, dtype in TRANSACTION_FIELDS.items()}
    empty_fields = {
        "echo_buffer": rng.choice(MISSING_NUMBERS),
        "transaction_type": rng.choice(["", None]),
    }
    key_fields = {
        "txn_id": position,
        "account_number": _random_skewed_key(rng),
        "transaction_date_time": rng.choice(TIMESTAMP_STRINGS),
    }
    return row | empty_fields | key_fields


def _make_json_object(rng, members):
    members = [
        (key, rng.choice(JSON_VALUES) if rng.random() < 0.08 else value)
        for key, value in members
    ]
    if rng.random() < 0.2:
        members.pop(rng.randrange(len(members)))
    if rng.random() < 0.3:
        extra_key = rng.choice(
            [
                "end",
                "error",
                "",
                "Supply",
                "a.b",
                'q"',
                "\U0001f697",
                rng.choice(members)[0],
            ]
        )
        members.append((extra_key, rng.choice(JSON_VALUES)))
    rng.shuffle(members)
    text = (
        "{"
        + rng.choice([",", " ,\n"]).join(
            f"{json.dumps(key)}: {value}" for key, value in members
        )
        + "}"
    )
    return (
        rng.choice([*NON_OBJECT_INPUTS, *MALFORMED_JSON, "{}"])
        if rng.random() < 0.15
        else rng.choice([text, f" {text}\n"])
    )


def _make_feed_line(rng, position):
    row = _make_card_transaction(rng, position)
    row["merchant_name"] = rng.choice(MERCHANTS)
    non_finite_fields = [
        name
        for name, value in row.items()
        if isinstance(value, float) and not math.isfinite(value)
    ]
    members = [
        (name, '""' if name in non_finite_fields else json.dumps(row[name]))
        for name in TRANSACTION_FIELDS
    ]
    return position, _make_json_object(rng, members)


def _make_booking_line(rng, position):
    def make_csv_field(valid_values, invalid_values):
        text = (
            rng.choice(invalid_values)
            if rng.random() < 0.04
            else rng.choice([*valid_values, *valid_values, ""])
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if rng.random() < 0.3 or set(text) & set(',"')
            else text
        )

    numbers = ["45", "-2.5", "1e2", "0", "49.99", "3E-1"], [
        "$45",
        "inf",
        "NaN",
        " 45",
        "1e999",
        "4,5",
        "45d",
    ]
    fields = [
        make_csv_field(["7", "007", "12", "9" * 18], ["-7", "7.0", "9" * 19]),
        make_csv_field(VALID_DATES, INVALID_DATES),
        make_csv_field(*numbers),
        make_csv_field(
            [name for name in CATEGORIES if name] + ["back\\", " ", "two\nlines", '"'],
            ["x"],
        ),
        make_csv_field(*numbers),
        make_csv_field(*numbers),
        make_csv_field(["0", "1"], ["yes", "2", "01", "1\n"]),
    ]
    line = ",".join(fields)
    header = "vehicle_id,listing_date,tmv,category_grouped,demand_supply_ratio,price,is_booked"
    malformed_lines = [
        None,
        "",
        header,
        ",,,,,,",
        line + ",",
        ",".join(fields[:5]),
        '"' + line,
    ]
    return position, rng.choice(malformed_lines) if rng.random() < 0.15 else line


def _make_price_request(rng, position):
    body = {
        "date": rng.choice(VALID_DATES * 5 + INVALID_DATES),
        "tmv": 19525,
        "category_grouped": rng.choice(CATEGORIES),
        "demand_supply_ratio": rng.choice([0, 1, 9, 4.70207, 900, 1e-12, -1]),
        "supply": rng.choice([0, 4, 100, 30, 121, 0.5, -1]),
        **({"price": 40} if rng.random() < 0.3 else {}),
    }
    return (
        position,
        _random_timestamp(rng),
        _make_json_object(
            rng, [(key, json.dumps(value)) for key, value in body.items()]
        ),
    )


def _make_score(rng, position):
    model = rng.choice(["a", "a", "A", "", "b", "no frauds", None])
    prob = _random_number(rng, 0.1, 0.3, 0.5, 0.7, 0.9, 1, 1.5, rng.random())
    label = 0 if model == "no frauds" else _random_label(rng)
    return (
        position,
        model,
        _random_skewed_key(rng),
        prob,
        label,
        _random_number(rng, 10, 99.5),
        rng.choice([None, *[_random_timestamp(rng)] * 9]),
    )


def _make_plan(rng, position):
    elasticity = _random_number(rng, -2, -2, -1, -0.5, -3.6, -12, -0.01, 0.7)
    return (
        position,
        rng.choice(CATEGORIES),
        _random_number(rng, 1, 0.5),
        elasticity,
        _random_number(rng, 55, 20, 140),
    )


def _make_period(rng, position):
    day = rng.choice([None, *[date(2026, 1, day) for day in range(1, 9)]])
    plan_id = rng.choice([7, 7, None, 2, *range(1, 100, 3)][:: rng.choice([1, 1, 40])])
    return (
        position,
        plan_id,
        day,
        _random_number(rng, 5, 10, 55, 150, 200),
        _random_number(rng, 1, 9, 30, 400),
        _random_number(rng, 4, 30, 100),
    )


def _make_trial_vehicle(rng, position):
    if position == 7:
        return position, "Bern", "suv", "new", date(2025, 1, 2)
    city = rng.choice([*["Bern"] * 5, "bern", "", None])
    arm = rng.choice([*["old", "new"] * 4, "New", None])
    return position, city, rng.choice(CATEGORIES), arm, _random_date(rng)


def _make_trial_listing(rng, position):
    vehicle_id = rng.choice([7, 7, None, 2, *rng.sample(range(1, 90, 3), 4)])
    ratio = _random_number(rng, 2.5, rng.uniform(0, 9))
    return (
        position,
        vehicle_id,
        _random_date(rng),
        ratio,
        _random_number(rng, 50, 55),
        _random_number(rng, 49, 49.99, 50, 999),
        _random_label(rng),
    )


ROW_BUILDERS = {
    "card_txns": _make_card_transaction,
    "card_txn_lines": _make_feed_line,
    "pca_txns": lambda rng, position: {
        **{
            name: _random_number(rng, rng.gauss(0, 1))
            for name in [*PCA_COLUMNS, "elapsed_seconds", "amount"]
        },
        **{
            "txn_id": position,
            "v1": 0.1,
            "v2": None,
            "v3": 4.0 if position == 1 else None,
            "fraud_class": _random_label(rng),
        },
    },
    "holdout_scores": _make_score,
    "booking_history": lambda rng, position: (position, *_make_listing(rng)),
    "booking_lines": _make_booking_line,
    "booking_updates": lambda rng, position: (
        position,
        *_make_listing(rng),
        rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
    ),
    "price_requests": _make_price_request,
    "price_plans": _make_plan,
    "plan_periods": _make_period,
    "trial_vehicles": _make_trial_vehicle,
    "trial_listings": _make_trial_listing,
}
