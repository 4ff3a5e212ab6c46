"""Synthetic feeds that are deliberately far dirtier and more skewed than real data.

One card, one merchant and one id are hot keys, each covering about a third of the rows. Timestamps tie and fall
exactly on window boundaries, and every field is often null, malformed or extreme.
"""

import json
import random

from tests.feeds import (
    CARD_NUMBER,
    make_archive_rows,
    make_history_rows,
    make_message_rows,
    at,
    csv_lines,
    transaction,
)
from txnlake.functions.times import DAY, HOUR, MINUTE
from txnlake.schemas import FIELDS

NAN = float("nan")

# Gaps between events, at and around the thresholds the jobs use.
GAP_SECONDS = [
    0,
    0,
    1,
    59,
    *(
        threshold + offset
        for threshold in (5 * MINUTE, 30 * MINUTE, HOUR)
        for offset in (0, 1)
    ),
]

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
MERCHANTS = [
    "corner shop",
    "Corner Shop ",
    'Joe\'s "Diner", Inc.',
    "Café\\東京",
    "x" * 4000,
    "～",
    "\U0001f600",
]

EDGE_CASE_VALUES = {
    "trans_date_trans_time": [
        "",
        "pending",
        "2024-02-30 10:00:00",
        "03/01/2024 10:00",
        "1969-12-31 23:59:59",
    ],
    "amt": [0.0, -5.0, 0.01, 1e9],
    "dob": ["", "unknown", "1990-02-30", "2030-01-01"],
    "first": ["", " Ada "],
    "street": ["", "  "],
    "category": ["", " Grocery"],
    "merch_lat": [0.0, 999.0, -90.0, NAN],
    "unix_time": [-1, 2**62],
    "is_fraud": [2],
    "trans_num": [""],
}

MALFORMED_BODIES = [
    None,
    b"",
    b"{}",
    b"[1, 2]",
    b"keepalive",
    b"\x8b\xff\xfe",
    b"null",
    b'{"trans_num": "cut',
    b"12",
]

EDGE_CASE_JSON_VALUES = [
    {"amt": "12.5"},
    {"amt": NAN},
    {"amt": 7},
    {"zip": 1.0},
    {"zip": 2**31},
    {"cc_num": 2**63},
    {"cc_num": str(CARD_NUMBER)},
    {"is_fraud": True},
    {"state": 12},
    {"Amt": 1.5, "memo": 'say "amt": 1'},
    {"details": {"amt": "x", "trans_num": None}, "tags": [1, "a"]},
]


def generate_edge_case_feeds(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all four feeds, keyed by feed name."""
    rng = random.Random(seed)
    history_rows = _generate_transactions(rng, "h", 600, start=-30 * DAY)
    csv_rows = _generate_transactions(rng, "c", 200, start=-30 * DAY)
    live_rows = _add_duplicates(
        rng, _generate_transactions(rng, "l", 500, start=0), history_rows
    )
    message_rows = _add_duplicates(
        rng, _generate_transactions(rng, "m", 200, start=0), csv_rows
    )
    return {
        "card_history": make_history_rows(rng.sample(history_rows, len(history_rows))),
        "card_live": _generate_live_events(rng, live_rows),
        "card_csv_lines": make_archive_rows(_generate_csv_exports(rng, csv_rows)),
        "card_messages": _generate_messages(rng, message_rows),
    }


def _generate_transactions(
    rng: random.Random, prefix: str, count: int, start: int
) -> list[dict]:
    rows, seconds = [], start
    for i in range(count):
        seconds += (
            rng.choice([DAY, 2 * DAY, 2 * DAY + 1])
            if rng.random() < 15 / count
            else rng.choice(GAP_SECONDS)
        )
        cardholder = (
            0 if rng.random() < 0.4 else rng.randrange(1, 25 if start < 0 else 30)
        )
        row = transaction(
            "hot" if rng.random() < 0.3 else f"{prefix}{i - (rng.random() < 0.1)}",
            seconds,
            cc_num=CARD_NUMBER + cardholder,
            merchant=(
                "Corner Shop"
                if rng.random() < 0.35
                else rng.choice([*MERCHANTS, f"Only in {prefix}"])
            ),
            category=rng.choice(["grocery", "grocery", "travel", "home"]),
            amt=rng.choice([10.0, 10.0, 50.0, round(rng.lognormvariate(3, 2), 2)]),
            last=f"Example {cardholder // 2}",
            street=f"{(cardholder + 1) // 2 + 100 * (cardholder // 6) + 1000 * (rng.random() < 0.1)} Test Lane",
            state=rng.choice(["TS"] * 9 + ["ts"]),
            merch_lat=rng.choice([40.1, 40.6, -33.9]),
            merch_long=rng.choice([-100.1, -99.6, 180.0]),
            is_fraud=int(rng.random() < 0.25),
        )
        for name in FIELDS:
            if rng.random() < 0.06:
                row[name] = rng.choice([None, *EDGE_CASE_VALUES.get(name, [])])
        rows.append(row | {"seconds": seconds})
    rows[count // 2] |= {"trans_num": f"{prefix}-nan", "amt": NAN}
    return rows


def _add_duplicates(
    rng: random.Random, rows: list[dict], older_rows: list[dict]
) -> list[dict]:
    for row in rng.sample(rows, 20) + rng.sample(older_rows, 20):
        changes = rng.choice([{}, {}, {"amt": 99.0}, {"is_fraud": 1}, {"amt": None}])
        rows.append(
            row
            | changes
            | {"seconds": max(row["seconds"], 0) + rng.choice([1, HOUR, 3 * DAY])}
        )
    return sorted(rows, key=lambda row: row["seconds"])


def _generate_live_events(rng: random.Random, rows: list[dict]) -> list[dict]:
    lags = [0, 0.5, 2, 2, 2, 2, HOUR, HOUR + 0.5, -HOUR, -0.5, 5 * HOUR, 9 * DAY]
    arrivals = sorted(
        ((row["seconds"] + rng.choice(lags), row) for row in rows),
        key=lambda pair: pair[0],
    )
    return [
        row | {"arrival_id": 3 * i, "event_enqueued_ts": at(seconds)}
        for i, (seconds, row) in enumerate(arrivals)
    ]


def _generate_csv_exports(rng: random.Random, rows: list[dict]) -> dict[str, list[str]]:
    bad_numbers = [
        {"amt": "$12.5"},
        {"amt": "12,5"},
        {"amt": "1e2"},
        {"zip": "+7"},
        {"cc_num": "9" * 20},
    ]
    rows = [
        row | {"": i, "Unnamed: 0": i, "entry mode (pos)": "chip"}
        for i, row in enumerate(rows)
    ]
    rows = [
        row | rng.choice(bad_numbers) if rng.random() < 0.1 else row for row in rows
    ]
    header, *lines = csv_lines(rows[150:], ["_c0", *FIELDS, "entry mode (pos)"])
    return {
        "plain.csv": csv_lines(rows[:70], ["Unnamed: 0", *FIELDS]),
        "odd name [2024]+%20/é.csv": [
            "",
            *csv_lines(rows[70:120], ["", *reversed(FIELDS)]),
        ],
        "no_job.csv": csv_lines(
            rows[120:150], [name for name in FIELDS if name != "job"]
        ),
        "_ragged.csv": [
            header,
            "",
            "  ",
            ",,",
            "0,2024-03-01 00:00:00,1",
            f"{lines[0]},surplus",
            *lines,
        ],
        "header_only.csv": csv_lines([]),
        "nothing.csv": [""],
    }


def _generate_messages(rng: random.Random, rows: list[dict]) -> list[dict]:
    def make_body(row: dict) -> str | bytes | None:
        fields = {
            name: row[name]
            for name in rng.sample(list(FIELDS), len(FIELDS))
            if rng.random() > 0.02
        }
        if rng.random() < 0.2:
            fields |= rng.choice(EDGE_CASE_JSON_VALUES)
        text = json.dumps(
            fields,
            ensure_ascii=rng.random() < 0.5,
            indent=rng.choice([None, None, None, 1]),
        )
        return (
            rng.choice([*MALFORMED_BODIES, text[:-1], f"{text} and more"])
            if rng.random() < 0.2
            else text
        )

    messages = [
        message | {"enqueued_time": at(row["seconds"])}
        for message, row in zip(
            make_message_rows(map(make_body, rows)), rows, strict=True
        )
    ]
    return sorted(
        messages + rng.sample(messages, 30), key=lambda message: message["message_id"]
    )
