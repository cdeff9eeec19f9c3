"""Small input tables with a high density of edge cases.

All data, including the deliberately corrupted text, is synthetic.
"""

from __future__ import annotations

import csv
import math
import random
from datetime import date, datetime, timedelta

from churnmart import schema
from churnmart.functions.text import MISSING_TOKENS
from tests.support import (
    EXTRACT,
    HEADER,
    format_csv_line,
    format_csv_lines,
    with_raw_names,
)

HOT_ID = "POOLED"
IDS = [f"{n:04d}-C" for n in range(70)] + [
    "007",
    "7",
    "7 ",
    " 7",
    "0001-c",
    " ",
    "é",
    "😀",
    "～",
]

TYPICAL_VALUES = {name: ["Yes", "No"] for name in schema.CATEGORICAL_FEATURES} | {
    "gender": ["Female", "Male"],
    "senior_citizen": ["0", "1"],
    "contract": ["Month-to-month", "One year", "Two year"],
    "payment_method": ["Electronic check", "Credit card", 'Voucher "A", prepaid'],
    "internet_service": ["DSL", "Fiber optic"],
    **{name: ["No"] for name in schema.SERVICE_FLAGS[:4]},
}
EDGE_CASE_TEXT = [
    *("YES", " Yes", "yes\u00a0", "Yes\u200b", " NA"),
    *("a|b", "it's", "back\\", '"', "É", "é", " "),
]
EDGE_CASE_NUMBERS = [
    *(
        "0",
        "-0",
        "2.0",
        "+3.",
        ".5",
        "1e1",
        "1.2E+3",
        " 7\t",
        "\u20038\x1f",
        "-4",
        "2147483647",
    ),
    *(
        "2147483648",
        "-2147483648",
        "inf",
        "-Infinity",
        "1e999",
        "NAN",
        " nan ",
        "12d",
        "0x1p3",
    ),
    *("1,234.5", "１２", "1_0", "1e", ".", "+", " ", "\u00a0"),
]
LABELS = [
    "Yes",
    "No",
    "No",
    "No",
    " yes\t",
    "YES",
    "\u00a0No",
    "1",
    "true",
    "Yes\u200b",
    "yeſ",
]
EDGE_CASE_AMOUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -12.5, 900.0]
SNAPSHOT_DATES = [
    date(2024, month, day) for month, day in ((1, 31), (3, 1), (4, 30), (5, 30))
] + [
    date(2024, 9, 15),
    date(2024, 9, 16),
    date(2024, 11, 30),
    date(2024, 12, 31),
]


def make_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    star_tables = _make_star(rng)
    extract = [
        with_raw_names(_make_raw_row(rng)) | {"src_pos": 3 * n - 50} for n in range(260)
    ]
    tables = {
        **star_tables,
        EXTRACT.name: extract,
        schema.LINE_ARCHIVE.name: _make_line_archive(rng),
        schema.FEED.name: _make_feed(rng),
        schema.FACT_STAGING.name: _make_staged_facts(rng, star_tables),
        schema.SNAPSHOT.name: _make_snapshots(rng),
        schema.SCORECARD_RULES.name: _make_scorecard_rules(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_edge_case(rng: random.Random, probability: float, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_raw_row(rng: random.Random) -> dict:
    row = {
        name: _maybe_edge_case(
            rng, 0.02, EDGE_CASE_TEXT, rng.choice(TYPICAL_VALUES[name])
        )
        for name in TYPICAL_VALUES
    }
    numeric_fields = {
        "senior_citizen": row["senior_citizen"],
        "tenure": str(rng.randrange(5)),
        "monthly_charges": rng.choice(["20", "20.004", "70.35"]),
        "total_charges": rng.choice(["", "100", "100.006"]),
    }
    row |= {
        name: _maybe_edge_case(rng, 0.15, EDGE_CASE_NUMBERS, text)
        for name, text in numeric_fields.items()
    }
    row["customer_id"] = _maybe_edge_case(rng, 1 / 3, [HOT_ID], rng.choice(IDS))
    row["churn"] = rng.choice(LABELS)
    return {
        name: _maybe_edge_case(rng, 0.015, [None, *MISSING_TOKENS], row[name])
        for name in row
    }


def _make_line_archive(rng: random.Random) -> list[dict]:
    def make_rows(count: int) -> list[dict]:
        return [
            _make_raw_row(rng) | {"notes": 'called, said "later"'} for _ in range(count)
        ]

    shuffled_header = dict(
        rng.sample([*HEADER.items(), ("notes", "AgentNotes")], len(HEADER) + 1)
    )
    header, valid_line = format_csv_lines([dict.fromkeys(HEADER, "1")])
    misquoted_lines = ['"' + valid_line, '"1"x' + valid_line[1:], valid_line + '"']
    malformed_lines = [
        "",
        " ",
        valid_line + ",",
        valid_line[2:],
        *misquoted_lines,
        header,
    ]
    files = {
        "a.csv": format_csv_lines(make_rows(90))
        + malformed_lines
        + ['5" disk' + valid_line[1:], 'a""b' + valid_line[1:]],
        "B 50%+x=1.csv": format_csv_lines(make_rows(40), shuffled_header)
        + ['"a""' + valid_line[1:]],
        "dir/é.csv.gz": format_csv_lines(
            make_rows(20), HEADER | {"customer_id": "customer_id"}
        ),
        "_quoted.csv": [
            format_csv_line(line, csv.QUOTE_ALL)
            for line in csv.reader(format_csv_lines(make_rows(20)))
        ],
        "": format_csv_lines(make_rows(3)),
        "clean.csv": [header, valid_line, ""],
        "header_only.csv": [header],
        "lacks_total.csv": format_csv_lines(
            make_rows(4), HEADER | {"total_charges": "totalcharges"}
        ),
        "both_ids.csv": format_csv_lines(
            make_rows(4), HEADER | {"notes": "customer_id"}
        )
        + ["short"],
        "blank_first.csv": ["", header, valid_line],
    }
    return [
        {"file_name": name, "line_no": 9_000 * index - 250_000, "raw_line": line}
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _make_feed(rng: random.Random) -> list[dict]:
    extract_dates = [
        date(2025, 2, 28),
        date(2025, 3, 31),
        date(2025, 4, 30),
        date(2025, 7, 31),
    ]
    delays = [timedelta(days=days) for days in (1, 1, 2, 8, 70)] + [
        timedelta(8, microseconds=-1)
    ]
    message_ids = iter(rng.sample(range(-1000, 1000), 900))
    feed = []
    for _ in range(400):
        payload = with_raw_names(_make_raw_row(rng)) | {
            "extract_date": rng.choice(extract_dates)
        }
        for _ in range(rng.choice([1, 1, 1, 2])):
            received_at = datetime.fromordinal(
                payload["extract_date"].toordinal()
            ) + rng.choice(delays)
            message = payload | {
                "message_id": next(message_ids) * 2**52,
                "received_at": received_at,
            }
            feed += [message] * rng.choice([1, 1, 1, 1, 2, 5])
    return feed


def _make_measures(rng: random.Random) -> dict:
    return {
        "tenure": _maybe_edge_case(rng, 0.1, [None, -1, 500], rng.randrange(14)),
        "monthly_charges": _maybe_edge_case(
            rng, 0.15, EDGE_CASE_AMOUNTS, float(rng.randrange(40, 60, 5))
        ),
        "total_charges": _maybe_edge_case(
            rng, 0.1, EDGE_CASE_AMOUNTS, rng.randrange(200_000) / 100
        ),
        "churn": rng.choice([0, 0, 0, 0, 1, None]),
    }


def _make_star(rng: random.Random) -> dict[str, list[dict]]:
    star_tables = {}
    for dimension in schema.DIMENSIONS:
        members = {
            tuple(rng.choice(TYPICAL_VALUES[name]) for name in dimension.attributes)
            for _ in range(20)
        }
        surrogate_keys = rng.sample(range(-3, 60), len(members))
        star_tables[dimension.table.name] = [
            dict(zip(dimension.table.columns, (key, *member)))
            for key, member in zip(surrogate_keys, sorted(members))
        ]
    star_tables[schema.DIM_CUSTOMER.name] = [
        {"customer_id": customer_id, "senior_citizen": rng.choice([0, 1, None])}
        | {
            name: rng.choice([None, "", "É ", *TYPICAL_VALUES[name]])
            for name in ("gender", "partner", "dependents")
        }
        for customer_id in [*IDS[2:], HOT_ID, ""]
    ]
    star_tables[schema.FACT.name] = [
        {
            "customer_id": customer_id,
            **_make_surrogate_keys(rng, star_tables, 0.01, [999]),
            **_make_measures(rng),
        }
        for customer_id in [*IDS[:50], *IDS[70:], ""]
    ]
    return star_tables


def _make_surrogate_keys(
    rng: random.Random, star_tables: dict, invalid_rate: float, invalid_keys: list
) -> dict:
    return {
        d.key: _maybe_edge_case(
            rng,
            invalid_rate,
            invalid_keys,
            rng.choice(star_tables[d.table.name][:2])[d.key],
        )
        for d in schema.DIMENSIONS
    }


def _make_staged_facts(rng: random.Random, star_tables: dict) -> list[dict]:
    return [
        {
            "staging_id": 7 * index,
            "customer_id": _maybe_edge_case(
                rng, 0.4, [HOT_ID, HOT_ID, None, "stranger"], rng.choice(IDS)
            ),
            **_make_surrogate_keys(rng, star_tables, 0.08, [None, -99, 999]),
            **_make_measures(rng),
            "churn": rng.choice([0, 0, 0, 1, None, 2, -1]),
        }
        for index in range(150)
    ]


def _make_snapshots(rng: random.Random) -> list[dict]:
    snapshots = []
    for customer_id in [*IDS, ""]:
        attributes = {
            name: rng.choice(values) for name, values in TYPICAL_VALUES.items()
        }
        for as_of_date in SNAPSHOT_DATES[rng.choice([0, 0, 0, 2, 7]) :]:
            changed_col = rng.choice([*TYPICAL_VALUES])
            attributes[changed_col] = _maybe_edge_case(
                rng,
                0.2,
                [None, "", *EDGE_CASE_TEXT],
                rng.choice(TYPICAL_VALUES[changed_col]),
            )
            attributes["senior_citizen"] = rng.choice([0, 0, 1, None, -2])
            if rng.random() < 0.8:
                key = {"as_of_date": as_of_date, "customer_id": customer_id}
                snapshots.append(key | attributes | _make_measures(rng))
    # One date has no churn, to exercise zero denominators in rates, lifts and correlations.
    zero_churn_date = SNAPSHOT_DATES[1]
    return [
        row | {"churn": 0} if row["as_of_date"] == zero_churn_date else row
        for row in snapshots
    ]


def _make_scorecard_rules() -> list[dict]:
    rules = [
        ("v10", "base", None, None, None, -5000),
        ("v10", "contract", "One year", None, None, 90_000),
        ("V9", "unheard_of", "x", None, None, 5),
        ("v9", "base", "ignored", 1.0, 0.0, -150),
        ("v9", "base", None, None, None, -20),
        ("v9", "contract", "Month-to-month", 5.0, None, 70),
        ("v9", "contract", "Month-to-month", None, None, 5),
        ("v9", "contract", "Two year", None, None, -90),
        ("v9", "contract", None, None, None, 1000),
        ("v9", "partner", "it's", None, None, 11),
        ("v9", "partner", "back\\", None, None, 12),
        ("v9", "gender", "", None, None, 13),
        ("v9", "payment_method", 'Voucher "A", prepaid', None, None, 20),
        ("v9", "tech_support", "Yes", None, None, -40),
        ("v9", "senior_citizen", "0", 1.0, None, 35),
        ("v9", "tenure", None, None, 3.0, 60),
        ("v9", "tenure", None, 2.0, 12.0, 15),
        ("v9", "monthly_charges", None, 50.0, math.inf, 25),
        ("v9", "total_charges", None, None, None, 7),
        ("v9", "total_charges", None, -math.inf, 100.0, 3),
        ("v9", "churn", None, 1.0, None, 500),
        ("v9", "customer_id", HOT_ID, None, None, 500),
    ]
    columns = schema.SCORECARD_RULES.columns
    return [dict(zip(columns, (rule_id, *rule))) for rule_id, rule in enumerate(rules)]
