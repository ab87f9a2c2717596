"""Generate a small retail dataset covering the edge cases that the input schemas allow.

All data is synthetic, including the malformed export records. Low cardinality makes ties
common, and timestamps cluster around the cutoffs used by the jobs.
"""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support.tables import line

# U+FFFD sorts before the emoji by code point, but after it in UTF-16.
CODES = [
    "A",
    "a",
    "A ",
    " a",
    "",
    "B,1",
    'C"2',
    "ß",
    "\ufffd",
    "😀",
    "FREIGHT",
    *(f"P{n}" for n in range(14)),
]
COUNTRIES = ["Norland"] * 8 + [
    "norland",
    "Norland ",
    "Unknown",
    "",
    None,
    "Côte d'Or",
    "' OR 1=1 --",
]
DESCRIPTIONS = [
    *[
        "red mug",
        " RED  MUG ",
        "Red Mug",
        None,
        "",
        "  ",
        "\t",
        "NULL",
        "%NULL",
        "%0A",
        "straße",
        "\\",
        '\\"',
        '"',
    ],
    *[
        'a, "b"',
        "one\ntwo",
        "one\r\ntwo\r",
        "\x00",
        "\ufeffx",
        "\uffff",
        "#1",
        "\u2028",
        "long " * 900,
    ],
]
CUSTOMERS = [None] * 12 + [7] * 12 + [0, -5, -3, 9, 10, 100, 2**62, *range(20, 70)]
QUANTITIES = [1] * 10 + [2, 2, 2, 3, 12, 0, -1, -2, None]
PRICES = ["1.00"] * 6 + ["2.50", "2.50", "0.01", "19.99", "0.00", "-1.00", None]

# Cutoffs, the instants just before them, and a time in the DST gap of the test time zone.
BOUNDARIES = [
    *[
        datetime(2024, 12, 1),
        datetime(2025, 3, 1),
        datetime(2025, 6, 1),
        datetime(2025, 12, 1),
    ],
    *[
        datetime(2024, 11, 30, 23, 59, 59, 999999),
        datetime(2025, 5, 31, 23, 59, 59, 999999),
    ],
    *[
        datetime(2025, 11, 30, 23, 59, 59, 999999),
        datetime(2024, 2, 29, 12),
        datetime(2024, 3, 10, 2, 30),
    ],
]

_GOOD_RECORD = ["1", "A", "mug", "2", "2024-03-10 02:30:00", "1.50", "7.0", "Norland"]
_FIELD_VARIANTS = [
    ["", '""', " ", "Invoice", '"Invoice"', "#1", "\ufeff1", '"1"x'],
    ["", '"A,B"', " A ", "NULL", '"""A"""', '"' + 'x""' * 9000 + '"'],
    [
        "",
        '""',
        '""""',
        '"a\nb"',
        "a\nb",
        '"a\r\nb"',
        'a"b',
        '"a',
        ' "a"',
        '"a" ',
        "\\",
        '"\\"',
        "%25",
        "\x00",
    ],
    [
        "",
        '"3"',
        "-0",
        "007",
        "+1",
        " 1",
        "1.0",
        "999999999",
        "1234567890",
        "two",
        "\u0663",
        "1\n",
        "-",
    ],
    [
        "",
        "2023-02-29 10:00:00",
        "2024-02-29 23:59:59",
        "2024-1-05 10:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05",
    ]
    + [
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "2024-01-05T10:00:00",
    ],
    ["", "0", "-3.5", "1.", ".5", "1.234", "99999999.99", "123456789", "1e2", '"1,50"'],
    ["", "7", "7.00", "7.5", "-7", "9" * 18 + ".0", "9" * 19],
    ["", '""', "Norland\r", "Norland\n", '"Nor""land"', "Norland,", '"', "\uffff"],
]


def generate_edge_case_tables(
    seed: int = 1, n_invoices: int = 700
) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    historical_lines = _lines(
        rng, range(n_invoices), datetime(2021, 12, 1), datetime(2025, 12, 9)
    )
    return {
        "invoice_lines": historical_lines,
        "line_feed": _generate_feed(rng, n_invoices),
        "invoice_revisions": _generate_revisions(rng, n_invoices),
        "export_rows": _generate_export_records(),
        "stock_catalog": _generate_catalog(rng),
        "dashboard_views": _generate_views(rng),
        "segment_rules": _generate_segment_rules(rng),
        **_generate_tpch_tables(rng),
    }


def _generate_timestamp(rng: Random, start: datetime, end: datetime) -> datetime:
    """Return a random timestamp in the range, skipping May 2023 so that every time series has a gap."""
    boundaries = [boundary for boundary in BOUNDARIES if start <= boundary <= end]
    if boundaries and rng.random() < 0.1:
        return rng.choice(boundaries)
    ts = start + timedelta(hours=rng.randrange((end - start).days * 24))
    return (
        ts + timedelta(days=40)
        if datetime(2023, 4, 27) <= ts < datetime(2023, 6, 2)
        else ts
    )


def _generate_item(rng: Random) -> dict:
    price = rng.choice(PRICES)
    return {
        "stock_code": rng.choice(CODES[: rng.choice([4, 11, len(CODES)])]),
        "description": rng.choice(DESCRIPTIONS),
        "quantity": rng.choice(QUANTITIES),
        "price": price and Decimal(price),
    }


def _lines(
    rng: Random, invoice_ids: range, start: datetime, end: datetime
) -> list[dict]:
    rows = []
    for invoice_id in invoice_ids:
        invoice_ts = _generate_timestamp(rng, start, end)
        # Customers active in only one half-year ensure that every cohort and both churn labels are populated.
        short_term_customer_id = (
            1000 + invoice_ts.toordinal() // 180 * 10 + rng.randrange(10)
        )
        customer_id = rng.choice([rng.choice(CUSTOMERS), short_term_customer_id])
        header = line(
            invoice_id,
            at=invoice_ts,
            customer=customer_id,
            country=rng.choice(COUNTRIES),
        )
        for _ in range(rng.choice([1, 1, 2, 4, 7, 12])):
            overrides = {
                "customer_id": rng.choice(CUSTOMERS),
                "country": rng.choice(COUNTRIES),
                "invoice_ts": invoice_ts
                + rng.choice([timedelta(microseconds=-1), timedelta(days=3)]),
            }
            row = (
                header
                | _generate_item(rng)
                | {
                    name: value
                    for name, value in overrides.items()
                    if rng.random() < 0.04
                }
            )
            rows += [row] * rng.choice([1] * 12 + [2, 3])
    rng.shuffle(rows)
    return rows


def _add_redeliveries(rng: Random, rows: list[dict]) -> list[dict]:
    delivered_rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(delivered_rows)
    return delivered_rows


def _generate_feed(rng: Random, n_invoices: int) -> list[dict]:
    """Generate feed rows whose first invoice IDs overlap with the historical invoices."""
    lines = _lines(
        rng,
        range(n_invoices - 20, n_invoices + 200),
        datetime(2025, 9, 1),
        datetime(2026, 8, 15),
    )
    delays = [timedelta(hours=hours) for hours in (0, 0, 1, -1, 48, 2000)] + [
        timedelta(hours=48, microseconds=1)
    ]
    feed_rows = [
        row | {"line_id": n, "sent_ts": row["invoice_ts"] + rng.choice(delays)}
        for n, row in enumerate(lines)
    ]
    return _add_redeliveries(rng, feed_rows)


def _generate_revisions(rng: Random, n_invoices: int) -> list[dict]:
    revisions = [
        {
            "revision_id": revision_id,
            "invoice": str(rng.randrange(n_invoices - 60, n_invoices + 10)),
            "revised_ts": datetime(2026, 1, rng.randint(1, 3)),
            "voided": rng.random() < 0.25,
            "invoice_ts": _generate_timestamp(
                rng, datetime(2021, 10, 1), datetime(2026, 2, 1)
            ),
            "customer_id": rng.choice(CUSTOMERS),
            "country": rng.choice(COUNTRIES),
            "new_lines": rng.choice(
                [
                    None,
                    [],
                    [None, _generate_item(rng)],
                    *[[_generate_item(rng), _generate_item(rng)] * 2] * 3,
                ]
            ),
        }
        for revision_id in range(150)
    ]
    return _add_redeliveries(rng, revisions)


def _generate_export_records() -> list[dict]:
    texts = [
        None,
        "",
        ",,,,,,,",
        "Invoice,StockCode",
        ",".join(_GOOD_RECORD[:-1]),
        *[",".join(_GOOD_RECORD)] * 2,
    ]
    for position, variants in enumerate(_FIELD_VARIANTS):
        texts += [
            ",".join([*_GOOD_RECORD[:position], field, *_GOOD_RECORD[position + 1 :]])
            for field in variants
        ]
    files = ["north.csv", "North.csv", "a/b=c.csv", ""]
    return [
        {"record_id": n, "file_name": files[n % len(files)], "raw_text": text}
        for n, text in enumerate(texts)
    ]


def _generate_catalog(rng: Random) -> list[dict]:
    return [
        {
            "entry_id": entry_id,
            "stock_code": rng.choice(CODES),
            "title": rng.choice(DESCRIPTIONS),
            "brand": rng.choice(["Elm", "elm", "Oak", "Yew", "", None]),
            "category": rng.choice(["Home", "Garden", "Unknown", None]),
        }
        for entry_id in rng.sample(range(-20, 100), 40)
    ]


def _generate_views(rng: Random) -> list[dict]:
    dates = [None] * 4 + [
        date(2020, 1, 1),
        date(2024, 11, 30),
        date(2024, 12, 1),
        date(2025, 6, 1),
        date(2030, 1, 1),
    ]
    return [
        {
            "view_id": view_id,
            "date_from": rng.choice(dates),
            "date_to": rng.choice(dates),
            "countries": rng.choice(
                [None, [], [None], [":name", "?"], *[rng.choices(COUNTRIES, k=4)] * 3]
            ),
            "is_known": rng.choice([None, None, True, False]),
            "stock_code": rng.choice([None, None, None, "A", "", "nowhere"]),
        }
        for view_id in [*range(75), -1, -64, -65, -(2**63), 2**63 - 1]
    ]


def _generate_segment_rules(rng: Random) -> list[dict]:
    bound_columns = [
        f"{metric}_{bound}" for metric in "rfm" for bound in ("min", "max")
    ]
    return [
        {
            "rule_id": rule_id,
            "segment_name": rng.choice(["gold", "silver", "unmatched"]),
        }
        | {column: rng.choice([None] * 6 + [0, 2, 3, 4, 9]) for column in bound_columns}
        for rule_id in rng.sample(range(-5, 50), 8)
    ]


def _generate_tpch_tables(rng: Random) -> dict[str, list[dict]]:
    def generate_key() -> int | None:
        return rng.choice([None, *range(8)])

    def generate_measure() -> float | None:
        return rng.choice([1.0, 2.5, 3.0, 0.0, -1.0, None, math.nan, math.inf])

    return {
        "lineitem": [
            {
                "l_orderkey": n,
                "l_partkey": generate_key(),
                "l_quantity": generate_measure(),
                "l_extendedprice": generate_measure(),
            }
            for n in range(90)
        ]
        * 2,
        "orders": [
            {
                "o_orderkey": n,
                "o_custkey": generate_key(),
                "o_orderdate": rng.choice([None, *BOUNDARIES]),
            }
            for n in range(10, 100)
        ],
        "part": [
            {"p_partkey": n, "p_name": rng.choice(DESCRIPTIONS), "p_brand": "Elm"}
            for n in range(6)
        ],
        "customer": [{"c_custkey": n, "c_nationkey": generate_key()} for n in range(6)],
        "nation": [{"n_nationkey": n, "n_name": f"Land {n}"} for n in range(6)],
    }
