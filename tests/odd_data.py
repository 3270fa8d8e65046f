"""Generate small raw tables with many edge cases. All customer data and corrupted text are synthetic.

The tables contain nulls, duplicates, ties, boundary values, orders whose lines have conflicting header fields,
skewed keys (one hot customer, product and order), and feed sequence numbers unrelated to arrival times.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    make_arrow_table,
    make_customer,
    make_landed_table,
    make_order_line,
    make_product,
)
from tillhouse.sources.schemas import CSV_LINES_SCHEMA, SCORECARD_SCHEMA

_NAN = float("nan")
_TEXTS = (
    "Plain",
    "",
    " \tpad\u00a0\u2003",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "a\rb",
    "Ünï 語 😀",
    "\\",
    "#",
)
_CUSTOMERS = [*(f"C{index}" for index in range(90)), "c1", " C1", "", "Ｃ", "😀"]
_PRODUCTS = [*(f"P{index}" for index in range(30)), "p1", "P1 ", "Ｐ", "😀"]
_BOUNDARY_TIMES = (
    "2023-12-31 23:59:59",
    "2024-01-01 00:00:00",
    "2024-02-29 12:00:00",
    "2025-03-09 02:30:00",
    "2025-07-03 00:00:00",
    "2025-09-01 00:00:00",
    "2025-10-01 00:00:00",
    "2025-10-01 00:00:01",
    "2025-11-02 01:30:00",
    "2025-11-17 00:00:00",
    "2025-12-30 00:00:00",
    "2025-12-30 00:00:01",
    "2025-12-31 12:00:00",
    "2026-01-01 00:00:00",
    "1582-10-10 08:00:00",
)
_BAD_TIMES = (
    "2025-02-29 10:00:00",
    "2025-1-05 10:00:00",
    "2025-01/05 10:00:00",
    "2025-01-05T10:00:00",
    "2025-01-05 24:00:00",
    "2025-01-05 23:59:60",
    "2025-01-05 10:00:00\n",
    " 2025-01-05 10:00:00",
    "2025-01-05 10:00:00.5",
    "2025-01-05",
    "0000-01-05 10:00:00",
    "",
)
_CSV_RECORD = (
    "O1,C1,2025-01-05 10:00:00,Web,{text},P1,{whole},{price},{rate},4.99,Completed,3"
)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write the five raw tables to the output directory as Parquet files."""
    rng = random.Random(seed)
    for name, rows in (
        ("products", _generate_products(rng)),
        ("customers", _generate_customers(rng)),
        ("orders", _generate_order_lines(rng)),
    ):
        pq.write_table(
            make_landed_table(name, _add_nulls_and_duplicates(rows, rng)),
            output_dir / f"raw_{name}.parquet",
        )
    pq.write_table(
        make_arrow_table(_generate_csv_lines(), CSV_LINES_SCHEMA),
        output_dir / "raw_csv_lines.parquet",
    )
    pq.write_table(
        make_arrow_table(_generate_scorecard_terms(), SCORECARD_SCHEMA),
        output_dir / "churn_scorecard.parquet",
    )


def _add_nulls_and_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    """Set random fields to null, replay some rows with new ingestion metadata, and add exact duplicates."""
    for row in rng.sample(rows, len(rows) // 8):
        row[rng.choice([name for name in row if name != "received_at"])] = None
    for row in rows:
        row.setdefault(
            "received_at", datetime(2025, 1, 1) + timedelta(days=rng.randrange(270))
        )
    replayed_rows = [
        {**row, "received_at": datetime(2025, rng.choice((1, 7)), 1)}
        for row in rng.sample(rows, len(rows) // 8)
    ]
    rows = rows + replayed_rows
    rows = [
        {**row, "feed_seq": seq}
        for row, seq in zip(rows, rng.sample(range(-50, 10**6), len(rows)))
    ]
    rows += rng.sample(rows, len(rows) // 10) + [rows[0]] * 20
    rng.shuffle(rows)
    return rows


def _generate_products(rng: random.Random) -> list[dict]:
    return [
        make_product(
            product_id,
            product_name=rng.choice(_TEXTS),
            category=rng.choice(
                (
                    "Kitchen & Dining",
                    " KITCHEN & dining\t",
                    "toys  and-games",
                    "éclairage",
                    "All",
                    "",
                )
            ),
            subcategory=rng.choice(("Pans", " Pans\u00a0", "pans", "Kites")),
            unit_price=rng.choice(("20.00", "32.00", "8.00", "19.99", "20.00", "0")),
            unit_cost=rng.choice(("8.00", "7.99", "1.00", "8.00", "0.01", "3.00", "0")),
            supplier_lead_time_days=rng.choice((2.0, 5.9, 6.2, -0.5, -3.5, _NAN, None)),
        )
        for product_id in _PRODUCTS + _PRODUCTS[::3]
    ]


def _generate_customers(rng: random.Random) -> list[dict]:
    return [
        make_customer(
            customer_id,
            first_name=rng.choice(_TEXTS),
            last_name=rng.choice(_TEXTS),
            email=rng.choices((" ÖNA@Shop.Example\t", "@", "nobody"), (15, 2, 1))[0],
            age=rng.choice(
                (
                    17.9,
                    18.0,
                    25.9,
                    26.0,
                    35.0,
                    36.0,
                    50.0,
                    51.0,
                    65.0,
                    66.0,
                    100.9,
                    101.0,
                    _NAN,
                    None,
                )
            ),
            income_bracket=rng.choice(("low", " low", "Unknown", None)),
            region=rng.choice(
                ("Harbour Coast", "High Plains\u00a0", "harbour coast", "All", "")
            ),
            acquisition_channel=rng.choice(("Radio", " Radio", "Search Ads")),
            acquisition_date=rng.choices(
                ("2024-02-29", "2025-11-30", "2025-02-29", "2024-2-01"), (20, 6, 1, 1)
            )[0],
            loyalty_tier=rng.choice(
                ("Gold", "gold", "Silver ", "Platinum", "Bronze", "All", "Unknown")
            ),
        )
        for customer_id in _CUSTOMERS + _CUSTOMERS[::4]
    ]


def _generate_order_lines(rng: random.Random) -> list[dict]:
    def generate_header() -> dict:
        regular_time = str(
            datetime(2024, 1, 1)
            + timedelta(days=15 * rng.randrange(49), hours=rng.choice((0, 12)))
        )
        order_time = rng.choices((regular_time, rng.choice(_BOUNDARY_TIMES)), (6, 1))[0]
        delay = timedelta(hours=rng.choice((-1, 1, 72)), seconds=rng.choice((0, 0, 1)))
        return {
            "at": rng.choices(
                (order_time, order_time.replace("-", "/"), rng.choice(_BAD_TIMES)),
                (15, 3, 1),
            )[0],
            "received_at": min(
                max(datetime.fromisoformat(order_time) + delay, datetime(2025, 1, 1)),
                datetime(2025, 9, 30),
            ),
            "customer_id": rng.choices(
                ("C2", rng.choice(_CUSTOMERS), "stranger"), (10, 20, 1)
            )[0],
            "channel": rng.choice(
                (
                    "Web",
                    "web",
                    "Online-Web",
                    "APP",
                    "Mobile App",
                    "INSTORE",
                    "In-Store",
                    "Unknown",
                )
            ),
            "payment_method": rng.choice(("Gift Card", "Cash", "", "😀", "Ｚ", None)),
            "order_status": rng.choices(
                ("Completed", "Returned", "Cancelled", "completed"), (12, 2, 1, 1)
            )[0],
        }

    rows = []
    for order_number in range(500):
        shared_header = generate_header()
        for _ in range(150 if order_number == 0 else rng.randint(1, 3)):
            item = {
                "product_id": rng.choices(
                    ("P2", rng.choice(_PRODUCTS), "unlisted"), (10, 20, 1)
                )[0],
                "quantity": rng.choices((1, 3, -2, 0), (12, 4, 2, 1))[0],
                "unit_price": rng.choices(
                    ("20.00", "10.05", "399.99", "0", "-1"), (9, 5, 2, 1, 1)
                )[0],
                "discount_percent": rng.choice(
                    (
                        "0",
                        "0",
                        "0.1",
                        "0.1001",
                        "0.2",
                        "0.3",
                        "0.3001",
                        "0.5",
                        "1",
                        "1.5",
                    )
                ),
                "shipping_cost": rng.choice(("4.99", "0", None)),
                "delivery_days": rng.choice((0, 3, None)),
            }
            rows.append(
                make_order_line(
                    f"O{order_number}",
                    **(generate_header() if rng.random() < 0.1 else shared_header),
                    **item,
                )
            )
    return rows


def _generate_csv_lines() -> list[dict]:
    variants = {
        "text": (
            '""',
            '"a,b"',
            '"say ""hi"""',
            '""""',
            'a"b',
            '"a"b',
            '"open',
            ' "a"',
            " a ",
            "",
            "a,b",
            "x" * 20_000,
        ),
        "whole": (
            "-0",
            "007",
            '"2"',
            "+1",
            "1.0",
            " 1",
            "1e2",
            2**31 - 1,
            2**31,
            -(2**31),
            "٣",
            "-",
            "",
        ),
        "price": (
            "1",
            "1.500",
            "1.505",
            ".5",
            "5.",
            "9999999999.99",
            "10000000000",
            "0" * 50 + "1." + "0" * 50,
            "NaN",
        ),
        "rate": ("9.9999", "10", "0.00001", "-0.5"),
    }
    defaults = {"text": "Cash", "whole": "1", "price": "20.00", "rate": "0.1"}
    orders = [
        _CSV_RECORD.format(**defaults | {field: value})
        for field, values in variants.items()
        for value in values
    ]
    files = {
        ("orders", "a.csv"): [
            "header",
            *orders,
            "",
            None,
            ",,,,,,,,,,,",
            "too,few",
            orders[0],
        ],
        ("orders", "only header.csv"): [orders[0]],
        ("products", "a.csv"): [
            "header",
            "P,N,C,S,2,1,34.0",
            "P,N,C,S,2,1," + "9" * 400,
            "P,N,C,S,2,1,1e3",
            ",,,,,,",
        ],
        ("customers", "c.csv"): [
            None,
            "C,F,L,e,34.5,,R,A,never,T",
            "C,F,L,e,NaN,,R,A,never,T",
            " ",
        ],
        ("Orders", "other feed.csv"): ["header", orders[0]],
    }
    rows = [
        {
            "feed_name": feed,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for (feed, file_name), lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return [{"line_id": index, **row} for index, row in enumerate(rows)]


def _generate_scorecard_terms() -> list[dict]:
    terms = [
        ("intercept", None, -0.31),
        ("intercept", "again", 0.07),
        ("recency_days", None, 0.0083),
        ("recency_days", "ignored", -0.0011),
        ("age", None, -0.0061),
        ("frequency", None, -0.0487),
        ("orders_last_30d", None, -900.0),
        ("region", "Unknown", 900.0),
        ("loyalty_tier", "Gold", -0.53),
        ("loyalty_tier", "Gold", 0.11),
        ("loyalty_tier", None, 5.0),
        ("primary_payment", "", 0.37),
        ("Age", None, 5.0),
        ("churn_90d", None, 5.0),
    ]
    return [
        dict(zip(SCORECARD_SCHEMA, (f"term {index}", *term)))
        for index, term in enumerate(terms)
    ]
