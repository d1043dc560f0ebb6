"""Small synthetic input tables for the tests, with values sampled from lists of edge cases."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from clientele.config import AS_OF, STANDARD_SEGMENTS
from tests.support import add_file

EDGE_CASE_IDS = [
    "",
    " 7",
    "A",
    "a",
    "é",
    "\uffff",
    "😀",
    'q"uo,te',
    "back\\slash",
    "two\r\nlines",
    "#1",
]
MEMBER_IDS = [str(number) for number in range(120)] + EDGE_CASE_IDS
HOT_MEMBER = "1"
BAD_DATES = [
    "",
    "2021-02-30",
    "2021-1-05",
    " 2021-12-01",
    "2021-12-01\n",
    "2021-12-01 00:00:00",
]
CATEGORIES = [
    "Champions",
    "champions",
    "Loyalist",
    "RNP_60",
    'VIP "Or", invité',
    "",
    None,
]
NAN, INFINITY = float("nan"), float("inf")


def write_edge_case_tables(folder: Path, seed: int) -> None:
    """Write all input tables except the two file tables, splitting larger ones across files."""
    rng = random.Random(seed)
    tables = {
        "members": [_member(rng, member_id) for member_id in MEMBER_IDS],
        "member_orders": _add_duplicates(
            rng, [_generate_order(rng) for _ in range(1800)]
        ),
        "blocked_members": [("2",), ("nobody",)],
        "segment_rules": [
            *STANDARD_SEGMENTS.items(),
            ("999", "Unused"),
            ("11", "Unused"),
        ],
        "segment_snapshots": _generate_history(
            rng, _days("2021-12-17", 7) + ["", "2021-12-2"], 700
        ),
        "segment_log": _generate_history(rng, _log_days(), 1100),
        "churn_customers": [
            _generate_customer(rng, customer_id) for customer_id in range(-5, 300)
        ],
    }
    customers = tables["churn_customers"]
    customers += [(1000 + n, *customers[n % 3][1:]) for n in range(5)]
    for name, rows in tables.items():
        n_files = 3 if len(rows) > 100 else 1
        for file_no in range(n_files):
            add_file(folder, name, rows[file_no::n_files])


def _days(start_date: str, count: int, step: int = 1) -> list[str]:
    return [
        str(date.fromisoformat(start_date) + timedelta(n * step)) for n in range(count)
    ]


def _log_days() -> list[str]:
    boundaries = ["2021-01-01", "2021-09-30", "2021-10-01", "2021-11-18", "2021-12-04"]
    return _days("2020-12-01", 14, 31) + boundaries + ["2021-12-18"] * 4 + BAD_DATES


def _add_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.sample(rows, len(rows) // 10)


def _member(rng: random.Random, member_id: str) -> tuple:
    if member_id in (HOT_MEMBER, "2", *EDGE_CASE_IDS):
        return member_id, "1", 0, date(2020, 1, 1), 3
    tenure_days = rng.choice(
        [-3, 0, 17, 19, 59, 60, 77, 91, 119, 120, 500, 500, 500, 500, None]
    )
    return (
        member_id,
        rng.choice(["consumer"] * 4 + ["1"] * 5 + ["retailer", "Retailer", "", None]),
        rng.choice([0] * 12 + [1, 2, None]),
        None if tenure_days is None else AS_OF - timedelta(tenure_days),
        rng.choice([None, 3, 9999, rng.randrange(300), rng.randrange(300)]),
    )


def _generate_order(rng: random.Random) -> tuple:
    order_date = AS_OF - timedelta(
        rng.choice([-1, 0, 90, 91, rng.randrange(30), rng.randrange(500)])
    )
    amounts = [
        None,
        "0",
        "-12.50",
        "10",
        "10",
        "9999999999999999.99",
        rng.randrange(10**5) / 100,
    ]
    amount = rng.choices(amounts, [2, 1, 1, 3, 3, 0.1, 10])[0]
    load_times = [datetime(2021, 12, 1), datetime(2021, 12, 16), datetime(2021, 12, 23)]
    return (
        rng.choice([rng.randrange(8), rng.randrange(2000)]),
        rng.choices([HOT_MEMBER, rng.choice(MEMBER_IDS), None, "gone"], [10, 18, 1, 1])[
            0
        ],
        rng.choice(["x", "x", "y", "", None, "long" * 600]),
        rng.choice([0, 0, 0, 2, 2, 1, None]),
        rng.choice([15] * 8 + [11, 12, 14, 20, 74, 75, 13, None]),
        None if amount is None else Decimal(str(amount)),
        (
            str(order_date)
            if rng.random() > 0.08
            else rng.choice([*BAD_DATES, "0000-01-01", None])
        ),
        rng.choice(load_times) - timedelta(microseconds=rng.choice([0, 1, 1])),
    )


def _generate_history(rng: random.Random, days: list[str], count: int) -> list[tuple]:
    rows = [
        (
            rng.choice(
                [HOT_MEMBER, rng.choice(MEMBER_IDS), rng.choice([*MEMBER_IDS, "gone"])]
            ),
            rng.choice(CATEGORIES + CATEGORIES[:1] * 3),
            rng.choice(["000", "111", "111", "555", None]),
            rng.choice(days),
        )
        for _ in range(count)
    ]
    return _add_duplicates(rng, rows)


def _generate_customer(rng: random.Random, customer_id: int) -> tuple:
    def sample_float() -> float | None:
        return rng.choice(
            [None, NAN, 0.0, -0.0, rng.randrange(9) / 2, rng.randrange(9) / 2]
        )

    tenure = rng.randrange(20)
    return (
        customer_id,
        rng.choice([int(tenure < 6)] * 8 + [None, 2]),
        rng.choice(["Mobile Phone", "Phone", "Mobile", "mobile phone", None]),
        rng.choice(
            ["Credit Card", "CC", "Credit Card ", ""] * 9 + [f"rare {customer_id}"]
        ),
        rng.choice(["F", "M", "😀", "\uffff"]),
        rng.choice(["Mobile Phone", "Mobile Phone Cases"]),
        None,
        float(tenure),
        rng.choice([sample_float(), INFINITY, -INFINITY]),
        rng.choice([0.1, None]),
        None,
        sample_float(),
        sample_float(),
        sample_float(),
        rng.choice([sample_float(), 1e9]),
        rng.choice([1, 2, 3, None]),
        rng.choice([0, 1]),
    )
