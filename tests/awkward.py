"""A small set of source tables covering the edge cases that the schemas allow.

All values are synthetic, and the malformed ids and labels are intentional. Values are drawn
from short lists, so that ties, duplicate lines and boundary timestamps are common.
"""

import random
from datetime import date, datetime, timedelta

from tests import builders
from tests.builders import Row, make_rows

LABELS = [
    "Tent",
    "tent",
    " Tent ",
    "Bike",
    None,
    "",
    '""',
    'a "b", c',
    "back\\slash\\",
    "\\N",
    "NULL",
    "two\nlines",
    "return\r\nand\rmore",
    "été 軽量 🏕",
    "#first",
    "\t",
    "\ufeffmark",
    "nul\x00",
]
MALFORMED_TICKET_IDS = [
    "",
    "X",
    "-",
    "-5",
    "7/440/1/9",
    "7-0440-1-0007",
    "7-440-1-7",
    "7-440\n-1-3",
    "7-440-1-4\n",
    "7--1-2",
    "7-a/b=c%-1",
    "7-440-1-" + "9" * 18,
    "7-440-1-" + "9" * 19,
    "7-４４０-1-５",
    "7-\U0001f3d5-1",
    "7-￦-1",
    "7-" + "4" * 300 + "-1",
]
TIMES = [
    datetime(1969, 12, 31, 23, 45, 0, 500),
    datetime(2020, 12, 31, 23, 30),
    datetime(2021, 1, 1),
    datetime(2021, 3, 30, 23, 30),
    datetime(2021, 10, 31, 2),
    datetime(2022, 1, 2, 9),
    datetime(2022, 3, 2, 12),
    datetime(2022, 3, 27, 2),
    datetime(2022, 8, 20, 12),
    datetime(2023, 1, 1, 9),
    datetime(2023, 1, 30, 12),
    datetime(2023, 3, 1, 12),
    datetime(2023, 3, 26, 1, 45),
    datetime(2023, 3, 31, 23, 30),
]
OFFSETS = [
    *[timedelta()] * 6,
    timedelta(minutes=15),
    timedelta(minutes=30),
    timedelta(minutes=30, microseconds=1),
    timedelta(hours=1, microseconds=1),
]
DELAYS = [
    *[timedelta()] * 4,
    timedelta(microseconds=-1),
    timedelta(hours=1),
    timedelta(hours=24),
    timedelta(hours=24, microseconds=1),
    timedelta(days=40),
    timedelta(days=500),
]
AMOUNTS = [
    "0",
    "0.01",
    "1",
    "9",
    "9",
    "10",
    "12",
    "12",
    "-12",
    "1234.5",
    "-2000000000",
    None,
]
ITEM_IDS = ["100"] * 6 + [
    "4000000004",
    "6000000006",
    "7000000007",
    "1000000001",
    "",
    "x",
    None,
]
RATES = ["20", "20.004", "5.555", "-5.5", "-0.004", "99.995", "-120", "0", None]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[Row]]:
    """Generate all nine source tables, with about two thousand ticket lines."""
    rng = random.Random(seed)
    ticket_ids = MALFORMED_TICKET_IDS + [
        f"7-{store}-{till}-{serial:04d}"
        for store in (440, 441)
        for till in (1, 2)
        for serial in rng.sample(range(150), 110)
    ]
    facts: dict[str, list[Row]] = {
        "ticket_line": [],
        "delivery": [],
        "tender": [],
        "line_tax": [],
    }
    for ticket_id in ticket_ids:
        for name, rows in _generate_ticket(ticket_id, rng).items():
            facts[name] += rows
    for rows in facts.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return {**facts, **_generate_dimensions(rng)}


def _generate_ticket(ticket_id: str, rng: random.Random) -> dict[str, list[Row]]:
    sale_ts = rng.choice(TIMES)
    force_complete = ticket_id in MALFORMED_TICKET_IDS

    def random_loaded_ts() -> datetime:
        return sale_ts + rng.choice(DELAYS)

    def random_range() -> range:
        return range(rng.choice([1, 2] if force_complete else [0, 1, 1, 1, 1, 2, 3]))

    lines = (
        [builders.line(ticket_id, -1, ticket_ts=sale_ts, loaded_ts=sale_ts)]
        if force_complete
        else []
    )
    for line_no in range(rng.choice([0, 1, 1, 2, 3, 4, 6, 15])):
        row = (
            lines[-1]
            if lines and rng.random() < 0.3
            else _generate_line(ticket_id, sale_ts, rng)
        )
        order_type = rng.choice(
            ["offline", "offline", "online", "online", "Offline", None]
        )
        lines.append(
            {
                **row,
                "line_no": line_no,
                "order_type": order_type,
                "loaded_ts": random_loaded_ts(),
            }
        )
    return {
        "ticket_line": lines,
        "delivery": [
            builders.delivery(
                ticket_id, rng.choice([0, 0, 2, 1, 10, 11, None]), random_loaded_ts()
            )
            for _ in random_range()
        ],
        "tender": [
            builders.tender(
                ticket_id,
                rng.choice([1, 1, 2, 3, 4, 5, 6, 99, None]),
                random_loaded_ts(),
            )
            for _ in random_range()
        ],
        "line_tax": [
            builders.tax(
                ticket_id,
                line_no,
                tax_name=rng.choice(["VAT", "VAT", "LOCAL", "ECO", "eco", None]),
                tax_pct=rng.choice(RATES),
                loaded_ts=random_loaded_ts(),
            )
            for line_no in [None, *range(len(lines) + 1)]
            for _ in random_range()
        ],
    }


def _generate_line(ticket_id: str, sale_ts: datetime, rng: random.Random) -> Row:
    amounts = {
        name + suffix: rng.choice(AMOUNTS)
        for name in ("tax", "net", "gross", "discount")
        for suffix in ("", "_initial")
    }
    return builders.line(
        ticket_id,
        ticket_ts=None if rng.random() < 0.04 else sale_ts + rng.choice(OFFSETS),
        cashier_id=rng.choice([1, 1, 2, 3, None]),
        status=rng.choice(
            ["finished"] * 8 + ["canceled", "Canceled", "canceled ", "", None]
        ),
        ordered_ts=rng.choice([sale_ts, sale_ts, sale_ts - timedelta(days=2), None]),
        line_type=rng.choice(
            ["sale"] * 6 + ["return", "return", "deposit", "SALE", None]
        ),
        item_id=rng.choice(ITEM_IDS),
        sku_id=rng.choice([1, 1, 1, 999, None, *range(1, 41)]),
        store_id=rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 99, None]),
        currency_id=rng.choice([1, 1, 1, 1, 1, 2, 3, 99, None]),
        rfid=rng.choice(
            [None, None, "", "hot", f"tag{rng.randrange(400)}"] * 2 + ["HOT"]
        ),
        qty=rng.choice([1, 1, 2, 3, 0, -1, None]),
        qty_initial=rng.choice([1, 5, None]),
        unit_price=rng.choice(
            ["9", "9", "9", "12", "12", "12", "0.9", "90", "9" * 15, None]
        ),
        **amounts,
    )


def _generate_dimensions(rng: random.Random) -> dict[str, list[Row]]:
    skus = [
        builders.sku(
            sku_id,
            sku_code=rng.choice([0, 0, None, *range(1, 30)]),
            ean=rng.choice([None, "", " ", "007", "007 ", *map(str, range(40))]),
            model_no=rng.choice([None, -65, -1, 0, 63, 64, 2**40, *range(1, 16)]),
            model_label=LABELS[sku_id % len(LABELS)],
            family_id=rng.choice([None, 3398, -3, 2, 10, 11]),
            universe_no=rng.choice([None, 1, 2]),
            universe_label=rng.choice([None, "Hiking", "Hiking", "hiking "]),
        )
        for sku_id in range(1, 41)
    ]
    # Comparable date edge cases: shared, in the same year, self-referencing, later, and null.
    overrides = {
        date(2023, 3, 2): date(2022, 3, 2),
        date(2023, 3, 26): date(2023, 3, 1),
        date(2023, 1, 30): date(2023, 1, 30),
        date(2023, 2, 1): date(2023, 3, 31),
        date(2023, 2, 2): None,
        date(2022, 3, 2): date(2021, 3, 30),
    }
    calendar = [
        {
            **day,
            "comparable_date": overrides.get(day["sale_date"], day["comparable_date"]),
        }
        for day in builders.make_default_calendar()
        if day["sale_date"] != date(2023, 3, 31)
    ]
    return {
        "sku": skus,
        "store": make_rows(
            "store",
            (1, 440, 7, "Lyon", "FR"),
            (2, 441, 7, "FR", "Lyon"),
            (3, 440, 7, None, None),
            (4, 580, 3, "Lyon", "FR"),
            (5, 5, 7, "Elsewhere", "BE"),
            (6, None, None, "Depot", None),
        ),
        "currency": make_rows("currency", (1, "EUR"), (2, "CHF"), (3, None)),
        "tender_type": make_rows(
            "tender_type",
            (1, "CARD", "DEBIT"),
            (2, "CARD", "DEBIT"),
            (3, "WEB", "DEBIT"),
            (4, None, "cash"),
            (5, "OTHER", None),
            (6, "OTHER", ""),
        ),
        "calendar": calendar,
    }
