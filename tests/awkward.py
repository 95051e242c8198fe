"""Edge-case source tables. All data, including contact details and malformed text, is synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta

from tillroll import schemas

NAN, INF = float("nan"), float("inf")
NO_BREAK = chr(0xA0)
EM_SPACE = chr(0x2003)
BYTE_ORDER_MARK = chr(0xFEFF)

PRODUCT_IDS = [None, -7, 0, 2**63 - 1, *range(1, 31), *[3] * 15]
PRICES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -12.5,
    0.125,
    1.005,
    10.25,
    10.25,
    99.99,
    99.99,
    99.99,
    9999.0,
    4.5e7,
]
NAMES = [
    *[
        None,
        "",
        " \t",
        "-",
        "a",
        "b",
        "pen",
        "PEN ",
        "pan",
        "plan",
        "plant",
        "t-shirt",
        "T SHIRT",
        "t  shirts",
    ],
    *[
        "4k tv",
        "crème brûlée",
        "CREME BRULEE",
        "🍵 tea",
        "🍶 tea",
        "long " * 90 + "mat",
        "long " * 90 + "hat",
    ],
]
CATEGORIES = [
    None,
    "",
    "toys",
    f"{NO_BREAK}TOYS",
    "men's wear",
    "misc.",
    "unknown",
    "city",
    "a`b",
    "Émail",
    "null",
]
CITIES = [
    None,
    EM_SPACE,
    "pune",
    " PUNE",
    "d'oskara",
    "ज़ोरवेलपुर",
    "émravel",
    "St. Ulmora",
    "zed",
]
DATES = [
    *[
        None,
        "",
        "n/a",
        "31/02/2024",
        "29/02/2023",
        "1/1/24",
        "00/01/2024",
        "2024-03-05 24:00:00",
        "01/01/0999",
    ],
    *[
        "29/02/2024",
        "28/02/2023",
        "28-2-2025",
        "03/25/2024",
        "3/2/2024",
        f"{NO_BREAK}2024-3-5\t",
        "5 mAR 2024",
    ],
    *[
        "2024-03-05 14:7:9",
        "2024-09-08 00:30:00",
        "08/09/2024",
        "01/01/1970",
        "10/10/1582",
        "2023-03-05",
    ],
    *[
        "2023-12-31 23:59:59",
        "01/01/2025",
        "02/01/2025",
        "2025-01-02 06:00:00",
        "2025-01-03 12:00:00",
        "4 Jan 2025",
    ],
]
CUSTOMER_NAMES = [
    *[
        None,
        "",
        "Ada",
        'Bo "B", Jr',
        "Cy <cy@mail.example>",
        "a@b@c;(d@e)",
        "@",
        "Di 00123-456 78",
        "123456789",
    ],
    *[
        "0012345678@x 0012345678",
        f"x@y{NO_BREAK}00123  45678",
        "note " * 400 + "0-0-1-2-3-4-5-6-7-8-",
    ],
]
EMAILS = [None, "", "n/a", "@x", "x@", "a b@x", "a@b@c"]
PHONES = [None, "", "0000000000", "(111) 111-1111", "12345"]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the seven source tables, skewed on one transaction id, one customer and one product."""
    rng = random.Random(seed)
    first_feed = _random_sales(rng, 700)
    second_feed = _random_sales(rng, 400)
    timestamps = [
        datetime(2025, 1, 1) + timedelta(hours=6 * step) for step in range(16)
    ]
    deliveries = [
        row
        | {
            "delivery_id": delivery_id,
            "received_at": rng.choice(timestamps),
            "feed_name": rng.choice("ab"),
        }
        for delivery_id, row in zip(
            rng.sample(range(-50, 2000), 500), _random_sales(rng, 450, ids=1500)
        )
    ]
    updates = [
        _random_product(rng, [key for key in PRODUCT_IDS[:25] if key is not None])
        | {
            "update_id": update_id,
            "changed_at": rng.choice(timestamps),
            "is_deleted": rng.random() < 0.25,
        }
        for update_id in range(-5, 60)
    ]
    regions = [
        {
            "city": rng.choice(CITIES[:-1]),
            "region_name": rng.choice([None, "west", " EAST"]),
        }
        for _ in range(12)
    ]
    return {
        "retail_data1": _assign_row_numbers(rng, first_feed),
        "retail_data2": _assign_row_numbers(
            rng, second_feed + rng.sample(first_feed, 60)
        ),
        "product_details": _assign_row_numbers(
            rng, [_random_product(rng, PRODUCT_IDS[:25]) for _ in range(45)]
        ),
        "city_regions": _assign_row_numbers(rng, regions),
        "feed_deliveries": deliveries + rng.sample(deliveries, 40),
        "product_updates": updates + rng.sample(updates, 8),
        "export_lines": _random_export_lines(rng),
    }


def _assign_row_numbers(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Assign random ``row_no`` values, including gaps and negatives, independent of storage order."""
    return [
        row | {"row_no": row_no}
        for row, row_no in zip(rows, rng.sample(range(-500, 5000), len(rows)))
    ]


def _random_product(rng: random.Random, ids: list) -> dict:
    return {
        "product_id": rng.choice(ids),
        "product_name": rng.choice(NAMES),
        "category": rng.choice(CATEGORIES),
        "price": rng.choice(PRICES),
    }


def _random_sales(rng: random.Random, count: int, ids: int = 1000) -> list[dict]:
    rows = []
    for _ in range(count):
        customer_id = rng.randrange(-3, 90)
        contact_id = customer_id + (rng.random() < 0.15)
        rows.append(
            _random_product(rng, PRODUCT_IDS)
            | {
                "transaction_id": rng.choices(
                    [None, 7, rng.randrange(-5, ids)], [1, 4, 25]
                )[0],
                "customer_id": rng.choices([None, customer_id], [1, 30])[0],
                "customer_name": rng.choice(CUSTOMER_NAMES),
                "purchase_location": rng.choice(
                    [None, "", "Online ", "OFFLINE", "online", "On-line"]
                ),
                "city": rng.choice(CITIES),
                "transaction_date": rng.choice(DATES),
                "quantity": rng.choice(
                    [
                        None,
                        NAN,
                        INF,
                        0.0,
                        -1.0,
                        0.25,
                        1.0,
                        1.0,
                        1.0,
                        2.0,
                        2.0,
                        3.5,
                        480.0,
                    ]
                ),
                "payment_method": rng.choice(
                    [None, " ", "UPI", "net-banking", "gift_card"]
                ),
                "discount": rng.choice(
                    [None, NAN, -0.1, 0.0, 0.0, 0.125, 0.5, 1.0, 5.0]
                ),
                "payment_status": rng.choice([None, "paid", "PAID ", "Failed"]),
                "email": rng.choice(
                    [
                        *EMAILS,
                        *[f"c{contact_id}@mail.example", f" C{contact_id}@MAIL.example"]
                        * 3,
                    ]
                ),
                "phone": rng.choice(
                    [*PHONES, f"00{contact_id + 10:08d}", f"(00) {contact_id + 10:08d}"]
                ),
            }
        )
        if rng.random() < 0.2:
            rows[-1] |= {"customer_id": 1000, "email": None, "phone": "0000000000"}
    duplicate_sales = [
        row | {"transaction_id": rng.randrange(ids, 2 * ids)}
        for row in rng.choices(rows[:12], k=20)
    ]
    return rows + duplicate_sales + rng.choices(rows, k=count // 12)


def _to_csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _random_export_lines(rng: random.Random) -> list[dict]:
    names = schemas.SALE_SCHEMA.names
    header_variants = [f" {name.replace('_', ' ').title()}\t" for name in names[::-1]]
    layouts = {
        "a.csv": (names, _to_csv_line(names)),
        "B.csv": (names[::-1], _to_csv_line(header_variants)),
        "é.csv": (names, BYTE_ORDER_MARK + ",".join(f'"{name}"' for name in names)),
        "short.csv": (
            [*names[:11], "till"],
            _to_csv_line([*names[:11], 'Till "No", 1']),
        ),
        "twice.csv": ([*names, "price"], _to_csv_line([*names, "Price "])),
        "broken.csv": (names, 'transaction_id,"price'),
        "blank.csv": (["transaction_id"], ""),
    }
    edge_numbers = [
        "+12",
        " 013 ",
        "1.0",
        "8.00E+09",
        "9223372036854775808",
        "1e999",
        "2d",
        ".5",
        "5.",
        "10%",
        "0x1",
    ]
    lines = [{"file_name": "alone.csv", "line_no": 0, "line_text": "price"}]
    for file_name, (columns, header) in layouts.items():
        texts = [
            "",
            " \t",
            header,
            "1,2",
            '1,"cut off',
            'a"b',
            '"a"b',
            "," * 15,
            ",".join(['""'] * 16),
        ]
        for row in _random_sales(rng, 40, ids=150):
            if rng.random() < 0.4:
                row = row | {
                    rng.choice(["transaction_id", "price", "product_id"]): rng.choice(
                        edge_numbers
                    )
                }
            texts.append(
                _to_csv_line([row.get(name) for name in columns])
                + rng.choices(["", ",extra"], [20, 1])[0]
            )
        rng.shuffle(texts)
        lines += [
            {"file_name": file_name, "line_no": 3 * index - 10, "line_text": text}
            for index, text in enumerate([header, *texts])
        ]
    rng.shuffle(lines)
    return lines
