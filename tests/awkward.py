"""Small test tables in which nearly every row is an edge case.

All ids, names and malformed strings are synthetic.
"""

import datetime
import random

from tests.support import NAN, parse_timestamp

LONG_ID = "p" * 1_200
LONG_NAME = "Rope " + 'long, "very" ' * 400

STORES = [
    ("s1", "North One", "Alton", "North"),
    ("s1", "North One", "Alton", "North"),
    ("s2", "North One", "Alton", "North"),
    ("s3", 'The "Mill", East', "alton ", "South"),
    ("s3", "Mill", "Alton", "East"),
    ("s4", None, None, None),
    ("s5", "Ölmühle 店", "\U0001f3ea", "South"),
    ("s6", "Never Open", "\uff21lton", "West"),
    (None, "Unassigned", "Dale", None),
    ("", "", "", ""),
]

PRODUCTS = [
    ("p1", 'Pipe 3" wide', "Hardware", 10.0),
    ("p1", 'pipe  3" WIDE', " HARDWARE ", 12.5),
    ("p2", "Tea, loose", "Grocery", 0.125),
    ("p3", ' \tPipe 3" wide', "Garden", 1.015),
    ("p4", "Sample", "Grocery", 0.0),
    ("p4", "Sample", "Grocery", 0.0),
    ("p5", "Refund\\", None, -0.4),
    ("p6", None, "Grocery", NAN),
    ("p7", " \n ", "", None),
    ("p8", "two\r\nlines\rhere", "Garden", 0.545),
    ("p9", "Never\u00a0sold", "NULL", 1e-7),
    ("#10", "", "Garden", 123456789.125),
    (LONG_ID, LONG_NAME, "Hardware", 2.5),
    (None, "Loose item", "Grocery", 3.0),
]

_STORE_IDS = ["s1", "s1", "s2", "s3", "s4", "s5", None, "", "S1 ", "s9"]
_PRODUCT_IDS = [*"p1 p1 p2 p2 p3 p4 p5 p6 p7 p8".split(), LONG_ID, None, "", " P2"]
_QUANTITIES = [1, 1, 2, 2.25, 2.5, 3, 0, -0.0, -1, -2, None, NAN, 10_000, 10_001]
_AMOUNTS = [10, 10, 20, 25, 0.125, 0, -5, None, NAN, 500_000, 500_000.01]
_GOOD_DATES = (
    """0001-01-01 1582-10-10 1970-01-01 2024-02-29 2025-03-01 2025-06-28 2025-12-31
    2026-01-01 2026-01-07 2026-01-28 2026-02-28 2026-03-30 2026-03-31 2026-06-28 2026-06-29
    2026-06-30 2026-07-01 2099-12-31""".split()
)
_EDGE_CASE_DATES = [
    *(None, "", "junk", "2026", "2026-1-5", "2025-02-29", "0000-01-01", "2026-01-01\n"),
    *(
        " 2026-01-01",
        "2026-01-1T",
        "\u0662\u0660\u0662\u0666-01-01",
        "2026-01-01T10:00:00",
    ),
    *(
        "2026-01-01 23:59:59",
        "2026-01-01 24:00:00",
        "2026-03-08 02:30:00",
        "31/01/2026",
    ),
    *("31/02/2026", "1/2/2026", "20260131", "20261301"),
]

_LONG_FIELD = LONG_NAME.replace('"', '""')
_SALES_HEADER = "sale_id,store_id,product_id,quantity,sale_date,amount"
_CSV_CONTENTS = {
    "sales": [
        None,
        "",
        "\ufeff\r\n\n",
        _SALES_HEADER,
        f"{_SALES_HEADER}\nr1,f1,a1,4.0,2026-01-01,10\nr1,f1,a1,4,2026-01-01,10\nr2,f1\n",
        f'\ufeff{_SALES_HEADER}\r\n\r\n"r3","f1","a2","N/A","2026-01-02","7.5"\r\n'
        " r4 ,,a1,-2,x,.5\r\n",
        f"\n{_SALES_HEADER}\nr5,f1,a1,1,2026-01-01,1,\nr6,f1,a1,two,2026-01-01,1\n   \n,,,,,",
        f'{_SALES_HEADER}\nr7,f1,a1,1,2026-01-01,"1,204.50"\n'
        'r8,f2,a2,-,,1\nr9,"f1,a1,1\nr10,f2,a2,1,,2',
        f'{_SALES_HEADER}\nr"11,"f""1","a"1,1e2,2026-01-01,+3\nr12,f1,a1,1,2026-01-01,"3""',
        "till,amount,note,sale_date,quantity,product_id,store_id,sale_id\n"
        '2,10,"a=b;c",2026-01-01,4,a1,f1,r1\nNULL,10,,2026-01-01,4,a1,f1,r1\n',
        f"{_SALES_HEADER},price,sale_id\nr13,f1,a1,1,2026-01-01,1,cheap,x\nr14,f1,a1,1,,1,2,y\n",
        "sale_id,store_id,product_id,quantity,sale_date\n"
        "r15,f1,a1,9223372036854775808,x\na,b,c,1,e,f",
        '"sale_id","store_id","prod',
        f'{_SALES_HEADER},"note\nr16,f1,a1,1,2026-01-01,1\n',
        f"{_SALES_HEADER}\nr17,f1,a1,1,2026-01-01,1e999\n",
        _SALES_HEADER
        + "".join(f"\nbig{n},f1,a1,{n % 7},2026-01-03,{n}" for n in range(2_345)),
    ],
    "products": [
        "product_id,product_name,category,price\n"
        'a1,"Pipe 3"" wide",Hardware,2.5\na2,C:\\,None,-1\n',
        f'price,category,product_name,product_id\n3,x,"{_LONG_FIELD}",a2',
        "product_id,price\na1,#REF\n",
    ],
    "stores": [
        "store_id,store_name,city,region\nf1,One,Alton,North\nNA,None,Dale\n",
        None,
    ],
}


def _random_sale(rng: random.Random) -> tuple:
    return (
        rng.choice([None, "", *(f"r{i}" for i in range(40))]),
        rng.choice(_STORE_IDS),
        rng.choice(_PRODUCT_IDS),
        rng.choice(_QUANTITIES),
        rng.choice(_GOOD_DATES * 3 + _EDGE_CASE_DATES),
        rng.choice(_AMOUNTS),
    )


def _with_duplicates(rng: random.Random, sales: list[tuple], count: int) -> list[tuple]:
    """Return the sales plus exact duplicates and near duplicates that differ in one field."""
    duplicates = []
    for sale in rng.choices(sales, k=count):
        idx = rng.randrange(2 * len(sale))
        duplicates.append(
            sale[:idx] + _random_sale(rng)[idx : idx + 1] + sale[idx + 1 :]
        )
    return sales + duplicates


def _random_timestamp(rng: random.Random) -> datetime.datetime:
    """Return a timestamp within one microsecond of a half-hour mark near a month boundary."""
    return parse_timestamp("2026-06-29") + datetime.timedelta(
        days=rng.choice([0, 1, 2, 3]),
        minutes=30 * rng.randrange(-4, 5),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def _random_update(rng: random.Random, update_id: int) -> tuple:
    return (
        update_id,
        rng.choice(
            [
                _random_timestamp(rng),
                _random_timestamp(rng),
                parse_timestamp("2026-01-01"),
            ]
        ),
        rng.choice(["p1", "p1", "p1", "p2", "p6", "", "new1", "new2"]),
        rng.choice([None, " ", "TEA, loose", "É", "é", f"name {update_id}"]),
        rng.choice([None, "Grocery"]),
        rng.choice([None, NAN, 0.0, 5.0, 5.0, 5.0, 9.9]),
        rng.random() < 0.2,
    )


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all retail tables deterministically from the seed."""
    rng = random.Random(seed)
    sales = _with_duplicates(rng, [_random_sale(rng) for _ in range(900)], 400)
    sales += [(f"rush{n}", "s2", "p1", 1 + n % 3, "2026-02-28", 20) for n in range(60)]
    feed_sales = _with_duplicates(
        rng, [_random_sale(rng) for _ in range(150)] + sales[:40], 120
    )
    updates = [_random_update(rng, update_id) for update_id in range(90)]
    csv_files = [
        (source, f"f/{source}_{i // 2}.csv", content)
        for source, contents in _CSV_CONTENTS.items()
        for i, content in enumerate(contents)
    ]
    deliveries = csv_files + csv_files[::2]
    return {
        "raw_sales": sales,
        "stores": STORES,
        "products": PRODUCTS,
        "sales_feed": [
            (n, _random_timestamp(rng), *sale) for n, sale in enumerate(feed_sales)
        ],
        "product_updates": updates + rng.sample(updates, 15),
        "csv_files": [
            (file_id, source, name, _random_timestamp(rng), content)
            for file_id, (source, name, content) in enumerate(deliveries)
        ],
    }
