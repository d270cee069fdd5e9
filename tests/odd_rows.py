"""Small edge-case tables. All names, phone numbers and addresses are synthetic test data.

Values are drawn from small pools so that nulls, duplicates, ties and orphaned keys are common.
"""

from datetime import datetime, timedelta
from itertools import product
from random import Random

from orderloom.sources.schemas import BATCH_FEEDS

CUSTOMERS = [-60, -1, *range(1, 25), 149, 150, 2**40]
ORDERS = list(range(3_000_000_000, 3_000_000_090))
TYPES = [*range(1, 14), 2**33]
MAKERS = ["AAA", "HSK", "JOY", "NRG", "ZÉD"]
NAMES = [
    None,
    "",
    " ",
    "Orla",
    "orla",
    "Orla ",
    "O'Nym, Jr",
    "Zoë",
    "🙂" * 15,
    "x" * 15 + "   ",
]
TOO_WIDE = ["x" * 16, "y" * 21, "x" * 15 + "\n", "z" * 3000]
PRICES = [None, "0.00", "0.05", "10.05", "10.05", "12.50", "333.00", "-4.45"]
DAYS = [
    "2022-12-31",
    "2023-01-01",
    "2023-01-02",
    "2023-12-31",
    "2024-01-01",
    "2025-06-30",
]

NUM_DELIVERIES = 3


def generate_edge_case_tables(seed=7):
    """Return randomly generated edge-case rows, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def vary_format(code):
        return code and choice([code, code, code.lower(), code + " "])

    def random_maker():
        return vary_format(choice([*MAKERS, "HSK", "NRG", "AAA", "NEW", None]))

    def random_stock_num():
        return choice([*TYPES, *[1, 2, 3] * 5, 99, None])

    def random_customer_num():
        return choice([*CUSTOMERS, *[1, 2, 3] * 6, 777, 778, None])

    def random_timestamp():
        return datetime.fromisoformat(choice(DAYS)) + timedelta(
            microseconds=choice([0, 0, 1, -1])
        )

    def make_order_line():
        order_num = choice([*ORDERS, *ORDERS[:1] * 20, 5, None])
        quantity = choice([None, -2, 0, 1, 1, 3, 3, 250])
        return (
            order_num,
            choice([None, 1, 2, 3, 4]),
            random_stock_num(),
            random_maker(),
            quantity,
            choice(PRICES),
        )

    def with_duplicates(rows):
        duplicated = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(duplicated, len(duplicated))

    def make_customer(customer_num):
        return {
            "customer_num": customer_num,
            "fname": choice(NAMES),
            "lname": choice(NAMES),
            "company": choice([None, " ", "Élan Ltd", " élan ltd", "ÉLAN LTD "]),
            "address1": choice([None, "1 Mill Rd", "1 MILL RD", "2 Mill Rd"]),
            "state": vary_format(choice(["CA", "CA", "OR", "TX", "", None])),
            "zipcode": choice(["94001", "94001", "94", " 9400", None]),
            "phone": choice(
                [
                    None,
                    "000-000",
                    "n/a",
                    f"555-01{customer_num % 9}",
                    f"(555) 01{customer_num % 7}",
                ]
            ),
            "status": choice([None, "P", "p ", "", "X"]),
        }

    product_keys = [*product(TYPES[:11], ["AAA", "ZÉD"]), *product(TYPES[4:], ["JOY"])]
    product_keys += [(1, "HSK"), (2, "HSK"), (2, "NRG"), (99, "AAA"), (3, "NEW")]
    orders = [
        (order_num, random_customer_num(), choice([*DAYS, None]))
        for order_num in ORDERS
    ]
    customer_by_order = {
        order_num: customer_num for order_num, customer_num, _ in orders
    }
    incoming_lines = [
        (
            7 * seq,
            100 + seq // 3,
            choice([random_timestamp(), None]),
            *make_order_line(),
        )
        for seq in range(120)
    ]
    incoming_lines.append(
        (1000, 1000, random_timestamp(), ORDERS[1], -32769, 1, "WIDE", 32768, "1.00")
    )
    permissions = [
        (customer_by_order.get(row[3]), vary_format(row[6]), row[5])
        for row in incoming_lines[:105]
    ]
    change_images = [
        (
            statement,
            image_type,
            stock_num,
            vary_format(code),
            choice(PRICES),
            choice([None, 1]),
            random_timestamp(),
            image_type,
        )
        for statement in range(10, 20)
        for stock_num, code in rng.sample([*product_keys, (50, "AAA"), (51, "AAA")], 6)
        for image_type in choice([("before", "after")] * 5 + [("before",), ("after",)])
    ]
    return {
        "customers": [make_customer(customer_num) for customer_num in CUSTOMERS],
        "sales_orders": orders,
        "order_lines": with_duplicates([make_order_line() for _ in range(400)]),
        "products": [
            (
                stock_num,
                vary_format(code),
                choice(PRICES),
                choice([None, 1]),
                choice([None, "A", "a", "?"]),
            )
            for stock_num, code in product_keys
        ]
        + [(12, "ZÉD", "9999.99", 1, None), (1, "JOY", "6000.00", 1, None)],
        "product_types": [(stock_num, choice(NAMES)) for stock_num in TYPES],
        "manufacturers": [
            (vary_format(code), choice(NAMES), choice([None, 5])) for code in MAKERS
        ],
        "purchase_permissions": with_duplicates(
            permissions
            + [
                (random_customer_num(), random_maker(), random_stock_num())
                for _ in range(150)
            ]
        ),
        "price_history": [
            (
                3 * i,
                choice([1, 2, 3, 99, None]),
                random_maker(),
                choice([random_timestamp()] * 9 + [None]),
            )
            + (
                choice(NAMES),
                choice(PRICES),
                choice(PRICES),
                choice(["A", "A", "a", "I", "i", None, " "]),
            )
            for i in range(150)
        ],
        "customer_changes": with_duplicates(
            [
                (
                    11 * seq,
                    random_customer_num(),
                    *(choice(NAMES[:5] * 6 + TOO_WIDE) for _ in range(3)),
                )
                for seq in range(200)
            ]
        ),
        "product_updates": with_duplicates(change_images),
        "catalog_inserts": [
            (
                seq,
                choice(range(40)),
                choice([1, *range(12, 26), None]),
                choice(NAMES + TOO_WIDE),
            )
            + (
                vary_format(choice(["AAA", "NEW", "NU2"] * 9 + [None])),
                choice(NAMES),
                choice(PRICES),
            )
            for seq in range(90)
        ],
        "incoming_lines": incoming_lines,
        "catalog_snapshots": [
            (day, stock_num, vary_format(code), choice(PRICES))
            for day, extra_keys in zip(
                DAYS, [[], [(None, "AAA")], [], [(1, "NEW")] * 2, []]
            )
            for stock_num, code in rng.sample(product_keys, 30) + extra_keys
        ],
        "permission_grants": with_duplicates(
            [
                (
                    row[0],
                    None,
                    customer_by_order.get(row[3]),
                    vary_format(row[6]),
                    row[5],
                )
                for row in incoming_lines[100:]
            ]
        ),
    }


def split_into_deliveries(name, rows):
    """Split a table's rows into `NUM_DELIVERIES` incremental loads.

    Batch feeds keep their batches intact and in order. Other tables are split randomly.
    """
    if name in BATCH_FEEDS:
        batch_ids = sorted({row[1] for row in rows})
        assignments = [
            batch_ids.index(row[1]) * NUM_DELIVERIES // len(batch_ids) for row in rows
        ]
    else:
        assignments = Random(name).choices(range(NUM_DELIVERIES), k=len(rows))
    return [
        [row for row, assigned in zip(rows, assignments) if assigned == delivery]
        for delivery in range(NUM_DELIVERIES)
    ]
