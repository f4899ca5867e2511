"""Sample tables for tests. All titles, URLs, prices and chat messages are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pricetrail.sources import tables

TABLES_BY_NAME = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.Table)
}
START_TIME = datetime(2026, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset):
    return START_TIME + timedelta(**offset)


def write_table(path, name, rows):
    fields = [column.split() for column in TABLES_BY_NAME[name].columns.split(",")]
    schema = pa.schema(
        [(field, _ARROW_TYPES[type_name]) for field, type_name in fields]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )
    return str(path)


def write_data_folder(folder, **rows_by_table):
    """Write the given rows to a data folder, creating all other tables empty."""
    for name, table in TABLES_BY_NAME.items():
        write_table(table.path_in(folder), name, rows_by_table.get(name, []))
    return str(folder)


def card(title, href, price_text):
    href_attr = "" if href is None else f' href="{escape(href)}"'
    price_html = (
        ""
        if price_text is None
        else f'<div class="product-buy__price">{price_text}</div>'
    )
    name_html = f'<a class="catalog-product__name"{href_attr}>{escape(title or "")}</a>'
    return f'<div class="catalog-product">{name_html}{price_html}</div>'


def make_edge_case_tables(seed=7):
    """Generate tables with ties, nulls, duplicates and boundary values.

    Keys are skewed so that about a third of the rows share one hot key.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_choice(values):
        return values[0] if rng.random() < 0.35 else choice(values)

    def random_title():
        if rng.random() < 0.06:
            return choice([None, "", " \t"])
        parts = [
            choice(["MSI", "msi", "Palit", "ASUS", "Acme", "ASUS+MSI", "Зарнитек"]),
            choice(["RTX 4060", "RTX 4060", "RTX 5070", "RTX 5070", "GX 3150"]),
            choice(["", "", "Ti", "TI,"]),
            choice(["8 ГБ", "8 гб", "48 ГБ", "16ГБ", "16 ГБ", "99999999999 ГБ", ""]),
        ]
        return choice([" ", " ", "  "]).join(parts)

    def random_ids(n):
        return rng.sample(range(-n, 4 * n), n)

    def random_timestamp(end_day, start_day=0):
        half_days = rng.randrange(2 * start_day, 2 * end_day)
        return at(hours=12 * half_days, microseconds=choice([0, 0, 0, 1, -1]))

    product_ids = random_ids(44)
    urls = [f"https://shop.test/p/{n // 2}{'/?ref=1' * (n % 2)}" for n in range(56)]
    products = [(product_ids[n], random_title(), urls[n]) for n in range(1, 40)]
    products.append((product_ids[0], "MSI RTX 4060 8 ГБ", urls[0]))

    def random_price(product_id):
        if rng.random() < 0.12:
            return choice([None, None, None, 0, 40, 4_599_949_999])
        return 1000 * (20 + product_id % 9 * 5 + choice([0, 0, 0, 0, 1, -2]))

    history = [
        (obs_id, product_id, random_price(product_id), random_timestamp(70))
        for obs_id in random_ids(700)
        for product_id in [skewed_choice(product_ids[:36] + product_ids[41:])]
    ]
    history += [
        (10**6 + n, p, random_price(p), at(days=70))
        for n, p in enumerate(product_ids[:25])
    ]

    titles_by_url = {url: [random_title(), random_title()] for url in [*urls, None, ""]}
    titles_by_url[urls[0]] = ["MSI RTX 4060 8 ГБ", "MSI RTX 4060 Ti 8 ГБ"]
    targets = ["RTX 4060", "RTX 4060", "RTX 4060", " RTX 4060", "RTX 5070", "RTX"]
    price_texts = [
        "25 000 ₽",
        "25 000 ₽",
        "24 000 ₽",
        "39 999 ₽",
        "0 ₽",
        "Нет в наличии",
        None,
    ]

    def random_listing():
        url = skewed_choice([*urls, None, ""])
        return (
            choice(titles_by_url[url] + titles_by_url[url][:1] * 2),
            url,
            choice(price_texts),
        )

    listings = [
        (obs_id, choice(targets), *random_listing(), random_timestamp(90, 66))
        for obs_id in random_ids(500)
    ]
    pages = [
        (
            page_id,
            "https://shop.test/search/",
            (
                None
                if page_id % 11 == 0
                else "".join(card(*random_listing()) for _ in range(page_id % 13))
            ),
            choice(targets),
            choice([at(days=70), random_timestamp(74, 69)]),
        )
        for page_id in random_ids(40)
    ]

    user_ids = random_ids(14)
    budgets = [
        "0",
        "40",
        "24000",
        "025000",
        "45000",
        "9" * 18,
        "9" * 25,
        "45 000",
        "-5",
        "",
        None,
    ]
    brands = [
        "brand_any",
        "brand_msi",
        "brand_MSI",
        "brand_asus_old",
        "brand_ЗАРНИТЕК",
        "brand_%",
    ]
    vram_sizes = ["vram_any", "vram_any", "vram_8", "vram_16", "vram_"]
    requests = [
        (
            request_id,
            skewed_choice(user_ids),
            at(hours=12 * rng.randrange(-2, 180)),
            choice(budgets + budgets[2:6] * 2),
            choice([*brands, None, None, "palit"]),
            choice([*vram_sizes, None, None, ""]),
        )
        for request_id in random_ids(260)
    ]

    def random_interaction():
        other_messages = [
            "/start",
            "/ai",
            "/stats",
            "/discounts",
            "/search",
            "/FIND",
            "/finder",
            "привет",
        ]
        return choice(
            [
                ("message", choice(["/find", "/find", " /find карту"])),
                ("message", choice(budgets)),
                ("message", choice(budgets[:6])),
                *[("callback", choice(brands)), ("callback", choice(vram_sizes))] * 2,
                (
                    "message",
                    choice(
                        [
                            *other_messages,
                            f"/search\n{choice(budgets)} ",
                            "/search 30000",
                        ]
                    ),
                ),
                (
                    choice(["edited_message", "callback"]),
                    choice(["/find", "45000", "brand_any", None]),
                ),
            ]
        )

    def random_session_timestamp():
        return at(days=4 * rng.randrange(9), minutes=15 * rng.randrange(9))

    events = [
        (
            event_id,
            skewed_choice(user_ids),
            random_session_timestamp(),
            *random_interaction(),
        )
        for event_id in random_ids(900)
    ]
    return {
        "products": products,
        "price_history": history,
        "listings": listings + rng.sample(listings, 30) + listings[:1] * 60,
        "listing_pages": pages,
        "search_targets": [
            ("RTX 4060", 1),
            ("RTX 5070", 2),
            ("RTX", 3),
            ("GX 9990", 4),
        ],
        "raw_requests": requests,
        "interactions": events + rng.sample(events, 40) + events[:1] * 60,
    }
