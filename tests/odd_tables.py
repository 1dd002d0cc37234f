"""Small input tables of edge-case rows. All content, including the malformed text, is synthetic."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta

from stockflow.schemas import SCRAPED_COLUMNS, SNAPSHOT_HEADER
from tests.support import parse_ts, add_row_numbers

BASE_URL = "https://shop.example"
VARIANT_TITLES = [
    "Black",
    "black",
    "Black ",
    "None",
    "N/A",
    "Red / XL",
    " / S",
    'a "b", c\\',
    "x\ny",
    "שחור",
    "😀",
]
TEXTS = [
    "Day bag",
    " day\N{NO-BREAK SPACE}BAG ",
    "a b c d",
    "a b c",
    "",
    " ",
    None,
    "#x",
    '"',
    "a\r\nb",
    "c\rd",
    "e\\",
]

# Covers a leap day, daylight saving transitions in both directions and a year boundary, with multi-month gaps.
CAPTURE_STARTS = [
    "2024-02-27 23:59",
    "2024-03-10 02:30",
    "2024-11-03 01:30",
    "2024-12-29 00:00",
    "2025-03-09 02:15",
]


def card(handle: str, href: str | None = None) -> str:
    return f'<product-card handle="{handle}"><a href="{href or f"/products/{handle}"}">x</a></product-card>'


def make_listing_html(*cards: str, next_href: str | None = None) -> str:
    return (f'<link rel="next" href="{next_href}">' if next_href else "") + "".join(
        cards
    )


def variant(
    title: str, qty: object, price: str = "9.90", available: str = "false"
) -> str:
    price_field = f"price: {{ amount: `{price}`, currencyCode: `ILS` }}"
    return f"{{ availableForSale: {available}, quantityAvailable: {qty}, {price_field}, title: `{title}` }}"


def block(handle: str, *variants: str, product_id: int = 10000001) -> str:
    return f"""<script>aco_allProducts.set(`{handle}`, {{
  availableForSale: true,
  id: "{product_id}",
  priceRange: {{ maxVariantPrice: {{ amount: `1,299.90` }}, minVariantPrice: {{ amount: `99.90` }} }},
  publishedAt: `2024-01-31T22:30:00Z`,
  tags: ["Bags", 'Sale'],
  title: `Day bag `,
  variants: [{", ".join(variants)}]
}});</script>"""


def make_crawl(
    crawl_id: int, captured_at: str = "2025-07-30 09:00", shop_id: int = 1
) -> dict:
    return {
        "crawl_id": crawl_id,
        "shop_id": shop_id,
        "captured_at": parse_ts(captured_at),
        "base_url": BASE_URL,
        "start_url": f"{BASE_URL}/all",
    }


def make_page(
    path: str, html: str | None, crawl_id: int = 1, minute: float = 0, **columns: object
) -> dict:
    fetched_at = parse_ts("2025-07-30 23:30Z") + timedelta(minutes=minute)
    return {
        "crawl_id": crawl_id,
        "url": BASE_URL + path,
        "html": html,
        "fetched_at": fetched_at,
        **columns,
    }


def _make_snapshot(
    rng: random.Random, shop_id: int, snapshot_ts: datetime, titles: list[str]
) -> list[dict]:
    stock_level = rng.randrange(-2, 30)
    correlated_variants = [
        (7, "Twin", stock_level),
        (8, "Twin", stock_level),
        (9, f"Name {snapshot_ts.year}-{snapshot_ts.month}", stock_level % 3),
    ]
    random_variants = [
        (product_id, title, rng.choice([None, -3, 0, 0, 1, 2, 3, 4, 5, 6, 90, 10**10]))
        for product_id in (None, 2, 10, 2**62)
        for title in [None, "", *titles]
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    return [
        {
            "shop_id": shop_id,
            "snapshot_timestamp": snapshot_ts,
            "arrived_at": snapshot_ts + timedelta(days=rng.choice([0, 0, 0, 20, 400])),
            "product_id": product_id,
            "variant_title": title,
            "variant_qty": qty,
            "variant_price": (
                None
                if product_id == 10
                else rng.choice([None, 0.0, 1.015, 0.125, 20.0, 20.0, 20.0])
            ),
            "variant_currency": rng.choice([None, "ILS", "ILS", "ils"]),
            "price_min": rng.choice([None, 1.0]),
            "price_max": rng.choice([None, 10.0, 1e21]),
            "product_page": rng.choice(
                [None, f"{BASE_URL}/a", f"{BASE_URL}/{product_id}"]
            ),
            "published_at": rng.choice(
                [None, snapshot_ts.replace(microsecond=7, tzinfo=UTC)]
            ),
            "published_date": rng.choice(
                [None, (snapshot_ts + timedelta(days=9)).date()]
            ),
            "published_time": rng.choice([None, "", "00:30:00"]),
            "tags_list": rng.choice(
                [None, [], [""], [None, "a", "a"], ["A", ' "b"\\u0026']]
            ),
            **{
                name: rng.choice(TEXTS)
                for name in ("product_handle", "product_title_he", "tags")
            },
            **{
                name: rng.choice([None, True, False])
                for name in ("product_available", "variant_available")
            },
        }
        for product_id, title, qty in rng.choice(
            [correlated_variants + random_variants] * 6
            + [correlated_variants, random_variants[:2]]
        )
    ]


def _make_history_tables(rng: random.Random) -> dict[str, list[dict]]:
    history, incoming, failures = [], [], []
    for shop_id in (-3, 1, 2**40):
        titles = rng.sample(VARIANT_TITLES, 4)
        hours = (0, 1, 9, 24, 48, 72, 168, 312, 336)
        for snapshot_ts in sorted(
            {
                parse_ts(start) + timedelta(hours=hour)
                for start in CAPTURE_STARTS
                for hour in hours
            }
        ):
            if rng.random() < 0.9:
                history += _make_snapshot(rng, shop_id, snapshot_ts, titles)
            for run_no in rng.choice([[]] * 8 + [[0], [1, 3]]):
                incoming += [
                    row | {"run_no": run_no}
                    for row in _make_snapshot(
                        rng, shop_id, snapshot_ts, [*titles[1:], f"r{run_no}"]
                    )
                ]
            for link in rng.choices(
                [f"{BASE_URL}/a", f"{BASE_URL}/2", f"{BASE_URL}/7"], k=rng.randrange(4)
            ):
                failure = {
                    "product_handle": "h",
                    "product_link": link,
                    "error": rng.choice([None, "", "timeout"]),
                }
                failures.append(
                    {"shop_id": shop_id, "snapshot_timestamp": snapshot_ts, **failure}
                )
    history += _make_snapshot(rng, 5, parse_ts("2024-06-01 12:00"), ["Only"])
    incoming += [
        row | {"run_no": 1}
        for row in _make_snapshot(rng, 6, parse_ts("2024-06-01 12:00"), ["New shop"])
    ]
    for row in history + incoming:
        row["row_seq"] = rng.randrange(-(2**63), 2**63)
    return {
        "stock_history": history,
        "incoming_snapshots": incoming + incoming[::7],
        "link_failures": failures,
    }


def _make_pages() -> list[dict]:
    bag_html = block(
        "day-bag",
        variant("Black", -2),
        variant("Untracked", "null"),
        variant("Tan ", 0, "1,299.90"),
    )
    pages = add_row_numbers(
        [
            make_page("/all", make_listing_html(card("stale")), minute=-200),
            make_page(
                "/all",
                make_listing_html(
                    card("bag"),
                    "<product-card></product-card>",
                    card("bag"),
                    next_href="/all?p=2",
                ),
            ),
            make_page(
                "/all?p=2",
                make_listing_html(
                    *map(card, ["plain", "gone", "down", "null", "pair"]),
                    next_href="/all",
                ),
                minute=1,
            ),
            make_page(
                "/products/bag", bag_html + block("empty"), minute=30, http_status=404
            ),
            make_page("/products/plain", "<p>Nothing here</p>", minute=31.01),
            make_page("/products/down", bag_html, minute=-29),
            make_page("/products/down", bag_html, minute=5, fetch_error=""),
            make_page("/products/null", None, minute=2),
            make_page(
                "/products/pair",
                block("a", variant("x", 1)) * 2 + block("cut", variant("});", 1)),
                minute=300,
            ),
            make_page(
                "/unlinked",
                make_listing_html(card("orphan"), next_href="/unlinked") + bag_html,
            ),
            make_page(
                "/all", make_listing_html(card("bag"), next_href="never"), crawl_id=2
            ),
            make_page(
                "/products/bag", block("day-bag", variant("Black", 4, "7")), crawl_id=2
            ),
            make_page(
                "/all",
                make_listing_html(card("bag"), card("gone"), next_href="/broken"),
                crawl_id=3,
            ),
            make_page(
                "/broken",
                make_listing_html(card("unseen")),
                crawl_id=3,
                fetch_error="reset",
            ),
            make_page(
                "/products/bag",
                block("day-bag", variant("Black", 1), variant("Tan ", 1, "1.2.3")),
                crawl_id=3,
            ),
            make_page("/all", "", crawl_id=5),
            make_page("/all", make_listing_html(card("bag")) + bag_html, crawl_id=99),
        ],
        "fetch_id",
    )
    return pages + pages[::3]


def _files(rng: random.Random) -> list[dict]:
    values_by_column = {
        "Product_ID": ["2", "10", "", "#unknown"],
        "Variant_Title": VARIANT_TITLES,
        "Variant_Qty": ["-3", "0", "8", "", "many"],
        "Published_At": ["2024-09-21 10:09:41+03:00", "2024-02-30 10:09:41+02:00", ""],
        "Published_Date": ["2024-09-21", "2023-02-29", ""],
        **dict.fromkeys(
            ["Price_Max", "Price_Min", "Variant_Price"], ["44.9", "1e-05", "1,5", ""]
        ),
        **dict.fromkeys(
            ["Product_Available", "Variant_Available"], ["True", "False", "true", ""]
        ),
    }

    def make_csv(header: list[str], line_terminator: str = "\r\n") -> str:
        records = [
            [rng.choice(values_by_column.get(name, TEXTS)) for name in header]
            for _ in range(12)
        ]
        buffer = io.StringIO()
        quoting = csv.QUOTE_MINIMAL if line_terminator == "\r\n" else csv.QUOTE_ALL
        rows = [
            [],
            header,
            *records,
            [],
            records[0],
            [*records[1], "surplus"],
            records[2][:2],
        ]
        csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
            rows
        )
        return buffer.getvalue()

    default_header = list(SNAPSHOT_HEADER)
    contents = {
        "a/shop_products_2024-03-10_02-30.csv": make_csv(default_header),
        "a b+%20/c=d/shop_products_2024-03-10_02-30.csv": make_csv(
            default_header[::-1], "\n"
        ),
        "a/shop_products_2025-07-01_00-00.csv": make_csv(
            ["Variant_Qty", "product_id", "Zed", "Variant_Title"]
        ).rstrip(),
        "_old/.10:30 [%5F]/../shop_products_2024-03-10_02-30.csv": make_csv(
            default_header
        ),
        "a/shop_products_2025-07-30_09-00.csv": make_csv(default_header),
        "a/shop_products_2025-07-02_00-00.csv": "",
        "a/shop_products_2025-07-03_00-00.csv": ",".join(default_header) + "\n\n",
        "a/shop_products_2025-07-04_00-00.csv": "\r\n\n",
        "a/shop_products_2025-02-29_00-00.csv": make_csv(default_header),
        "a/shop_products_2025-07-05_24-00.csv": make_csv(default_header),
        "a/old_shop_products_2025-07-06_00-00.csv": make_csv(default_header),
        "a/shop_products_2025-07-07_00-00.csv.tmp": make_csv(default_header),
        "a/shop_products_latest.csv": make_csv(default_header),
    }
    return [
        {
            "file_path": path,
            "shop_id": 1,
            "content": text,
            "modified_at": parse_ts("2025-08-01 00:00Z") - timedelta(days=9 * idx),
        }
        for idx, (path, text) in enumerate(contents.items())
    ]


def _make_scraped_variants(rng: random.Random) -> list[dict]:
    values_by_column = {
        **dict.fromkeys(
            ["product_id", "variant_qty"],
            ["-0", "007", "+1", " 1", "1\n", "1.0", "٣", str(2**63), "", None],
        ),
        **dict.fromkeys(
            ["product_available", "variant_available"],
            ["true", "false", "True", "yes", "", None],
        ),
        **dict.fromkeys(
            ["price_max", "price_min", "variant_price"],
            ["1,299.90", ".5", "5.", None] * 9 + ["1e3", ","],
        ),
        "published_at": [
            "2024-03-29T00:30:00Z",
            "2024-03-10 02:30:00",
            "2024-07-01 14:00:11 -0330",
            "2024-02-30 00:00:00",
            "",
        ],
        "tags": ["a, b", "a,,\t\N{NO-BREAK SPACE}b ", "", None],
    }
    return add_row_numbers(
        {
            "shop_id": rng.randrange(20),
            "snapshot_timestamp": parse_ts("2025-07-25 10:00"),
        }
        | {
            name: rng.choice(values_by_column.get(name, TEXTS))
            for name in SCRAPED_COLUMNS
        }
        for _ in range(80)
    )


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        **_make_history_tables(rng),
        "shop_pages": _make_pages(),
        "crawls": [
            make_crawl(1),
            make_crawl(2),
            make_crawl(3, "2025-07-31 09:00"),
            make_crawl(4, shop_id=2),
            make_crawl(5, shop_id=2),
        ],
        "snapshot_files": _files(rng),
        "scraped_variants": _make_scraped_variants(rng),
        "shops": [
            {"shop_id": -3},
            {"shop_id": 1},
            {"shop_id": 5, "segment": "Toys"},
            {"shop_id": 9, "segment": "Toys "},
        ],
    }
