"""Brute-force reference implementations of queries that SQL cannot express. Each takes a database of input tables."""

import csv
import html
import io
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from datetime import date, datetime, timedelta
from urllib.parse import urljoin

import duckdb
from duckdb import DuckDBPyConnection as Database

from stockflow.schemas import SCRAPED_COLUMNS, SCRAPED_VARIANTS, SNAPSHOT_HEADER
from tests.support import SQL_DEFINITIONS, make_arrow_table, add_row_numbers

TAG_PATTERN = re.compile(r"""<(/?[\w-]+)((?:"[^"]*"|'[^']*'|[^'">])*)>""")
ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
LITERAL_TOKEN_PATTERN = re.compile(
    r"""(?s)`(?:\\.|[^`\\])*`|"(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'|[\w.$+-]+|\S"""
)
CSV_TYPES = {
    **dict.fromkeys(["product_id", "variant_qty"], int),
    **dict.fromkeys(["price_max", "price_min", "variant_price"], float),
    **dict.fromkeys(
        ["product_available", "variant_available"], {"True": True, "False": False}.get
    ),
    "published_at": datetime.fromisoformat,
    "published_date": date.fromisoformat,
}


def fetch_rows(database: Database, query: str) -> list[dict]:
    return database.sql(query).to_arrow_table().to_pylist()


def select_columns(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def try_convert(converter: Callable, text: str | None) -> object:
    try:
        return converter(text) if text else None
    except ValueError:
        return None


def parse_listing_page(
    text: str | None, base_url: str
) -> tuple[list[dict], str | None]:
    """Return the valid product cards and the next-page URL. Assumes card tags are closed and not nested."""
    visible_html = re.sub(
        r"(?is)<!--.*?(?:-->|\Z)|<script.*?(?:</script>|\Z)", "", text or ""
    )
    cards, next_links, in_card = [], [], False
    for tag, attribute_text in TAG_PATTERN.findall(visible_html):
        attributes = {
            key.lower(): html.unescape("".join(value))
            for key, *value in ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        tag = tag.lower()
        in_card = tag == "product-card" or (in_card and tag != "/product-card")
        if tag == "product-card":
            cards.append((attributes.get("handle"), []))
        elif tag == "a" and in_card and "href" in attributes:
            cards[-1][1].append(attributes["href"])
        elif tag == "link" and "next" in attributes.get("rel", "").split():
            next_links.append(attributes.get("href"))
    valid_cards = [
        {
            "card_pos": position,
            "product_handle": handle,
            "product_link": urljoin(base_url, hrefs[0]),
        }
        for position, (handle, hrefs) in enumerate(cards)
        if handle and hrefs
    ]
    return valid_cards, (
        urljoin(base_url, next_links[0]) if next_links and next_links[0] else None
    )


def iter_crawls_with_pages(
    database: Database,
) -> Iterator[tuple[dict, dict[str, dict]]]:
    pages_with_blocks = {
        (row["crawl_id"], row["url"])
        for row in fetch_rows(database, SQL_DEFINITIONS["product_blocks"])
    }
    pages_by_crawl = defaultdict(dict)
    for page in fetch_rows(database, "FROM shop_pages ORDER BY fetch_id"):
        pages_by_crawl[page["crawl_id"]][page["url"]] = page
    for crawl in fetch_rows(
        database,
        "SELECT *, captured_at AS snapshot_timestamp FROM crawls ORDER BY crawl_id",
    ):
        for url, page in pages_by_crawl[crawl["crawl_id"]].items():
            text = page["html"] if page["fetch_error"] is None else None
            page["cards"], page["next_url"] = parse_listing_page(
                text, crawl["base_url"]
            )
            page["usable"] = (crawl["crawl_id"], url) in pages_with_blocks
        yield crawl, pages_by_crawl[crawl["crawl_id"]]


def traverse_pagination(crawl: dict, pages: dict[str, dict]) -> dict[str, str]:
    """Return the status of each visited URL, in traversal order."""
    visits, url = {}, crawl["start_url"]
    while url is not None and url not in visits:
        page = pages.get(url)
        visits[url] = (
            "missing"
            if page is None
            else "read" if page["fetch_error"] is None else "failed"
        )
        url = page and page["next_url"]
    return visits


def collect_visited_cards(crawl: dict, pages: dict[str, dict]) -> list[dict]:
    visited = enumerate(traverse_pagination(crawl, pages))
    return [
        {"depth": depth, **card}
        for depth, url in visited
        if url in pages
        for card in pages[url]["cards"]
    ]


def listing_product_links(database: Database) -> list[dict]:
    pages = [
        page
        for _, pages_by_url in iter_crawls_with_pages(database)
        for page in pages_by_url.values()
    ]
    return [
        select_columns(page, "crawl_id", "url") | card
        for page in pages
        for card in page["cards"]
    ]


def next_page_links(database: Database) -> list[dict]:
    pages = [
        page
        for _, pages_by_url in iter_crawls_with_pages(database)
        for page in pages_by_url.values()
    ]
    return [
        select_columns(page, "crawl_id", "url", "next_url")
        for page in pages
        if page["next_url"]
    ]


def follow_pagination(database: Database) -> list[dict]:
    return [
        {"crawl_id": crawl["crawl_id"], "depth": depth, "url": url, "status": status}
        for crawl, pages in iter_crawls_with_pages(database)
        for depth, (url, status) in enumerate(traverse_pagination(crawl, pages).items())
    ]


def failed_links_log(database: Database) -> list[dict]:
    missing_page = {"usable": False, "fetch_error": "page not captured"}
    return [
        select_columns(crawl, "crawl_id", "shop_id", "snapshot_timestamp")
        | card
        | {"error": page["fetch_error"]}
        for crawl, pages in iter_crawls_with_pages(database)
        for card in collect_visited_cards(crawl, pages)
        if not (page := pages.get(card["product_link"], missing_page))["usable"]
    ]


def crawl_coverage(database: Database) -> list[dict]:
    result = []
    for crawl, pages in iter_crawls_with_pages(database):
        visits, links = traverse_pagination(crawl, pages), [
            card["product_link"] for card in collect_visited_cards(crawl, pages)
        ]
        last_url, status = list(visits.items())[-1]
        metrics = {
            "listing_pages": list(visits.values()).count("read"),
            "stop_reason": (
                status
                if status != "read"
                else "loop" if pages[last_url]["next_url"] else "end"
            ),
            "links": len(links),
            "distinct_links": len(set(links)),
            "usable_links": sum(pages[link]["usable"] for link in pages.keys() & links),
            "unlinked_pages": len(pages.keys() - links - visits.keys()),
        }
        result.append(select_columns(crawl, "crawl_id", "shop_id") | metrics)
    return result


def variant_rows(database: Database) -> list[dict]:
    variants_by_page = defaultdict(list)
    join_query = f"FROM ({SQL_DEFINITIONS['product_fields']}) NATURAL JOIN ({SQL_DEFINITIONS['explode_variants']}) ORDER BY block_pos, variant_pos"
    for row in fetch_rows(database, join_query):
        variants_by_page[row["crawl_id"], row["url"]].append(
            select_columns(row | {"product_page": row["url"]}, *SCRAPED_COLUMNS)
        )
    return [
        select_columns(crawl, "crawl_id", "shop_id", "snapshot_timestamp") | row
        for crawl, pages in iter_crawls_with_pages(database)
        for row in add_row_numbers(
            (
                row
                for card in collect_visited_cards(crawl, pages)
                for row in variants_by_page[crawl["crawl_id"], card["product_link"]]
            ),
            "row_no",
        )
    ]


def extract_snapshot(database: Database) -> list[dict]:
    scraped_rows = add_row_numbers(variant_rows(database))
    # Use crawl_id as shop_id so that type conversion rejects rows independently for each crawl.
    scraped_table = make_arrow_table(
        SCRAPED_VARIANTS, (row | {"shop_id": row["crawl_id"]} for row in scraped_rows)
    )
    typed_rows = fetch_rows(
        duckdb.connect().register("scraped_variants", scraped_table),
        SQL_DEFINITIONS["type_scraped_rows"] + " ORDER BY 1",
    )
    source_keys = [
        select_columns(
            scraped_rows[row.pop("row_seq") - 1], "crawl_id", "row_no", "shop_id"
        )
        for row in typed_rows
    ]
    return [row | source_key for row, source_key in zip(typed_rows, source_keys)]


def stream_retry_queue(database: Database) -> list[dict]:
    fetches = fetch_rows(
        database,
        "SELECT DISTINCT * FROM shop_pages JOIN crawls USING (crawl_id) WHERE fetch_error IS NULL",
    )
    fetch_times = defaultdict(list)
    for row in fetches:
        fetch_times[row["crawl_id"], row["url"]].append(row["fetched_at"])
    return [
        select_columns(row, "fetch_id", "crawl_id")
        | {"product_link": link, "listed_at": row["fetched_at"]}
        for row in fetches
        for link in {
            card["product_link"]
            for card in parse_listing_page(row["html"], row["base_url"])[0]
        }
        if all(
            abs(fetch_time - row["fetched_at"]) > timedelta(minutes=30)
            for fetch_time in fetch_times[row["crawl_id"], link]
        )
    ]


def parse_literal(tokens: list[str]) -> object:
    """Consume one value from a reversed token list. Raises ValueError or IndexError if it is malformed."""
    token = tokens.pop()
    if token in ("{", "["):
        closing_token = "}" if token == "{" else "]"
        members = {}
        while tokens[-1] != closing_token:
            key = len(members)
            if token == "{" and not (
                (key := tokens.pop()).isidentifier() and tokens.pop() == ":"
            ):
                raise ValueError(key)
            members[key] = parse_literal(tokens)
            if tokens[-1] != closing_token and tokens.pop() != ",":
                raise ValueError(key)
        tokens.pop()
        return members if token == "{" else list(members.values())
    if len(token) > 1 and token[0] in "`\"'":
        return token[1:-1]
    keywords = {"true": True, "false": False, "null": None}
    return (
        keywords[token]
        if token in keywords
        else int(token) if token.lstrip("-").isdigit() else float(token)
    )


def nested_variants(database: Database) -> list[dict]:
    variant_fields = {
        "variant_title": ("title", str),
        "variant_available": ("availableForSale", bool),
        "variant_qty": ("quantityAvailable", int),
    }
    result = []
    for row in fetch_rows(database, SQL_DEFINITIONS["product_blocks"]):
        tokens = LITERAL_TOKEN_PATTERN.findall(row["block"])[::-1]
        try:
            variants = parse_literal(tokens).get("variants", [])
        except (ValueError, IndexError):
            continue
        for position, variant in enumerate([] if tokens else variants):
            values = {
                name: variant[key] if type(variant.get(key)) is expected_type else None
                for name, (key, expected_type) in variant_fields.items()
            }
            result.append(
                select_columns(row, "crawl_id", "url", "block_pos")
                | {"variant_pos": position}
                | values
            )
    return result


def iter_parsed_files(
    database: Database,
) -> Iterator[tuple[dict, list[str], list[list[str]]]]:
    for file in fetch_rows(database, "FROM snapshot_files ORDER BY file_path"):
        name_match = re.fullmatch(
            r"shop_products_(\d{4}-\d\d-\d\d)_(\d\d)-(\d\d)\.csv",
            file["file_path"].split("/")[-1],
        )
        timestamp = name_match and try_convert(
            datetime.fromisoformat, "{} {}:{}".format(*name_match.groups())
        )
        header, *records = [
            record
            for record in csv.reader(io.StringIO(file["content"], newline=""))
            if record
        ] or [[]]
        status = (
            "skipped"
            if not name_match
            else "bad_stamp" if not timestamp else "loaded" if records else "empty"
        )
        yield file | {"status": status, "snapshot_timestamp": timestamp}, header, (
            records if timestamp else []
        )


def build_history(database: Database) -> list[dict]:
    result = []
    for file, header, records in iter_parsed_files(database):
        for record_no, record in enumerate(records, 1):
            raw_values = dict(zip(header, record))
            row = {
                name.lower(): try_convert(
                    CSV_TYPES.get(name.lower(), str), raw_values.get(name)
                )
                for name in SNAPSHOT_HEADER
            }
            row["tags_list"] = [tag.strip() for tag in (row["tags"] or "").split(",")]
            result.append(
                select_columns(file, "file_path", "shop_id", "snapshot_timestamp")
                | {"record_no": record_no}
                | row
            )
    return result


def snapshot_file_audit(database: Database) -> list[dict]:
    result = []
    for file, header, records in iter_parsed_files(database):
        known_columns = [name for name in header if name in SNAPSHOT_HEADER]
        findings = {
            "record_count": len(records),
            "ragged_records": sum(len(record) != len(header) for record in records),
            "missing_columns": sorted(SNAPSHOT_HEADER.keys() - header),
            "unknown_columns": sorted(set(header) - SNAPSHOT_HEADER.keys()),
            "reordered": known_columns
            != sorted(known_columns, key=list(SNAPSHOT_HEADER).index),
        }
        file_metadata = select_columns(
            file, "file_path", "shop_id", "status", "snapshot_timestamp"
        )
        result.append(
            file_metadata | (findings if records else dict.fromkeys(findings))
        )
    return result
