"""Parse the product cards and the next-page link from a listing page.

Regular expressions cannot handle HTML quoting, comments, scripts and nesting, so this step runs
in Python, on Arrow batches, and only on pages that pass a cheap JVM-side prefilter.
"""

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stockflow.session import register_module_by_value

CARD_ELEMENT = "product-card"

_CARD_TYPE = pa.struct({"handle": pa.string(), "href": pa.string()})
_LISTING_TYPE = pa.struct({"cards": pa.list_(_CARD_TYPE), "next_href": pa.string()})

# HTML elements that have no content and no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# In ``?page=2&section=1`` the ``&sect`` is plain text, but older Python versions decode it as an HTML entity.
_QUERY_SEPARATOR = re.compile(r"&(?=[\w.-]+=)")

register_module_by_value(__name__)


class _ListingParser(HTMLParser):
    def __init__(self, card_element: str) -> None:
        super().__init__()
        self.cards: list[dict[str, str | None]] = []
        self.next_href: str | None = None
        self._card_element = card_element
        self._open: list[str] = []
        self._open_counts: Counter[str] = Counter()
        self._awaiting_link: dict[int, dict[str, str | None]] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == self._card_element:
            self.cards.append({"handle": _get_attribute(attrs, "handle"), "href": None})
            self._awaiting_link[len(self._open)] = self.cards[-1]
        elif (
            tag == "a"
            and self._awaiting_link
            and (href := _get_attribute(attrs, "href")) is not None
        ):
            for card in self._awaiting_link.values():
                card["href"] = href
            self._awaiting_link.clear()
        elif (
            tag == "link"
            and self.next_href is None
            and "next" in (_get_attribute(attrs, "rel") or "").split()
        ):
            self.next_href = _get_attribute(attrs, "href") or ""
        if tag not in _VOID_ELEMENTS:
            self._open.append(tag)
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost matching element and any unclosed elements inside it."""
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            closed_tag = self._open.pop()
            self._open_counts[closed_tag] -= 1
            self._awaiting_link.pop(len(self._open), None)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)


def _get_attribute(attrs: list[tuple[str, str | None]], name: str) -> str | None:
    return next((value or "" for key, value in attrs if key == name), None)


def parse_listing_html(html: str, card_element: str = CARD_ELEMENT) -> dict:
    """Return the page's cards, including incomplete ones, and the ``href`` of its first ``<link rel="next">``."""
    parser = _ListingParser(card_element.lower())
    # Skip close() so that an unterminated tag or comment on a truncated page is not parsed.
    parser.feed(_QUERY_SEPARATOR.sub("&amp;", html))
    return {"cards": parser.cards, "next_href": parser.next_href}


def parse_listing(html: Column, card_element: str = CARD_ELEMENT) -> Column:
    """Return the result of :func:`parse_listing_html` as a struct column, or null if the prefilter rejects the page."""

    @F.arrow_udf(from_arrow_type(_LISTING_TYPE))
    def parse_listing_udf(pages: pa.Array) -> pa.Array:
        texts = (page.as_py() for page in pages)
        return pa.array(
            [
                parse_listing_html(text, card_element) if text else None
                for text in texts
            ],
            _LISTING_TYPE,
        )

    card_pattern = rf"<(?i:{re.escape(card_element)})"
    next_link_pattern = r"""(?i:rel)\s*=\s*(?:"[^"]*|'[^']*|[^\s>]*)(?:next|&#)"""
    may_have_next_link = html.contains("next") | html.contains("&#")
    return parse_listing_udf(
        F.when(
            html.rlike(card_pattern)
            | (may_have_next_link & html.rlike(next_link_pattern)),
            html,
        )
    )
