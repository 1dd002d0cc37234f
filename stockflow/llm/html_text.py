"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Each node is
scored by its characters per tag, penalized by its share of links. The node with the highest sum of
child densities contains the article, and the minimum density on its path to the body is the
threshold for including additional content.

Density alone cannot distinguish cookie notices or user comments from article text, so elements
whose markup identifies them as boilerplate count as link text and are never returned.

Pages are processed map-side, without a shuffle, in time linear in their size.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import register_module_by_value, ensure_parallelism

register_module_by_value(__name__)

# HTML tags grouped by category.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio canvas iframe noembed noframes noscript object script style svg template title video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = set(
    "article aside body center details dialog div footer form header main nav section td".split()
)
_TEXT_BLOCK_TAGS = _HEADING_TAGS | set(
    "address blockquote caption dd dl dt fieldset figcaption figure hgroup hr legend li menu ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _TEXT_BLOCK_TAGS
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS)

# Tags, ARIA roles and class/id tokens that identify boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select textarea".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disclaimer foot footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo recommended related replies reply share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
_QUALIFIERS = set("category has no tag with without".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+[0-9]*|[A-Z]+[0-9]*|[0-9]\w*")
_MARKUP_START_PATTERN = re.compile("<[a-zA-Z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Fractions of the page's prose required in a headline's scope, and in a wrapper to not count as boilerplate.
_HEADLINE_SHARE = 0.1
_WRAPPER_SHARE = 0.5
# Fraction of the maximum density sum required to include a subtree that does not match the main container.
_PART_SHARE = 0.5
# Minimum fraction of link text for a block to be classified as a menu.
_MENU_LINK_SHARE = 2 / 3


def extract_main_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add each page's article text as ``output_col``, replacing any existing column of that name.

    Character references are decoded and whitespace within a block is collapsed to one space. Blocks
    are trimmed and joined with newlines in document order; ``<br>`` also ends a block. Null HTML and
    pages without an article produce an empty string. Pages are parsed in full regardless of length,
    depth or validity, and density ties go to the first subtree. All rows, including duplicates, and
    all other columns are preserved. Empty input produces no rows.
    """

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(page.as_py() or "") for page in batch], pa.string()
        )

    return ensure_parallelism(pages).withColumn(output_col, extract(html_col))


def extract_article(html: str) -> str:
    """Extract the main text of a single page."""
    nodes = parse_nodes(html)
    compute_densities(nodes)
    return "\n".join(
        filter(None, _iter_text_blocks(nodes[0], _select_content_nodes(nodes)))
    )


@dataclass(eq=False)
class Node:
    """A DOM element, stored in a pre-order node list. Its counts include its descendants."""

    tag: str
    parent: "Node | None" = None
    place: int = 0
    classes: str = ""
    furniture: bool = False
    is_header: bool = False
    content: "list[Node | str]" = field(default_factory=list)
    tags: int = 0
    link_tags: int = 0
    chars: int = 0
    link_chars: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    peak: "Node | None" = None

    @property
    def children(self) -> "list[Node]":
        """The direct child elements."""
        return [item for item in self.content if not isinstance(item, str)]

    @property
    def own_chars(self) -> int:
        """The number of non-whitespace characters in direct child text nodes."""
        return sum(
            len(word)
            for item in self.content
            if isinstance(item, str)
            for word in item.split()
        )

    @property
    def prose(self) -> int:
        """The number of characters outside links and boilerplate."""
        return self.chars - self.link_chars

    def path(self) -> "Iterator[Node]":
        """Yield this node and its ancestors up to the body."""
        node = self
        while node:
            yield node
            node = node.parent


class _TreeBuilder(HTMLParser):
    """Builds the DOM tree rooted at the body, inferring omitted optional end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body")]
        self.current = self.nodes[0]
        self.open_tags: Counter[str] = Counter()
        self.open_blocks = ["body"]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in ("html", "head", "body") or tag == "a" and "href" not in attributes:
            return
        while tag in _BLOCK_TAGS and (
            self.open_blocks[-1] == "p"
            or self.open_blocks[-1] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.handle_endtag(self.open_blocks[-1])
        if tag == "a":
            self.handle_endtag("a")
        tokens = (
            set()
            if tag in _HEADING_TAGS or self.open_tags["pre"]
            else _tokenize_attributes(attributes)
        )
        # Per the HTML standard, a nested article is a comment on the enclosing one.
        is_boilerplate = (
            _is_boilerplate(tag, attributes, tokens)
            or tag == "article"
            and self.open_tags[tag] > 0
        )
        node = Node(
            tag,
            self.current,
            len(self.nodes),
            attributes.get("class", ""),
            is_boilerplate,
            "header" in {tag, *tokens},
        )
        self.nodes.append(node)
        self.current.content.append(node)
        if tag not in _VOID_TAGS:
            self.current = node
            self.open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self.open_blocks.append(tag)

    def handle_endtag(self, tag: str) -> None:
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > remaining >= 0:
            self.open_tags[self.current.tag] -= 1
            if self.current.tag in _BLOCK_TAGS:
                self.open_blocks.pop()
            self.current = self.current.parent

    def handle_data(self, data: str) -> None:
        if not any(map(self.open_tags.get, _INVISIBLE_TAGS)):
            self.current.content.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base implementation may raise on it."""
        return self.parse_bogus_comment(start, report)


def _tokenize_attributes(attributes: dict[str, str]) -> set[str]:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    token_sets = (
        set(map(str.lower, _NAME_WORD_PATTERN.findall(name))) for name in names
    )
    return {
        token for tokens in token_sets if not tokens & _QUALIFIERS for token in tokens
    }


def _is_boilerplate(tag: str, attributes: dict[str, str], tokens: set[str]) -> bool:
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    has_marker = (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or tokens & _BOILERPLATE_WORDS
    )
    return bool(is_hidden or has_marker)


def parse_nodes(html: str) -> list[Node]:
    """Parse a page into a list of elements in document order, starting with the body."""
    builder = _TreeBuilder()
    builder.feed(html)
    # Avoid flushing a truncated trailing tag or comment as text.
    if not _MARKUP_START_PATTERN.match(builder.rawdata):
        builder.close()
    _classify_boilerplate_by_context(builder.nodes)
    return builder.nodes


def _classify_boilerplate_by_context(nodes: list[Node]) -> None:
    """Refine the boilerplate flags that cannot be determined from tags and attributes alone.

    A form or "sidebar-layout" wrapping the headline and most of the prose is not boilerplate. A header is
    boilerplate unless it contains an article's heading, or is below the top level with a headline and no links.
    """
    prose_chars = [0] * len(nodes)
    subtree_tags = [{node.tag} & {"a", "main", *_HEADING_TAGS} for node in nodes]
    for node in reversed(nodes):
        prose_chars[node.place] = (
            0
            if node.tag == "a" or node.tag in _HEADING_TAGS
            else prose_chars[node.place] + node.own_chars
        )
        if node.parent:
            prose_chars[node.parent.place] += prose_chars[node.place]
            subtree_tags[node.parent.place] |= subtree_tags[node.place]
    in_article = [False] * len(nodes)
    for node in nodes[1:]:
        tags = subtree_tags[node.place]
        is_article = node.tag in ("article", "main")
        in_article[node.place] = is_article or in_article[node.parent.place]
        if tags & {"h1", "main"} and (
            is_article or prose_chars[node.place] > _WRAPPER_SHARE * prose_chars[0]
        ):
            node.furniture = False
        elif node.is_header and in_article[node.place]:
            node.furniture |= not tags & _HEADING_TAGS
        elif node.is_header:
            node.furniture |= "h1" not in tags or "a" in tags or node.parent is nodes[0]


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_share: float
) -> float:
    """Return characters per tag, scaled by a log factor that falls to zero as the share of links grows."""
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    noise = chars / (chars - link_chars) * max(link_chars, 1) + page_link_share * chars
    text_to_link_ratio = (
        (chars + 1) / (link_chars + 1) * tags / max(min(link_tags, tags), 1)
    )
    return chars / tags * math.log(text_to_link_ratio, math.log(noise + math.e))


def compute_densities(nodes: list[Node]) -> None:
    """Set each node's counts, density, child density sum and ``peak`` (the subtree node with the highest sum)."""
    own_chars = [node.own_chars for node in nodes]
    for node in reversed(nodes):
        node.chars += own_chars[node.place]
        if node.tag == "a" or node.furniture:
            node.link_chars = node.chars
        if parent := node.parent:
            parent.tags += node.tags + 1
            parent.link_tags += node.link_tags + (node.tag == "a")
            parent.chars += node.chars
            parent.link_chars += node.link_chars

    link_share = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in reversed(nodes):
        children = node.children
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.link_tags, link_share
        )
        node.peak = node
        if node.prose:
            own_text_density = composite_density(
                own_chars[node.place], 0, 0, 0, link_share
            )
            node.density_sum = own_text_density + sum(
                child.density for child in children
            )
            node.peak = max(
                [node, *(child.peak for child in children)],
                key=lambda candidate: candidate.density_sum,
            )


def _select_content_nodes(nodes: list[Node]) -> set[Node]:
    """Return the roots of the subtrees that make up the article."""
    headline, scope = _find_headline_and_scope(nodes)
    container = next(node for node in scope.peak.path() if node.tag in _CONTAINER_TAGS)
    if article := next(
        (node for node in container.path() if node.tag == "article"), None
    ):
        container = scope = article
    threshold = min(node.density for node in scope.peak.path())

    container_path = set(container.path()) - {nodes[0]}
    selected = {container, headline or container}
    candidates = [scope]
    while candidates:
        node = candidates.pop()
        is_dense = node.density >= threshold
        has_high_density_sum = (
            node.peak is node
            and node.density_sum >= _PART_SHARE * scope.peak.density_sum
        )
        is_intro = (
            headline
            and node.parent in container_path
            and headline.place < node.place < container.place - node.tags
        )
        # Short paragraphs are never dense, so exempt blocks next to the container and siblings with matching markup.
        is_matching_sibling = (node.parent, node.tag, node.classes) == (
            container.parent,
            container.tag,
            container.classes,
        )
        is_article_section = is_matching_sibling and (
            node.classes or node.tag == "section"
        )
        is_continuation = (
            is_article_section
            or node.parent in container_path
            and node.tag in _TEXT_BLOCK_TAGS
        )
        if (
            is_continuation or is_dense and (has_high_density_sum or is_intro)
        ) and not _is_menu(node):
            selected.add(node)
        elif is_dense:
            candidates.extend(node.children)
    return selected


def _find_headline_and_scope(nodes: list[Node]) -> tuple[Node | None, Node]:
    """Return the headline and its nearest ancestor that is an article or has enough prose, defaulting to the body."""
    headline, index = None, 0
    while index < len(nodes) and (not headline or index <= nodes[0].peak.place):
        node = nodes[index]
        headline = node if node.tag == "h1" and node.prose else headline
        index += 1 if node.prose else node.tags + 1
    for node in headline.path() if headline else ():
        if node.prose - headline.prose > max(
            _HEADLINE_SHARE * nodes[0].prose, 2 * headline.prose
        ):
            return headline, node
        if node.tag == "article":
            return headline, node
    return headline, nodes[0]


def _iter_text_blocks(body: Node, selected: set[Node]) -> Iterator[str]:
    """Yield the text of the selected subtrees, one block at a time."""
    fragments: list[str] = []
    stack: list[tuple[Node | str | None, bool]] = [(body, False)]
    while stack:
        item, is_selected = stack.pop()
        if isinstance(item, str):
            fragments += [item] if is_selected else []
            continue
        if item is None or item.tag in _BLOCK_TAGS or item.tag == "br":
            yield " ".join("".join(fragments).split())
            fragments = []
        if (
            item is not None
            and not item.furniture
            and not (is_selected and _is_menu(item))
        ):
            stack += [(None, is_selected)] if item.tag in _BLOCK_TAGS else []
            stack += [
                (child, is_selected or item in selected)
                for child in reversed(item.content)
            ]


def _is_menu(node: Node) -> bool:
    link_chars = node.link_chars - sum(
        child.chars for child in node.children if child.furniture
    )
    is_link_list = node.tag in _BLOCK_TAGS - {"p"} and node.link_tags > (
        0 if node.tag == "div" else 1
    )
    return is_link_list and link_chars >= _MENU_LINK_SHARE * (link_chars + node.prose)
