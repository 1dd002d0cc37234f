"""Extract product data from the script blocks that a storefront embeds in its product pages."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.text import remove_commas, strip


@dataclass(frozen=True)
class BlockPatterns:
    """Java regular expressions that locate each value in the storefront's markup.

    Override individual patterns for a shop with a different theme. All patterns use Unicode
    character classes and treat only a line feed as a line terminator.

    Matching takes linear time even on malformed pages. If the nearest occurrence of a key fails to
    match, no later one can, so each search is atomic. For the same reason ``block`` and ``variant``
    consume the remaining text on failure. That match lacks its first or second group and is discarded.
    """

    block: str = r"(?s)aco_allProducts\.set\(`([^`]+)`\s*,\s*(?:(\{.*?\})\);|\{.*+)"
    product_id: str = r"""\n[^\S\n]*id\s*:\s*["'](\d{8,})["']"""
    title: str = r"(?s)\A(?>.*?title\s*:\s*`([^`\n]*)`).*?variants\s*:"
    available: str = r"availableForSale\s*:\s*(true|false)"
    price_range: str = (
        r"priceRange\s*:\s*\{\s*maxVariantPrice\s*:\s*\{\s*amount\s*:\s*`?([\d.,]+)`?\s*\},"
        r"\s*minVariantPrice\s*:\s*\{\s*amount\s*:\s*`?([\d.,]+)"
    )
    published_at: str = r"publishedAt\s*:\s*`(.*?)`"
    tags: str = r"(?s)\A(?>.*?tags\s*:\s*\[)([^\]]*+)\]"
    variant: str = (
        r"(?s)\{\s*availableForSale\s*:\s*(?:(true|false)"
        r"(?>.*?quantityAvailable\s*:\s*(-?\d+))"
        r"(?>.*?price\s*:\s*\{\s*amount\s*:\s*`?([\d.,]+)`,\s*currencyCode\s*:\s*`?(\w+)`)"
        r"(?>.*?title\s*:\s*`)(.*?)`"
        r"|(?:true|false).*+)"
    )


DEFAULT_BLOCK_PATTERNS = BlockPatterns()

_REGEX_FLAGS = "(?Ud)"

# Two Unicode noncharacters, used to delimit matches and the capture groups within each match.
_MATCH_MARK, _GROUP_MARK = "\ufdd0", "\ufdd1"


def _find_all(text: Column, pattern: str, num_groups: int) -> Column:
    """Return all regex matches, each as an array that starts with its capture groups.

    Spark extracts one group per regex pass. Inserting delimiters and splitting extracts all groups in a
    single pass. Text that already contains a delimiter falls back to one pass per group.
    """
    group_indices = range(1, num_groups + 1)
    replacement = _MATCH_MARK + "".join(
        f"${index}{_GROUP_MARK}" for index in group_indices
    )
    segments = F.split(
        F.regexp_replace(text, _REGEX_FLAGS + pattern, replacement), _MATCH_MARK
    )
    single_pass_matches = F.transform(
        F.filter(segments, lambda _, index: index > 0),
        lambda match: F.split(match, _GROUP_MARK),
    )

    zipped_groups = F.arrays_zip(
        *[
            F.regexp_extract_all(text, F.lit(_REGEX_FLAGS + pattern), n).alias(str(n))
            for n in group_indices
        ]
    )
    fallback_matches = F.transform(
        zipped_groups,
        lambda match: F.array(*[match[str(index)] for index in group_indices]),
    )
    return F.when(
        text.contains(_MATCH_MARK) | text.contains(_GROUP_MARK), fallback_matches
    ).otherwise(single_pass_matches)


def _find_complete_matches(text: Column, pattern: str, num_groups: int) -> Column:
    return F.filter(
        _find_all(text, pattern, num_groups),
        lambda match: (match[0] != "") & (match[1] != ""),
    )


def _find_first(text: Column, pattern: str, group: int = 1) -> Column:
    """Return the first match's ``group``, or null (unlike ``regexp_extract``) if nothing matches.

    The first match consumes the remaining text, which ends the search.
    """
    return F.get(
        F.regexp_extract_all(
            text, F.lit(f"{_REGEX_FLAGS}(?:{pattern})(?s:.*+)"), group
        ),
        0,
    )


def has_block(html: Column, patterns: BlockPatterns = DEFAULT_BLOCK_PATTERNS) -> Column:
    """Check whether a page contains a product block. Never returns null."""
    return F.coalesce(
        F.regexp_extract(html, _REGEX_FLAGS + patterns.block, 2) != "", F.lit(False)
    )


def page_blocks(
    html: Column, patterns: BlockPatterns = DEFAULT_BLOCK_PATTERNS
) -> Column:
    """Return a page's blocks in order, as structs of ``product_handle`` and the raw ``block`` text."""
    matches = _find_complete_matches(F.coalesce(html, F.lit("")), patterns.block, 2)
    return F.transform(
        matches,
        lambda groups: F.struct(
            groups[0].alias("product_handle"), groups[1].alias("block")
        ),
    )


def extract_block_fields(
    block: Column, patterns: BlockPatterns = DEFAULT_BLOCK_PATTERNS
) -> list[Column]:
    """Extract the product-level fields as aliased string columns."""
    quoted_tags = F.split(_find_first(block, patterns.tags), ",")
    tags = F.transform(quoted_tags, lambda tag: strip(strip(strip(tag), '"'), "'"))
    return [
        _find_first(block, patterns.product_id).alias("product_id"),
        _find_first(block, patterns.title).alias("product_title_he"),
        _find_first(block, patterns.available).alias("product_available"),
        remove_commas(_find_first(block, patterns.price_range, 1)).alias("price_max"),
        remove_commas(_find_first(block, patterns.price_range, 2)).alias("price_min"),
        _find_first(block, patterns.published_at).alias("published_at"),
        F.coalesce(F.array_join(tags, ", "), F.lit("")).alias("tags"),
    ]


def block_variants(
    block: Column, patterns: BlockPatterns = DEFAULT_BLOCK_PATTERNS
) -> Column:
    """Return the block's variants in order, as structs of strings.

    Nesting is ignored. If a block starts with the product-level availability flag, the first variant
    inherits it. A variant without a numeric quantity is dropped, and the next variant inherits its flag.
    """
    return F.transform(
        _find_complete_matches(block, patterns.variant, 5),
        lambda groups: F.struct(
            groups[0].alias("variant_available"),
            groups[1].alias("variant_qty"),
            remove_commas(groups[2]).alias("variant_price"),
            groups[3].alias("variant_currency"),
            groups[4].alias("variant_title"),
        ),
    )
