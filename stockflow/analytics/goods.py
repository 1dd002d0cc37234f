"""Entity resolution: map listings and their variants to canonical products across shops and languages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.analytics.catalog import trace_variant_renames
from stockflow.functions.text import OPTION_SEPARATOR
from stockflow.functions.unicode import fold_text
from stockflow.operators.components import (
    connected_components,
    build_edges_by_match_key,
)
from stockflow.operators.joins import splittable_join
from stockflow.operators.series import (
    deduplicate_snapshots,
    drop_null_keys,
    get_latest_values,
    with_snapshot_changes,
)
from stockflow.schemas import PRODUCT_KEY, VARIANT_KEY
from stockflow.session import materialize

# Listing attributes used for entity resolution.
LISTING_COLUMNS = [
    "product_title_he",
    "product_handle",
    "variant_price",
    "variant_currency",
]

# Suffixes, other than a counter, that shops append to the handle of a copied or relisted product.
HANDLE_SUFFIXES = ["copy", "new", "old"]

# Placeholder titles for the only variant of a product without options.
PLACEHOLDER_OPTIONS = ["default", "default title", "one size", "standard"]

# Listings in two languages are different products if the ratio of their typical prices exceeds this.
MAX_PRICE_RATIO = 2

# Minimum number of products that must pair a Hebrew option with an English one to infer a translation.
MIN_SUPPORTING_PRODUCTS = 2

_MODEL_CODE_PATTERN = r"[a-z]{1,4}[0-9]+[a-z]?"
_HEBREW_PATTERN = r"\p{IsHebrew}"


def _tokenize(folded_text: Column) -> Column:
    return F.regexp_extract_all(
        F.coalesce(folded_text, F.lit("")), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def _normalize_text(text_col: str) -> Column:
    return F.array_join(_tokenize(fold_text(text_col)), " ")


def _parse_product_name(tokens: Column) -> Column:
    """Parse a name into its sorted ``words``, ``model`` (brand and code) and ``kind`` (product type).

    The code may appear anywhere, and the brand is the Latin-script word before it. The kind is the two
    words after the code or, if none follow, the last two before it, excluding the brand.
    """
    pattern = rf"\A(.*?)(?<!\S)([a-z]+) ((?:{_HEBREW_PATTERN}+ )*+)({_MODEL_CODE_PATTERN})(?!\S)(.*)"
    prefix, brand, infix, code, suffix = (
        F.regexp_extract(F.array_join(tokens, " "), pattern, n) for n in range(1, 6)
    )
    before_code = F.trim(F.concat(prefix, infix))
    after_code = F.trim(suffix)
    kind = F.when(after_code != "", F.substring_index(after_code, " ", 2)).otherwise(
        F.substring_index(before_code, " ", -2)
    )
    distinct_tokens = F.sort_array(F.array_distinct(tokens))
    return F.struct(
        F.when(F.size(distinct_tokens) > 1, F.array_join(distinct_tokens, " ")).alias(
            "words"
        ),
        F.when(code != "", F.concat_ws(" ", brand, code)).alias("model"),
        kind.alias("kind"),
    )


def _parse_listing_names(listings: DataFrame) -> DataFrame:
    """Parse each listing's title and handle into separate rows. The handle is often English even when the title is not."""

    def is_suffix(token: Column) -> Column:
        return (
            token.rlike(r"\A[0-9]+\z") | token.isin(HANDLE_SUFFIXES)
        ) & ~F.array_contains("title", token)

    token_cols = {
        "title": _tokenize(fold_text("product_title_he")),
        "handle": _tokenize(fold_text("product_handle")),
    }
    names = F.array("title", F.filter("handle", lambda token: ~is_suffix(token)))
    exploded_names = listings.withColumns(token_cols).withColumn(
        "name", F.explode(names)
    )
    parsed_names = exploded_names.withColumns(
        {"node": F.struct(PRODUCT_KEY), "reading": _parse_product_name(F.col("name"))}
    )
    return parsed_names.select("node", "reading.*", "variant_price", "variant_currency")


def _find_cross_language_models(parsed_names: DataFrame) -> DataFrame:
    """Find models with exactly one Hebrew and one English product type, and no price ratio above ``MAX_PRICE_RATIO``."""
    kind = F.col("kind")
    log_price = F.when(F.col("variant_price") > 0, F.log("variant_price"))
    language_filters = [
        kind.rlike(_HEBREW_PATTERN),
        ~kind.rlike(_HEBREW_PATTERN) & (kind != ""),
    ]
    names_with_model = parsed_names.filter(F.isnotnull("model"))
    hebrew_agg, english_agg = (
        F.min(F.when(condition, kind)) == F.max(F.when(condition, kind))
        for condition in language_filters
    )
    unambiguous_models = (
        names_with_model.groupBy("model")
        .agg((hebrew_agg & english_agg).alias("paired"))
        .filter("paired")
    )
    hebrew_agg, english_agg = (
        F.avg(F.when(condition, log_price)) for condition in language_filters
    )
    price_ratios = names_with_model.groupBy("model", "variant_currency").agg(
        F.exp(F.abs(hebrew_agg - english_agg)).alias("ratio")
    )
    return unambiguous_models.join(
        price_ratios.filter(F.col("ratio") > MAX_PRICE_RATIO), "model", "left_anti"
    )


def resolve_product_entities(listings: DataFrame) -> DataFrame:
    """Assign each listing a canonical ``good_id``, derived from the smallest listing key in its cluster.

    ``listings`` has one row per product with the ``LISTING_COLUMNS``. Listings match, directly or
    transitively, on equal words or on equal model and kind. A model alone is not enough, since a case
    and a charger can name the same phone; it matches across languages only if it has exactly one
    kind in each. No pairwise comparison is performed.
    """
    parsed_names = materialize(_parse_listing_names(listings))
    cross_language_key = F.when(F.col("paired"), F.concat("model", F.lit("*")))
    match_keys = F.array(
        "words", F.concat("model", F.lit(":"), "kind"), cross_language_key
    )
    flagged_names = splittable_join(
        parsed_names, _find_cross_language_models(parsed_names), ["model"], "left"
    )
    node_keys = materialize(
        flagged_names.select(
            "node", F.explode(F.array_compact(match_keys)).alias("key")
        )
    )
    components = connected_components(build_edges_by_match_key(node_keys, ["key"]))
    canonical_listing = F.coalesce("leader", "node")
    good_id = F.concat_ws(
        ":", canonical_listing["shop_id"], canonical_listing["product_id"]
    ).alias("good_id")
    return (
        parsed_names.select("node")
        .distinct()
        .join(components, "node", "left")
        .select("node.*", good_id)
    )


def _select_majority_translations(
    votes: DataFrame, voter_col: str, min_votes: int = 1
) -> DataFrame:
    """Return each ``term`` with the ``translation`` that has a strict majority and at least ``min_votes`` votes."""
    vote_counts = votes.groupBy("term", "translation").agg(
        F.count_distinct(voter_col).alias("votes")
    )
    top_candidate = F.max(F.struct("votes", "translation")).alias("best")
    top_translations = vote_counts.groupBy("term").agg(
        top_candidate, F.sum("votes").alias("all")
    )
    top_votes = F.col("best.votes")
    return top_translations.filter(
        (2 * top_votes > F.col("all")) & (top_votes >= min_votes)
    ).select("term", "best.translation")


def get_glossary_translations(glossary: DataFrame) -> DataFrame:
    """Select each term's English translation by majority vote of the shops listing it, ignoring duplicates and blanks."""
    entries = glossary.select(
        "shop_id",
        _normalize_text("term").alias("term"),
        _normalize_text("english").alias("translation"),
    )
    return _select_majority_translations(
        entries.filter((F.col("term") != "") & (F.col("translation") != "")), "shop_id"
    )


def infer_translations(options: DataFrame, known_translations: DataFrame) -> DataFrame:
    """Infer translations for additional Hebrew options by elimination.

    A product supports a translation if exactly one Hebrew and one English option remain after
    excluding ``known_translations`` and the English options that its Hebrew listings use untranslated.
    """
    term = F.col("term")
    is_hebrew = F.col("term").rlike(_HEBREW_PATTERN)
    known_terms = known_translations.filter(is_hebrew).select(
        F.explode(F.array("term", "translation")).alias("term")
    )
    listing_languages = options.groupBy(PRODUCT_KEY).agg(
        F.max(is_hebrew).alias("in_hebrew")
    )
    options_with_language = splittable_join(options, listing_languages, PRODUCT_KEY)
    product_terms = options_with_language.groupBy("good_id", "term").agg(
        F.max("in_hebrew").alias("in_hebrew")
    )
    unmatched_terms = product_terms.filter(is_hebrew | ~F.col("in_hebrew")).join(
        known_terms, "term", "left_anti"
    )

    def get_single_term(condition: Column) -> Column:
        return F.when(F.count_if(condition) == 1, F.max(F.when(condition, term)))

    candidate_pairs = unmatched_terms.groupBy("good_id").agg(
        get_single_term(is_hebrew).alias("term"),
        get_single_term(~is_hebrew).alias("translation"),
    )
    return _select_majority_translations(
        candidate_pairs.dropna(), "good_id", MIN_SUPPORTING_PRODUCTS
    )


def _normalize_variant_options(variants: DataFrame, glossary: DataFrame) -> DataFrame:
    """Extract each variant's options from its original title, then normalize, translate and sort them."""
    raw_options = variants.select(
        *VARIANT_KEY,
        "good_id",
        F.explode(F.split("original_title", OPTION_SEPARATOR)).alias("term"),
    )
    valid_term = F.when(~F.col("term").isin("", *PLACEHOLDER_OPTIONS), F.col("term"))
    options = materialize(
        raw_options.withColumn("term", _normalize_text("term")).withColumn(
            "term", valid_term
        )
    )
    known_translations = materialize(get_glossary_translations(glossary))
    translations = materialize(
        known_translations.union(
            infer_translations(options.dropna(), known_translations)
        )
    )

    canonical_options = F.sort_array(F.collect_set(F.coalesce("translation", "term")))
    return (
        options.join(translations, "term", "left")
        .groupBy(*VARIANT_KEY, "good_id")
        .agg(
            F.array_join(canonical_options, OPTION_SEPARATOR).alias("good_variant"),
            F.filter(
                canonical_options, lambda option: option.rlike(_HEBREW_PATTERN)
            ).alias("untranslated_options"),
        )
    )


def match_products_across_shops(history: DataFrame, glossary: DataFrame) -> DataFrame:
    """Map every variant to a canonical product catalogue and add market-wide sales totals.

    ``good_id`` identifies the canonical product and ``good_variant`` its options. Each row has the
    listing's own ``units_sold``, plus shop counts and unit totals for the canonical product and variant.
    Observations are deduplicated so that a shop's page layout does not inflate the totals.

    Options are translated using the shops' entries in ``glossary``, which may be empty, and then by
    inference from matched products. Any that remain are listed in ``untranslated_options``.
    """
    product_entities = resolve_product_entities(
        get_latest_values(drop_null_keys(history), LISTING_COLUMNS, PRODUCT_KEY)
    )
    sales = (
        with_snapshot_changes(deduplicate_snapshots(history))
        .groupBy(VARIANT_KEY)
        .agg(F.sum("units_sold").alias("units_sold"))
    )
    variants = _normalize_variant_options(
        trace_variant_renames(history).join(product_entities, PRODUCT_KEY), glossary
    )
    catalogue = materialize(
        variants.join(sales, VARIANT_KEY, "left").fillna({"units_sold": 0})
    )

    canonical_variant_key = ["good_id", "good_variant"]
    result = catalogue
    for level, key in (("good", ["good_id"]), ("variant", canonical_variant_key)):
        market_totals = catalogue.groupBy(key).agg(
            F.count_distinct("shop_id").alias(f"{level}_shops"),
            F.sum("units_sold").alias(f"{level}_units"),
        )
        result = splittable_join(result, market_totals, key)
    metric_cols = [
        "units_sold",
        "good_shops",
        "good_units",
        "variant_shops",
        "variant_units",
    ]
    return result.select(
        *VARIANT_KEY, *canonical_variant_key, "untranslated_options", *metric_cols
    )
