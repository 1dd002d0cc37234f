"""Tests for matching listings and their variants across shops and languages, using synthetic listings."""

import random

import pandas as pd
from pyspark.sql import functions as F

from stockflow.analytics import queries
from stockflow.analytics.goods import (
    LISTING_COLUMNS,
    match_products_across_shops,
    resolve_product_entities,
)
from stockflow.operators.series import drop_null_keys, get_latest_values
from stockflow.schemas import (
    OPTION_GLOSSARY,
    PRODUCT_KEY,
    SIGHTING,
    VARIANT_KEY,
    select_fields,
)
from stockflow.sources.tables import read_table
from tests.support import make_df, make_history_df, collect_sorted, make_series

COLOURS = {"Black": "שחור", "Red": "אדום", "Green": "ירוק", "Blue": "כחול"}
KINDS = {
    "Slim Case": "כיסוי דק",
    "Fast Charger": "מטען מהיר",
    "Desk Stand": "מעמד שולחני",
}


def precision_and_recall(
    pdf: pd.DataFrame, predicted_cols: list[str], label_cols: list[str]
) -> tuple[float, float]:
    def count_pairs(columns: list[str]) -> int:
        sizes = pdf.groupby(columns).size()
        return max((sizes * (sizes - 1)).sum(), 1)

    return count_pairs(predicted_cols + label_cols) / count_pairs(
        predicted_cols
    ), count_pairs(predicted_cols + label_cols) / count_pairs(label_cols)


def test_matches_listings_by_model_code_title_and_handle(spark):
    listings = [
        ("Lamux™ L9 Slim Pump", "lamux-l9-slim-pump-16", None, "0:1"),
        ("'LAMUX\N{NO-BREAK SPACE}L9 משאבה", None, None, "0:1"),
        ("Lamux L10 Slim Pump", "lamux-l10-slim-pump", 50, "2:1"),
        ("Café Oval Flask", "item", None, "3:1"),
        ("בקבוק אובלי", "oval-flask-cafe-2-new", None, "3:1"),
        ("Laptop sleeve 14", "laptop-sleeve-14", None, "5:1"),
        ("Laptop sleeve 15", "laptop-sleeve-15-copy", None, "6:1"),
        (None, "item", None, "7:1"),
        ("", None, None, "8:1"),
        ("משאבה Lamux L9", None, None, "0:1"),
        ("Lamux L10 שסתום", None, 5, "10:1"),
        ("Galaxy S24 Case", None, 20, "11:1"),
        ("Galaxy S24 Charger", None, 20, "12:1"),
        ("New! Galaxy S24 case", None, 25, "11:1"),
        ("Galaxy S24 מגן", None, 20, "14:1"),
        ("Vitamin D3 Drops", None, 9, "15:1"),
        ("Vitamin D3 Gummies", None, 9, "16:1"),
    ]
    rows = [
        (shop_id, 1, *listing[:3], "ILS") for shop_id, listing in enumerate(listings)
    ]
    entities_df = resolve_product_entities(
        make_df(spark, select_fields(SIGHTING, [*PRODUCT_KEY, *LISTING_COLUMNS]), rows)
    )
    assert collect_sorted(entities_df, "shop_id", "good_id") == [
        (shop_id, listing[3]) for shop_id, listing in enumerate(listings)
    ]


def test_market_totals_aggregate_across_renames_option_order_and_translations(spark):
    def make_variant_rows(
        shop_id: int,
        variant_title: str,
        quantities: list[int],
        start: str = "2025-01-01",
    ) -> list[dict]:
        return make_series(
            start,
            quantities,
            shop_id=shop_id,
            variant_title=variant_title,
            product_title_he="Lamux L9 Pump",
        )

    rows = make_variant_rows(1, "Black / L", [9, 8]) + make_variant_rows(
        1, "Onyx / L", [8, 6], "2025-01-03"
    )
    rows += (
        make_variant_rows(2, "l  / שחור", [9, 5]) * 2
        + make_variant_rows(2, "Default Title", [9, 1])
        + make_variant_rows(2, "ורוד", [9, 9])
    )
    entries = [
        (1, "שחור ", "Black"),
        (2, "שחור", "BLACK\t"),
        *[(3, "שחור", "Red")] * 3,
        (4, "שחור", " "),
        (5, None, "x"),
    ]
    glossary_df = make_df(
        spark,
        OPTION_GLOSSARY,
        [(entry_id, *entry) for entry_id, entry in enumerate(entries)],
    )
    catalogue_df = match_products_across_shops(
        make_history_df(spark, rows), glossary_df
    )
    assert collect_sorted(
        catalogue_df,
        "units_sold",
        "good_variant",
        "variant_shops",
        "variant_units",
        "good_units",
    ) == [
        (0, "ורוד", 1, 0, 15),
        (1, "black / l", 2, 7, 15),
        (2, "black / l", 2, 7, 15),
        (4, "black / l", 2, 7, 15),
        (8, "", 1, 8, 15),
    ]
    assert collect_sorted(catalogue_df.select(F.explode("untranslated_options"))) == [
        ("ורוד",)
    ]


def test_matches_products_and_variants_without_glossary_or_leading_model_codes(spark):
    rng, rows, ground_truth = random.Random(0), [], []
    for product_id in range(120):
        model = f"Zorvik Q{max(product_id, product_id // 2 * 2 + 1) if product_id < 10 else product_id}"
        category = list(KINDS)[product_id % 3]
        colours = rng.sample(sorted(COLOURS), rng.choice([1, 1, 2, 3]))
        for shop_id, is_hebrew in enumerate(rng.choices([True, False], k=4)):
            hebrew_titles = [
                f"{KINDS[category]} {model}",
                f"חדש {model} {KINDS[category]}",
            ]
            titles = hebrew_titles if is_hebrew else [f"Sale: {model} {category} XL"]
            product = {
                "shop_id": shop_id,
                "product_id": product_id,
                "product_title_he": rng.choice(titles),
            }
            for colour in colours:
                variant = {
                    "variant_title": f"{COLOURS[colour] if is_hebrew else colour} / M"
                }
                rows += make_series("2025-01-01", [5], **product, **variant)
                ground_truth.append({**product, **variant, "colour": colour})
    catalogue_df = match_products_across_shops(
        make_history_df(spark, rows), make_df(spark, OPTION_GLOSSARY, [])
    )
    matched_pdf = catalogue_df.toPandas().merge(
        pd.DataFrame(ground_truth), on=VARIANT_KEY
    )
    for predicted_cols, label_cols in (
        (["good_id"], ["product_id"]),
        (["good_id", "good_variant"], ["product_id", "colour"]),
    ):
        precision, recall = precision_and_recall(
            matched_pdf, predicted_cols, label_cols
        )
        assert precision == 1 and recall > 0.9


def test_title_matching_agrees_with_labels_from_held_out_handles(spark, data_dir):
    history_df = drop_null_keys(read_table(spark, data_dir, "stock_history"))
    listings_df = get_latest_values(history_df, LISTING_COLUMNS, PRODUCT_KEY).dropna(
        subset=["product_title_he", "product_handle"]
    )
    # A handle contains the brand, model and two English words, sometimes preceded by a Hebrew word.
    labels_df = listings_df.select(
        *PRODUCT_KEY,
        F.regexp_extract("product_handle", r"\w+(-\w+){1,3}", 0).alias("name"),
    )
    matched_pdf = (
        resolve_product_entities(listings_df.withColumn("product_handle", F.lit("")))
        .join(labels_df, PRODUCT_KEY)
        .toPandas()
    )
    assert min(precision_and_recall(matched_pdf, ["good_id"], ["name"])) >= 0.95


def test_translates_most_hebrew_options_in_history(spark, data_dir):
    hebrew_df = queries.match_products_across_shops(spark, data_dir).filter(
        F.col("variant_title").rlike(r"\p{IsHebrew}")
    )
    assert hebrew_df.agg(F.avg(F.size("untranslated_options"))).first()[0] < 0.25
