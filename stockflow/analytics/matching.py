"""Find products with the same or nearly the same title, within and across shops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import words
from stockflow.operators.components import (
    connected_components,
    build_edges_by_match_key,
    flatten_components,
)
from stockflow.operators.joins import tiled_join
from stockflow.operators.series import get_latest_values
from stockflow.operators.similarity import find_similar_sets
from stockflow.schemas import PRODUCT_KEY
from stockflow.session import materialize


def _build_title_token_sets(history: DataFrame) -> DataFrame:
    """Return each ``product`` with the distinct ``tokens`` of its latest title and their hash as ``set_id``."""
    titles = get_latest_values(
        history.filter(F.isnotnull("product_id")), ["product_title_he"], PRODUCT_KEY
    )
    tokens = F.sort_array(F.array_distinct(words(F.col("product_title_he"))))
    return materialize(
        titles.select(F.struct(PRODUCT_KEY).alias("product"), tokens.alias("tokens"))
        .filter(F.size("tokens") > 0)
        .withColumn("set_id", F.unhex(F.sha2(F.array_join("tokens", " "), 224)))
    )


def group_similar_titles(history: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Cluster products by title similarity, labelling each cluster with its smallest product key.

    Returns one row per product, whereas :func:`find_similar_title_pairs` returns one per pair, so the
    output stays small when many products share a title.
    """
    products = _build_title_token_sets(history).withColumnRenamed("product", "node")
    token_sets = products.groupBy("tokens").agg(F.min("node").alias("set_id"))
    similarity_edges = find_similar_sets(token_sets, threshold).select(
        "set_id", "other_set_id"
    )
    return flatten_components(
        connected_components(
            build_edges_by_match_key(products, ["set_id"]).union(similarity_edges)
        ),
        PRODUCT_KEY,
    )


def find_similar_title_pairs(history: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find all product pairs whose latest titles have a token-set similarity of at least ``threshold``.

    Identical token sets are deduplicated before comparison and expanded to product pairs only at
    the end, with parallelism scaled to the number of products.
    """
    products = _build_title_token_sets(history)
    token_sets = products.groupBy("set_id", "tokens").count()
    exact_matches = token_sets.filter(F.col("count") > 1).select(
        "set_id", F.col("set_id").alias("other_set_id"), F.lit(1.0)
    )
    set_pairs = find_similar_sets(token_sets, threshold).union(exact_matches)

    members = products.select("set_id", "product")
    product_set_pairs = materialize(tiled_join(members, set_pairs, "set_id"))
    product_pairs = tiled_join(
        product_set_pairs, members.toDF("other_set_id", "other"), "other_set_id"
    )
    first = F.least("product", "other")
    second = F.greatest("product", "other")
    return product_pairs.filter(
        (F.col("set_id") != F.col("other_set_id")) | (F.col("product") < F.col("other"))
    ).select(
        *[first[name].alias(name) for name in PRODUCT_KEY],
        *[second[name].alias(f"other_{name}") for name in PRODUCT_KEY],
        "similarity",
    )
