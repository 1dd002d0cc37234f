"""Join strategies for skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.session import materialize

# Target number of left-side rows per key and salt bucket (tile) in a many-to-many join.
TILE_ROWS = 500


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on a low-cardinality key, such as a shop or crawl, while letting Spark split skewed partitions.

    If ``right`` is too large to broadcast, a regular join shares its partitioning with adjacent
    aggregations and windows. Spark then cannot split a hot key, so a single task does all of
    that work. Null-safe join keys give the join its own partitioning.
    """
    key_aliases = {name: f"{name}_of_other" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to distribute them across tasks.

    Spark detects skewed joins by input size, so it misses keys where only the output is large.
    Left rows are hashed into salt buckets (tiles), and right rows are replicated to each bucket of their key.
    """
    num_tiles = F.coalesce("tiles", F.lit(1))
    tile_counts = left.groupBy(on).agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    hot_keys = materialize(tile_counts.filter(F.col("tiles") > 1))
    salted = left.join(hot_keys, on, "left").withColumn(
        "tile", F.pmod(F.xxhash64(*left.columns), num_tiles)
    )
    replicated = right.join(hot_keys, on, "left").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    # An explicit partition count prevents AQE from coalescing the salted partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted, replicated = (
        df.drop("tiles").repartition(num_partitions, on, "tile")
        for df in (salted, replicated)
    )
    return salted.join(replicated.hint("merge"), [on, "tile"]).drop("tile")
