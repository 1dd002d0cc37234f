"""Column expressions and partitioning helpers shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``, using ASCII whitespace as the delimiter."""
    return F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the quotient truncated toward zero. Exact for all 64-bit integers."""
    return F.call_function("div", dividend, F.lit(divisor))


def deal(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame to keep it spread across the cluster.

    The partition count is explicit because adaptive query execution would otherwise coalesce by byte size.
    """
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *keys)
