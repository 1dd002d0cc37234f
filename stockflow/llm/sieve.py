"""Bloom filter built from DataFrame operations, used to prune non-matching rows before a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.session import materialize

# Maximum number of 64-bit words to broadcast. Keeps the false positive rate low for up to about 20 million keys.
MAX_WORDS = 1 << 21

_KEYS_PER_WORD = 4


class BloomFilter:
    """Bloom filter over the values of ``column`` in a materialized ``keys`` DataFrame.

    There are no false negatives. Very large key sets raise the false positive rate, which
    increases shuffle volume but does not affect results.
    """

    def __init__(self, keys: DataFrame, column: str) -> None:
        key_hash = F.xxhash64(column)
        n_words = min(MAX_WORDS, keys.count() // _KEYS_PER_WORD + 1)
        self._word = F.shiftrightunsigned(key_hash, 18) % n_words
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        bit_masks = [
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ]
        self._bits = reduce(Column.bitwiseOR, bit_masks)
        self._table = materialize(
            keys.groupBy(self._word.alias("sieve_word")).agg(
                F.bit_or(self._bits).alias("sieve")
            )
        )

    def flag(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column marking the rows that may match a key, without shuffling ``df``."""
        joined_df = df.join(
            F.broadcast(self._table), self._word == F.col("sieve_word"), "left"
        )
        flagged_df = joined_df.withColumn(
            output_col,
            F.coalesce("sieve", F.lit(0)).bitwiseAND(self._bits) == self._bits,
        )
        return flagged_df.drop("sieve_word", "sieve")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that may match a key and rows that definitely do not."""
        flagged_df = self.flag(df, "sieved")
        return flagged_df.filter("sieved").drop("sieved"), flagged_df.filter(
            "NOT sieved"
        ).drop("sieved")

    def possible(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match a key."""
        return self.split(df)[0]
