"""Tests that the Bloom filter has no false negatives at any size and few false positives unless saturated."""

import pytest

from stockflow.llm import sieve


@pytest.mark.parametrize(
    "max_words, most_let_through", [(sieve.MAX_WORDS, 2000), (2, 95_000)]
)
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, max_words, most_let_through
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    candidates_df, rejected_df = sieve.BloomFilter(spark.range(5000), "id").split(
        spark.range(100_000)
    )
    assert rejected_df.filter("id < 5000").isEmpty()
    assert (
        candidates_df.count()
        == 100_000 - rejected_df.count()
        <= 5000 + most_let_through
    )
