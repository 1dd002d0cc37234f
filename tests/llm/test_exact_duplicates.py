"""Tests for exact deduplication against a dictionary-based reference implementation."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stockflow.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.texts import (
    documents,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import collect_sorted

TEXTS = [
    *make_edge_case_texts(),
    "a b",
    "ab",
    "a  b",
    "a\tb\n",
    "A b",
    *["hot text"] * 200,
    prose(random.Random(1), 30),
]
ROWS = [
    *enumerate(TEXTS),
    (3, "One"),
    (3, "other text"),
    (None, "a  b"),
    (None, "nameless"),
    (None, "nameless"),
]


def brute_force_duplicates(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_on_whitespace(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return Counter(
        (doc_id, min(sort_keys)[2], len(sort_keys), rank == 0)
        for sort_keys in groups.values()
        for rank, (_, _, doc_id) in enumerate(sorted(sort_keys))
    )


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda content: F.length(content) % 2],
    ids=["sha256", "colliding"],
)
def test_groups_by_content_regardless_of_hash_collisions(spark, digest):
    docs = with_conflicting_columns(documents(spark, ROWS))
    expected = brute_force_duplicates(ROWS)
    assert (
        Counter(
            collect_sorted(
                find_exact_duplicates(docs, digest=digest, salts=2).drop("digest")
            )
        )
        == expected
    )

    deduplicated = drop_exact_duplicates(docs, digest=digest)
    assert deduplicated.columns == docs.columns
    assert Counter(collect_sorted(deduplicated, "doc_id")) == Counter(
        (row[0],) for row in expected.elements() if row[3]
    )


def test_digest_is_sha256_of_text_without_whitespace(spark):
    result = find_exact_duplicates(documents(spark, [(1, " é\nb "), (2, None)]))
    assert collect_sorted(result, "doc_id", "digest") == [
        (1, hashlib.sha256("éb".encode()).digest()),
        (2, hashlib.sha256().digest()),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).count()
        == drop_exact_duplicates(documents(spark, [])).count()
        == 0
    )
