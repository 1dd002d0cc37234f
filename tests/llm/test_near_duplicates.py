"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stockflow.llm import near_duplicates as module
from stockflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    sequential_test,
)
from stockflow.llm.shingles import compute_minhash_signatures, build_shingle_sets
from tests.llm.texts import (
    WORDS,
    documents,
    apply_random_edits,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import collect_sorted


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(rows: list[tuple], width: int) -> Counter:
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{idx} for idx in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            for idx in (merged := components[i] | components[j]):
                components[idx] = merged
    component_ids = [
        min({rows[idx][0] for idx in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (doc_id, len(shingle_set), component_id, doc_id == component_id)
        for (doc_id, _), shingle_set, component_id in zip(
            rows, shingle_sets, component_ids
        )
    )


def make_corpus() -> list[tuple]:
    rng = random.Random(3)
    base, passage = prose(rng, 150), prose(rng, 60)
    edit_chain = [prose(rng, 200)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    distinct_words = sorted(set(WORDS))
    texts = [
        *make_edge_case_texts(),
        *edit_chain,
        *[apply_random_edits(rng, base, rng.randint(1, 12)) for _ in range(120)],
        *[f"{passage} {prose(rng, rng.randint(3, 40))}" for _ in range(60)],
        *[base.upper()] * 100,
        # With two-word shingles, Jaccard similarity is exactly 0.8 for the first pair and just below for the second.
        *[
            " ".join(distinct_words[start:end])
            for start, end in ((0, 101), (0, 81), (200, 301), (200, 280))
        ],
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (5, texts[5]),
        (5, "same id and another text"),
        (None, base),
        (None, "nameless"),
    ]


@pytest.mark.parametrize("width, tile_texts", [(2, 8), (5, 256)])
def test_components_match_brute_force(spark, width, tile_texts):
    docs = with_conflicting_columns(documents(spark, make_corpus()))
    result = find_near_duplicates(
        docs, SimilarityConfig(shingle_words=width, tile_texts=tile_texts)
    )
    assert Counter(collect_sorted(result)) == brute_force_near_duplicates(
        make_corpus(), width
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = prose(random.Random(0), 200)
    rows = [
        (4, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (7, "other"),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "row") == [
        (doc_id, "row") for doc_id in (2, 7, 8, 9)
    ]


@pytest.mark.parametrize(
    "changes", [1, 3], ids=["all close", "close only to the original"]
)
def test_large_near_duplicate_cluster_skips_tiling(spark, monkeypatch, changes):
    rng = random.Random(0)
    tile_row_counts = []
    original_open_tiles = module._open_tiles
    base = prose(rng, 200)

    def open_tiles_spy(*args):
        tile_row_counts.append((tiles := original_open_tiles(*args)).count())
        return tiles

    monkeypatch.setattr(module, "_open_tiles", open_tiles_spy)
    rows = [
        (doc_id, base if doc_id == 777 else apply_random_edits(rng, base, changes))
        for doc_id in range(1500)
    ]
    result = find_near_duplicates(documents(spark, rows))
    assert collect_sorted(result.select("component_id").distinct()) == [(0,)]
    assert tile_row_counts == [0]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_minhash_signatures_estimate_jaccard_similarity():
    rng = random.Random(5)
    originals = [prose(rng, 300) for _ in range(300)]
    texts = pa.array(
        originals + [apply_random_edits(rng, text, 18) for text in originals]
    )
    sizes, signatures = compute_minhash_signatures(texts, 2, 252, seed=0)
    shingle_sets = build_shingle_sets(texts, 2)
    assert (
        list(sizes)
        == list(map(len, shingle_sets))
        == [len(shingles(text, 2)) for text in texts.to_pylist()]
    )
    exact_jaccard = np.array(
        [
            len(np.intersect1d(a, b)) / len(np.union1d(a, b))
            for a, b in zip(shingle_sets, shingle_sets[300:])
        ]
    )
    errors = (signatures[:300] == signatures[300:]).mean(axis=1) - exact_jaccard
    assert abs(errors.mean()) < 0.006
    assert errors.std() < 1.15 * math.sqrt(0.8 * 0.2 / 252)


@pytest.mark.parametrize("miss_probability", [0.05, 1e-5])
def test_pruning_respects_miss_probability_and_drops_dissimilar_pairs(miss_probability):
    min_matches = SimilarityConfig(miss_probability=miss_probability).least_matches()
    pairs = np.arange(20_000)

    def compute_pass_rate(similarity: float) -> float:
        mismatches = np.random.default_rng(0).random((len(pairs), 252)) > similarity
        signatures = np.vstack([mismatches, np.zeros((1, 252))]).astype(np.uint8)
        return len(
            sequential_test(
                signatures, pairs, np.full(len(pairs), len(pairs)), min_matches
            )
        ) / len(pairs)

    assert compute_pass_rate(0.8) >= 1 - miss_probability
    assert compute_pass_rate(0.5) < 0.001
