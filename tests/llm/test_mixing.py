"""Tests for source mixing: per-source targets, block allocation and even interleaving in the schedule."""

import random
import re
from collections import Counter, defaultdict

import pytest

from stockflow.llm.mixing import cyclic_weights, mix_sources, named_weights
from stockflow.session import default_settings, materialize
from tests.llm.texts import (
    documents,
    prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import collect_sorted
from tests.test_scale import get_shuffled_columns

BLOCK_WORDS = 16
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_corpus() -> list[tuple]:
    rng = random.Random(2)
    sources = rng.choices(
        ["hot", "B", "a", "é", "\uffff", "😀", None], [30, 1, 8, 8, 3, 8, 5], k=900
    )
    rows = [
        (doc_id, prose(rng, rng.randint(1, 40)), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (900, None, "a"),
        (901, " \n", "blank"),
        (902, prose(rng, 5000), "a"),
        (None, "no id", "hot"),
    ]
    return [*rows, *edge_cases, rows[0], rows[0]]


def brute_force_targets(sizes: dict, weights: dict, total_budget: float) -> dict:
    capped_sources = set()
    while True:
        remaining_budget = total_budget - sum(
            2 * sizes[name] for name in capped_sources
        )
        uncapped_weight = sum(weights[name] for name in sizes.keys() - capped_sources)
        targets = {
            name: (
                2 * sizes[name]
                if name in capped_sources
                else remaining_budget * weights[name] / uncapped_weight
            )
            for name in sizes
        }
        if not (
            sources_over_cap := {
                name for name in sizes if targets[name] > 2 * sizes[name]
            }
        ):
            return targets
        capped_sources |= sources_over_cap


@pytest.fixture(scope="module")
def mix(spark):
    docs = with_conflicting_columns(documents(spark, make_corpus()))
    return mix_sources(
        docs,
        cyclic_weights([3, 1, 2]),
        volume=1.5,
        max_epochs=2,
        block_words=BLOCK_WORDS,
    )


def test_source_word_counts_match_redistributed_targets(mix):
    sizes = Counter()
    for _, text, source in make_corpus():
        sizes[source] += len(split_on_whitespace(text))
    source_names = sorted(sizes, key=lambda name: (name is None, name))
    targets = brute_force_targets(
        sizes,
        {name: (3, 1, 2)[rank % 3] for rank, name in enumerate(source_names)},
        1.5 * sizes.total(),
    )

    usage = collect_sorted(mix.usage())
    sampled_by_source = Counter()
    assert Counter(row[:2] for row in usage) == Counter(
        (doc_id, len(split_on_whitespace(text))) for doc_id, text, _ in make_corpus()
    )
    for _, size, source_size, target, sampled_words, source in usage:
        assert 0 <= sampled_words <= 2 * size
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        sampled_by_source[source] += sampled_words
    assert all(
        abs(sampled_by_source[name] - targets[name]) <= 0.5 for name in source_names
    )


def test_every_schedule_prefix_matches_target_proportions(mix):
    source_by_slot = {}
    words_by_slot = defaultdict(int)
    for slot, offset, length, source in collect_sorted(
        mix.spans, "slot", "offset", "length", "source"
    ):
        assert (offset, source) == (
            words_by_slot[slot],
            source_by_slot.setdefault(slot, source),
        )
        words_by_slot[slot] += length
    total_counts = Counter(source_by_slot.values())
    running_counts = Counter()
    assert sum(
        word_count != BLOCK_WORDS for word_count in words_by_slot.values()
    ) <= len(total_counts)
    for prefix_length, source in enumerate(source_by_slot.values(), 1):
        running_counts[source] += 1
        assert all(
            abs(
                running_counts[name]
                - prefix_length * total_counts[name] / len(source_by_slot)
            )
            < 5
            for name in total_counts
        )


def test_document_repeat_counts_match_rounded_usage(mix):
    sampled_docs = mix.documents()
    assert sampled_docs.columns == mix.docs.columns
    expected = Counter()
    for doc_id, size, sampled_words in collect_sorted(
        mix.usage(), "doc_id", "size", "taken"
    ):
        expected[(doc_id,)] += (2 * sampled_words + size) // (2 * size) if size else 0
    assert Counter(collect_sorted(sampled_docs, "doc_id")) == +expected


def test_shuffle_count_per_step_is_bounded(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(
        "stockflow.llm.mixing.materialize",
        lambda df: steps.append(df) or materialize(df),
    )
    with default_settings(spark, NO_BROADCAST_CONF):
        mix = mix_sources(
            materialize(documents(spark, make_corpus())),
            cyclic_weights([3, 1, 2]),
            1.5,
            2,
            BLOCK_WORDS,
        )
        assert (
            max(
                len(get_shuffled_columns(step))
                for step in [*steps, mix.usage(), mix.documents()]
            )
            <= 6
        )


def test_full_documents_are_shuffled_once(spark):
    mix = mix_sources(
        materialize(documents(spark, make_corpus())),
        cyclic_weights([3, 1, 2]),
        1.5,
        2,
        BLOCK_WORDS,
    )
    with default_settings(spark, NO_BROADCAST_CONF):
        shuffles = get_shuffled_columns(mix.documents())
    assert (
        sum(bool(re.search(r"\b(text|doc|first)#", columns)) for columns in shuffles)
        == 1
    )


def test_result_is_independent_of_partitioning(spark, mix):
    repartitioned_mix = mix_sources(
        documents(spark, make_corpus()[::-1]).repartition(5),
        cyclic_weights([3, 1, 2]),
        1.5,
        2,
        BLOCK_WORDS,
    )
    assert collect_sorted(repartitioned_mix.spans.drop("row")) == collect_sorted(
        mix.spans.drop("row")
    )


def test_skips_unweighted_sources_and_caps_targets_at_max_epochs(spark):
    docs = documents(spark, [(1, "a b c", "x"), (2, "d e", "y"), (3, "f", None)])
    usage = mix_sources(
        docs, named_weights({"x": 1, None: 5}), volume=9, max_epochs=3
    ).usage()
    assert collect_sorted(usage, "doc_id", "target", "taken") == [
        (1, 9, 9),
        (2, 0, 0),
        (3, 3, 3),
    ]
