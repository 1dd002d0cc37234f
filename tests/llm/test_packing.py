"""Tests for tokenization and sequence packing: exact round trips and improvement over best-fit decreasing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stockflow.llm import tokens
from stockflow.llm.packing import (
    EvolutionConfig,
    Island,
    assemble_sequences,
    pack_pieces,
)
from stockflow.llm.tokens import load_tokenizer, tokenize_documents, tokenizer_json
from tests.llm.texts import (
    documents,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

EDGE_CASE_TEXTS = [
    "ΟΔΟΣ ΟΔΟΣ.",
    "e \u0301 e\u0301",
    "it 's it's",
    "a<|endoftext|>b <|startoftext|>",
    "\u2003 \x1c\x85 x",
]
EDGE_CASE_TEXTS += ["12 3.", "Word, WORD!? word.x É. İ, <|ENDOFTEXT|>. ...", "it'S."]
ROWS = [
    *enumerate(
        [
            *make_edge_case_texts(),
            *EDGE_CASE_TEXTS,
            *(prose(random.Random(n), n) for n in range(60)),
        ]
    ),
    (3, "One"),
    (None, "x"),
]


def get_sequence_lengths(packed_df, capacity: int) -> list[int]:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length or 0
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_preserve_token_ids(spark, name, by_word):
    tokenizer, capacity = load_tokenizer(name), 512
    pieces_df = tokenize_documents(
        with_conflicting_columns(documents(spark, ROWS)),
        tokenizer,
        1,
        capacity,
        by_word,
    )
    packed_df = pack_pieces(
        pieces_df, capacity, EvolutionConfig(shard_pieces=30)
    ).cache()
    get_sequence_lengths(packed_df, capacity)

    sequences = dict(
        collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    placements = collect_sorted(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    actual = Counter(
        (*key, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        for *key, sequence_id, offset, length in placements
    )
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in ROWS
    ]
    assert actual == Counter(
        (
            doc_id,
            start // capacity,
            start,
            np.array(ids[start : start + capacity], "<u4").tobytes(),
        )
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    )
    packed_df.unpersist()


def test_genetic_algorithm_uses_fewer_sequences_than_best_fit_decreasing(spark):
    rng = random.Random(0)
    length_pairs = [
        (first, rng.randint(250, (1000 - first) // 2))
        for first in rng.choices(range(380, 490), k=40)
    ]
    lengths = [
        length
        for first, second in length_pairs
        for length in (first, second, 1000 - first - second)
    ]
    island = Island(
        np.array(lengths), 1000, EvolutionConfig(), np.random.default_rng(0)
    )
    greedy_bin_count = min(island.cost(packing)[0] for packing in island.founders())

    pieces_df = make_df(spark, "length long", [(length,) for length in lengths])
    assert (
        40
        <= len(
            get_sequence_lengths(
                pack_pieces(pieces_df, 1000, EvolutionConfig(children_per_epoch=150)),
                1000,
            )
        )
        <= 42
        < greedy_bin_count
    )


def test_crossover_injects_whole_bins_and_places_every_piece_once():
    lengths = np.array([5, 5, 6, 4, 7, 3])
    island = Island(
        lengths, 10, EvolutionConfig(injected_bins=3), np.random.default_rng(0)
    )
    child = island.crossover(
        np.arange(6, dtype=np.int32), np.array([0, 0, 2, 2, 4, 4], np.int32)
    )
    assert list(child) == [0, 0, 2, 2, 4, 4]


def test_handles_edge_case_lengths_and_conflicting_columns(spark):
    pieces_df = make_df(
        spark,
        "length long, offset string",
        [(None, "x"), (0, "x"), (10, "x"), *[(5, "x")] * 6],
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 10)
    assert get_sequence_lengths(packed_df, 10) == [10] * 4
    assert collect_sorted(packed_df, "row", "size") == [("row", "size")] * 9
    assert pack_pieces(pieces_df.limit(0), 10).count() == 0
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(pieces_df, 9)


def test_word_encoding_matches_full_text_encoding_on_random_unicode():
    rng = random.Random(0)
    tokenizer = load_tokenizer("word_bpe_49k.json")
    fragments = [
        *map(chr, range(0x370)),
        *"aeT .,!'" * 60,
        "'s",
        "<|endoftext|>",
        "ש",
        "😀",
    ]
    texts = pa.array(["".join(rng.choices(fragments, k=40)) for _ in range(20_000)])
    assert tokens._make_word_encoder(tokenizer, {})(texts) == tokens._encode_full_texts(
        tokenizer, texts
    )


@pytest.mark.parametrize("by_word", [False, True])
def test_json_tokenizer_matches_loaded_tokenizer(spark, by_word):
    docs = make_df(
        spark,
        "doc_id long, text string",
        [(1, "One word, É two. " * 9), (2, None), (3, "שלום 😀")],
    )
    from_instance, from_json = (
        collect_sorted(
            tokenize_documents(docs, loader("word_bpe_49k.json"), 1, 16, by_word)
        )
        for loader in (load_tokenizer, tokenizer_json)
    )
    assert from_json == from_instance and len(from_instance) > 3
