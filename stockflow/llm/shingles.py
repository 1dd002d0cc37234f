"""Word shingling for text batches: exact sets for verification and MinHash signatures for candidate search."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stockflow.llm.words import (
    Words,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    split_words,
)
from stockflow.session import register_module_by_value

register_module_by_value(__name__)

# (shift, multiplier) constants of the SplitMix64 finalizer.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
# Shingles are permuted in batches small enough to fit in the CPU cache.
_CACHED_SHINGLES = 1 << 16


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted, collision-free ids, comparable only within one call."""
    words = split_words(pc.ascii_lower(texts))
    columns, offsets = _shingle_words(words, words.ids.astype(np.int64) + 1, width)
    shingle_ids = columns[0]
    for column in columns[1:]:
        pairs = pa.array(shingle_ids * (len(words.vocabulary) + 1) + column)
        shingle_ids = pairs.dictionary_encode().indices.to_numpy().astype(np.int64)
    return [
        _sorted_distinct(shingle_ids[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]


def compute_minhash_signatures(
    texts: pa.Array, width: int, n_hashes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and its MinHash signature, with one byte per hash.

    The probability that two signatures match at a given byte is at least the sets' Jaccard similarity.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    columns, offsets = _shingle_words(words, word_hashes[words.ids], width)
    shingle_hashes = np.zeros(offsets[-1], np.uint64)
    for column in columns:
        shingle_hashes = _mix_bits(shingle_hashes + column)
    sizes = np.array(
        [
            len(_sorted_distinct(shingle_hashes[start:end]))
            for start, end in zip(offsets, offsets[1:])
        ],
        np.int64,
    )

    multipliers = (
        _mix_bits(
            np.arange(1, n_hashes + 1, dtype=np.uint64) + np.uint64(seed * n_hashes)
        )
        | 1
    ).astype(np.uint32)
    values = shingle_hashes.astype(np.uint32) | 1
    min_hashes = np.zeros((n_hashes, len(texts)), np.uint32)
    non_empty = np.flatnonzero(sizes)
    for batch in (
        np.split(
            non_empty,
            np.flatnonzero(np.diff(offsets[non_empty] // _CACHED_SHINGLES)) + 1,
        )
        if len(non_empty)
        else ()
    ):
        batch_values, starts = (
            values[offsets[batch[0]] : offsets[batch[-1] + 1]],
            offsets[batch] - offsets[batch[0]],
        )
        min_hashes[:, batch] = [
            np.minimum.reduceat(batch_values * multiplier, starts)
            for multiplier in multipliers
        ]
    return sizes, np.ascontiguousarray(
        _mix_bits(min_hashes.T.astype(np.uint64)), np.uint8
    )


def _shingle_words(
    words: Words, word_codes: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array of word codes per position within a shingle, plus the offsets of each text's shingles.

    A non-empty text with fewer than ``width`` words is zero-padded to a single shingle.
    """
    word_counts = np.diff(words.bounds)
    padded = np.zeros(
        len(word_codes) + len(word_counts) * (width - 1), word_codes.dtype
    )
    padded[
        np.arange(len(word_codes))
        + offsets_to_parent_indices(words.bounds) * (width - 1)
    ] = word_codes
    shingle_counts = np.maximum(word_counts - (width - 1), np.minimum(word_counts, 1))
    starts = concat_ranges(
        words.bounds[:-1] + np.arange(len(word_counts)) * (width - 1), shingle_counts
    )
    return [padded[position:][starts] for position in range(width)], sizes_to_offsets(
        shingle_counts
    )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values
