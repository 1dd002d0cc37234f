"""Extract terms from batches of texts: lowercase alphanumeric words and their prefix stems."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockflow.llm.words import (
    Words,
    offsets_to_parent_indices,
    replace_words,
    split_words,
)
from stockflow.session import register_module_by_value

register_module_by_value(__name__)

# Stems let inflections unseen in training match related words. They are marked with a trailing "*".
STEM_LENGTHS = (4, 5, 6, 7)

# Square roots are rounded to binary fractions so their sums are exact regardless of partitioning.
_STEPS = 1024


class TermCounts(NamedTuple):
    """Sparse term counts, sorted by text and term.

    Term ``terms[i]`` occurs ``counts[i]`` times in text ``texts[i]``. ``words`` holds each text's word count.
    """

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    words: np.ndarray


def plain_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words without punctuation, normalizing each distinct word only once."""
    raw_words = split_words(texts)
    return replace_words(
        raw_words,
        pc.split_pattern_regex(pc.utf8_lower(raw_words.vocabulary), r"[^\pL\pM\pN]+"),
    )


def get_term_forms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the vocabulary followed by one array of stems per stem length, with null where a word is too short."""
    lengths = pc.utf8_length(vocabulary)
    marker = pa.scalar("*", vocabulary.type)
    separator = pa.scalar("", vocabulary.type)
    stems = (
        pc.if_else(
            pc.greater_equal(lengths, stem_length),
            pc.utf8_slice_codeunits(vocabulary, 0, stem_length),
            None,
        )
        for stem_length in STEM_LENGTHS
    )
    return [
        vocabulary,
        *(pc.binary_join_element_wise(stem, marker, separator) for stem in stems),
    ]


def sum_sqrt_term_frequencies(words: Words) -> np.ndarray:
    """Sum the square root of each vocabulary word's term frequency across all texts."""
    vocab_size = len(words.vocabulary)
    pair_keys, counts = np.unique(
        offsets_to_parent_indices(words.bounds) * vocab_size + words.ids,
        return_counts=True,
    )
    return np.bincount(
        pair_keys % max(vocab_size, 1),
        np.round(np.sqrt(counts) * _STEPS) / _STEPS,
        vocab_size,
    ).astype(float)


def count_terms(words: Words, terms: pa.Array) -> TermCounts:
    """Count occurrences of ``terms`` in each text, matching both whole words and stems."""
    text_indices = offsets_to_parent_indices(words.bounds)
    pair_keys = []
    forms = get_term_forms(words.vocabulary)
    for term_lookup in np.split(
        pc.index_in(pa.concat_arrays(forms), terms).fill_null(-1).to_numpy(), len(forms)
    ):
        term_ids = term_lookup[words.ids]
        pair_keys.append(
            text_indices[term_ids >= 0] * len(terms) + term_ids[term_ids >= 0]
        )
    unique_keys, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    return TermCounts(
        *np.divmod(unique_keys, max(len(terms), 1)), counts, np.diff(words.bounds)
    )
