"""Split Arrow batches of texts into words without allocating a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stockflow.session import register_module_by_value, ensure_parallelism

register_module_by_value(__name__)

# Intermediate arrays use about 20x the memory of the input text, so batches are processed in slices.
SLICE_BYTES = 3 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``ids[bounds[i]:bounds[i + 1]]``, as indices into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def prepare_for_arrow(df: DataFrame) -> DataFrame:
    """Partition ``df`` across the available cores and limit the session's Arrow batches to ``SLICE_BYTES``.

    Executors hold several off-heap copies of each Arrow batch. Evaluation is lazy, so the limit must
    stay set after this call returns. A user-configured limit is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES)
    return ensure_parallelism(df)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_BYTES``. Texts are never split, and nulls become empty strings."""
    texts = texts.fill_null("")
    slice_ids = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // SLICE_BYTES
    offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    for start, end in zip(offsets, offsets[1:]):
        yield texts[start:end]
    # Workers are reused across tasks, and allocators retain freed memory unless it is explicitly released.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    return _dictionary_encode_words(pc.ascii_split_whitespace(texts))


def replace_words(words: Words, replacements: pa.ListArray) -> Words:
    """Replace each word with the list of words at its vocabulary index in ``replacements``."""
    parts = _dictionary_encode_words(replacements)
    sizes = np.diff(parts.bounds)[words.ids]
    return Words(
        parts.vocabulary,
        parts.ids[concat_ranges(parts.bounds[words.ids], sizes)],
        sizes_to_offsets(sizes)[words.bounds],
    )


def _dictionary_encode_words(word_lists: pa.ListArray) -> Words:
    """Dictionary-encode lists of words, dropping empty strings."""
    strings = word_lists.flatten()
    offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
    empty_indices = np.flatnonzero(pc.binary_length(strings).to_numpy() == 0)
    encoded = strings.dictionary_encode()
    ids = np.delete(encoded.indices.to_numpy(), empty_indices)
    return Words(
        encoded.dictionary, ids, offsets - np.searchsorted(empty_indices, offsets)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into a single array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
