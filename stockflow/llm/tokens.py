"""Tokenize documents and split them into chunks that fit in a training sequence."""

import os
import struct
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockflow.llm.words import (
    prepare_for_arrow,
    replace_words,
    split_words,
    iter_text_slices,
)
from stockflow.session import register_module_by_value

register_module_by_value(__name__)

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 340_000
# Letters outside Latin-1 may normalize to a letter plus an accent, which then merges with adjacent punctuation.
_LATIN_1_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_TRAILING_PUNCTUATION = ".,;:!?"


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Return the contents of a tokenizer JSON file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load a tokenizer from a JSON file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_str(tokenizer_json(name, folder))


def tokenize_documents(
    docs: DataFrame,
    tokenizer: Tokenizer | str,
    eos_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` into ``doc_id, piece, start, length, ids``.

    Each document is encoded as its token ids followed by ``eos_id``. Only documents longer than
    ``max_length`` tokens are split, into full chunks plus a remainder. ``ids`` holds little-endian
    unsigned 32-bit integers. A tokenizer passed as a JSON string is deserialized only on the
    workers, which avoids building its vocabulary in driver memory.

    Set ``by_word`` if the tokenizer is case-insensitive, splits on whitespace and punctuation, and
    adds no word prefix marker. Each distinct word is then encoded once, which produces the same ids
    several times faster.

    Null or empty text yields only ``eos_id``. Duplicate rows and rows with a null ``doc_id`` each
    produce their own chunks. Other columns are ignored, and empty input returns no rows.
    """
    # The vocabulary has a fixed size. Each worker reuses its own tokenizer and word cache across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": tokenizer, "known": {}}
    )
    packed_eos = np.array([eos_id], ID_TYPE).tobytes()
    chunk_bytes = max_length * ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        if isinstance(state["tokenizer"], str):
            state["tokenizer"] = Tokenizer.from_str(state["tokenizer"])
        encode = (
            _make_word_encoder(**state)
            if by_word
            else partial(_encode_full_texts, state["tokenizer"])
        )
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"]):
                chunks = [
                    (row_index, chunk_index, ids[start : start + chunk_bytes])
                    for row_index, ids in enumerate(
                        (encoded + packed_eos for encoded in encode(texts)), row_offset
                    )
                    for chunk_index, start in enumerate(range(0, len(ids), chunk_bytes))
                ]
                row_indices, chunk_indices, ids = zip(*chunks)
                columns = [
                    batch["doc_id"].take(list(row_indices)),
                    pa.array(chunk_indices, pa.int32()),
                    pa.array(ids, pa.binary()),
                ]
                yield pa.record_batch(columns, ["doc_id", "piece", "ids"])
                row_offset += len(texts)

    texts = prepare_for_arrow(docs.select(F.col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, ids binary"
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * max_length).alias("start"),
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> list[bytes]:
    return [
        _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts.to_pylist()
    ]


def _make_word_encoder(
    tokenizer: Tokenizer, known: dict[str, bytes]
) -> Callable[[pa.Array], list[bytes]]:
    """Return a function that encodes texts word by word, caching the results in ``known``.

    Frequent words appear early, so the cache has no eviction and stops growing once it is full.

    The tokenizer spends most of its time on normalization and pre-tokenization. Both are precomputed
    for each Latin-1 letter, so words containing only those letters are passed directly to the model.
    """
    model = tokenizer.model
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    translation_table = {
        ord(letter): pre_tokenize(normalize(letter))[0][0]
        for letter in _LATIN_1_LETTERS
    }
    letters = set(_LATIN_1_LETTERS)

    def encode_and_cache(word: str) -> bytes:
        if letters.issuperset(word):
            ids = _pack_ids(
                [
                    token.id
                    for token in model.tokenize(word.translate(translation_table))
                ]
            )
        else:
            ids = _pack_ids(tokenizer.encode(word, add_special_tokens=False).ids)
        if len(known) < _MAX_CACHED_WORDS:
            known[word] = ids
        return ids

    def encode(texts: pa.Array) -> list[bytes]:
        raw_words = split_words(texts)
        words = replace_words(raw_words, _normalize_spellings(raw_words.vocabulary))
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(
            [known.get(word) or encode_and_cache(word) for word in vocabulary],
            pa.large_binary(),
        )
        ids_by_text = pa.LargeListArray.from_arrays(
            words.bounds, encoded.take(words.ids)
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    return encode


def _normalize_spellings(raw_words: pa.Array) -> pa.ListArray:
    """Lowercase and split words such as ``Word,`` into ``word`` and ``,``, leaving all others unchanged."""
    is_simple_word = pc.match_substring_regex(
        raw_words, f"^[{_LATIN_1_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"
    )
    separated = pc.replace_substring_regex(
        pc.ascii_lower(raw_words),
        f"[{_TRAILING_PUNCTUATION}]",
        r" \0",
        max_replacements=1,
    )
    return pc.ascii_split_whitespace(pc.if_else(is_simple_word, separated, raw_words))
