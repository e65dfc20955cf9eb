"""Word splitting, n-gram hashing, and a cache that avoids re-tokenizing repeated words.

A word is a run of characters other than ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassebog.llm.batches import build_list_array, offsets_of

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Longer words repeat too rarely to be worth caching.
MAX_CACHED_WORD_LENGTH = 32

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ID_BYTES = 4


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")
    )


def drop_empty_strings(lists: pa.ListArray) -> pa.ListArray:
    """Remove empty strings from each list."""
    is_non_empty = pc.binary_length(lists.values).to_numpy() > 0
    return build_list_array(
        offsets_of(is_non_empty)[lists.offsets], lists.values.filter(is_non_empty)
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    return drop_empty_strings(pc.ascii_split_whitespace(texts))


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return an array of 64-bit word hashes for each text."""
    words = split_words(texts)
    dict_encoded = words.values.dictionary_encode()
    distinct_words = dict_encoded.dictionary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return np.split(hashes[dict_encoded.indices], words.offsets.to_numpy()[1:-1])


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash for each n-gram of ``ngram_size`` consecutive words."""
    return reduce_sliding_windows(hashes, ngram_size, _hash_pairs)


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _ODD_MULTIPLIER + right
    return mixed ^ (mixed >> np.uint64(29))


class WordCache:
    """Token ID cache for tokenizers that encode each word independently.

    Caches the first ``capacity`` words, using about 160 bytes per word.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._known: dict = {}

    def encode(
        self, word_lists: pa.ListArray, encode_words: Callable[[list], Iterable[bytes]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts given as word lists, and return per-text offsets and flat token IDs.

        ``encode_words`` takes a list of words and returns each word's token IDs as int32 bytes.
        """
        dict_encoded = word_lists.values.dictionary_encode()
        words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, words))
        cache_misses = [idx for idx, ids in enumerate(packed) if ids is None]
        for idx, ids in zip(
            cache_misses, encode_words([words[idx] for idx in cache_misses])
        ):
            packed[idx] = ids
            if (
                len(self._known) < self._capacity
                and len(words[idx]) <= MAX_CACHED_WORD_LENGTH
            ):
                self._known[words[idx]] = ids
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // _ID_BYTES
        distinct_encodings = build_list_array(
            offsets_of(lengths), np.frombuffer(b"".join(packed), np.int32)
        )
        ids_per_word = distinct_encodings.take(dict_encoded.indices)
        return (
            ids_per_word.offsets.to_numpy()[word_lists.offsets],
            ids_per_word.values.to_numpy(),
        )
