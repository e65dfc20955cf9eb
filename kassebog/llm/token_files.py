"""Read and write a corpus as bit-packed token ID shards, in document order.

A folder contains shards in the ``token_format`` layout and a Parquet table, ``manifest``, with each
shard's global token offset. The manifest is written last, so a folder without one is incomplete.
Task retries are idempotent: they write the same shards under the same names.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kassebog.errors import SettingsError
from kassebog.llm.batches import (
    iter_slice_bounds,
    build_list_array,
    map_batches,
    offsets_of,
    cache_per_worker,
    slice_batches,
)
from kassebog.llm.plain_words import normalise_plain_words, supports_word_normalisation
from kassebog.llm.staging import stage, with_exclusive_prefix_sums
from kassebog.llm.token_format import ShardReader, ShardWriter, min_bit_width
from kassebog.llm.vocabularies import read_tokenizer_file
from kassebog.llm.words import WordCache, split_words, select_texts
from kassebog.storage import Location, TaskFileSystem

MANIFEST = "manifest"

_WORD_CACHE_SIZE = 650_000
_WORDS_PER_CALL = 128
_PROBE_TEXT = " It's 12 o'clock,\n\tsaid  Zoë. "


class TextEncoder:
    """Wrapper for a ``tokenizers`` tokenizer with no truncation, padding or special tokens."""

    def __init__(self, tokenizer_json: bytes, by_words: bool):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(_WORD_CACHE_SIZE) if by_words else None
        self._folds = by_words and supports_word_normalisation(tokenizer_json)
        if by_words and sum(map(self._ids, _PROBE_TEXT.split()), []) != self._ids(
            _PROBE_TEXT
        ):
            raise SettingsError(
                "this tokenizer keeps white space, so it cannot go word by word"
            )

    @property
    def greatest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts and return per-text offsets and a flat array of token IDs."""
        if self._folds:
            return self._encode_folded(split_words(texts))
        if self._cache:
            return self._cache.encode(split_words(texts), self._encode_words)
        ids = [np.array(self._ids(text), np.int32) for text in texts.to_pylist()]
        return offsets_of(list(map(len, ids))), np.concatenate(ids)

    def _encode_folded(self, word_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        dict_encoded = word_lists.values.dictionary_encode()
        distinct_encodings = self._cache.encode(
            normalise_plain_words(dict_encoded.dictionary), self._encode_words
        )
        ids_per_word = build_list_array(*distinct_encodings).take(dict_encoded.indices)
        return (
            ids_per_word.offsets.to_numpy()[word_lists.offsets],
            ids_per_word.values.to_numpy(),
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Yield each word's token IDs as int32 bytes.

        Each batch is encoded as one string, which is much cheaper than encoding a list, and is
        then split back into words using the token offsets.
        """
        for batch in itertools.batched(words, _WORDS_PER_CALL):
            encoded = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            ids = np.array(encoded.ids, np.int32)
            space_offsets = offsets_of([len(word) + 1 for word in batch]) - 1
            bounds = (
                np.searchsorted([start for start, _ in encoded.offsets], space_offsets)
                * ids.itemsize
            )
            packed = ids.tobytes()
            yield from (
                packed[start:stop]
                for start, stop in itertools.pairwise(bounds.tolist())
            )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_words: bool = False,
    tokens_per_shard: int = 1 << 26,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the IDs to a new or empty ``folder``.

    Documents are written in ascending ``doc_id`` order, in shards of up to roughly
    ``tokens_per_shard`` tokens. Set ``by_words`` only if the tokenizer splits on whitespace and
    discards it; each distinct word is then encoded once, which is several times faster.

    A null or empty text produces only ``end_id``. Every row is written: null IDs sort first, and
    rows with duplicate IDs are ordered by text hash. Other columns are ignored. Empty input
    produces a manifest with no shards.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer_file(spark, tokenizer_file)
    bits = min_bit_width(
        max(TextEncoder(tokenizer_json, by_words).greatest_id, end_id) + 1
    )
    get_encoder = cache_per_worker(spark, TextEncoder, tokenizer_json, by_words)
    target = Location(spark, folder)
    if target.names():
        raise SettingsError(f"{folder} is not empty")
    target.make_folder()
    uri = target.uri

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        tokens_written = 0
        for batch in slice_batches(batches, "text"):
            offsets, ids = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            yield tokens_written // tokens_per_shard, batch["doc_id"], np.diff(
                offsets
            ) + 1, ids
            tokens_written += len(ids)

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = TaskFileSystem(uri)
        for shard_idx, blocks in itertools.groupby(
            encode_blocks(batches), lambda block: block[0]
        ):
            name = f"shard-{TaskContext.get().partitionId():08d}-{shard_idx:06d}.tokens"
            with fs.create(name) as stream:
                writer = ShardWriter(stream, bits)
                for _, *block in blocks:
                    writer.add_block(*block)
                n_docs, n_tokens = writer.finish()
            yield pa.record_batch(
                {"shard": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = map_batches(
        sorted_docs, write_shards, "shard string, n_docs bigint, n_tokens bigint"
    )
    manifest = with_exclusive_prefix_sums(
        stage(shards, "shards"), ["shard"], start=F.col("n_tokens")
    )
    manifest.write.parquet(f"{target.text}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read shards into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` is a binary column of little-endian
    unsigned 32-bit integers.
    """
    source = Location(spark, folder)
    uri = source.uri

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with TaskFileSystem(uri).open(entry["shard"]) as file:
                yield from _iter_document_batches(ShardReader(file), entry["start"])

    manifest = spark.read.parquet(f"{source.text}/{MANIFEST}")
    entries = manifest.repartition(max(1, manifest.count()))
    return map_batches(
        entries, read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _iter_document_batches(
    shard: ShardReader, shard_start: int
) -> Iterator[pa.RecordBatch]:
    for start, stop in iter_slice_bounds(np.diff(shard.doc_starts)):
        token_offsets = shard.doc_starts[start : stop + 1]
        ids = shard.tokens(token_offsets[0], token_offsets[-1])
        byte_offsets = pa.array(
            (token_offsets - token_offsets[0]) * ids.itemsize, pa.int32()
        ).buffers()[1]
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[start:stop],
                "start": shard_start + token_offsets[:-1],
                "n_tokens": np.diff(token_offsets),
                "ids": pa.Array.from_buffers(
                    pa.binary(), stop - start, [None, byte_offsets, pa.py_buffer(ids)]
                ),
            }
        )
