"""SentencePiece encoding and decoding, with byte offsets into the original text."""

from __future__ import annotations

import itertools
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kassebog.llm.batches import (
    build_list_array,
    map_slices,
    offsets_of,
    cache_per_worker,
)
from kassebog.llm.piece_model import SPACE_MARK, Normaliser
from kassebog.llm.vocabularies import read_tokenizer_file
from kassebog.llm.words import WordCache, select_texts

_WORD_CACHE_SIZE = 150_000


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id``, token ``ids`` and their ``offsets``.

    The ids match the sentencepiece library's, with the EOS id appended. Piece ``i`` maps to the
    UTF-8 bytes ``offsets[i]`` to ``offsets[i + 1]`` of the original text. That range is empty
    for EOS, for a dummy prefix, and for all but the last piece of a character.

    A null or empty text encodes to EOS only. Rows are encoded independently, regardless of id.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    model_proto = read_tokenizer_file(spark, model_file)
    # Fail fast on the driver if the model is unsupported, rather than in every task.
    Normaliser(model_proto)
    get_encoder = cache_per_worker(spark, PieceEncoder, model_proto)
    output_schema = "ids array<int>, offsets array<int>"
    return map_slices(
        select_texts(docs),
        ["text"],
        lambda texts: get_encoder().encode(texts),
        output_schema,
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id``, ``ids`` and ``text``.

    Null arrays decode to an empty string, and null token ids are skipped. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    spark = encoded.sparkSession
    model_proto = read_tokenizer_file(spark, model_file)
    get_decoder = cache_per_worker(
        spark, lambda proto: SentencePieceProcessor(model_proto=proto), model_proto
    )

    def decode(id_lists: pa.Array) -> list[pa.Array]:
        is_valid = id_lists.flatten().is_valid()
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        offsets = offsets_of(is_valid.to_numpy(zero_copy_only=False))[
            offsets_of(lengths)
        ]
        ids_per_row = np.split(
            id_lists.flatten().filter(is_valid).to_numpy(), offsets[1:-1]
        )
        return [id_lists, pa.array(map(get_decoder().decode, ids_per_row), pa.string())]

    token_ids = encoded.select("doc_id", F.col("ids").cast("array<int>").alias("ids"))
    return map_slices(token_ids, ["ids"], decode, "ids array<int>, text string")


class PieceEncoder:
    """Normalises and tokenizes texts, then maps the pieces back to their source offsets."""

    def __init__(self, model_proto: bytes):
        self._normaliser = Normaliser(model_proto)
        self._model = SentencePieceProcessor(model_proto=self._normaliser.bare_model)
        ids = list(range(self._model.vocab_size()))
        pieces = self._model.id_to_piece(ids)
        byte_lengths = [len(piece.encode()) for piece in pieces]
        self._piece_bytes = np.where(self._model.is_byte(ids), 1, byte_lengths)
        # BPE merges cannot cross a word boundary unless a piece in the vocabulary spans one.
        space_mark = SPACE_MARK.decode()
        self._by_words = (
            self._normaliser.is_bpe
            and space_mark in pieces
            and not any(space_mark in piece.lstrip(space_mark) for piece in pieces)
        )
        self._cache = WordCache(_WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return the token ids and source byte offsets of each text."""
        raw_texts = texts.cast(pa.binary()).to_pylist()
        normalised, offset_maps = zip(*map(self._normaliser.normalise, raw_texts))
        row_offsets, ids = self._cache.encode(
            self._words(normalised), self._encode_words
        )
        byte_lengths = self._piece_bytes[ids]
        # An UNK token can cover any number of bytes, so take its length from its surface form.
        unk_indices = np.flatnonzero(ids == self._model.unk_id())
        for row in set(np.searchsorted(row_offsets, unk_indices, side="right") - 1):
            pieces = self._model.encode_as_pieces(normalised[row].decode())
            byte_lengths[row_offsets[row] : row_offsets[row + 1]] = [
                len(piece.encode()) for piece in pieces
            ]
        piece_offsets = offsets_of(byte_lengths)
        source_offsets = []
        for offset_map, (start, stop) in zip(
            offset_maps, itertools.pairwise(row_offsets)
        ):
            source_offsets += [
                offset_map[piece_offsets[start : stop + 1] - piece_offsets[start]],
                offset_map[-1:],
            ]
        row_indices = np.arange(len(row_offsets))
        return [
            build_list_array(
                row_offsets + row_indices,
                np.insert(ids, row_offsets[1:], self._model.eos_id()),
            ),
            build_list_array(
                row_offsets + 2 * row_indices, np.concatenate(source_offsets)
            ),
        ]

    def _words(self, texts: tuple[bytes, ...]) -> pa.ListArray:
        """Split normalised texts into words with their leading space marks, if the model allows."""
        joined = b"".join(texts)
        text_offsets = offsets_of(list(map(len, texts)))
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_words:
            data = np.frombuffer(joined, np.uint8)
            spaces = np.flatnonzero(data == SPACE_MARK[0])
            spaces = spaces[
                (data[spaces + 1] == SPACE_MARK[1])
                & (data[spaces + 2] == SPACE_MARK[2])
            ]
            is_boundary[
                spaces[np.diff(spaces, prepend=-len(SPACE_MARK) - 1) > len(SPACE_MARK)]
            ] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        return build_list_array(np.searchsorted(word_offsets, text_offsets), words)

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        return (
            array("i", ids).tobytes()
            for ids in self._model.encode(words, num_threads=1)
        )
