"""Tests that token files round-trip the tokenizer's ids in order and support random access."""

import random
import string
import unicodedata
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kassebog.errors import SettingsError
from kassebog.llm import batches, queries
from kassebog.llm.token_files import TextEncoder, read_token_files, write_token_files
from kassebog.llm.token_format import (
    ShardReader,
    ShardWriter,
    min_bit_width,
    pack,
    unpack,
)
from kassebog.llm.vocabularies import tokenizer_path
from tests.helpers import read_table_rows
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text


def build_reference_encoder(name, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.mark.parametrize("bits", [1, 5, 15, 16, 17, 31, 32])
def test_packing_round_trips_as_little_endian_bitstream(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 130)
    bitstream = sum(
        int(value) << (position * bits) for position, value in enumerate(ids)
    )
    assert pack(ids, bits) == bitstream.to_bytes(3 * 8 * bits, "little")
    assert unpack(pack(ids, bits), bits)[:130].tolist() == ids.tolist()


def test_computes_min_bit_width_and_rejects_overflow():
    assert [min_bit_width(n) for n in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


def test_shard_supports_random_access():
    ids = np.arange(500)
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, 9)
    writer.add_block(pa.array([None, 7]), np.array([30, 100]), ids[:130])
    writer.add_block(pa.array([8]), np.array([370]), ids[130:])
    assert writer.finish() == (3, 500)
    content = stream.getvalue()
    shard = ShardReader(pa.BufferReader(content))
    assert shard.doc_ids.to_pylist() == [None, 7, 8]
    assert shard.document(1).tolist() == list(range(30, 130))
    for start, stop in ((0, 0), (63, 65), (129, 131), (200, 500)):
        assert shard.tokens(start, stop).tolist() == list(range(start, stop))
    with pytest.raises(IndexError):
        shard.tokens(499, 501)
    with pytest.raises(ValueError, match="no complete shard"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_per_word_encoding_handles_unicode_normalisation():
    combining_marks, unstable_chars = [], []
    for character in map(chr, [*range(0xD800), *range(0xE000, 0x30000)]):
        if unicodedata.combining(character):
            combining_marks.append(character)
        if (
            character.isspace()
            or unicodedata.normalize("NFD", character.lower()) != character
        ):
            unstable_chars.append(character)
    jamo = list(map(chr, range(0x1100, 0x1200)))
    edge_cases = [
        *"\u0344\u0f73\u0f75\u0f81\u0958\u0130\u2000\xa0\x85\x1c\x00",
        "<|endoftext|>",
    ]
    char_pools = [
        combining_marks,
        unstable_chars,
        jamo,
        edge_cases,
        " \t\n",
        ["e", "A", "'s", "'ll", "7", ".", "😀"],
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choice(rng.choice(char_pools)) for _ in range(20))
        for _ in range(10_000)
    ]
    with open(tokenizer_path(queries.WORD_TOKENIZER), "rb") as tokenizer_file:
        offsets, ids = TextEncoder(tokenizer_file.read(), by_words=True).encode(
            pa.array(texts)
        )
    actual = [[*token_ids, 1] for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == list(
        map(build_reference_encoder(queries.WORD_TOKENIZER, 1), texts)
    )


def test_deduplicates_word_variants_before_tokenizing(monkeypatch):
    encoder = TextEncoder(
        Path(tokenizer_path(queries.WORD_TOKENIZER)).read_bytes(), by_words=True
    )
    encode_words = encoder._encode_words
    seen_words = []

    def encode_words_spy(words):
        seen_words.extend(words)
        return encode_words(words)

    monkeypatch.setattr(encoder, "_encode_words", encode_words_spy)
    encoder.encode(pa.array(["Été été, ÉTÉ!! house, House"]))
    assert sorted(seen_words) == ["!!", ",", "house", "été"]


@pytest.mark.parametrize("added", [[], ["Ab!"]])
def test_encoding_matches_tokenizer_for_mixed_case_and_trailing_punctuation(added):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    tokenizer.add_special_tokens(added)
    suffixes = [
        "",
        *string.punctuation,
        "'S",
        "!'s",
        ".)",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "\u030c",
    ]
    texts = [
        "",
        " ",
        *(
            f"A{chr(codepoint)}{suffix}"
            for codepoint in range(0x180)
            for suffix in suffixes
        ),
    ]
    encoder = TextEncoder(tokenizer.to_str().encode(), by_words=True)
    for batch in (texts[:2], texts):
        offsets, ids = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_packed_tokens_query_matches_reference_encoder(spark, small_dir):
    encode = build_reference_encoder(queries.WORD_TOKENIZER, 1)
    expected = []
    start = 0
    for row in sorted(
        read_table_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(encode(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.packed_tokens(spark, small_dir).collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("name", "by_words", "end_id"),
    [(queries.WORD_TOKENIZER, True, 1), ("byte_bpe_50k.json", False, 70_000)],
)
def test_edge_case_rows_round_trip_across_shards(
    spark, tmp_path, monkeypatch, name, by_words, end_id
):
    monkeypatch.setattr(batches, "SLICE_SIZE", 300)
    special_text = "It's ΟΔΟΣ a<|endoftext|>b \N{NO-BREAK SPACE} \N{COMBINING ACUTE ACCENT}x 'll\x0b12"
    rows = [
        (-5, special_text),
        *((doc_id, generate_text(doc_id, 30)) for doc_id in range(40)),
        *edge_case_rows(),
    ]
    output_dir = str(tmp_path / "token files")
    encode = build_reference_encoder(name, end_id)
    write_token_files(
        create_documents_df(spark, rows),
        output_dir,
        tokenizer_path(name),
        end_id,
        by_words,
        900,
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert len(list((tmp_path / "token files").glob("*.tokens"))) > 3
    doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [None, None, *doc_ids]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    actual_tokens = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ]
    assert sorted(actual_tokens, key=repr) == sorted(
        ((doc_id, encode(text)) for doc_id, text in rows), key=repr
    )


def test_write_accepts_empty_input_and_rejects_non_empty_dir_or_incompatible_tokenizer(
    spark, tmp_path
):
    empty_df = create_documents_df(spark, [])
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(SettingsError, match="keeps white space"):
        write_token_files(empty_df, str(tmp_path), tokenizer_file, 1, by_words=True)
    write_token_files(empty_df, str(tmp_path), tokenizer_file, 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(SettingsError, match="not empty"):
        write_token_files(empty_df, str(tmp_path), tokenizer_file, 1)
