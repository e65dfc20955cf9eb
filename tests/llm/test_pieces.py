"""Tests that tokenization matches SentencePiece and that offsets map to the original text."""

import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from kassebog.llm import queries
from kassebog.llm.piece_model import Normaliser
from kassebog.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from kassebog.llm.vocabularies import tokenizer_path
from kassebog.session import create_local_df
from tests.helpers import read_table_rows
from tests.llm.corpus import create_documents_df, to_sorted_tuples, edge_case_rows

# Whitespace, ligatures, and full-width, combining, control and out-of-vocabulary characters.
EDGE_CASE_CHARS = (
    "ab  Te\t\n▁ﬁ㍿Ａ１ｶﾞ¨\N{COMBINING ACUTE ACCENT}\N{IDEOGRAPHIC SPACE}\x00\x07😀𒀀<s>"
)


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module", params=["as published", "with a character map"])
def model(request, model_file):
    model_bytes = Path(model_file).read_bytes()
    if request.param == "as published":
        return model_bytes
    spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    ).serialized_normalizer_spec()
    length_varint = bytes(
        [len(spec) & 127 | 128, len(spec) >> 7 & 127 | 128, len(spec) >> 14]
    )
    return model_bytes + b"\x1a" + length_varint + spec


def test_normalisation_alignment_and_encoding_match_sentencepiece(model):
    reference = SentencePieceProcessor(model_proto=model)
    normaliser = Normaliser(model)
    encoder = PieceEncoder(model)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.text(EDGE_CASE_CHARS, max_size=20) | st.text(max_size=9),
            min_size=1,
            max_size=3,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = (array.to_pylist() for array in encoder.encode(pa.array(texts)))
        assert ids == reference.encode(texts, add_eos=True)
        for text, token_ids, token_offsets in zip(texts, ids, offsets):
            normalised, alignment = normaliser.normalise(text.encode())
            expected, expected_alignment = reference.normalize(
                text.encode(), with_offsets=True
            )
            assert normalised == expected
            # The dummy prefix may align to either side of deleted characters.
            assert alignment[3:].tolist() == list(expected_alignment[3:])
            assert len(token_offsets) == len(token_ids) + 1 and token_offsets == sorted(
                token_offsets
            )

    assert_matches_reference()


def test_piece_offsets_map_to_source_bytes(model):
    text = "the ﬁrst 𒀀".encode()
    (ids,), (offsets,) = (
        array.to_pylist() for array in PieceEncoder(model).encode(pa.array([text]))
    )
    pieces = SentencePieceProcessor(model_proto=model).id_to_piece(ids)
    spans = [
        (piece, text[start:end].decode())
        for piece, start, end in zip(pieces, offsets, offsets[1:])
    ]
    assert spans[0] == ("▁the", "the")
    assert "".join(source for _, source in spans[1:-6]) == " ﬁrst"
    assert [source for _, source in spans[-6:]] == [" ", "", "", "", "𒀀", ""]


def test_round_trip_query_matches_sentencepiece(spark, small_dir, model_file):
    reference = SentencePieceProcessor(model_file=model_file)
    expected = []
    for row in read_table_rows(small_dir, "documents"):
        ids = reference.encode(row["text"], add_eos=True)
        texts = (" ".join(map(str, ids)), reference.decode(ids))
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    assert to_sorted_tuples(
        queries.piece_round_trip(spark, small_dir)
    ) == to_sorted_tuples(expected)


def test_edge_case_round_trip_matches_sentencepiece(spark, model_file):
    reference = SentencePieceProcessor(model_file=model_file)
    rows = edge_case_rows()
    ids = reference.encode([text or "" for _, text in rows], add_eos=True)
    expected = zip((doc_id for doc_id, _ in rows), ids, reference.decode(ids))
    decoded_df = decode_pieces(
        encode_pieces(create_documents_df(spark, rows), model_file), model_file
    )
    assert to_sorted_tuples(decoded_df) == to_sorted_tuples(expected)


def test_handles_null_token_ids_and_empty_input(spark, model_file):
    rows = [(1, None), (2, []), (3, [None, 272, None])]
    decoded_df = decode_pieces(
        create_local_df(spark, rows, "doc_id int, ids array<int>"), model_file
    )
    assert to_sorted_tuples(decoded_df.select("doc_id", "text")) == [
        (1, ""),
        (2, ""),
        (3, "the"),
    ]
    assert encode_pieces(create_documents_df(spark, []), model_file).collect() == []
