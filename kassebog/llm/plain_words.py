"""Normalise plain words to the form in which a CLIP-style tokenizer encodes them.

These tokenizers lowercase text and encode letters and punctuation separately. "House", "house,"
and "HOUSE!" therefore share the token ids of "house", which only need to be looked up once.
"""

from __future__ import annotations

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kassebog.llm.batches import build_list_array
from kassebog.llm.words import drop_empty_strings

# Each Latin-1 letter has a single lowercase form, and normalisation never merges or splits them.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Exclude the apostrophe, which may start a contraction, and "<", which may start a special token.
PUNCTUATION = "".join(char for char in string.punctuation if char not in "'<")

_PLAIN_WORD_PATTERN = (
    "^["
    + LETTERS
    + "]+["
    + "".join(rf"\x{ord(char):02x}" for char in PUNCTUATION)
    + "]*$"
)
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def supports_word_normalisation(tokenizer_json: bytes) -> bool:
    """Return whether ``normalise_plain_words`` is known to preserve this tokenizer's output."""
    config = json.loads(tokenizer_json)
    return (
        (config.get("normalizer") or {}).get("normalizers") == _NORMALIZERS
        and (config.get("pre_tokenizer") or {}).get("pretokenizers", [])[:1]
        == [_SPLIT_PRE_TOKENIZER]
        and all("<" in token["content"] for token in config.get("added_tokens", []))
    )


def normalise_plain_words(words: pa.Array) -> pa.ListArray:
    """Split plain words into lowercased letters and trailing punctuation; leave others unchanged."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    base_words = pc.if_else(
        is_plain, pc.utf8_lower(pc.ascii_rtrim(words, PUNCTUATION)), words
    )
    suffixes = pc.if_else(is_plain, pc.utf8_ltrim(words, LETTERS), "")
    interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
    parts = pa.concat_arrays([base_words, suffixes]).take(interleaved_indices)
    return drop_empty_strings(build_list_array(2 * np.arange(len(words) + 1), parts))
