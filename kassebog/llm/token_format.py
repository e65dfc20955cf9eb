"""File format for token IDs, bit-packed at the minimum width the vocabulary requires.

A shard contains blocks of packed IDs, then an index, then a trailer. All numbers are little-endian.

* A block stores IDs least significant bit first, padded to a multiple of 64 IDs. Each group of 64
  occupies ``bits`` 64-bit words, so the offset of any ID's group can be computed directly.
* The index stores four int64 arrays: block byte offsets, block token offsets, document token
  offsets (all three include a final end offset), and document IDs. These are followed by a null
  mask for the document IDs, with one byte per document.
* The trailer stores the bit width, the block count, the document count, and ``MAGIC``.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from kassebog.llm.batches import offsets_of

MAGIC = b"KBTOKEN1"

_TRAILER = "<3q8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)
_IDS_PER_GROUP = 64
_WORD_BITS = 64
_WORD_BYTES = 8


def min_bit_width(vocab_size: int) -> int:
    """Return the minimum number of bits needed to represent ``vocab_size`` distinct IDs."""
    return max(1, (vocab_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack token IDs into a single block."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << bits:
        raise ValueError(f"a token id does not fit into {bits} bits")
    lanes = np.pad(ids, (0, -len(ids) % _IDS_PER_GROUP)).reshape(-1, _IDS_PER_GROUP).T
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes.astype(np.uint64, order="C")):
        word_idx, shift = divmod(lane * bits, _WORD_BITS)
        words[word_idx] |= values << shift
        if shift + bits > _WORD_BITS:
            words[word_idx + 1] |= values >> (_WORD_BITS - shift)
    return words.T.tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Unpack complete groups from a block into token IDs, including any padding."""
    words = np.frombuffer(packed, "<u8").reshape(-1, bits).T.copy()
    lanes = np.empty((_IDS_PER_GROUP, words.shape[1]), "<u4")
    for lane in range(_IDS_PER_GROUP):
        word_idx, shift = divmod(lane * bits, _WORD_BITS)
        values = words[word_idx] >> shift
        if shift + bits > _WORD_BITS:
            values |= words[word_idx + 1] << (_WORD_BITS - shift)
        lanes[lane] = values & ((1 << bits) - 1)
    return lanes.T.ravel()


class ShardWriter:
    """Streaming shard writer that keeps only the index in memory."""

    def __init__(self, stream: BinaryIO, bits: int):
        self._stream, self._bits = stream, bits
        self._block_bytes = []
        self._block_tokens = []
        self._doc_tokens = []
        self._doc_ids = []

    def add_block(
        self, doc_ids: pa.Array, n_tokens: np.ndarray, token_ids: np.ndarray
    ) -> None:
        block = pack(token_ids, self._bits)
        self._stream.write(block)
        self._block_bytes.append(len(block))
        self._block_tokens.append(len(token_ids))
        self._doc_tokens.append(n_tokens)
        # Copy the IDs, since a slice would keep the whole batch's texts in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))

    def finish(self) -> tuple[int, int]:
        """Write the index and trailer, and return the document and token counts."""
        doc_ids = pa.concat_arrays(self._doc_ids)
        sizes = (
            self._block_bytes,
            self._block_tokens,
            np.concatenate(self._doc_tokens),
        )
        index = np.concatenate(
            [*map(offsets_of, sizes), doc_ids.fill_null(0).to_numpy()]
        )
        self._stream.write(index.astype("<i8").tobytes())
        self._stream.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        n_blocks = len(self._block_bytes)
        self._stream.write(
            struct.pack(_TRAILER, self._bits, n_blocks, len(doc_ids), MAGIC)
        )
        return len(doc_ids), sum(self._block_tokens)


class ShardReader:
    """Random-access shard reader that loads only the index and the requested groups."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        index_end = file.size() - _TRAILER_BYTES
        trailer = file.read_at(_TRAILER_BYTES, max(index_end, 0))
        if index_end < 0 or not trailer.endswith(MAGIC):
            raise ValueError("this is no complete shard of token ids")
        self.bits, n_blocks, n_docs, _ = struct.unpack(_TRAILER, trailer)
        section_ends = np.cumsum([n_blocks + 1, n_blocks + 1, n_docs + 1, n_docs])
        n_bytes = int(section_ends[-1]) * _WORD_BYTES
        index = file.read_at(n_bytes + n_docs, index_end - n_bytes - n_docs)
        sections = np.split(np.frombuffer(index[:n_bytes], "<i8"), section_ends[:-1])
        self._block_bytes, self._block_tokens, self.doc_starts, doc_ids = sections
        self.doc_ids = pa.array(doc_ids, mask=np.frombuffer(index[n_bytes:], bool))

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token IDs at positions ``[start, stop)`` in the shard."""
        if not 0 <= start <= stop <= self._block_tokens[-1]:
            raise IndexError(f"the shard has no tokens {start} to {stop}")
        group_bytes = self.bits * _WORD_BYTES
        chunks = [np.empty(0, "<u4")]
        while start < stop:
            block_idx = np.searchsorted(self._block_tokens, start, side="right") - 1
            group_idx, n_skipped = divmod(
                start - self._block_tokens[block_idx], _IDS_PER_GROUP
            )
            n_tokens = min(stop, self._block_tokens[block_idx + 1]) - start
            n_groups = -(-(n_skipped + n_tokens) // _IDS_PER_GROUP)
            byte_offset = self._block_bytes[block_idx] + group_idx * group_bytes
            packed = self._file.read_at(int(n_groups * group_bytes), int(byte_offset))
            chunks.append(unpack(packed, self.bits)[n_skipped : n_skipped + n_tokens])
            start += n_tokens
        return np.concatenate(chunks)

    def document(self, doc_idx: int) -> np.ndarray:
        """Read the token IDs of the document at the given zero-based index in the shard."""
        return self.tokens(self.doc_starts[doc_idx], self.doc_starts[doc_idx + 1])
