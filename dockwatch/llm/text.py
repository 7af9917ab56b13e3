"""Vectorized word tokenization and hashing for texts packed into a single byte buffer."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from dockwatch.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, mix64

LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(LANE_BYTES + 1)], np.uint64
)
_MAX_VECTORIZED_SPAN_BYTES = 8 * LANE_BYTES


def make_byte_class(predicate) -> bytes:
    """Build a translation table mapping bytes that satisfy ``predicate`` to 1 and the rest to 0."""
    return bytes(bool(predicate(bytes([value]))) for value in range(256))


NOT_SPACE = make_byte_class(lambda byte: not byte.isspace())
NOT_LINE_FEED = make_byte_class(lambda byte: byte != b"\n")
# All non-ASCII characters are treated as letters.
ALPHANUMERIC = make_byte_class(lambda byte: byte.isalnum() or not byte.isascii())


class Words:
    """A batch of UTF-8 texts tokenized into words, the maximal runs of bytes in ``byte_class``.

    ``starts`` and ``ends`` are byte offsets into ``data``, which holds the newline-separated texts.
    Text ``i`` starts at byte ``origins[i]`` and contains words ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], byte_class: bytes = NOT_SPACE):
        self.data = b"\n".join([b"", *texts, b"\n" * LANE_BYTES])
        self.origins = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        in_word = np.frombuffer(self.data.translate(byte_class), bool)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(self._edges, len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded little-endian uint64."""
        return _load_masked_lanes(self.data, self.starts, self.ends - self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span. ``data`` must extend ``LANE_BYTES`` past the last span."""
    sizes = ends - starts
    hashes = mix64(
        _load_masked_lanes(data, starts, sizes) + sizes.view(np.uint64) * GOLDEN_GAMMA
    )
    pending = np.flatnonzero(sizes > LANE_BYTES)
    for offset in range(LANE_BYTES, _MAX_VECTORIZED_SPAN_BYTES, LANE_BYTES):
        remaining = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ _load_masked_lanes(data, starts[pending] + offset, remaining)
        )
        pending = pending[remaining > LANE_BYTES]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def _load_masked_lanes(
    data: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return sliding_lanes(data)[starts] & _LANE_MASKS.take(np.minimum(sizes, LANE_BYTES))


def sliding_lanes(data: bytes) -> np.ndarray:
    """Return a zero-copy view of each eight-byte sliding window as a little-endian uint64."""
    return np.ndarray(len(data) - LANE_BYTES + 1, "<u8", data, strides=(1,))
