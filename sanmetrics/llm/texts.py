"""Array primitives over a batch of texts: bytes, words, hashes and winnowing."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTE = ord(" ")

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_WINDOWS_PER_CHUNK = 1 << 15

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or b in _ALPHANUMERIC else SPACE_BYTE for b in range(256)
).lower()


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive spans to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand span sizes into each element's span index and offset within that span."""
    span_idx = np.repeat(np.arange(len(sizes)), sizes)
    return span_idx, np.arange(len(span_idx)) - sizes_to_bounds(sizes)[span_idx]


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the given spans of ``values``."""
    bounds = sizes_to_bounds(sizes)
    indices = np.repeat(starts - bounds[:-1], sizes)
    indices += np.arange(bounds[-1])
    return values[indices]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of ``data``."""
    uint64_view = sliding_uint64(data)
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_spans = np.flatnonzero(sizes > 8)
    span_idx, block_idx = spread((sizes[long_spans] - 1) // 8)
    span_idx = long_spans[span_idx]
    offset = 8 * block_idx + 8
    blocks = (
        uint64_view[starts[span_idx] + offset]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_idx] - offset, 8)]
    )
    np.add.at(hashes, span_idx, mix64(blocks + offset.astype(np.uint64) * GOLDEN_GAMMA))
    return hashes


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash of every n-gram of ``size`` consecutive elements."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:count].astype(np.uint64)
    for offset in range(1, size):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)


class Words(NamedTuple):
    """The words of a batch of texts. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.sizes)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.text_starts)), np.diff(self.bounds))

    def char_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to zero-based start and end code point offsets in their texts."""
        text_start = self.text_starts[np.searchsorted(self.bounds, first, "right") - 1]
        offsets = np.stack(
            [text_start, self.starts[first], self.starts[last] + self.sizes[last]]
        )
        offsets -= np.searchsorted(np.flatnonzero(self.data & 0xC0 == 0x80), offsets)
        return offsets[1] - offsets[0], offsets[2] - offsets[0]


def split_ascii_words(texts: pa.Array) -> Words:
    """Split texts into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    terminated = pc.binary_join_element_wise(
        pc.fill_null(texts.cast(pa.binary()), b""), b"", b" "
    )
    data, bounds = flatten_to_bytes(terminated)
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    edges = np.flatnonzero(np.diff(data != SPACE_BYTE, prepend=False))
    starts = edges[::2].copy()
    return Words(
        data, starts, edges[1::2] - starts, np.searchsorted(starts, bounds), bounds[:-1]
    )


def split_unicode_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of Unicode letters, marks and digits.

    Texts must be valid UTF-8.
    """
    spaced = pc.replace_substring_regex(texts, r"[^\pL\pM\pN\x00-\x7F]", " ")
    return split_ascii_words(pc.utf8_lower(spaced))


class WinnowedGrams(NamedTuple):
    """N-grams selected by winnowing.

    In text ``text``, the n-gram at position ``at`` is the minimizer of ``count`` consecutive
    windows starting at ``first``.
    """

    text: np.ndarray
    at: np.ndarray
    first: np.ndarray
    count: np.ndarray


def winnow(
    keys: np.ndarray, bounds: np.ndarray, window_size: int, ngram_size: int
) -> WinnowedGrams:
    """Select the minimizer (minimum-hash n-gram) of every window contained in a single text.

    ``keys[i]`` must depend only on the ``ngram_size`` elements starting at ``i``. Ties go to the
    leftmost n-gram, so identical windows select the same one regardless of position. Positions
    are relative to the start of the batch.
    """
    n_windows = max(int(bounds[-1]) - window_size + 1, 0)
    width = window_size - ngram_size + 1
    run_starts = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.int64)]
    previous = -1
    for low in range(0, n_windows, _WINDOWS_PER_CHUNK):
        high = min(low + _WINDOWS_PER_CHUNK, n_windows) + width - 1
        minima = (keys[low:high] * GOLDEN_GAMMA) & ~_POSITION_MASK | np.arange(
            low, high, dtype=np.uint64
        )
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        selected = (minima & _POSITION_MASK).view(np.int64)
        changes = np.flatnonzero(run_start_mask(selected))[
            int(selected[0] == previous) :
        ]
        run_starts.append(changes + low)
        minimizers.append(selected[changes])
        previous = selected[-1]
    first = np.concatenate(run_starts)
    positions = np.concatenate(minimizers)
    text_idx = np.searchsorted(bounds, positions, "right") - 1
    stop = np.minimum(
        np.append(first, n_windows)[1:], bounds[text_idx + 1] - window_size + 1
    )
    first = np.maximum(first, bounds[text_idx])
    valid = first < stop
    return WinnowedGrams(
        text_idx[valid], positions[valid], first[valid], (stop - first)[valid]
    )
