"""Build suffix and longest common prefix (LCP) arrays for many short strings, column by column.

See Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation
Sequencing Datasets" (2012). Pass ``j`` inserts each string's suffix of length ``j`` into the
Burrows-Wheeler transform (BWT) of the collection. It reads the previous pass's file sequentially
and writes a new one. The same scan computes the insert positions and LCP values for the suffixes
of length ``j + 1``. Each pass holds only one block of a file in memory at a time.
"""

import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sanmetrics.llm.batches import resolve_file_system
from sanmetrics.llm.texts import sizes_to_bounds

ENTRIES_PER_BLOCK = 1 << 17

_END_MARKER = 0
_NO_STRING = -1


class _Edits(NamedTuple):
    """Edits for one pass, sorted by their position (``place``) in the output file.

    Each edit sets the LCP value, and inserts a suffix of ``string`` unless that is ``_NO_STRING``.
    """

    place: np.ndarray
    common: np.ndarray
    string: np.ndarray


def build_suffix_array(
    data: np.ndarray,
    bounds: np.ndarray,
    max_lcp: int,
    temp_dir: str,
    entries_per_block: int = ENTRIES_PER_BLOCK,
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays for the strings in ``data`` delimited by ``bounds``.

    Returns each sorted suffix's offset in ``data`` and its LCP with the previous suffix, capped at
    ``max_lcp`` bytes. Suffixes stop at the end of their string, and string order breaks ties.
    Temporary files are written to a new subdirectory of ``temp_dir``, which is deleted afterwards.
    """
    is_used = np.bincount(data, minlength=256) > 0
    n_symbols = int(is_used.sum()) + 1
    dtype = np.min_scalar_type(max(n_symbols, max_lcp))
    symbols = np.cumsum(is_used).astype(dtype)[data]
    ends, sizes = bounds[1:], np.diff(bounds)
    string_ids = np.arange(len(sizes))

    fs, work_dir = resolve_file_system(f"{temp_dir}/{uuid.uuid4().hex}")
    fs.create_dir(work_dir)
    try:
        fs.open_output_stream(f"{work_dir}/0").close()
        edits, n_entries, column = (
            _Edits(string_ids, np.zeros_like(string_ids), string_ids),
            0,
            0,
        )
        while len(edits.place):
            is_insert = edits.string != _NO_STRING
            can_extend = is_insert & (sizes[edits.string] > column)
            prev_symbols = np.full(len(is_insert), _END_MARKER, dtype)
            prev_symbols[can_extend] = symbols[
                ends[edits.string[can_extend]] - column - 1
            ]
            n_entries += int(is_insert.sum())
            scan = _Scan(n_symbols, max_lcp)
            with (
                fs.open_input_stream(f"{work_dir}/{column}") as source,
                fs.open_output_stream(f"{work_dir}/{column + 1}") as sink,
            ):
                for start in range(0, n_entries, entries_per_block):
                    stop = min(start + entries_per_block, n_entries)
                    sink.write(
                        _merge_block(source, edits, prev_symbols, start, stop, scan)
                    )
            fs.delete_file(f"{work_dir}/{column}")
            edits, column = scan.next_edits(len(sizes)), column + 1
        with fs.open_input_stream(f"{work_dir}/{column}") as source:
            bwt, lcp = np.frombuffer(source.read(), dtype).reshape(-1, 2).T
    finally:
        fs.delete_dir(work_dir)
    return _recover_suffix_starts(bwt, ends)[len(sizes) :], lcp[len(sizes) :]


def _merge_block(
    source: pa.NativeFile,
    edits: _Edits,
    prev_symbols: np.ndarray,
    start: int,
    stop: int,
    scan: "_Scan",
) -> np.ndarray:
    """Apply edits to build output entries ``start:stop``, each a (BWT symbol, LCP) pair."""
    in_block = slice(*np.searchsorted(edits.place, [start, stop]))
    positions = edits.place[in_block] - start
    string_ids = edits.string[in_block]
    is_insert = string_ids != _NO_STRING
    insert_positions = positions[is_insert]
    is_old = np.ones(stop - start, bool)
    is_old[insert_positions] = False
    entries = np.empty(stop - start, f"u{2 * prev_symbols.itemsize}")
    old_bytes = source.read((len(entries) - len(insert_positions)) * entries.itemsize)
    entries[is_old] = np.frombuffer(old_bytes, entries.dtype)
    bwt, lcp = entries.view(prev_symbols.dtype).reshape(-1, 2).T
    bwt[insert_positions] = prev_symbols[in_block][is_insert]
    lcp[positions] = edits.common[in_block]
    entry_string_ids = np.empty(stop - start, np.int32)
    entry_string_ids[insert_positions] = string_ids[is_insert]
    scan.feed(bwt.copy(), lcp, is_old, entry_string_ids)
    return entries


class _Scan:
    """Computes the next pass's edits by scanning the current pass's blocks in order.

    By LF mapping, if X is the r-th suffix preceded by symbol c, then cX is the r-th suffix
    starting with c. Its LCP is one more than the minimum LCP since the previous suffix preceded
    by c. This value is needed for each new suffix and its successor.
    """

    def __init__(self, n_symbols: int, max_lcp: int):
        self._max_common = max_lcp
        self._seen = np.zeros(n_symbols, np.int64)
        self._least_since = np.full(n_symbols, -1)
        self._last_was_new = np.zeros(n_symbols, bool)
        self._found: list[tuple[np.ndarray, ...]] = []

    def feed(
        self,
        bwt: np.ndarray,
        lcp: np.ndarray,
        is_old: np.ndarray,
        entry_string_ids: np.ndarray,
    ) -> None:
        """Update the scan state with the next block."""
        order = np.argsort(bwt, kind="stable")
        alphabet = np.arange(len(self._seen) + 1, dtype=bwt.dtype)
        bucket_bounds = np.searchsorted(bwt, alphabet, sorter=order)
        present = np.flatnonzero(np.diff(bucket_bounds))
        heads = bucket_bounds[present]
        tails = bucket_bounds[present + 1] - 1
        is_new = ~is_old.take(order)
        follows_new = np.roll(is_new, 1)
        follows_new[heads] = self._last_was_new[present]
        n_end_markers = bucket_bounds[_END_MARKER + 1]
        sorted_idx = n_end_markers + np.flatnonzero(
            (is_new | follows_new)[n_end_markers:]
        )

        positions = order[sorted_idx]
        symbol = bwt[positions]
        rank = sorted_idx - bucket_bounds.take(symbol)
        padded = np.append(lcp, np.full(2, self._max_common, lcp.dtype))
        first_idx = np.flatnonzero(rank == 0)
        range_starts = order[sorted_idx - 1] + 1
        range_starts[first_idx] = 0
        min_lcp = _range_minima(padded, range_starts, positions + 1).astype(np.int32)
        min_lcp[first_idx] = np.minimum(
            min_lcp[first_idx], self._least_since[symbol[first_idx]]
        )
        next_lcp = np.minimum(min_lcp + 1, self._max_common)
        string_ids = np.where(
            is_new[sorted_idx], entry_string_ids[positions], _NO_STRING
        )
        self._found.append(
            (symbol, self._seen.take(symbol) + rank, next_lcp, string_ids)
        )

        self._seen += np.diff(bucket_bounds)
        self._last_was_new[present] = is_new[tails]
        np.minimum(self._least_since, padded.min(), out=self._least_since)
        self._least_since[present] = _range_minima(
            padded, order[tails] + 1, len(lcp) + 1
        )

    def next_edits(self, n_strings: int) -> _Edits:
        """Return the edits that extend each new suffix by its preceding symbol."""
        symbol, rank, lcp, string_ids = map(np.concatenate, zip(*self._found))
        self._seen[_END_MARKER] = n_strings
        positions = sizes_to_bounds(self._seen).take(symbol) + rank
        order = np.argsort(symbol, kind="stable")
        return _Edits(positions[order], lcp[order], string_ids[order])


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray | int
) -> np.ndarray:
    bounds = np.empty(2 * len(starts), np.int64)
    bounds[::2], bounds[1::2] = starts, stops
    return np.minimum.reduceat(values, bounds)[::2]


def _recover_suffix_starts(bwt: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Recover suffix start offsets by traversing all strings backwards with the LF mapping."""
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt), dtype=np.int32)
    starts = np.empty(len(bwt), np.int32)
    positions, offsets = np.arange(len(ends)), ends
    while len(positions):
        starts[positions] = offsets
        can_extend = bwt[positions] != _END_MARKER
        positions = lf_mapping[positions[can_extend]]
        offsets = offsets[can_extend] - 1
    return starts
