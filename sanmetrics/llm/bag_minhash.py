"""Bags of word shingles, and BagMinHash signatures to estimate weighted Jaccard similarity.

See Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (2018). Weights are counts,
so the weight levels are 1, 2, 3 and so on. Each (shingle, level) pair has its own Poisson process,
whose points are assigned to random signature components. A bag includes the levels up to each
shingle's count, and each component stores its minimum arrival time. Two bags then match on a
component with probability ``sum(min) / sum(max)``.

Levels are not simulated individually. A process represents a range of levels and is bisected
only while its next point is early enough to affect the signature.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sanmetrics.llm.texts import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    gather,
    hash_ngrams,
    mix64,
    run_start_mask,
    spread,
    split_unicode_words,
)

_POINTS_PER_CHUNK = 1 << 16


class Bags(NamedTuple):
    """Multisets where bag ``i`` has sorted ``shingles[bounds[i]:bounds[i + 1]]`` and ``counts``."""

    shingles: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.diff(sizes_to_bounds(self.counts)[self.bounds])

    def overlaps(self, bag: int, others: np.ndarray) -> np.ndarray:
        """Return a bag's intersection weight with each of ``others``. All must be non-empty."""
        span = slice(self.bounds[bag], self.bounds[bag + 1])
        starts = self.bounds[others]
        sizes = self.bounds[others + 1] - self.bounds[others]
        shingles = gather(self.shingles, starts, sizes)
        counts = gather(self.counts, starts, sizes)
        idx = np.searchsorted(self.shingles[span][:-1], shingles)
        shared = np.minimum(self.counts[span][idx], counts) * (
            self.shingles[span][idx] == shingles
        )
        return np.add.reduceat(shared, sizes_to_bounds(sizes)[:-1])


def build_shingle_bags(texts: pa.Array, size: int) -> Bags:
    """Count each text's ``size``-word shingles. A shorter non-empty text yields one shingle."""
    words = split_unicode_words(texts)
    n_words = np.diff(words.bounds)
    pad_offsets = (size - 1) * np.arange(len(n_words) + 1)
    padded = np.zeros(words.bounds[-1] + pad_offsets[-1], np.uint64)
    padded[np.arange(words.bounds[-1]) + np.repeat(pad_offsets[:-1], n_words)] = (
        words.hashes()
    )
    n_shingles = np.maximum(n_words - size + 1, n_words > 0)
    shingles = gather(
        hash_ngrams(padded, size), (words.bounds + pad_offsets)[:-1], n_shingles
    )
    bounds = sizes_to_bounds(n_shingles)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:stop].sort()
    run_starts = np.append(run_start_mask(shingles), True)
    run_starts[bounds] = True
    run_starts = np.flatnonzero(run_starts)
    return Bags(
        shingles[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, bounds),
    )


def compute_signatures(bags: Bags, n_components: int) -> np.ndarray:
    """Return each bag's minimum arrival time per component, or infinity for an empty bag."""
    totals = bags.totals()
    signatures = np.full((len(totals), n_components), np.inf)
    # This many points fill all components for most bags. The rest retry with a longer horizon.
    n_points = n_components * (math.log(n_components) + 2.5)
    pending = np.flatnonzero(totals)
    while len(pending):
        horizon = n_points / np.maximum(totals, 1)
        for chunk in np.array_split(pending, math.ceil(len(pending) / 64)):
            _simulate_processes(
                _split_to_leaves(_init_root_processes(bags, chunk, horizon)), signatures
            )
        pending = pending[np.isinf(signatures[pending]).any(1)]
        n_points *= 2
    return signatures


class _Processes(NamedTuple):
    """Poisson processes that each cover ``width`` levels, the lowest ``reach`` being in the bag.

    ``time`` is the next arrival time. ``state`` seeds all later draws and depends only on the
    shingle and levels, so points are consistent across bags. Points past ``horizon`` are deferred.
    """

    bag: np.ndarray
    horizon: np.ndarray
    reach: np.ndarray
    width: np.ndarray
    state: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(field.take(indices) for field in self))

    def relevant(self) -> "_Processes":
        return self.where((self.reach > 0) & (self.time <= self.horizon))


def _concat_processes(parts: list[_Processes]) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts)))


def _waiting_time(state: np.ndarray) -> np.ndarray:
    """Derive an exponential variate from the high bits of ``state``."""
    return -np.log(((state >> 24).view(np.int64) + 0.5) * 2.0**-40)


def _init_root_processes(
    bags: Bags, bag_ids: np.ndarray, horizon: np.ndarray
) -> _Processes:
    """Create processes for the level ranges 1, 2, 3-4, 5-8 and so on, up to each count."""
    starts = bags.bounds[bag_ids]
    sizes = bags.bounds[bag_ids + 1] - bags.bounds[bag_ids]
    shingles = gather(bags.shingles, starts, sizes)
    counts = gather(bags.counts, starts, sizes)
    shingle_idx, tier = spread(np.frexp(counts - 1)[1] + 1)
    level_offset = (1 << tier) >> 1
    width = np.maximum(level_offset, 1)
    state = mix64(shingles[shingle_idx] + tier.view(np.uint64))
    bag = np.repeat(bag_ids, sizes)[shingle_idx]
    time = _waiting_time(state) / width
    return _Processes(
        bag, horizon[bag], counts[shingle_idx] - level_offset, width, state, time
    ).relevant()


def _split_to_leaves(processes: _Processes) -> _Processes:
    """Bisect processes down to single levels. One child inherits the point; the other redraws."""
    leaves = [processes.where(processes.width == 1)]
    while len((parents := processes.where(processes.width > 1)).bag):
        width, children = parents.width // 2, []
        for half in (0, 1):
            state = mix64(parents.state ^ np.uint64(half + 1))
            wait = np.where(parents.state & 1 == half, 0, _waiting_time(state) / width)
            updates = {
                "reach": parents.reach - half * width,
                "state": state,
                "time": parents.time + wait,
            }
            children.append(parents._replace(width=width, **updates).relevant())
        processes = _concat_processes(children)
        leaves.append(processes.where(processes.width == 1))
    return _concat_processes(leaves)


def _simulate_processes(leaves: _Processes, signatures: np.ndarray) -> None:
    """Update ``signatures`` in place with all points up to the horizon.

    Each process draws more points per iteration as fewer processes remain active.
    """
    n_components = signatures.shape[1]
    flat_signatures = signatures.reshape(-1)

    def record_points(offset: np.ndarray, state: np.ndarray, time: np.ndarray) -> None:
        component = ((state & 0xFFFFFF).view(np.int64) * n_components) >> 24
        np.minimum.at(flat_signatures, offset + component, time)

    offset, horizon, state, time = (
        leaves.bag * n_components,
        leaves.horizon,
        leaves.state,
        leaves.time,
    )
    record_points(offset, state, time)
    n_drawn = 1
    while len(offset):
        n_draws = min(n_drawn, max(1, _POINTS_PER_CHUNK // len(offset)))
        states = mix64(
            np.arange(n_drawn, n_drawn + n_draws, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
            + state
        )
        times = _waiting_time(states)
        for next_time in times:
            next_time += time
            time = next_time
        in_horizon = np.flatnonzero(times <= horizon)
        record_points(
            np.tile(offset, n_draws).take(in_horizon),
            states.take(in_horizon),
            times.take(in_horizon),
        )
        active = np.flatnonzero(time <= horizon)
        offset, horizon, state, time = (
            offset[active],
            horizon[active],
            state[active],
            time[active],
        )
        n_drawn += n_draws
