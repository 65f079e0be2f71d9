"""Group each device's ports by correlated load.

Each pair of ports is correlated over its shared buckets, so candidate pairs cannot be pruned
with a per-port signature. Instead, a device's ports are split into blocks of bounded size, and
time into slices. A task processes a pair of blocks (a tile) slice by slice, accumulates moments
with matrix products, and returns only a spanning forest, so pairs are never materialized as
rows. Connected components then merges the forests. The number of blocks depends only on the
number of ports, not on the length of their history.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import timedelta
from fractions import Fraction
from functools import partial
from itertools import chain, groupby, product
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    unix_micros,
    xxhash64,
)

from sanmetrics.analytics.graph import find_connected_components
from sanmetrics.functions.numbers import rounded_mean
from sanmetrics.functions.times import to_micros
from sanmetrics.model import DEVICE_KEY, PORT_KEY
from sanmetrics.operators.skew import salted_join
from sanmetrics.session import checkpoint, shuffle_partitions
from sanmetrics.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

TILE_KEYS = (*DEVICE_KEY, "first_block", "second_block")
BUCKET = timedelta(minutes=10)
PORTS_PER_BLOCK = 512
BUCKETS_PER_SLICE = 1024
# Values are split into digits of this width so a slice's sums of products are exact in doubles.
DIGIT_BITS = 21


def find_correlated_groups(
    samples: DataFrame,
    threshold: float = 0.95,
    min_shared: int = 6,
    ports_per_block: int = PORTS_PER_BLOCK,
) -> DataFrame:
    """Return ``group_name`` and ``group_size`` for each port in one metric's ``samples``.

    Two ports are connected if their 10-minute means have a correlation of at least ``threshold``
    over at least ``min_shared`` buckets. A group is named after its minimum ``component`` value.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    slices = checkpoint(build_series_slices(samples))
    ports = checkpoint(assign_port_blocks(slices, ports_per_block))
    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    tiles = _replicate_to_tiles(slices, ports).repartition(
        shuffle_partitions(samples.sparkSession), *TILE_KEYS
    )
    edges = tiles.sortWithinPartitions(*TILE_KEYS, "slice").mapInPandas(
        partial(_find_tile_components, Fraction(str(threshold)), min_shared),
        "device_type string, serial string, node string, root string",
    )
    roots = find_connected_components(edges.distinct(), DEVICE_KEY).withColumnRenamed(
        "node", "component"
    )
    labeled = ports.join(roots, list(PORT_KEY), "left").select(
        *PORT_KEY, coalesce("root", "component").alias("group_name")
    )
    sizes = labeled.groupBy(*DEVICE_KEY, "group_name").agg(count("*").alias("n_rows"))
    sizes = sizes.withColumn("group_size", col("n_rows"))
    return salted_join(labeled, sizes, [*DEVICE_KEY, "group_name"]).select(
        *labeled.columns, "group_size"
    )


def build_series_slices(samples: DataFrame) -> DataFrame:
    """Collect the ``buckets`` and their means in ``hundredths`` per port and time ``slice``."""
    bucket = floor(unix_micros("ts") / to_micros(BUCKET)).alias("bucket")
    mean = (rounded_mean("value") * 100).cast("bigint").alias("hundredths")
    means = samples.groupBy(*PORT_KEY, bucket).agg(mean)
    point = struct(
        pmod("bucket", lit(BUCKETS_PER_SLICE)).alias("buckets"), "hundredths"
    )
    grouped = means.groupBy(
        *PORT_KEY, floor(col("bucket") / BUCKETS_PER_SLICE).alias("slice")
    )
    slices = grouped.agg(collect_list(point).alias("curve"))
    return slices.select(*PORT_KEY, "slice", "curve.buckets", "curve.hundredths")


def assign_port_blocks(slices: DataFrame, ports_per_block: int) -> DataFrame:
    """Assign each port a ``block`` and an index within it (``place``).

    Also add the port's minimum mean (``least``) and a flag for non-constant series (``moves``).
    """
    min_mean = F.min(array_min("hundredths"))
    max_mean = F.max(array_max("hundredths"))
    ports = slices.groupBy(*PORT_KEY).agg(
        min_mean.alias("least"), (min_mean < max_mean).alias("moves")
    )
    n_blocks = greatest(ceil(count_if("moves") / ports_per_block), lit(1))
    devices = ports.groupBy(*DEVICE_KEY).agg(
        count("*").alias("n_rows"), n_blocks.alias("n_blocks")
    )
    block = pmod(xxhash64("component"), "n_blocks")
    assigned = salted_join(ports, devices, DEVICE_KEY).withColumn("block", block)
    block_window = Window.partitionBy(*DEVICE_KEY, "block", "moves").orderBy(
        "component"
    )
    return assigned.withColumn("place", row_number().over(block_window) - 1).withColumn(
        "n_places", count("*").over(Window.partitionBy(*DEVICE_KEY, "block", "moves"))
    )


def _replicate_to_tiles(slices: DataFrame, ports: DataFrame) -> DataFrame:
    """Replicate each slice of a non-constant series to every tile that includes its block."""
    assigned = slices.join(ports.where("moves"), list(PORT_KEY))
    replicated = assigned.withColumn(
        "other", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    return replicated.withColumns(
        {
            "first_block": least("block", "other"),
            "second_block": greatest("block", "other"),
        }
    )


class _Moments:
    """Accumulator of exact sums over the shared buckets of each (left, right) port pair."""

    def __init__(self):
        self._sums = defaultdict(int)

    def add(self, left: list[dict], right: list[dict]) -> None:
        """Accumulate one time slice of both blocks."""
        (x_digits, x_mask), (y_digits, y_mask) = _split_digits(left), _split_digits(
            right
        )
        self._add("n", [(0, x_mask)], [(0, y_mask)])
        self._add("x", x_digits, [(0, y_mask)])
        self._add("y", [(0, x_mask)], y_digits)
        self._add("xy", x_digits, y_digits)
        self._add("xx", _square_digits(x_digits), [(0, y_mask)])
        self._add("yy", [(0, x_mask)], _square_digits(y_digits))

    def links(self, threshold: Fraction, min_shared: int) -> Iterable[tuple[int, int]]:
        """Return the index pairs of correlated ports, using exact integer arithmetic."""
        if not self._sums:
            return []
        pairs = np.nonzero(self._sums["n", 0] >= min_shared)
        totals = defaultdict(int)
        for (name, shift), partial_sum in self._sums.items():
            totals[name] += partial_sum[pairs].astype(object) << shift
        covariance, variance_x, variance_y = (
            totals["n"] * totals[a + b] - totals[a] * totals[b]
            for a, b in ("xy", "xx", "yy")
        )
        lower_bound = threshold.numerator**2 * variance_x * variance_y
        is_correlated = (covariance > 0) & (
            (covariance * threshold.denominator) ** 2 >= lower_bound
        )
        return zip(pairs[0][is_correlated].tolist(), pairs[1][is_correlated].tolist())

    def _add(
        self, name: str, left_terms: Iterable[tuple], right_terms: Iterable[tuple]
    ) -> None:
        for (left_shift, left), (right_shift, right) in product(
            left_terms, right_terms
        ):
            self._sums[name, left_shift + right_shift] += (left @ right.T).astype(
                np.int64
            )


def _split_digits(rows: list[dict]) -> tuple[list[tuple[int, np.ndarray]], np.ndarray]:
    """Split a block's slice into (shift, digit matrix) pairs and a presence mask; gaps are 0."""
    values, mask = np.zeros((2, rows[0]["n_places"], BUCKETS_PER_SLICE), np.int64)
    for row in rows:
        values[row["place"], row["buckets"]] = row["hundredths"] - row["least"]
        mask[row["place"], row["buckets"]] = 1
    shifts = range(0, max(int(values.max()).bit_length(), 1), DIGIT_BITS)
    digits = [
        (shift, (values >> shift & (1 << DIGIT_BITS) - 1).astype(float))
        for shift in shifts
    ]
    return digits, mask.astype(float)


def _square_digits(
    digits: list[tuple[int, np.ndarray]],
) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (shift_a + shift_b, a * b)
        for (shift_a, a), (shift_b, b) in product(digits, digits)
    )


def _find_tile_components(
    threshold: Fraction, min_shared: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """For each tile, yield edges from its ports to the roots of their connected components."""
    rows = chain.from_iterable(batch.to_dict("records") for batch in batches)
    for (*device, first_block, second_block), tile in groupby(
        rows, itemgetter(*TILE_KEYS)
    ):
        moments, names = _Moments(), {}
        for _, slice_rows in groupby(tile, itemgetter("slice")):
            blocks = defaultdict(list)
            for row in slice_rows:
                blocks[row["block"]].append(row)
                names[row["block"], row["place"]] = row["component"]
            if blocks[first_block] and blocks[second_block]:
                moments.add(blocks[first_block], blocks[second_block])
        pairs = moments.links(threshold, min_shared)
        roots = _find_component_roots(
            (names[first_block, a], names[second_block, b]) for a, b in pairs
        )
        edges = [(*device, node, root) for node, root in roots.items() if node != root]
        yield pd.DataFrame(edges, columns=[*DEVICE_KEY, "node", "root"])


def _find_component_roots(edges: Iterable[tuple[str, str]]) -> dict[str, str]:
    parents: dict[str, str] = {}

    def find_root(node: str) -> str:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for edge in edges:
        first, second = sorted(map(find_root, edge))
        parents[second] = first
    return {node: find_root(node) for node in parents}
