"""Shuffle rows uniformly at random into shards of exact sizes, using native Spark.

See Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment" (2003). Rows are
hashed into blocks. A communication matrix sampled from the hypergeometric distribution sets how
many rows each block sends to each shard. Each block is permuted and split according to that
matrix, then each shard is permuted. These steps use only row keys, so the texts move once.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from sanmetrics.llm.corpus import add_row_key, restore_columns
from sanmetrics.session import broadcast_if_small, checkpoint

ROWS_PER_BLOCK = 1_000_000
MIN_BLOCKS = 1024
MAX_MATRIX_CELLS = 1 << 20


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive zero-based ``slot`` within it.

    Shard sizes differ by at most one row, with the larger shards first. The result depends on the
    rows and the seed, not on partitioning. Duplicate rows and rows with nulls get no special
    handling. Existing ``shard`` and ``slot`` columns are replaced. Empty input gives empty output.
    """
    if not 1 <= n_shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"n_shards must be from 1 to {MAX_MATRIX_CELLS}")
    keyed_docs = add_row_key(docs)
    n_rows = keyed_docs.count()
    target_blocks = max(MIN_BLOCKS, math.ceil(n_rows / ROWS_PER_BLOCK))
    n_blocks = min(target_blocks, MAX_MATRIX_CELLS // n_shards)
    sharded_keys = checkpoint(
        _distribute_to_shards(keyed_docs.select("key"), n_blocks, n_shards, seed)
    )
    assignments = _permute_shards(
        sharded_keys, math.ceil(target_blocks / n_shards), seed
    )
    return restore_columns(keyed_docs.join(assignments, "key"), docs, "shard", "slot")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new Parquet directory partitioned by shard, with file names in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def sample_communication_matrix(
    block_sizes: np.ndarray, n_shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample how many rows each block sends to each shard under a uniformly random permutation."""
    base_size, remainder = divmod(int(block_sizes.sum()), n_shards)
    capacity = [base_size + (shard < remainder) for shard in range(n_shards)]
    matrix = np.zeros((len(block_sizes), n_shards), np.int64)
    for block, unsent in enumerate(block_sizes.tolist()):
        later_capacity = sum(capacity)
        for shard in range(n_shards):
            later_capacity -= capacity[shard]
            matrix[block, shard] = sent = sample_hypergeometric(
                capacity[shard], later_capacity, unsent, rng
            )
            capacity[shard] -= sent
            unsent -= sent
    return matrix


def sample_hypergeometric(
    n_good: int, n_bad: int, n_draws: int, rng: np.random.Generator
) -> int:
    """Sample the number of successes in ``n_draws`` draws without replacement, by inverse CDF.

    NumPy's sampler is limited to a billion items. The tails truncated here have probability
    below 1e-20.
    """
    low = max(0, n_draws - n_bad)
    high = min(n_draws, n_good)
    if low == high:
        return low
    mean = n_draws * n_good / (n_good + n_bad)
    half_width = 10 * math.sqrt(mean) + 40
    low = max(low, math.floor(mean - half_width))
    high = min(high, math.ceil(mean + half_width))
    k = np.arange(low, high, dtype=float)
    log_ratios = np.log(
        (n_good - k) * (n_draws - k) / ((k + 1) * (n_bad - n_draws + k + 1))
    )
    log_weights = np.concatenate([[0.0], np.cumsum(log_ratios)])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return low + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))


def _deterministic_random(salt: str, seed: int) -> Column:
    """Return a per-row pseudorandom number that is stable across task retries."""
    return xxhash64(lit(salt), lit(seed), "key")


def _distribute_to_shards(
    keys: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Permute each block and split it across shards according to the communication matrix."""
    blocks = keys.withColumn(
        "block", pmod(_deterministic_random("block", seed), lit(n_blocks)).cast("int")
    )
    sizes = np.zeros(n_blocks, np.int64)
    for block, size in blocks.groupBy("block").count().collect():
        sizes[block] = size
    matrix = sample_communication_matrix(sizes, n_shards, np.random.default_rng(seed))
    literal = from_json(
        lit(json.dumps(matrix.cumsum(1).tolist())), "array<array<long>>"
    )
    split_points = keys.sparkSession.range(0, 1, 1, 1).select(
        posexplode(literal).alias("block", "cuts")
    )
    window = Window.partitionBy("block").orderBy(
        _deterministic_random("send", seed), "key"
    )
    ranked = blocks.withColumn("rank", row_number().over(window)).join(
        broadcast(split_points), "block"
    )
    shard = F.size(F.filter("cuts", lambda split_point: split_point < col("rank")))
    return ranked.select("key", shard.alias("shard"))


def _permute_shards(sharded_keys: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    """Assign random slots within each shard, bucketing it so no task holds a whole shard."""
    bucketed = sharded_keys.withColumn(
        "heap", pmod(_deterministic_random("heap", seed), lit(n_buckets))
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("heap"))
    sizes = bucketed.groupBy("shard", "heap").count()
    offsets = checkpoint(
        sizes.select("shard", "heap", (running_total - col("count")).alias("base"))
    )
    window = Window.partitionBy("shard", "heap").orderBy(
        _deterministic_random("receive", seed), "key"
    )
    ranked = bucketed.withColumn("rank", row_number().over(window))
    with_offsets = ranked.join(broadcast_if_small(offsets), ["shard", "heap"])
    return with_offsets.selectExpr("key", "shard", "base + rank - 1 AS slot")
