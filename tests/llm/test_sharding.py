"""Tests for shard sizes, slot assignment and the distribution of the random shuffle."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from sanmetrics.llm.sharding import (
    assign_shards,
    sample_communication_matrix,
    sample_hypergeometric,
    write_shards,
)
from tests.llm.rows import collect_by_id, make_numbered_docs, get_physical_plan, table


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = Counter(sample_hypergeometric(7, 5, 8, rng) for _ in range(5000))
    pmf = {
        k: math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8) for k in range(3, 8)
    }
    assert {k: n / 5000 for k, n in counts.items()} == pytest.approx(pmf, abs=0.02)


def test_communication_matrix_has_exact_marginals_for_billions_of_rows():
    sizes = np.array([1_000_000] * 200 + [0, 30_000_000_003])
    matrix = sample_communication_matrix(sizes, 4, np.random.default_rng(0))
    assert matrix.sum(1).tolist() == sizes.tolist()
    assert matrix.sum(0).tolist() == [7_550_000_001] * 3 + [7_550_000_000]
    assert matrix[:200].std() == pytest.approx(math.sqrt(1_000_000 * 3 / 16), rel=0.15)


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(spark):
    texts = ["same"] * 4003

    def get_assignments(partitions, seed):
        rows_by_id = collect_by_id(
            assign_shards(
                make_numbered_docs(spark, texts, partitions=partitions), 8, seed
            )
        )
        return [(rows_by_id[n].shard, rows_by_id[n].slot) for n in range(len(texts))]

    assignments = get_assignments(2, 0)
    assert sorted(assignments) == [
        (n, slot) for n in range(8) for slot in range(500 + (n < 3))
    ]
    assert assignments == get_assignments(5, 0) != get_assignments(2, 1)
    shards, slots = np.array(assignments).T
    assert np.abs(np.corrcoef([np.arange(4003), shards, slots])[0, 1:]).max() < 0.06
    assert np.mean(shards[1:] == shards[:-1]) == pytest.approx(1 / 8, abs=0.025)


def test_edge_case_rows_are_sharded_and_written_in_slot_order(spark, tmp_path):
    rows = [(None, None), (None, None), (1, ""), (1, ""), (1, "x" * 1_000_000)]
    docs = table(spark, rows).selectExpr("*", "'old' AS Shard", "'old' AS slot")
    sharded = assign_shards(docs, 2)
    assert sharded.columns == [*docs.columns[:-2], "shard", "slot"]
    assert Counter(row[:2] for row in sharded.collect()) == Counter(rows)
    assert "Python" not in get_physical_plan(
        sharded
    ) and "Arrow" not in get_physical_plan(sharded)
    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    slots = [slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()]
    assert slots == [0, 1, 2, 0, 1]


def test_assign_shards_handles_empty_input(spark):
    assert assign_shards(table(spark, []), 8).count() == 0
