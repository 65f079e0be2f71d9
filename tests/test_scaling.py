"""Tests for the query plan properties that determine scalability on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from sanmetrics.analytics import response_model
from sanmetrics.analytics.load import pivot_port_metrics
from sanmetrics.analytics.port_groups import (
    BUCKETS_PER_SLICE,
    assign_port_blocks,
    build_series_slices,
)
from sanmetrics.operators import exports, quality
from sanmetrics.operators.series_buffer import build_series_buffer
from sanmetrics.operators.skew import ROWS_PER_KEY, lookup_join, salted_join
from sanmetrics.queries import AS_OF, exports_sql, feed_sql
from sanmetrics.queries.catalog import named_queries
from sanmetrics.queries.inputs import read_samples
from sanmetrics.session import broadcast_if_small, checkpoint
from sanmetrics.sources.dataset import Dataset
from tests.builders import at, collect_row_counts, write, make_writes_df
from tests.comparison import assert_matches_sql, connect_duckdb


def get_final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


@pytest.fixture
def plan_of(spark, datasets):
    """Disable automatic broadcast joins and yield a function that returns a query's executed plan."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield lambda query_name: get_final_plan(
        named_queries()[query_name](spark, datasets["sf0.001"])
    )
    for key in settings:
        spark.conf.unset(key)


def test_hourly_rollup_uses_partial_aggregation_before_both_shuffles(plan_of):
    plan = plan_of("rollup_hourly")
    assert (
        len(re.findall(r"Exchange hashpartitioning.*\n.*Aggregate.*partial_", plan))
        == 2
    )
    assert plan.count("Exchange") == 2
    assert "written_at" not in plan and "Python" not in plan


def test_unpivot_avoids_python_udfs_and_shuffles(plan_of):
    assert not re.search("Exchange|Python|Arrow", plan_of("export_unpivot"))


@pytest.mark.parametrize(
    "name", ["rollup_all_grains_corrected", "device_peak_load", "smoothed_utilization"]
)
def test_branches_share_one_scan(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


@pytest.mark.parametrize(
    ("name", "pushed"),
    [("time_range_select", "GreaterThanOrEqual(ts"), ("idle_ports", "In(metric")],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in plan_of(name).split("PushedFilters")[1]


def test_top_ten_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit.*Partial", plan_of("busiest_ports"))


def test_expected_report_grid_avoids_cross_join(plan_of):
    assert not re.search(
        "Cartesian|Broadcast|SinglePartition", plan_of("sample_counts")
    )


def test_update_prunes_unaffected_partitions(spark, warehouse):
    writes_df = make_writes_df(
        spark, [write(at("09:00", f"2024-01-0{day}"), 1) for day in (1, 2)]
    )
    warehouse.samples.append(writes_df, "given")
    affected_df = warehouse.samples.read_around(writes_df.where("seq = 1"))
    assert re.search(r"PartitionFilters: \[[^\]]", get_final_plan(affected_df))
    assert {path.split("/")[-2] for path in affected_df.inputFiles()} == {
        "day=2024-01-01"
    }


def test_broadcast_if_small_respects_row_limit(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    assert broadcast_if_small(df, max_rows=10) is not df


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = spark.range(50).selectExpr("id", "if(id < 40, 0, id % 4) AS key")
    key_stats_df = skewed_df.groupBy("key").agg(
        count("*").alias("n_rows"), F.max("id").alias("last")
    )
    joined_df = salted_join(
        skewed_df, key_stats_df.where("key != 1"), ["key"], rows_per_key=5
    )
    expected_df = skewed_df.join(key_stats_df, "key").where("key != 1")
    assert collect_row_counts(joined_df, "id", "last") == collect_row_counts(
        expected_df, "id", "last"
    )


def test_duplicate_samples_can_be_split_across_tasks(spark, datasets):
    writes_df = Dataset(spark, datasets["awkward"]).read("counter_samples")
    profile_df = quality.profile_cells(writes_df, rows_per_key=3)
    assert_matches_sql(
        profile_df, connect_duckdb(datasets["awkward"]), feed_sql.CELL_QUALITY
    )


def test_files_from_one_source_can_be_split_across_tasks(spark, datasets):
    files_df = Dataset(spark, datasets["awkward"]).read("export_files")
    changes_df = exports.detect_component_changes(files_df, rows_per_key=3)
    assert_matches_sql(
        changes_df, connect_duckdb(datasets["awkward"]), exports_sql.HEADER_DRIFT
    )


def test_series_buffer_builds_single_map_for_hot_key(spark):
    writes_df = spark.range(ROWS_PER_KEY + 1).selectExpr(
        "'key' AS hash_key",
        f"TIMESTAMP '{AS_OF}' AS written_at",
        "string(id) AS field",
        *(f"1 AS {column}" for column in ("value_raw", *exports.WRITE_ORDER)),
    )
    assert collect_row_counts(
        build_series_buffer(writes_df, AS_OF), size("fields")
    ) == {(ROWS_PER_KEY + 1,): 1}


@pytest.mark.parametrize("n_buckets", [6, 30_000])
def test_port_block_count_is_independent_of_history_length(spark, n_buckets):
    samples_df = spark.range(10 * n_buckets).selectExpr(
        "'array' AS device_type",
        "'1' AS serial",
        "string(id % 10) AS component",
        "timestamp_seconds(id div 10 * 600) AS ts",
        "CAST(id AS decimal(18,4)) AS value",
    )
    slices_df = build_series_slices(samples_df)
    assert slices_df.where(size("buckets") > BUCKETS_PER_SLICE).isEmpty()
    assert collect_row_counts(
        assign_port_blocks(slices_df, ports_per_block=4), "n_blocks"
    ) == {(3,): 10}


def test_scoring_uses_broadcast_joins_without_shuffle(spark, datasets, plan_of):
    points_df = checkpoint(
        pivot_port_metrics(read_samples(spark, datasets["sf0.001"])).where("busy")
    )
    plan = get_final_plan(
        response_model.predict(points_df, checkpoint(response_model.fit(points_df)))
    )
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_salts_hot_keys_when_too_large_to_broadcast(spark, plan_of, how):
    points_df = spark.range(400).selectExpr(
        "id AS port", "if(id < 300, -(id % 2), id) AS device"
    )
    devices_df = spark.range(700).selectExpr("id div 2 AS device", "-id AS model")
    joined_df = lookup_join(points_df, devices_df, ["device"], how, max_rows=10)
    assert re.search(r"Join \[device#\d+L, salt", get_final_plan(joined_df))
    assert collect_row_counts(joined_df) == collect_row_counts(
        points_df.join(devices_df, "device", how)
    )
