"""Tests for task sizing and the number of shuffles per job."""

import random
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sanmetrics.operators import exports, skew
from sanmetrics.operators.series_buffer import dump_to_writes, build_series_buffer
from sanmetrics.queries.catalog import named_queries
from sanmetrics.sources.dataset import SCHEMAS, Dataset
from sanmetrics.sources.tables import Table
from tests.awkward import awkward_tables
from tests.builders import (
    make_arrow_table,
    at,
    make_df,
    add_row_numbers,
    collect_row_counts,
    make_table_df,
    write,
    write_dataset,
)

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
N_FILES = 5
SORTING_QUERIES = [
    "approx_fleet_percentiles",
    "clipped_baseline",
    "collection_gaps",
    "daily_percentiles",
    "series_collect",
    "compress_series",
    "port_performance_hourly",
    "busiest_ports",
    "series_encode",
    "load_series_buffer",
    "refresh_day_rollup",
    "time_range_select",
]


@pytest.fixture
def one_core(spark):
    """Return a session that partitions by size only, as when input far exceeds the core count."""
    session = spark.newSession()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 1)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session


@pytest.fixture(scope="module")
def large_files(tmp_path_factory):
    """Write tables as 2 MB files, padded with random bytes to simulate fleet-scale data."""
    data_dir = tmp_path_factory.mktemp("large")
    tables = awkward_tables()
    padding = random.Random(0).randbytes(2_000_000)
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir()
        n_files = 1 if name == "metric_settings" else min(N_FILES, len(rows))
        for file_index in range(n_files):
            part = make_arrow_table(rows[file_index::n_files], SCHEMAS[name])
            part = part.append_column(
                "noise", pa.array([padding] + [None] * (len(part) - 1))
            )
            pq.write_table(part, data_dir / f"{name}.parquet" / f"{file_index}.parquet")
    return str(data_dir)


@pytest.fixture
def reshuffled(monkeypatch):
    """Record the names of tables that are rebalanced (an extra shuffle) before a write."""
    table_names = set()
    original_rebalance = Table._rebalance

    def spy_rebalance(table, df):
        table_names.add(table.path.rpartition("/")[2])
        return original_rebalance(table, df)

    monkeypatch.setattr(Table, "_rebalance", spy_rebalance)
    return table_names


def get_task_counts(session, query_name, data_dir):
    """Run a query and return the distinct task counts of its stages."""
    context = session.sparkContext
    tracker = session.sparkContext.statusTracker()

    def run_marker_stage():
        context.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
        session.range(1).collect()
        context.setLocalProperty("spark.jobGroup.id", None)
        context._jsc.sc().listenerBus().waitUntilEmpty()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(group_id)[0]).stageIds[0]

    start_stage_id = run_marker_stage()
    named_queries()[query_name](session, data_dir).write.format("noop").mode(
        "overwrite"
    ).save()
    stages = map(tracker.getStageInfo, range(start_stage_id + 1, run_marker_stage()))
    return {stage.numTasks for stage in stages if stage}


def get_last_plan(session):
    """Return the physical plan of the session's latest action."""
    session.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = session._jsparkSession.sharedState().statusStore().executionsList()
    return executions.last().physicalPlanDescription()


def make_large_hashes_df(session, n_keys):
    """Build a single-partition hash dump with 1,000 fields per hash."""
    return session.range(n_keys, numPartitions=1).selectExpr(
        "string(id) AS hash_key",
        "TIMESTAMP '2024-01-01 09:00:00' + make_dt_interval(0, 0, 0, id) AS written_at",
        "transform(sequence(1, 1000), it -> struct(string(it) AS field, '1' AS value_raw)) entries",
    )


def export_files(session, *files):
    """Build an export_files DataFrame for one metric from (file_id, text) pairs."""
    rows = [
        (file_id, at("12:00"), "Port_dat/Port_IOPS.csv", text)
        for file_id, text in files
    ]
    return make_table_df(session, "export_files", rows)


def test_split_size_differs_for_counters_and_text_unless_overridden(one_core, tmp_path):
    corpus = pytest.importorskip("sanmetrics.llm.corpus")
    data_dir = write_dataset(tmp_path, {})
    for _ in range(2):
        corpus.read_table(one_core, data_dir, "export_files")
        assert one_core.conf.get(SPLIT_SETTING) == "64m"
        Dataset(one_core, data_dir)
        assert one_core.conf.get(SPLIT_SETTING) == "3m"
    one_core.conf.set(SPLIT_SETTING, "1g")
    Dataset(one_core, data_dir)
    assert one_core.conf.get(SPLIT_SETTING) == "1g"


def test_compaction_writes_without_rebalancing(spark, datasets, reshuffled):
    assert not named_queries()["compact_closed_days"](
        spark, datasets["awkward"]
    ).isEmpty()
    assert not reshuffled


def test_snapshot_encode_shuffles_once(spark, datasets, monkeypatch):
    written_dfs = []
    monkeypatch.setattr(Table, "_write", lambda table, df, mode: written_dfs.append(df))
    named_queries()["snapshot_encode"](spark, datasets["awkward"])
    (snapshots,) = written_dfs
    assert (
        snapshots._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


@pytest.mark.parametrize("name", SORTING_QUERIES)
def test_task_count_scales_with_table_size(one_core, large_files, name):
    assert N_FILES in get_task_counts(one_core, name, large_files)


@pytest.mark.parametrize("opened", [Dataset.read, Dataset.stream])
def test_shuffle_partitions_scale_with_largest_table(one_core, large_files, opened):
    one_core.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionNum", 100)
    one_core.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    dataset = Dataset(one_core, large_files)
    opened(dataset, "counter_samples")
    opened(dataset, "metric_settings")
    assert (
        one_core.range(1000).groupBy(col("id") % 99).count().rdd.getNumPartitions() == 3
    )


def test_new_export_lines_are_shuffled_before_exploding_to_cells(
    spark, datasets, monkeypatch
):
    plans, original_write = {}, Table._write

    def spy_write(table, df, mode):
        plan = df._jdf.queryExecution().executedPlan().toString()
        plans.setdefault(table.path.rpartition("/")[2], plan)
        original_write(table, df, mode)

    monkeypatch.setattr(Table, "_write", spy_write)
    named_queries()["exports_to_rollups"](spark, datasets["awkward"])
    assert plans["export_samples"].count("Exchange") == 1
    # The second shuffle repartitions the aggregated rollups into their output files.
    assert plans["rollups"].count("Exchange") == 2
    for name in ("export_samples", "rollups"):
        assert "posexplode(arrays_zip" in plans[name].rpartition("Exchange")[0]


def test_data_lines_yield_same_cells_as_source_files(spark, datasets):
    files = Dataset(spark, datasets["awkward"]).read("export_files")
    lines = exports.data_lines(files)
    cells = exports.cells(lines)
    assert collect_row_counts(cells) == collect_row_counts(
        exports.cells(files), *cells.columns
    )
    assert lines.agg(F.sum("n_cells")).first()[0] == cells.count()


def test_expiry_shuffles_once_with_too_many_series_to_broadcast(
    one_core, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "broadcast_if_small", lambda df: df)
    one_core.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    old_ts = at("10:00", "2024-02-20")
    new_ts = at("10:00", "2024-02-29")
    writes = [
        write(old_ts, "lapsed"),
        write(at("11:00", "2024-02-20"), "lapsed"),
        write(old_ts, "resent", written_at=at("09:00", "2024-02-29")),
        write(new_ts, "superseded"),
        write(new_ts, "corrected", written_at=at("10:00", "2024-03-01")),
        write(old_ts, "retired", component="P2"),
    ]
    data_dir = write_dataset(tmp_path, {"counter_samples": add_row_numbers(writes)})
    samples = named_queries()["series_expiry"](one_core, data_dir)
    assert (
        samples._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("hashpartitioning(ts")
        == 0
    )
    assert collect_row_counts(samples, "ts", "value_raw") == {
        (old_ts, "resent"): 1,
        (new_ts, "corrected"): 1,
    }
    assert collect_row_counts(samples, "expires_at") == {
        (at("10:00", "2024-03-03"),): 2
    }


def test_exploded_hashes_are_written_without_sorting(spark, warehouse):
    warehouse.buffer_writes.append(
        dump_to_writes(make_large_hashes_df(spark, 2)), "dump"
    )
    plan = get_last_plan(spark)
    assert "WriteFiles" in plan and "Sort" not in plan
    assert warehouse.buffer_writes.read().count() == 2000


def test_single_task_output_is_split_into_row_groups(spark, warehouse, tmp_path):
    warehouse.buffer_writes.append(
        dump_to_writes(make_large_hashes_df(spark, 300)), "dump"
    )
    (metadata,) = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    row_groups = map(metadata.row_group, range(metadata.num_row_groups))
    assert [group.num_rows for group in row_groups] == [250_000, 50_000]


def test_series_buffer_shuffles_once_with_too_many_keys_to_broadcast(
    one_core, warehouse, monkeypatch
):
    monkeypatch.setattr(skew, "broadcast_if_small", lambda df: df)
    one_core.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    writes = [
        ("kept", at("10:00", "2024-01-01"), "a", "lapsed"),
        ("kept", at("10:00", "2024-01-05"), "b", "first"),
        ("kept", at("11:00", "2024-01-05"), "c", "superseded"),
        ("kept", at("10:00", "2024-01-06"), "c", "corrected"),
        ("kept", at("10:00", "2024-01-07"), None, None),
        ("retired", at("10:00", "2024-01-01"), "a", "lapsed"),
    ]
    schema = warehouse.buffer_writes.schema.toDDL()
    writes_df = make_df(one_core, [(*row, 1, 1, 1, 1) for row in writes], schema)
    buffer_df = build_series_buffer(writes_df, at("12:00", "2024-01-08"))
    plan = buffer_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.partition("Join")[0]
    assert list(map(tuple, buffer_df.collect())) == [
        ("kept", at("10:00", "2024-01-07"), {"b": "first", "c": "corrected"})
    ]
