"""Tests for Spark session configuration and the shared directory."""

from types import SimpleNamespace

import pytest

from sanmetrics.session import CHECKPOINT_SETTING, configure, get_shared_dir


def make_fake_cluster_session(settings):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=spark_context)


def test_shared_dir_must_be_configured_on_cluster():
    assert (
        get_shared_dir(make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///work/"}))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_fake_cluster_session({}))


def test_configure_overrides_only_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    configure(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
