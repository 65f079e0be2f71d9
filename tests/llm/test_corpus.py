"""Test that stage output is written only once, including after an interrupted run."""

import pytest

from sanmetrics.llm.corpus import read_or_compute


def test_completed_table_is_not_recomputed(spark, tmp_path):
    path = str(tmp_path / "stage")
    assert read_or_compute(spark, path, lambda: spark.range(3)).count() == 3
    assert read_or_compute(spark, path, pytest.fail).count() == 3


def test_ignores_task_output_from_killed_job(spark, tmp_path):
    spark.range(5).write.parquet(
        str(tmp_path / "_temporary" / "0" / "task_1_0001_m_000000")
    )
    assert read_or_compute(spark, str(tmp_path), lambda: spark.range(3)).count() == 3


def test_raises_and_preserves_files_without_success_marker(spark, tmp_path):
    (tmp_path / "part-0.parquet").touch()
    with pytest.raises(FileExistsError):
        read_or_compute(spark, str(tmp_path), pytest.fail)
    assert (tmp_path / "part-0.parquet").exists()
