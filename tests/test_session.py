"""The work folder and materialisation helpers."""

from __future__ import annotations

from canvass import session
from tests.compare import rows_of


def test_work_paths_live_under_the_checkpoint_folder(spark):
    root = session.checkpoint_root(spark)
    first, second = session.work_path(spark, "x"), session.work_path(spark, "x")
    assert first != second
    assert first.startswith(root.rstrip("/")) and second.startswith(root.rstrip("/"))


def test_materialized_frames_keep_their_rows(spark):
    df = spark.range(1000).selectExpr("id", "id % 7 AS k").repartition(5, "k")
    assert rows_of(session.materialize(df)) == rows_of(df)
    assert session.materialize(df).rdd.getNumPartitions() == 5
    assert rows_of(session.materialize_table(df, "test")) == rows_of(df)


def test_build_session_turns_on_adaptive_execution(spark):
    built = session.build_session()
    assert built.conf.get("spark.sql.adaptive.enabled") == "true"


def test_scratch_paths_can_be_removed_and_nothing_else(spark):
    import os

    import pytest

    path = session.work_path(spark, "removable")
    spark.range(3).write.parquet(path)
    assert session.remove_work_path(spark, path)
    local = path.replace("file:", "")
    assert not os.path.exists(local)
    with pytest.raises(ValueError):
        session.remove_work_path(spark, "/tmp/not-a-scratch-path")
    with pytest.raises(ValueError):
        session.remove_work_path(spark, session.checkpoint_root(spark) + "/canvass-work/../x")
