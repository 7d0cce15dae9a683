from types import SimpleNamespace

import pytest

from staylens.errors import InvalidArgumentError
from staylens.plans.staging import LoopState, scratch_path, scratch_scope, stage
from staylens.sources import filesystem


def test_stage_writes_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    staged_df = stage(session.range(5), "numbers")
    assert staged_df.count() == 5
    assert all(str(tmp_path) in file for file in staged_df.inputFiles())


def test_scratch_scope_deletes_only_files_staged_within_it(spark):
    outer_files = stage(spark.range(1), "outer").inputFiles()
    with scratch_scope(spark):
        inner_files = stage(spark.range(1), "inner").inputFiles()
    assert filesystem.exists(spark, outer_files[0])
    assert not filesystem.exists(spark, inner_files[0])


def test_loop_state_keeps_only_latest_iteration(spark):
    state = LoopState(spark)
    first_df = state.stage(spark.range(1))
    second_df = state.stage(first_df.selectExpr("id + 1 AS id"))
    assert second_df.first().id == 1
    assert not filesystem.exists(spark, first_df.inputFiles()[0])


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidArgumentError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")
