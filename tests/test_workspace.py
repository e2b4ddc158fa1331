from types import SimpleNamespace

import pytest

from tests.support import collect_sorted
from waxledger.workspace import materialize, new_shared_path, get_checkpoint_dir


def mock_cluster_session(conf: dict):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_sorted(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_shared_path_uses_configured_checkpoint_dir_on_cluster():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///work/"})
    assert new_shared_path(session, "facts").startswith("hdfs:///work/waxledger-facts-")


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session({}))
