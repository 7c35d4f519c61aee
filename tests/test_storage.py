"""Scratch tables: where they are written and when they go."""

import os
from types import SimpleNamespace

import pytest

from eventflow import storage


def _session(master, root=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: root, setCheckpointDir=lambda d: None)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda k, d=None: d))


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_is_refused(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.scratch_dir(_session(master), "x")


def test_cluster_with_shared_folder_uses_it():
    assert storage.scratch_dir(_session("yarn", "hdfs://nn/tmp"), "x").startswith("hdfs://nn/tmp/x-")


def test_scratch_table_reads_back_and_is_dropped(spark):
    df, path = storage.write_scratch(spark.range(5), "numbers")
    local = path.removeprefix("file:")
    assert sorted(r.id for r in df.collect()) == [0, 1, 2, 3, 4]
    assert os.path.isdir(local)
    storage.drop_scratch(path)
    assert not os.path.exists(local)


def test_only_own_tables_are_dropped(spark, tmp_path):
    (tmp_path / "kept").write_text("x")
    storage.drop_scratch(str(tmp_path))
    assert (tmp_path / "kept").exists()
