"""Tests for checkpoint directory configuration."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from railtally.runtime import checkpoint, get_shared_dir


def test_checkpoint_uses_directory_from_session_config(spark, tmp_path, monkeypatch):
    original_dir = get_shared_dir(spark)
    original_get = spark.conf.get
    settings = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda name, *default: settings.get(name) or original_get(name, *default),
    )

    try:
        assert checkpoint(spark.range(3)).count() == 3
        assert get_shared_dir(spark) == get_shared_dir(spark)
    finally:
        spark.sparkContext.setCheckpointDir(original_dir)

    assert list(tmp_path.glob("*/rdd-*"))


def test_cluster_does_not_fall_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
