"""Tests for the storage location and cleanup of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from mapstead.workspace import shared_root, short_lived, materialize


def get_storage_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_uses_checkpoint_dir_and_cleans_up_short_lived_tables(spark):
    with short_lived():
        temp_dir = get_storage_dir(materialize(spark.range(3)))
        assert temp_dir.exists()
    retained_dir = get_storage_dir(materialize(spark.range(3)))
    assert retained_dir.exists() and not temp_dir.exists()
    assert retained_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
