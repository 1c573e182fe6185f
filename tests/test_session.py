"""Where jobs put their intermediate tables and checkpoints."""

from __future__ import annotations

import pytest

from fleetpulse.session import checkpoint_root


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self._dir = checkpoint_dir

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path


class _Session:
    def __init__(self, master, conf=None, checkpoint_dir=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint_dir)


def test_configured_folder_is_used():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt/"})
    assert checkpoint_root(s) == "hdfs:///shared/ckpt"


def test_context_checkpoint_dir_is_used():
    s = _Session("k8s://cluster", checkpoint_dir="s3a://bucket/ckpt")
    assert checkpoint_root(s) == "s3a://bucket/ckpt"


def test_cluster_without_a_shared_folder_refuses():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))


def test_local_session_gets_its_own_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    s = _Session("local[2]")
    root = checkpoint_root(s)
    assert root.startswith(str(tmp_path))
    assert s.conf.get("spark.checkpoint.dir") == root
    assert checkpoint_root(s) == root
