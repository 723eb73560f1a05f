"""Where jobs keep their working data: read from the session, never written to it."""

import pytest

from postmart import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        raise AssertionError("the checkpoint setting must not be written")


class _Context:
    def __init__(self, master, checkpoint_dir=None, app="app-1"):
        self.master = master
        self.applicationId = app
        self._dir = checkpoint_dir

    def getCheckpointDir(self):
        return self._dir


class _Session:
    def __init__(self, conf, context):
        self.conf = _Conf(conf)
        self.sparkContext = context


def test_configured_folder_wins():
    s = _Session({"spark.checkpoint.dir": "hdfs:///shared/ckpt/"}, _Context("yarn"))
    assert session.work_root(s) == "hdfs:///shared/ckpt"


def test_context_checkpoint_folder_is_used_when_not_configured():
    s = _Session({}, _Context("yarn", checkpoint_dir="hdfs:///shared/rdd/1234"))
    assert session.work_root(s) == "hdfs:///shared/rdd/1234"


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        session.work_root(_Session({}, _Context("yarn")))


def test_local_session_gets_one_private_folder_per_application():
    s = _Session({}, _Context("local[4]", app="local-test-app"))
    first = session.work_root(s)
    assert session.work_root(s) == first
    other = session.work_root(_Session({}, _Context("local[4]", app="another-app")))
    assert other != first
