"""The folder that a session shares between its machines."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from amrflow.session import shared_root


def session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default=None: settings.get(name, default)))


def test_cluster_sessions_need_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session("yarn", {"spark.sql.warehouse.dir": "/warehouse"}))
    assert shared_root(session("yarn", {"spark.checkpoint.dir": "/shared/"})) == "/shared"
    assert shared_root(session("local[2]", {"spark.sql.warehouse.dir": "/warehouse"})).startswith("/warehouse/")
