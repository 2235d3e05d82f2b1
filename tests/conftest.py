"""Spark session and table fixtures shared by all tests."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from clinicmart.session import build_session
from clinicmart.sources.scratch import Snapshot
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import create_stress_session, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "clinicmart-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    return create_stress_session(spark)


@pytest.fixture(params=["spark", "strained_spark"])
def any_spark(request):
    """Run a test both with and without hot key handling."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def scratch(tmp_path_factory, monkeypatch):
    """Track snapshots in a per-test scratch folder: ``held()`` counts them, ``after_each_write`` lists past counts."""
    scratch_dir = tmp_path_factory.mktemp("scratch")
    original_take = Snapshot.take
    tracker = SimpleNamespace(
        held=lambda: len(list(scratch_dir.glob("*/snapshot-*"))), after_each_write=[]
    )

    def take_and_count(*args, **kwargs):
        snapshot = original_take(*args, **kwargs)
        tracker.after_each_write.append(tracker.held())
        return snapshot

    monkeypatch.setattr(
        "clinicmart.sources.scratch._shared_folder", lambda spark: str(scratch_dir)
    )
    monkeypatch.setattr(Snapshot, "take", take_and_count)
    return tracker
