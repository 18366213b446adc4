import os
import tempfile
import uuid

import pytest

from ratelab.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("ratelab-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.ratelab.scope": f"tests-{uuid.uuid4().hex[:12]}",
    })
    if session.sparkContext.getConf().get("spark.checkpoint.dir", None) is None \
            and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratelab-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="ratelab-test-")
