import os
import tempfile

import pytest

from vitrina.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="vitrina-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    conf = session.sparkContext.getConf()
    if not (session.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vitrina-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="vitrina-test-")


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
