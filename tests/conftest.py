import os

import pytest

from trafficlens.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = get_session(master="local[4]", app_name="trafficlens-tests", shuffle_partitions=8,
                          extra_conf={"spark.ui.showConsoleProgress": "false", "spark.checkpoint.dir": str(ckpt),
                                      "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    """The smallest scale and the copy with nulls, repeats and odd rows."""
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path
