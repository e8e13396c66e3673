import math
import os

import pytest

from uptake.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]",
        shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "4g", "spark.sql.ansi.enabled": "true"},
    )
    yield session


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return os.path.join(data_root(), "sf0.01")


def rows_equal(a, b, tol=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(rows_equal(x, y, tol) for x, y in zip(a, b))
    return a == b
