import math
import os
import tempfile
from datetime import datetime

import pytest

from lustra.session import build_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="lustra-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lustra-tests-"))
    yield session


def normalise(value):
    """A comparable, hashable form of a cell: floats rounded, NaN unified."""
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.6g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def exact(value):
    """Like ``normalise`` but keeping floats whole, for tolerance checks."""
    if isinstance(value, (list, tuple)) or hasattr(value, "asDict"):
        return tuple(exact(v) for v in value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def sorted_rows(rows) -> list:
    """Rows as tuples, sorted on a coarse (float-rounded) key."""
    return sorted((tuple(exact(v) for v in r) for r in rows), key=lambda r: repr(normalise(r)))


def rows_of(df) -> list:
    return sorted_rows(df.collect())


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list, want: list) -> None:
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not bad, bad[:2]


def local_dir() -> str:
    """A fresh local folder for files a test builds by hand."""
    return tempfile.mkdtemp(prefix="lustra-test-input-")
