import os

import pytest

from affinity.plans import limits
from affinity.session import session_builder

# Low enough that a few dozen rows trigger the code paths for hot keys and very large inputs.
TIGHT_LIMITS = {
    limits.BROADCAST_ROWS: 0,
    limits.SLICE_ROWS: 12,
    limits.SLICE_PAIRS: 40,
    limits.PROFILE_ENTRIES: 6,
    limits.SEARCH_EDGES: 8,
    limits.CONTRACTED_EDGES: 6,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    overridden_keys = set()

    def set_conf(key, value):
        overridden_keys.add(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def watch(monkeypatch):
    """Spy on a function's call arguments, optionally raising ``InterruptedError`` on call number ``stop_at``."""

    def install_spy(target, name, stop_at=None):
        calls, original = [], getattr(target, name)

        def spy(*args):
            calls.append(args)
            if len(calls) == stop_at:
                raise InterruptedError("stopped for the test")
            return original(*args)

        monkeypatch.setattr(target, name, spy)
        return calls

    return install_spy


@pytest.fixture
def tight(configure):
    """Lower the limits so that small inputs exercise the code paths for large, skewed data."""
    for limit, value in TIGHT_LIMITS.items():
        configure(limit.key, value)


@pytest.fixture(params=["roomy", "tight"])
def any_scale(request):
    """Run a test with the default limits and again with ``TIGHT_LIMITS``."""
    if request.param == "tight":
        request.getfixturevalue("tight")
