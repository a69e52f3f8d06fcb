import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.untidy_data import write_dirty_dataset
from tillguard import settings
from tillguard.session import build_session
from tillguard.storage import scratch

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "tillguard tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def own_scratch(
    spark: SparkSession,
    configure: Callable[[str, object], None],
    monkeypatch: pytest.MonkeyPatch,
    tmp_path: Path,
) -> Iterator[Path]:
    """Yield a fresh scratch directory for one test's intermediate results."""
    original_checkpoint_dir = scratch.get_checkpoint_folder(spark)
    # Use a test-only config key, since Spark's own setting cannot be changed in a running session.
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "spark.tillguard.testScratch")
    configure(scratch.CHECKPOINT_DIR, tmp_path / "scratch")
    yield tmp_path / "scratch"
    spark.sparkContext.setCheckpointDir(original_checkpoint_dir)


@pytest.fixture
def as_if_huge(configure: Callable[[str, object], None]) -> None:
    """Force large-table code paths on small data: split hot keys and disable broadcasts."""
    configure(settings.MIN_HOT_KEY_ROWS, 8)
    configure(settings.MAX_BROADCAST_BYTES, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 97)


@pytest.fixture(params=["small", "as_if_huge"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def untidy_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_dataset(tmp_path_factory.mktemp("untidy"))
