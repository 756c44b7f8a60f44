import os

import pytest
from pyspark.sql import SparkSession

from patronage.sources.incremental import IncrementalTable
from tests.awkward_tables import SELECTIONS, generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("patronage-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Small datasets would otherwise be coalesced into one partition, hiding bugs that only occur with several.
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        # Results must not depend on the session time zone, so use one with a UTC offset and daylight saving time.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def retail_dir():
    """Path to the sample retail dataset: 15,000 customers and 30,000 purchases."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_retail_dir():
    """Path to a retail dataset one tenth the size of ``retail_dir``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        str(tmp_path_factory.mktemp("awkward")), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Path to a dataset in which every table except ``saved_selections`` is empty."""
    return write_tables(
        str(tmp_path_factory.mktemp("empty")), {"saved_selections": SELECTIONS}, files=1
    )


@pytest.fixture
def eager_compaction(monkeypatch):
    """Make incremental tables compact before their third batch, so that short tests exercise compaction."""
    monkeypatch.setattr(IncrementalTable, "compact_after", 1)


@pytest.fixture
def data_dir(request):
    """Path to the dataset selected by indirect parametrization: retail, small_retail, awkward or empty."""
    return request.getfixturevalue(f"{request.param}_dir")
