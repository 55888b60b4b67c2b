import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyplate.session import configured
from tallyplate.sources import files
from tests import samples
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # The sample data spans a DST transition in this time zone, which must not affect results.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def large_facts(configure):
    """Disable automatic broadcast joins to simulate fact tables too large to broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"), **samples.WORKED_EXAMPLE_TABLES
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def power_cut(monkeypatch):
    """Inject a failure into an upcoming commit, just before or after its marker is published."""
    original_publish = files.publish

    def inject_failure(after_commit, spared=0):
        countdown = iter(range(spared, -1, -1))

        def fail_once(spark, path, text=""):
            if "/commits/" not in path or next(countdown):
                return original_publish(spark, path, text)
            monkeypatch.setattr(files, "publish", original_publish)
            if after_commit:
                original_publish(spark, path, text)
            raise OSError("power cut")

        monkeypatch.setattr(files, "publish", fail_once)

    return inject_failure
