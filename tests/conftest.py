import os
from pathlib import Path

import pytest

from rosterlake.session import get_session
from rosterlake.sources.league import read_league
from tests.leagues import dirty_league, sample_league
from tests.support import CLUSTER_LIKE_CONF, override_spark_conf, write_league


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    # JVM warm-up dominates small jobs, so use only the faster-compiling C1 JIT.
    java_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={temp_dir}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def like_a_cluster(spark):
    with override_spark_conf(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory):
    return write_league(tmp_path_factory.mktemp("sample"), sample_league())


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return read_league(spark, sample_dir)


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory):
    return write_league(tmp_path_factory.mktemp("dirty"), dirty_league())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_league(tmp_path_factory.mktemp("empty"), {})
