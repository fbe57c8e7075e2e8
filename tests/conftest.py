import os
from pathlib import Path

import pytest

from candlemill.operators.long_series import RANGE_ROWS_SETTING
from candlemill.session import build_session
from tests.support import override_spark_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # Checksum files and verbose query plans add significant overhead to thousands of tiny jobs.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def short_ranges(spark):
    """Lower the range size so that any series of more than a few rows is split into ranges."""
    with override_spark_conf(spark, RANGE_ROWS_SETTING, "7"):
        yield
