import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="urbanflow-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("urbanflow-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def messages(spark, values, start_id=1):
    """A message table built from payload texts, one row per text."""
    import datetime as dt

    base = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
    rows = [(start_id + i, base + dt.timedelta(minutes=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_id bigint, publish_time timestamp, value string")
