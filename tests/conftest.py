import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (SparkSession.builder.master("local[4]").appName("tarmac-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", str(checkpoints))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd copy beside them)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir(tmp_path):
    return str(tmp_path)


def lines_df(spark, rows, with_time=True):
    """Landing rows (file, line_no, line[, received_at]) from Python tuples."""
    if with_time:
        return spark.createDataFrame(rows, "file string, line_no bigint, line string, received_at timestamp_ntz")
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as printed by `DataFrame.explain`."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
