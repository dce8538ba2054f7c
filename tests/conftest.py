import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from matchlake import session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    builder = SparkSession.builder.master("local[4]") \
        .config("spark.ui.enabled", "false") \
        .config("spark.sql.shuffle.partitions", "8") \
        .config("spark.checkpoint.dir", scratch + "/checkpoints") \
        .config("spark.matchlake.root", scratch + "/lake")
    s = session.configure(builder).getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-test-", dir="/tmp")
