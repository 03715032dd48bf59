import os
import tempfile

import duckdb
import pytest

from covewise.session import build_session

TABLES = [
    "change_events", "contract_headers", "person_objects", "plain_objects", "claims",
    "offline_objects", "sheet_rows", "offset_samples", "vocab_terms",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    conf = {}
    if not os.environ.get("SPARK_CHECKPOINT_DIR_SET"):
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="covewise-ckpt-", dir="/tmp")
    session = build_session("covewise-tests", master="local[*]", shuffle_partitions=8, conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def base_dir():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(base_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con
