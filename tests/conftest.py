import os
import tempfile

import duckdb
import pytest

from apptrail.session import build_session

TABLES = ["developer_list", "page_snapshots", "changelog_entries", "info_tiles", "star_rows",
          "series_payloads", "rating_loads"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="apptrail-test-ckpt-")
    s = build_session("local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": ckpt})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def same_rows(df, con, sql):
    a = sorted((norm(tuple(r)) for r in df.collect()), key=repr)
    b = sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)
    return a, b
