import datetime as dt
import decimal
import math
import os
import sys
import tempfile
import time

import duckdb
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["packet_headers", "connection_lines", "flow_lines", "prediction_lines", "scored_rows", "metric_docs"]


@pytest.fixture(scope="session")
def spark():
    from flowlens.session import build_session
    scratch = tempfile.mkdtemp(prefix="flowlens-tests-")
    s = build_session("local[4]", "flowlens-tests", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck(small_dir):
    return connect(small_dir)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="flowlens-test-")


def connect(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(it):
    return sorted((tuple(norm(x) for x in r) for r in it), key=repr)


def assert_same(df, con, sql):
    a, b = rows(df.collect()), rows(con.execute(sql).fetchall())
    assert a == b, ([x for x in a if x not in b][:3], [x for x in b if x not in a][:3], len(a), len(b))
