import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("payline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def duckdb_rows(base_dir: str, sql: str):
    """Run reference SQL with every table of ``base_dir`` registered as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(base_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base_dir, f)}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same_rows(df, sql_cols, sql_rows):
    assert [c.lower() for c in df.columns] == [c.lower() for c in sql_cols]
    ours = Counter(repr(tuple(_norm(x) for x in r)) for r in df.collect())
    theirs = Counter(repr(tuple(_norm(x) for x in r)) for r in sql_rows)
    assert ours == theirs, (list((ours - theirs).elements())[:3], list((theirs - ours).elements())[:3])
