import math
import os

import pytest

from tidemark.session import build_session

PROJECT_TABLES = ["assets", "price_bars", "headlines", "sentiment_lexicon", "run_metrics",
                  "loss_history"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tidemark-tests", shuffle_partitions=4)
    yield session
    session.stop()


def duckdb_rows(sql: str, root: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows, places=6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, sql, root, places=6, rel=1e-6):
    got = [tuple(r) for r in spark_df.collect()]
    want = duckdb_rows(sql, root)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    g, w = normalized(got, places), normalized(want, places)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -places * 2), (a, b)
            else:
                assert x == y, (a, b)
