"""Compare a Spark result with a DuckDB result of reference SQL."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["posting_feed_a", "posting_feed_b", "ordinal_codes"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def assert_frames_match(spark_df, duck_pdf: pd.DataFrame, keys, rel=1e-9, abs_=1e-6):
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_pdf.columns), (list(got.columns), list(duck_pdf.columns))
    assert len(got) == len(duck_pdf), (len(got), len(duck_pdf))
    rows_g = sorted((tuple(_norm(x) for x in r) for r in got.itertuples(index=False)),
                    key=lambda r: tuple((v is None, str(v)) for v in (r[got.columns.get_loc(k)] for k in keys)))
    rows_d = sorted((tuple(_norm(x) for x in r) for r in duck_pdf.itertuples(index=False)),
                    key=lambda r: tuple((v is None, str(v)) for v in (r[duck_pdf.columns.get_loc(k)] for k in keys)))
    for rg, rd in zip(rows_g, rows_d):
        for col, a, b in zip(got.columns, rg, rd):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (col, rg, rd)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_), (col, a, b, rg, rd)
            else:
                if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, str):
                    assert a == b, (col, a, b)
                else:
                    assert a == b or str(a) == str(b), (col, a, b, rg, rd)
