"""Comparison of a Spark result with reference SQL run by DuckDB over the
same Parquet tables (each registered as a view under its table name)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["feed_messages", "batting_card", "bowling_card", "window_batting_store",
          "window_bowling_store", "career_batting_store", "career_bowling_store", "scout_picks"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def _split(row: tuple) -> tuple[tuple, tuple]:
    """(exact part, float part) of a normalized row."""
    exact = tuple(("f",) if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if math.isnan(x) and math.isnan(y):
            continue
        if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
            return False
    return True


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, sql: str, folder: str, ordered_by: list[str] | None = None) -> list[str]:
    """Differences between the Spark DataFrame and the SQL result (empty when
    they hold the same rows, columns in the same order)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, folder)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark {s_cols} vs sql {d_cols}")
        return problems
    a, b = normalized(s_rows), normalized(d_rows)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    groups_a: dict = {}
    groups_b: dict = {}
    for rows, groups in ((a, groups_a), (b, groups_b)):
        for r in rows:
            exact, floats = _split(r)
            groups.setdefault(exact, []).append(floats)
    only_a, only_b = [], []
    for exact in set(groups_a) | set(groups_b):
        fa = sorted(groups_a.get(exact, []), key=_sort_key)
        fb = sorted(groups_b.get(exact, []), key=_sort_key)
        unmatched_b = list(fb)
        for floats in fa:
            hit = next((i for i, other in enumerate(unmatched_b) if _close(floats, other)), None)
            if hit is None:
                only_a.append((exact, floats))
            else:
                unmatched_b.pop(hit)
        only_b.extend((exact, floats) for floats in unmatched_b)
    if only_a or only_b:
        problems.append(f"{len(only_a)} rows only in spark, e.g. {only_a[:3]}; "
                        f"{len(only_b)} rows only in sql, e.g. {only_b[:3]}")
    return problems
