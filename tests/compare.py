"""Multiset comparison of a Spark result with expected rows; floats match within a relative tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("feedback_messages", "verification_attempts", "support_cases", "money_movements")


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}") + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _close(a: tuple, b: tuple, rel: float) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-12):
                return False
        elif x != y:
            return False
    return True


def _unmatched(left: list[tuple], right: list[tuple], rel: float) -> tuple[list[tuple], list[tuple]]:
    """Rows of each side without a partner on the other; floats pair up within ``rel``."""
    buckets: dict[tuple, list[tuple]] = {}
    for r in right:
        buckets.setdefault(tuple(None if isinstance(v, float) else v for v in r), []).append(r)
    only_left = []
    for r in left:
        bucket = buckets.get(tuple(None if isinstance(v, float) else v for v in r), [])
        for i, cand in enumerate(bucket):
            if _close(r, cand, rel):
                bucket.pop(i)
                break
        else:
            only_left.append(r)
    return only_left, [r for bucket in buckets.values() for r in bucket]


def diff(spark_rows, ref_rows, digits: int = 9) -> str:
    rel = 10.0 ** (1 - digits)
    a = [tuple(_norm(v, 17) for v in r) for r in spark_rows]
    b = [tuple(_norm(v, 17) for v in r) for r in ref_rows]
    only_a, only_b = _unmatched(a, b, rel)
    if not only_a and not only_b:
        return ""
    return f"spark-only {len(only_a)}: {only_a[:5]}\nexpected-only {len(only_b)}: {only_b[:5]}"
