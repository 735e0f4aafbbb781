"""Compare a Spark result with a DuckDB statement as multisets of rows, floats within tolerance."""

import datetime
import math

REL = 1e-6
ABS = 1e-7


def _flat(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(_flat(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_flat(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    """Exact fields first, then floats rounded, so that near-equal floats on either
    side of a rounding boundary do not reorder rows."""

    def exact(v):
        if isinstance(v, float):
            return ("f",)
        if isinstance(v, tuple):
            return ("t", tuple(exact(x) for x in v))
        return ("v", repr(v))

    def approx(v):
        if isinstance(v, float):
            return ("nan" if math.isnan(v) else round(v, 3),)
        if isinstance(v, tuple):
            return tuple(approx(x) for x in v)
        return ()

    return (tuple(exact(v) for v in row), tuple(approx(v) for v in row))


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL, abs_tol=ABS)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return sorted((_flat(tuple(r)) for r in df.collect()), key=_sort_key)


def duck_rows(con, sql):
    return sorted((_flat(tuple(r)) for r in con.execute(sql).fetchall()), key=_sort_key)


def assert_rows_equal(got, want):
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_same(df, con, sql):
    assert_rows_equal(spark_rows(df), duck_rows(con, sql))
