"""Quartiles, fences, outliers and histograms against plain Python."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripkit.operators import profiling as P

values = st.lists(
    st.one_of(st.none(), st.sampled_from([0.0, 1.0, 1.0, 2.5, 7.0]), st.floats(-100, 100, allow_nan=False)),
    min_size=1,
    max_size=120,
)


def python_fences(xs):
    s = sorted(x for x in xs if x is not None)
    n = len(s)
    if n == 0:
        return None
    q1, q3 = s[math.ceil(0.25 * n) - 1], s[math.ceil(0.75 * n) - 1]
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    return q1, q3, lo, hi, sum(1 for x in s if x < lo or x > hi)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_iqr_matches_python(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "trip_id long, x double")
    got = P.iqr_outlier_summary(df, ["x"]).collect()
    expected = python_fences(xs)
    if expected is None:
        assert got == [] or got[0].q1 is None
        return
    r = got[0]
    assert (r.q1, r.q3) == expected[:2]
    assert math.isclose(r.lower_fence, expected[2], abs_tol=1e-9)
    assert math.isclose(r.upper_fence, expected[3], abs_tol=1e-9)
    assert r.outlier_count == expected[4]
    rows = P.iqr_outlier_rows(df, ["x"], n=5).collect()
    want = sorted(i for i, x in enumerate(xs) if x is not None and (x < r.lower_fence or x > r.upper_fence))[:5]
    assert sorted(r.trip_id for r in rows) == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values, st.integers(min_value=1, max_value=12))
def test_histogram_matches_python(spark, xs, bins):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = {r.bin: r["count"] for r in P.histogram(df, ["x"], bins).collect()}
    present = [x for x in xs if x is not None]
    if not present:
        assert got == {}
        return
    lo, hi = min(present), max(present)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    counts = [0] * bins
    for x in present:
        counts[min(math.floor((x - lo) / w), bins - 1)] += 1
    assert got == dict(enumerate(counts))
