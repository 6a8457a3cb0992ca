"""Peak finders against small series and against a plain-Python statement."""

import random

import pytest

from regionlens.operators.peaks import first_local_peak, first_major_peak

MAJOR = [  # (y, expected (x, y) or None); k=2, 10% drop, 5% floor
    ([0, 1, 10, 4, 2, 1], (2, 10)),
    ([4, 0, 0, 100, 10, 10], (3, 100)),
    ([6, 4, 7, 0, 100], (1, 4)),
    ([10, 9, 9], None),
    ([1, 2, 3, 4, 5], None),
    ([0, 0, 0, 0], None),
    ([9, 1], None),
]
LOCAL = [  # k=2, minimum difference 3
    ([9, 1, 1, 1], (0, 9)),
    ([1, 5, 2, 2, 1], (1, 5)),
    ([1, 2, 3, 9], (3, 9)),
    ([1, 5, 5, 1, 1], None),
    ([1, 2, 9, 1], None),
]


def _frame(spark, series):
    rows = [(s, x, float(y)) for s, ys in enumerate(series) for x, y in enumerate(ys)]
    return spark.createDataFrame(rows, "s int, x int, y double")


def _peaks(df):
    return {r.s: ((r.peak_x, r.peak_value) if r.found else None, (r.first_x, r.first_value))
            for r in df.collect()}


def test_first_major_peak_cases(spark):
    got = _peaks(first_major_peak(_frame(spark, [y for y, _ in MAJOR]), ["s"], ["x"], "y", "x", 2, 10, 5))
    for s, (ys, expected) in enumerate(MAJOR):
        assert got[s][0] == expected, ys
        assert got[s][1] == (0, ys[0])


def test_first_local_peak_cases(spark):
    got = _peaks(first_local_peak(_frame(spark, [y for y, _ in LOCAL]), ["s"], ["x"], "y", "x", 2, 3))
    for s, (ys, expected) in enumerate(LOCAL):
        assert got[s][0] == expected, ys


def major_plain(y, k, pd, mp):
    floor = mp * 0.01 * max(y)
    start = next((i for i, v in enumerate(y) if v > floor), None)
    if start is None:
        return None
    for i in range(start, len(y) - k):
        mean = sum(y[i + 1:i + k + 1]) / k
        if y[i] - mean > pd * 0.01 * y[i]:
            return i
    return None


def local_plain(y, k, d):
    n = len(y)
    for i in range(n):
        if n < 2:
            return None
        if i == 0:
            ok = y[0] > y[1] and i + k <= n - 1 and y[0] - sum(y[1:k + 1]) / k >= d
        elif i == n - 1:
            ok = y[i] > y[i - 1] and i - k >= 0 and y[i] - sum(y[i - k:i]) / k >= d
        else:
            ok = y[i] > y[i - 1] and y[i] > y[i + 1] and i + k <= n - 1 and \
                y[i] - sum(y[i + 1:i + k + 1]) / k >= d
        if ok:
            return i
    return None


@pytest.mark.parametrize("k", [2, 7])
def test_peaks_match_plain_statement_on_random_series(spark, k):
    rng = random.Random(k)
    series = [[rng.randint(0, 40) for _ in range(rng.randint(1, 30))] for _ in range(300)]
    major = _peaks(first_major_peak(_frame(spark, series), ["s"], ["x"], "y", "x", k, 10, 5))
    local = _peaks(first_local_peak(_frame(spark, series), ["s"], ["x"], "y", "x", k, 5))
    for s, ys in enumerate(series):
        i = major_plain(ys, k, 10, 5)
        assert major[s][0] == (None if i is None else (i, ys[i])), ys
        j = local_plain(ys, k, 5)
        assert local[s][0] == (None if j is None else (j, ys[j])), ys


def test_results_do_not_depend_on_partitioning(spark):
    rng = random.Random(1)
    series = [[rng.randint(0, 40) for _ in range(25)] for _ in range(50)]
    df = _frame(spark, series)
    one = _peaks(first_major_peak(df.repartition(1), ["s"], ["x"], "y", "x", 3, 10, 5))
    many = _peaks(first_major_peak(df.repartition(7, "x"), ["s"], ["x"], "y", "x", 3, 10, 5))
    assert one == many
