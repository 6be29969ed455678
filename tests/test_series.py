"""Tests comparing decomposition and stationarity results with single-series reference implementations.

The stationarity references use exact rational arithmetic.
"""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate
from statistics import NormalDist

import numpy as np
import pytest

from rxlake import api
from tests.support import (
    assert_same_rows,
    get_month_start,
    rows_of,
    run_reference_query,
    write_tables,
)

NULL_STATIONARITY_RESULT = {
    "used_lags": None,
    "statistic": None,
    "p_value": None,
    "is_stationary": None,
}


def fit_least_squares(design_matrix, targets):
    """Fit OLS and return the first coefficient, its variance factor and the residual sum of squares.

    Return None if the regressors are collinear or the fit is perfect.
    """
    columns = list(zip(*design_matrix))
    moments = [sum(x * y for x, y in zip(column, targets)) for column in columns]
    augmented_matrix = [
        [sum(x * y for x, y in zip(left, right)) for right in columns]
        + [moments[i], Fraction(i == 0)]
        for i, left in enumerate(columns)
    ]
    for i in range(len(columns)):
        if augmented_matrix[i][i] == 0:
            return None
        pivot_row = [value / augmented_matrix[i][i] for value in augmented_matrix[i]]
        augmented_matrix = [
            [x - row[i] * y for x, y in zip(row, pivot_row)] for row in augmented_matrix
        ]
        augmented_matrix[i] = pivot_row
    rss = sum(y * y for y in targets) - sum(
        row[-2] * moment for row, moment in zip(augmented_matrix, moments)
    )
    return (augmented_matrix[0][-2], augmented_matrix[0][-1], rss) if rss else None


def plain_adf(values):
    n = len(values)
    diffs = [current - previous for previous, current in zip(values, values[1:])]
    max_lags = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)

    def fit_regression(lags, start):
        return fit_least_squares(
            [
                [values[t], Fraction(1), *diffs[t - lags : t]]
                for t in range(start, n - 1)
            ],
            diffs[start:],
        )

    fits = [fit_regression(lags, max_lags) for lags in range(max_lags + 1)]
    if n < 4 or None in fits:
        return NULL_STATIONARITY_RESULT
    sample_size = n - 1 - max_lags
    lags = min(
        range(max_lags + 1),
        key=lambda p: sample_size * math.log(fits[p][2] / sample_size) + 2 * p,
    )
    coefficient, variance_factor, rss = fit_regression(lags, lags)
    t = float(coefficient) / math.sqrt(variance_factor * rss / (n - 3 - 2 * lags))
    z = (
        2.1659 + 1.4412 * t + 0.038269 * t**2
        if t <= -1.61
        else 1.7339 + 0.93202 * t - 0.12745 * t**2 - 0.010368 * t**3
    )
    p_value = 0.0 if t < -18.83 else 1.0 if t > 2.74 else NormalDist().cdf(z)
    return {
        "used_lags": lags,
        "statistic": t,
        "p_value": p_value,
        "is_stationary": p_value < 0.05,
    }


def plain_kpss(values):
    n = len(values)
    residuals = [value - sum(values) / n for value in values]

    def autocovariance(lag):
        return sum(x * y for x, y in zip(residuals, residuals[lag:])) / n

    initial_lags = range(1, math.floor(n ** (2 / 9)) + 1)
    s0 = autocovariance(0) + 2 * sum(map(autocovariance, initial_lags))
    s1 = 2 * sum(j * autocovariance(j) for j in initial_lags)
    if n < 4 or s0 == 0:
        return NULL_STATIONARITY_RESULT
    lags = min(n - 1, math.floor(1.1447 * (n * (s1 / s0) ** 2) ** (1 / 3)))
    long_run_variance = autocovariance(0) + 2 * sum(
        (1 - Fraction(j, lags + 1)) * autocovariance(j) for j in range(1, lags + 1)
    )
    statistic = float(
        sum(s * s for s in accumulate(residuals)) / long_run_variance / n**2
    )
    p_value = float(
        np.interp(statistic, [0.347, 0.463, 0.574, 0.739], [0.10, 0.05, 0.025, 0.01])
    )
    return {
        "used_lags": lags,
        "statistic": statistic,
        "p_value": p_value,
        "is_stationary": p_value >= 0.05,
    }


def compute_reference_decomposition(values):
    y, n = np.array(values, float), len(values)
    if n < 24:
        return [(math.nan, math.nan, math.nan)] * n
    last_valid = n - 7
    indices = np.arange(n)
    trend = np.zeros(n)
    trend[6 : last_valid + 1] = np.convolve(
        y, [1 / 24] + [1 / 12] * 11 + [1 / 24], "valid"
    )
    head_slices = (slice(6, min(18, last_valid)), slice(0, 6))
    tail_slices = (slice(max(6, last_valid - 12), last_valid), slice(last_valid + 1, n))
    for fit_slice, extrapolation_slice in (head_slices, tail_slices):
        trend[extrapolation_slice] = np.polyval(
            np.polyfit(indices[fit_slice], trend[fit_slice], 1),
            indices[extrapolation_slice],
        )
    seasonal_means = np.array([(y - trend)[phase::12].mean() for phase in range(12)])
    seasonal = (seasonal_means - seasonal_means.mean())[indices % 12]
    return list(zip(trend, seasonal, y - trend - seasonal))


@pytest.fixture(scope="module")
def shapes_dir(tmp_path_factory):
    rng = random.Random(3)
    series_by_name = {
        "constant": [0.1] * 29,
        "line": [i / 10 for i in range(29)],
        "zigzag": [1, 5] * 14,
        "line with season": [100 + 2 * i + (i % 12 - 5.5) for i in range(36)],
        "balanced": [1, -1, 0, 0],
        "late jump": [3] * 20 + [9],
        "giant month": [rng.randrange(100) + 8.7e9 * (i == 25) for i in range(29)],
        "giant level": [1e9 + rng.randrange(100) / 1000 for _ in range(29)],
        "explosive": [2**i + rng.random() for i in range(12)],
        "gaps": [None if i % 5 == 2 else rng.gauss(0, 9) for i in range(30)],
        **{
            f"walk {length}": list(accumulate(rng.gauss(0, 9) for _ in range(length)))
            for length in (1, 3, 4, 5, 8, 23, 24, 25, 31, 60)
        },
    }
    epd_rows = [
        {
            "bnf_code": name,
            "year_month": f"{get_month_start(month_index):%Y%m}",
            "actual_cost": f"{value:.6f}",
        }
        for name, values in series_by_name.items()
        for month_index, value in enumerate(values)
        if value is not None
    ]
    return write_tables(
        tmp_path_factory.mktemp("shapes"),
        epd_lines=epd_rows,
        pca_lines=[],
        scmd_lines=[],
    )


@pytest.fixture(params=["shapes_dir", "awkward_dir"])
def series_dir(request):
    return request.getfixturevalue(request.param)


def group_by_series(rows, *keys):
    series = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["month_start"]):
        series[tuple(row[key] for key in keys)].append(row)
    return series


def assert_decomposition_matches(rows):
    costs = [row["cost"] for row in rows]
    actual = np.array(
        [(row["trend"], row["seasonal"], row["residual"]) for row in rows], float
    )
    np.testing.assert_allclose(
        actual,
        compute_reference_decomposition(costs),
        atol=1e-12 * float(max(map(abs, costs))),
        rtol=0,
    )


@pytest.mark.parametrize(
    ("job", "plain"), [(api.adf_test, plain_adf), (api.kpss_test, plain_kpss)]
)
def test_stationarity_matches_reference_for_every_series(spark, series_dir, job, plain):
    expected = []
    cost_rows = run_reference_query(series_dir, "monthly_cost_series")
    for (feed, code), rows in group_by_series(
        cost_rows, "feed", "product_code"
    ).items():
        values = [Fraction(row["cost"]) for row in rows if not row["is_filled"]]
        result = plain(values)
        status = "untestable" if result is NULL_STATIONARITY_RESULT else "ok"
        expected.append(
            {
                "feed": feed,
                "product_code": code,
                "month_count": len(values),
                "status": status,
                **result,
            }
        )
    assert_same_rows(rows_of(job(spark, series_dir)), expected, tolerance=1e-6)


def test_decomposition_matches_reference_for_every_series(spark, series_dir):
    result = rows_of(api.seasonal_decompose(spark, series_dir))
    assert len(result) == len(run_reference_query(series_dir, "monthly_cost_series"))
    for (_, code), rows in group_by_series(result, "feed", "product_code").items():
        assert {row["status"] for row in rows} == {
            "ok" if len(rows) >= 24 else "not_enough_data"
        }
        assert_decomposition_matches(rows)
        if code == "line with season":
            assert [row["residual"] for row in rows] == pytest.approx(
                [0] * 36, abs=1e-9
            )


def get_national_costs(data_dir):
    return {
        feed: {
            row["month_start"]: row["nic" if feed == "PCA" else "actual_cost"]
            for row in rows
        }
        for (feed,), rows in group_by_series(
            run_reference_query(data_dir, "monthly_totals"), "feed"
        ).items()
    }


def test_national_stationarity_skips_missing_months(spark, sample_dir):
    expected = []
    for feed, costs in get_national_costs(sample_dir).items():
        row = {"feed": feed, "month_count": len(costs)}
        for name, reference_fn in (("adf", plain_adf), ("kpss", plain_kpss)):
            _, *stats = reference_fn(
                [Fraction(cost) for cost in costs.values()]
            ).values()
            row |= dict(
                zip(
                    (f"{name}_statistic", f"{name}_p_value", f"{name}_stationary"),
                    stats,
                )
            )
        expected.append(row)
    assert_same_rows(
        rows_of(api.national_stationarity(spark, sample_dir)), expected, tolerance=1e-6
    )


def test_national_decomposition_forward_fills_missing_months(spark, sample_dir):
    observed_costs = get_national_costs(sample_dir)
    result = group_by_series(
        rows_of(api.national_decomposition(spark, sample_dir)), "feed"
    )
    filled_keys = [
        (row["feed"], row["month_start"])
        for rows in result.values()
        for row in rows
        if row["is_filled"]
    ]
    assert filled_keys == [("PCA", get_month_start(19))]
    for (feed,), rows in result.items():
        assert_decomposition_matches(rows)
        for lag2_row, lag1_row, row in zip(rows, rows[1:], rows[2:]):
            costs = [
                float(window_row["cost"]) for window_row in (lag2_row, lag1_row, row)
            ]
            assert row["cost"] == observed_costs[feed].get(
                row["month_start"], lag1_row["cost"]
            )
            assert row["first_difference"] == row["cost"] - lag1_row["cost"]
            assert (row["rolling_mean"], row["rolling_std"]) == pytest.approx(
                (np.mean(costs), np.std(costs, ddof=1))
            )
