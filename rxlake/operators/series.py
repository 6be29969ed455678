"""Feature engineering, seasonal decomposition and stationarity tests for monthly time series in long format.

The input has key columns, `month_start` and a decimal value. A series has at most 1,200 months, and all window
functions over it share a single shuffle. Sums and differences stay decimal to avoid floating-point error around zero.

The augmented Dickey-Fuller (ADF) and KPSS tests operate on one row per series. Each result is a struct of
`used_lags`, `statistic`, `p_value` and `is_stationary`, all null for a series that cannot be tested.
"""

import math
import sys
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    avg,
    cbrt,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    greatest,
    lead,
    least,
    lit,
    month,
    pandas_udf,
    posexplode,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from rxlake.functions.months import month_sequence
from rxlake.functions.numbers import safe_divide

LAGS = (1, 2, 3, 6, 12)
ROLLING_WINDOWS = (3, 6, 12)
HISTORY_MONTHS = max(LAGS)

MIN_SEASONAL_MONTHS = 24

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIGNIFICANCE = 0.05
MIN_MONTHS = 4

# MacKinnon (1994) p-value approximation for a regression with a constant: the normal CDF of a polynomial in the
# statistic. Below are the coefficients (lowest power first), the cutoff between polynomials, and their valid range.
ADF_SMALL_P = (2.1659, 1.4412, 0.038269)
ADF_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)
ADF_SWITCH = -1.61
ADF_RANGE = (-18.83, 2.74)

# Kwiatkowski, Phillips, Schmidt and Shin (1992), level stationarity: critical values and their p-values.
KPSS_TABLE = ((0.347, 0.10), (0.463, 0.05), (0.574, 0.025), (0.739, 0.01))

# Relative tolerance below which a floating-point value is treated as zero.
_EPSILON = 1e-12


@dataclass(frozen=True)
class SeriesSpec:
    """The key columns that identify a series, and its value column."""

    keys: tuple[str, ...]
    value: str = "cost"

    def ago(self, months: int) -> Column:
        """Return the `with_history` column for the value lagged by `months`."""
        return col(f"{self.value}_{months}_ago" if months else self.value)

    def latest(self, months: int) -> list[Column]:
        """Return the `with_history` columns for the last `months` values, starting with the current month."""
        return [self.ago(lag) for lag in range(months)]


def forward_fill_months(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Forward-fill missing months within each series, flagging the added rows with `is_filled`."""
    ordered_window = Window.partitionBy(*series.keys).orderBy("month_start")
    fill_end = add_months(lead("month_start").over(ordered_window), -1)
    return (
        df.withColumn("until", coalesce(fill_end, "month_start"))
        .select(
            *series.keys,
            series.value,
            posexplode(month_sequence("month_start", "until")),
        )
        .select(
            *series.keys,
            col("col").alias("month_start"),
            series.value,
            (col("pos") > 0).alias("is_filled"),
        )
    )


def with_history(
    df: DataFrame, series: SeriesSpec, months: int = HISTORY_MONTHS
) -> DataFrame:
    """Add each row's zero-based `position` in its series and value columns for lags 1 through `months`."""
    ordered_window = Window.partitionBy(*series.keys).orderBy("month_start")
    lag_cols = {
        f"{series.value}_{lag}_ago": F.lag(series.value, lag).over(ordered_window)
        for lag in range(1, months + 1)
    }
    return df.withColumns(
        {"position": row_number().over(ordered_window) - 1, **lag_cols}
    )


def with_features(
    df: DataFrame,
    series: SeriesSpec,
    features: Mapping[str, Column],
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Add features defined as expressions over the `with_history` columns, which cannot leak future months."""
    feature_cols = [expr.alias(name) for name, expr in features.items()]
    return with_history(df, series, months).select(*df.columns, *feature_cols)


def rolling_statistics(series: SeriesSpec, window_size: int = 3) -> dict[str, Column]:
    """Return expressions for the rolling mean, rolling sample standard deviation and first difference.

    The rolling statistics are null until `window_size` months are available.
    """
    values = series.latest(window_size)
    offsets = [(lagged - values[0]).cast("double") for lagged in values[1:]]
    sum_squares = sum(F.pow(offset, 2) for offset in offsets)
    return {
        "rolling_mean": sum(values).cast("double") / window_size,
        "rolling_std": sqrt(
            (sum_squares - F.pow(sum(offsets), 2) / window_size) / (window_size - 1)
        ),
        "first_difference": series.ago(0) - series.ago(1),
    }


def lag_feature_exprs(series: SeriesSpec) -> dict[str, Column]:
    """Return expressions for the lagged values and the absolute and relative change from each."""
    lagged = {lag: series.ago(lag) for lag in LAGS}
    diffs = {lag: series.ago(0) - lagged[lag] for lag in LAGS}
    return {
        **{f"value_lag_{lag}": lagged[lag] for lag in LAGS},
        **{f"value_diff_lag_{lag}": diffs[lag] for lag in LAGS},
        **{
            f"value_pct_change_lag_{lag}": safe_divide(diffs[lag], lagged[lag])
            for lag in LAGS
        },
    }


def rolling_feature_exprs(series: SeriesSpec) -> dict[str, Column]:
    """Return expressions for the three-month mean, max and quartiles, and ratios to rolling minimums and means."""
    values = series.latest(max(ROLLING_WINDOWS))
    sums = {size: sum(values[:size]) for size in ROLLING_WINDOWS}
    mins = {
        size: when(col("position") >= size - 1, least(*values[:size]))
        for size in ROLLING_WINDOWS
    }
    max_3 = when(col("position") >= 2, greatest(*values[:3]))
    return {
        "value_mean_3": sums[3].cast("double") / 3,
        "value_max_3": max_3.cast("double"),
        "value_median_3": (sums[3] - mins[3] - max_3).cast("double"),
        "value_q25_3": (sums[3] - max_3).cast("double") / 2,
        "value_q75_3": (sums[3] - mins[3]).cast("double") / 2,
        **{
            f"value_vs_min_{size}": safe_divide(values[0], mins[size])
            for size in ROLLING_WINDOWS
        },
        **{
            f"value_vs_mean_{size}": safe_divide(size * values[0], sums[size])
            for size in ROLLING_WINDOWS
        },
    }


def trend_feature_exprs(series: SeriesSpec) -> dict[str, Column]:
    """Return expressions for the six-month OLS slope, three- and six-month growth ratios, and second difference."""
    lags = series.latest(7)
    return {
        "trend_slope_6": (
            5 * (lags[0] - lags[5]) + 3 * (lags[1] - lags[4]) + lags[2] - lags[3]
        ).cast("double")
        / 35,
        "momentum_3": safe_divide(lags[0], lags[3]),
        "momentum_6": safe_divide(lags[0], lags[6]),
        "acceleration": lags[0] - 2 * lags[1] + lags[2],
    }


def calendar_feature_exprs() -> dict[str, Column]:
    """Return expressions for the numeric, categorical and cyclical (cosine) encodings of the quarter."""
    quarter = F.quarter("month_start")
    return {
        "quarter": quarter,
        "quarter_cat": concat(lit("Q"), quarter.cast("string")),
        "quarter_cos": element_at(lit([0.0, -1.0, 0.0, 1.0]), quarter),
    }


def decompose(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Decompose gap-free series into additive `trend`, `seasonal` and `residual` columns, and add a `status`.

    The trend is a centred twelve-month moving average, linearly extrapolated over the first and last six months.
    The seasonal component is the mean detrended value for each calendar month, centred on zero.
    A series shorter than two years has the status `not_enough_data` and null components.
    """
    series_window = Window.partitionBy(*series.keys)
    ordered_window = series_window.orderBy("month_start")
    calendar_month_window = Window.partitionBy(*series.keys, month("month_start"))
    value = col(series.value)
    position = col("position")
    last_centred = col("last_centred")

    def centred_sum(half_width: int) -> Column:
        return F.sum(value.cast("double")).over(
            ordered_window.rowsBetween(-half_width, half_width)
        )

    def extrapolate_trend(start: Column | int, end: Column) -> Column:
        y = when((position >= start) & (position < end), col("centred"))
        return (
            regr_intercept(y, position).over(series_window)
            + regr_slope(y, position).over(series_window) * position
        )

    smoothed_df = df.withColumns(
        {
            "position": row_number().over(ordered_window) - 1,
            "centred": (centred_sum(6) + centred_sum(5)) / 24,
            "last_centred": count("*").over(series_window) - 7,
            "long_enough": count("*").over(series_window) >= MIN_SEASONAL_MONTHS,
        }
    )
    trend = (
        when(position < 6, extrapolate_trend(6, least(lit(18), last_centred)))
        .when(
            position > last_centred,
            extrapolate_trend(greatest(lit(6), last_centred - 12), last_centred),
        )
        .otherwise(col("centred"))
    )
    return (
        smoothed_df.withColumn("trend", when(col("long_enough"), trend))
        .withColumn("effect", avg(value - col("trend")).over(calendar_month_window))
        .withColumn(
            "seasonal",
            col("effect") - avg(when(position < 12, col("effect"))).over(series_window),
        )
        .select(
            *df.columns,
            when(col("long_enough"), "ok").otherwise("not_enough_data").alias("status"),
            "trend",
            "seasonal",
            (value - col("trend") - col("seasonal")).alias("residual"),
        )
    )


def collect_series(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Collect each series into one row with `month_count`, chronological `levels` and first differences (`steps`).

    Missing months are skipped. Both tests are shift- and scale-invariant, so levels are stored as offsets from the
    first value, in millionths. This makes them whole numbers and avoids precision loss in the cast to double.
    """
    ordered_values = sort_array(collect_list(struct("month_start", series.value)))[
        series.value
    ]
    values = col("values")
    next_values = F.slice(values, 2, F.size(values))
    return (
        df.groupBy(*series.keys)
        .agg(ordered_values.alias("values"))
        .select(
            *series.keys,
            F.size(values).alias("month_count"),
            transform(
                values, lambda value: ((value - values[0]) * 1_000_000).cast("double")
            ).alias("levels"),
            transform(
                next_values,
                lambda value, i: ((value - values[i]) * 1_000_000).cast("double"),
            ).alias("steps"),
        )
    )


def with_adf(collected_df: DataFrame) -> DataFrame:
    """Add the ADF unit root test result as `adf`. A low p-value indicates stationarity.

    The lag order is selected by AIC. A series is untestable if a regression is collinear or fits perfectly.
    """
    adf_udf = pandas_udf(_adf_batch, "used_lags int, statistic double, p_value double")
    adf_result = col("adf").withField(
        "is_stationary", col("adf.p_value") < SIGNIFICANCE
    )
    return collected_df.withColumn("adf", adf_udf("levels", "steps")).withColumn(
        "adf", adf_result
    )


def _adf_batch(levels: pd.Series, steps: pd.Series) -> pd.DataFrame:
    """Run the ADF test on a batch of series, vectorised across series of equal length."""
    result = np.full((len(levels), 3), np.nan)
    lengths = levels.map(len).to_numpy()
    for length in np.unique(lengths[lengths >= MIN_MONTHS]):
        indices = np.flatnonzero(lengths == length)
        for chunk in np.array_split(
            indices, math.ceil(len(indices) * length / 100_000)
        ):
            with np.errstate(all="ignore"):
                result[chunk, :2] = _adf_statistics(
                    np.stack(levels.iloc[chunk]), np.stack(steps.iloc[chunk])
                )
    result[:, 2] = [_adf_p_value(statistic) for statistic in result[:, 1]]
    return pd.DataFrame(result, columns=["used_lags", "statistic", "p_value"]).astype(
        {"used_lags": "Int32"}
    )


def _adf_statistics(levels: np.ndarray, steps: np.ndarray) -> np.ndarray:
    num_series, length = levels.shape
    max_lags = min(math.ceil(12 * (length / 100) ** 0.25), length // 2 - 2)
    constant, level, *lagged_diffs, target = _adf_columns(levels, steps, max_lags)
    # The candidate regressions are nested, so one QR factorisation gives the residual sum of squares for each.
    r_factor, is_testable = _triangular_factor([constant, level, *lagged_diffs, target])
    rss = np.cumsum(r_factor[:, ::-1, -1] ** 2, axis=1)[:, ::-1][:, 2:]
    best_lags = np.argmin(
        target.shape[1] * np.log(rss) + 2 * np.arange(max_lags + 1), axis=1
    )

    result = np.full((num_series, 2), np.nan)
    for lags in np.unique(best_lags[is_testable]):
        mask = is_testable & (best_lags == lags)
        constant, level, *lagged_diffs, target = _adf_columns(
            levels[mask], steps[mask], lags
        )
        # With the level as the last regressor, its t-statistic follows from the last two rows of R.
        r_factor, _ = _triangular_factor([constant, *lagged_diffs, level, target])
        residual_std = r_factor[:, -1, -1] / math.sqrt(target.shape[1] - lags - 2)
        result[mask, 0] = lags
        result[mask, 1] = r_factor[:, -2, -1] / residual_std
    return result


def _adf_columns(levels: np.ndarray, steps: np.ndarray, lags: int) -> list[np.ndarray]:
    """Return the regression columns: constant, lagged level, `lags` lagged differences, then the target difference."""
    lagged_diffs = [steps[:, lags - lag : -lag] for lag in range(1, lags + 1)]
    return [
        np.ones_like(steps[:, lags:]),
        levels[:, lags:-1],
        *lagged_diffs,
        steps[:, lags:],
    ]


def _triangular_factor(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return R from each matrix's QR factorisation, and whether the matrix has full column rank.

    Uses extended-precision Gram-Schmidt instead of LAPACK because one outlier month can make a matrix nearly singular.
    """
    residuals = np.stack(columns, axis=1).astype(np.longdouble)
    norms = np.linalg.norm(residuals, axis=2)
    r_factor = np.zeros((len(residuals), len(columns), len(columns)), np.longdouble)
    for i in range(len(columns)):
        unit_vector = residuals[:, [i]] / np.linalg.norm(
            residuals[:, [i]], axis=2, keepdims=True
        )
        r_factor[:, i, i:] = (residuals[:, i:] * unit_vector).sum(axis=2)
        residuals[:, i:] -= r_factor[:, i, i:, None] * unit_vector
    return r_factor, (np.diagonal(r_factor, axis1=1, axis2=2) > _EPSILON * norms).all(
        axis=1
    )


def _adf_p_value(statistic: float) -> float:
    if statistic < ADF_RANGE[0] or statistic > ADF_RANGE[1]:
        return float(statistic > 0)
    coefficients = ADF_SMALL_P if statistic <= ADF_SWITCH else ADF_LARGE_P
    return (
        math.erfc(
            -sum(coef * statistic**power for power, coef in enumerate(coefficients))
            / math.sqrt(2)
        )
        / 2
    )


def with_kpss(collected_df: DataFrame) -> DataFrame:
    """Add the KPSS level stationarity test result as `kpss`. A low p-value indicates non-stationarity."""
    n = col("month_count")
    residuals = col("residuals")
    covariances = col("covariances")
    used_lags = col("used_lags")
    statistic = col("statistic")

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def autocovariance(lag: Column) -> Column:
        return (
            array_sum(
                transform(F.slice(residuals, lag + 1, n), lambda x, i: x * residuals[i])
            )
            / n
        )

    def accumulate_residual(acc: Column, residual: Column) -> Column:
        partial_sum = acc["running"] + residual
        return struct(
            partial_sum.alias("running"),
            (acc["squares"] + F.pow(partial_sum, 2)).alias("squares"),
        )

    # Automatic lag selection follows Hobijn, Franses and Ooms (1998).
    pilot_lags = (F.pow(n, 2 / 9) + 1e-9).cast("int")
    selected_lags = least(
        n - 1, 1.1447 * cbrt(n * F.pow(col("s1") / col("s0"), 2))
    ).cast("int")
    is_testable = (n >= MIN_MONTHS) & (F.abs("s0") > _EPSILON * covariances[0])

    weighted_covariances = transform(
        sequence(lit(0), used_lags),
        lambda lag: autocovariance(lag) * (1 - lag / (used_lags + 1)),
    )
    long_run_variance = 2 * array_sum(weighted_covariances) - covariances[0]
    initial_acc = struct(lit(0.0).alias("running"), lit(0.0).alias("squares"))
    partial_sum_squares = aggregate(residuals, initial_acc, accumulate_residual)[
        "squares"
    ]

    (min_critical, max_p_value), (_, min_p_value) = KPSS_TABLE[0], KPSS_TABLE[-1]
    p_value = when(statistic < min_critical, max_p_value)
    for (low, p_low), (high, p_high) in pairwise(KPSS_TABLE):
        p_value = p_value.when(
            statistic < high,
            p_low + (statistic - low) * ((p_high - p_low) / (high - low)),
        )
    p_value = p_value.when(statistic.isNotNull(), min_p_value)
    is_stationary = (col("p_value") >= SIGNIFICANCE).alias("is_stationary")

    return (
        collected_df.withColumn("mean", array_sum(col("levels")) / n)
        .withColumn("residuals", transform("levels", lambda level: level - col("mean")))
        .withColumn(
            "covariances", transform(sequence(lit(0), pilot_lags), autocovariance)
        )
        .withColumn("s0", 2 * array_sum(covariances) - covariances[0])
        .withColumn(
            "s1",
            2
            * array_sum(
                transform(covariances, lambda covariance, lag: lag * covariance)
            ),
        )
        .withColumn("used_lags", when(is_testable, selected_lags))
        .withColumn(
            "statistic", try_divide(partial_sum_squares, long_run_variance * n * n)
        )
        .withColumn("p_value", p_value)
        .select(
            *collected_df.columns,
            struct("used_lags", "statistic", "p_value", is_stationary).alias("kpss"),
        )
    )
