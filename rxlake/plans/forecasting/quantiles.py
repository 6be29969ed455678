"""Lower, median and upper quantile forecasts of next month's cost, using gradient boosting with pinball loss.

Hospital records contain returns and 100x data entry errors, which would distort a rolling mean for a year. Each series
is therefore centred on its trailing twelve-month median, scaled by its spread, and asinh-transformed to compress
outliers. The transform is monotonic, so it preserves quantiles and can be inverted exactly to recover costs.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asinh,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    sort_array,
)

from rxlake.feeds import FEED_NAMES, FEEDS
from rxlake.operators.series import HISTORY_MONTHS, with_history
from rxlake.operators.training import DEFAULT_SEED
from rxlake.operators.trees.ensembles import TreeModel
from rxlake.operators.trees.settings import GRADIENT_BOOSTING, QUANTILE, TreeSettings
from rxlake.plans.forecasting.models import (
    TEST,
    Fit,
    Period,
    of_feed,
    predict_costs,
    save_models,
    train,
)
from rxlake.plans.series.analysis import PRODUCT_SERIES, build_cost_series
from rxlake.sources.outputs import OutputFolder
from rxlake.sources.scratch import materialize, releases_scratch

ALPHAS = ("0.1", "0.5", "0.9")
QUANTILE_BOOSTING = TreeSettings(
    GRADIENT_BOOSTING,
    max_depth=3,
    min_samples_leaf=100,
    max_features=0.5,
    learning_rate=0.2,
    subsample=0.9,
)

_PAST_QUANTILES = {
    "least": 0,
    "q10": 0.1,
    "q25": 0.25,
    "q75": 0.75,
    "q90": 0.9,
    "greatest": 1,
}
_LAG_MONTHS = {"last": 1, "second_last": 2, "third_last": 3, "year_before": 12}
QUANTILE_FEATURES = (
    *_PAST_QUANTILES,
    *_LAG_MONTHS,
    "mean_3",
    "level",
    "relative_spread",
    "filled_months",
)


def build_quantile_features(costs_df: DataFrame) -> DataFrame:
    """Build a feature row for each observed month of a gap-free series that has at least 13 prior months.

    Features use only the prior months.
    """
    trailing_window = (
        Window.partitionBy(*PRODUCT_SERIES.keys)
        .orderBy("month_start")
        .rowsBetween(-HISTORY_MONTHS, -1)
    )
    history_df = with_history(costs_df, PRODUCT_SERIES).withColumn(
        "filled_months", count_if("is_filled").over(trailing_window)
    )
    lagged_costs = [
        PRODUCT_SERIES.ago(i + 1).cast("double") for i in range(HISTORY_MONTHS)
    ]
    eligible_df = history_df.filter(
        ~col("is_filled") & (col("position") > HISTORY_MONTHS)
    )
    eligible_df = eligible_df.withColumn("ascending", sort_array(array(*lagged_costs)))

    def quantile(level: float) -> Column:
        index = level * (HISTORY_MONTHS - 1)
        lower, upper = (
            col("ascending")[round_fn(index)] for round_fn in (math.floor, math.ceil)
        )
        return lower + (upper - lower) * (index % 1)

    spread = greatest(
        (quantile(0.85) - quantile(0.15)) / 2, 0.05 * F.abs(quantile(0.5)), lit(0.01)
    )
    median = col("anchor")
    scale = col("label_unit")
    unscaled_cols = {
        "label": col("cost"),
        **{name: quantile(level) for name, level in _PAST_QUANTILES.items()},
        **{name: lagged_costs[lag - 1] for name, lag in _LAG_MONTHS.items()},
        "mean_3": sum(lagged_costs[:3]) / 3,
    }
    return eligible_df.withColumns(
        {"anchor": quantile(0.5), "label_unit": spread}
    ).select(
        *PRODUCT_SERIES.keys,
        "month_start",
        lit(1).alias("months_ahead"),
        "cost",
        "anchor",
        "label_unit",
        lit(1.0).alias("weight"),
        *(
            asinh((value - median) / scale).alias(name)
            for name, value in unscaled_cols.items()
        ),
        asinh(median).alias("level"),
        (scale / (F.abs(median) + scale)).alias("relative_spread"),
        col("filled_months").cast("double"),
    )


def forecast_quantiles(
    costs_df: DataFrame,
    alphas: Sequence[str],
    settings: TreeSettings,
    test: Period,
    seed: int,
) -> tuple[DataFrame, dict[str, TreeModel]]:
    """Train one model per feed and alpha on gap-free series. Return the `test` forecasts and the models by name.

    Independently trained models can produce quantile crossing. Sorting each row's forecasts fixes this and never
    increases their total loss.
    """
    levels = sorted({Decimal(str(alpha)) for alpha in alphas})
    if not levels or any(
        not 0 < level < 1 or level != round(level, 3) for level in levels
    ):
        raise ValueError(
            "give at least one alpha, each between 0 and 1 and with at most three decimals"
        )
    features_df = materialize(
        build_quantile_features(costs_df).filter(col("month_start") <= test.last)
    )
    fits = {
        (feed, level): Fit(
            feed,
            replace(settings, loss=QUANTILE, alpha=float(level)),
            test,
            QUANTILE_FEATURES,
        )
        for feed in FEED_NAMES
        for level in levels
    }
    models = train(features_df, fits.values(), seed)
    alpha_array = lit([str(level) for level in levels]).cast("array<decimal(4,3)>")

    def forecast_feed(feed: str) -> DataFrame:
        feed_models = {
            f"quantile_{i}": models[fits[feed, level]] for i, level in enumerate(levels)
        }
        sorted_quantiles = inline(
            arrays_zip(alpha_array, sort_array(array(*feed_models)))
        ).alias("alpha", "predicted_value")
        predictions_df = predict_costs(
            of_feed(features_df, feed).filter(test.includes()), feed_models
        )
        return predictions_df.select(
            *PRODUCT_SERIES.keys, "month_start", "cost", sorted_quantiles
        )

    forecasts_df = reduce(DataFrame.unionByName, map(forecast_feed, FEED_NAMES))
    models_by_name = {
        f"{feed}_quantile_{level}": models[fit] for (feed, level), fit in fits.items()
    }
    return (
        forecasts_df.select(
            *PRODUCT_SERIES.keys, "month_start", "alpha", "cost", "predicted_value"
        ),
        models_by_name,
    )


def evaluate_calibration(forecasts_df: DataFrame) -> DataFrame:
    """Compute `test_rows`, empirical coverage (`share_below`) and mean `pinball_loss` per feed and alpha."""
    residual = col("cost") - col("predicted_value")
    alpha = col("alpha")
    return forecasts_df.groupBy("feed", "alpha").agg(
        count("*").alias("test_rows"),
        avg((residual < 0).cast("int")).alias("share_below"),
        avg(greatest(alpha * residual, (alpha - 1) * residual)).alias("pinball_loss"),
    )


@releases_scratch
def forecast_cost_quantiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alphas: Sequence[str] = ALPHAS,
    settings: TreeSettings = QUANTILE_BOOSTING,
    test: Period = TEST,
    seed: int = DEFAULT_SEED,
    n_estimators: int | None = None,
) -> DataFrame:
    """Forecast one-month-ahead cost quantiles for each product in all three feeds over the held-out months.

    A fraction `alpha` of actual costs should fall below their `predicted_value`. Saves the models, the forecasts
    and the `quantile_calibration` table, which reports the observed coverage.
    """
    output = OutputFolder(spark, out_dir)
    costs_df = build_cost_series(spark, data_dir, FEEDS)
    forecasts_df, models = forecast_quantiles(
        costs_df, alphas, settings.with_size(n_estimators), test, seed
    )
    save_models(output, models)
    forecasts_df = output.save("cost_quantiles", forecasts_df, csv=False).rows
    output.save(
        "quantile_calibration",
        evaluate_calibration(forecasts_df),
        csv_order=["feed", "alpha"],
    )
    return forecasts_df
