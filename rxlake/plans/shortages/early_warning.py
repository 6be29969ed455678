"""Shortage early warning: product risk scores, local price and volume anomalies, and a watchlist per care board.

Shortages tend to persist and recur, and are often preceded by price increases. A logistic regression combines these
features. Because the model is linear, each score's log-odds decompose exactly into per-feature contributions.
"""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    ln,
    log,
    log1p,
    nullif,
    percentile,
    posexplode,
    row_number,
    sequence,
    sqrt,
    stddev,
    struct,
    try_divide,
    when,
)

from rxlake.feeds import COST_COLUMNS, EPD, FEEDS, SCMD
from rxlake.functions.months import (
    month_index,
    month_start,
    format_month,
    month_sequence,
    parse_month,
)
from rxlake.functions.numbers import percent, safe_divide, sum_where
from rxlake.functions.text import is_blank, trim_to_null
from rxlake.operators.frames import parse_or_drop
from rxlake.operators.training import TrainingSet
from rxlake.plans.reports.costs import feed_cost, sum_by_month
from rxlake.plans.warehouse.catalog import DUPLICATES_TABLE, Warehouse
from rxlake.plans.warehouse.cleaning import shortage_months
from rxlake.sources.outputs import OutputFolder
from rxlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releases_scratch,
)
from rxlake.sources.tables import has_table

FIRST_SCORED_MONTH = "202502"
LAST_SCORED_MONTH = "202505"

# Model features, all computed as of the month before the scored month.
RISK_FEATURES = {
    "in_shortage_last_month": "had a price concession last month",
    "shortage_length": "months with a concession in the past six, if it had one last month",
    "earlier_shortages": "share of the past twelve months with a concession, if it had none last month",
    "epd_price_rise": "log of prescribing unit cost over its six-month norm, if not in shortage",
    "pca_price_rise": "log of dispensing unit cost over its six-month norm, if not in shortage",
    "scmd_price_rise": "log of hospital unit cost over its six-month norm, if not in shortage",
    "volume_change": "log of quantity over its six-month norm, averaged over the feeds",
    "market_size": "log of last month's cost in all feeds",
}

_KEY = ["vmp_amp", "year_month"]
# Round fitted parameters to this many decimals; further digits depend on task completion order.
_DECIMALS = 7

BASELINE_WINDOW_MONTHS = 6
MIN_PRICE_MONTHS = 3
# Allow one missing baseline month, whether a gap in the feed or the first month of a stock-out.
MIN_VOLUME_MONTHS = 5

# Local volumes are noisy, so a change must also be this many standard deviations from the board's own baseline.
# With a six-month baseline, this gives a false positive rate of about 1%.
MIN_VOLUME_DEVIATIONS = 4.4
_MIN_LOG_SPREAD = 0.05

_PRODUCT_BOARD_KEY = ("vmp_amp", "icb_code")
_SERIES_KEY = (*_PRODUCT_BOARD_KEY, "feed")
_LOCAL_MEASURES = (*COST_COLUMNS, "total_quantity")

RECENT_MONTHS = 3


def _compute_market_changes(facts: DataFrame) -> DataFrame:
    """Compute log ratios of unit cost and quantity to their prior six-month medians, per feed, product and month."""
    baseline_window = (
        Window.partitionBy("vmp_amp", "feed")
        .orderBy(month_index("month_start"))
        .rangeBetween(-6, -1)
    )

    def log_ratio(value: Column) -> Column:
        baseline = percentile(value, 0.5).over(baseline_window)
        return coalesce(ln(try_divide(value, baseline)), lit(0))

    totals = sum_by_month(
        facts.withColumn("cost", feed_cost()),
        "vmp_amp",
        measures=["cost", "total_quantity"],
    )
    cost = col("cost")
    quantity = col("total_quantity")
    return totals.repartition("vmp_amp").select(
        "feed",
        "vmp_amp",
        "month_start",
        "cost",
        log_ratio(
            when((cost > 0) & (quantity > 0), cost.cast("double") / quantity)
        ).alias("price_change"),
        log_ratio(quantity.cast("double")).alias("volume_change"),
    )


def build_risk_examples(
    facts: DataFrame, concessions: DataFrame, extra_keys: DataFrame | None = None
) -> DataFrame:
    """Build `RISK_FEATURES` and the `in_shortage` label for each product and `year_month` following a month with facts.

    `extra_keys` lists (`vmp_amp`, `month_start`) pairs that should yield a next-month example even without facts.
    """
    shortages = parse_or_drop(
        shortage_months(concessions), month_start=month_start("year_month")
    )
    events = _compute_market_changes(facts)
    for extra_df in (
        shortages.select("vmp_amp", "month_start", lit(1).alias("listed")),
        extra_keys,
    ):
        events = (
            events
            if extra_df is None
            else events.unionByName(extra_df, allowMissingColumns=True)
        )
    feed_filters = {feed.name.lower(): col("feed") == feed.name for feed in FEEDS}
    monthly = (
        events.repartition("vmp_amp")
        .groupBy("vmp_amp", "month_start")
        .agg(
            coalesce(F.max("listed"), lit(0)).alias("listed"),
            bool_or(col("listed").isNull()).alias("wanted"),
            count("feed").alias("feeds"),
            F.sum("cost").alias("cost"),
            sum(
                sum_where(is_feed, "volume_change") for is_feed in feed_filters.values()
            ).alias("volume"),
            *(
                sum_where(is_feed, "price_change").alias(f"{name}_price")
                for name, is_feed in feed_filters.items()
            ),
        )
    )
    window = Window.partitionBy("vmp_amp").orderBy(month_index("month_start"))
    shortage_flag = col("listed")
    examples = monthly.withColumn(
        "year_month", format_month(add_months("month_start", 1))
    ).select(
        *_KEY,
        "wanted",
        coalesce(F.max(shortage_flag).over(window.rangeBetween(1, 1)), lit(0)).alias(
            "in_shortage"
        ),
        shortage_flag.cast("double").alias("in_shortage_last_month"),
        (shortage_flag * F.sum(shortage_flag).over(window.rangeBetween(-5, 0)))
        .cast("double")
        .alias("shortage_length"),
        (
            (1 - shortage_flag)
            * F.sum(shortage_flag).over(window.rangeBetween(-11, 0))
            / 12
        ).alias("earlier_shortages"),
        *(
            ((1 - shortage_flag) * greatest(f"{name}_price", lit(0))).alias(
                f"{name}_price_rise"
            )
            for name in feed_filters
        ),
        (col("volume") / greatest("feeds", lit(1))).alias("volume_change"),
        log1p(greatest("cost", lit(0))).alias("market_size"),
    )
    return examples.filter(col("wanted")).drop("wanted")


@dataclass(frozen=True)
class RiskModel:
    """Logistic shortage model: log-odds are `base` (an average product) plus the weighted mean-centred features."""

    base: float
    weights: Mapping[str, float]
    means: Mapping[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> "RiskModel":
        """Fit on materialized examples, falling back to a smoothed base rate if either class is missing."""
        summary = examples.agg(
            count("*"), count_if(col("in_shortage") == 1), *map(avg, RISK_FEATURES)
        )
        n_rows, n_positive, *raw_means = summary.first()
        means = {
            name: round(mean or 0.0, _DECIMALS)
            for name, mean in zip(RISK_FEATURES, raw_means)
        }
        if n_positive in (0, n_rows):
            return cls(
                math.log((n_positive + 1) / (n_rows - n_positive + 1)),
                dict.fromkeys(RISK_FEATURES, 0.0),
                means,
            )
        features_df = examples.withColumn(
            "features", array_to_vector(array(*RISK_FEATURES))
        )
        estimator = LogisticRegression(
            labelCol="in_shortage", regParam=1 / n_rows, maxIter=50, tol=1e-4
        )
        model = estimator.fit(
            TrainingSet(features_df, _KEY, n_rows).in_stable_order(
                "features", "in_shortage"
            )
        )
        weights = dict(
            zip(RISK_FEATURES, model.coefficients.toArray().round(_DECIMALS).tolist())
        )
        base = model.intercept + sum(
            weights[name] * means[name] for name in RISK_FEATURES
        )
        return cls(round(base, _DECIMALS), weights, means)

    def _contribution(self, feature: str) -> Column:
        return (col(feature) - self.means[feature]) * self.weights[feature]

    def score(self, examples: DataFrame) -> DataFrame:
        """Add a `risk` column with the predicted probability of shortage."""
        log_odds = sum(map(self._contribution, RISK_FEATURES), lit(self.base))
        return examples.withColumn("risk", 1 / (1 + exp(-log_odds)))

    def explain(self, examples: DataFrame) -> DataFrame:
        """Return one row per example and feature. An example's contributions plus `base_log_odds` give its log-odds."""
        feature_structs = [
            struct(
                lit(name).alias("factor"),
                lit(description).alias("meaning"),
                col(name).alias("value"),
                lit(self.means[name]).alias("typical_value"),
                self._contribution(name).alias("contribution"),
            )
            for name, description in RISK_FEATURES.items()
        ]
        explanations = self.score(examples).select(
            *_KEY,
            "risk",
            lit(self.base).alias("base_log_odds"),
            inline(array(*feature_structs)),
        )
        contribution = col("contribution")
        rank_window = Window.partitionBy(*_KEY).orderBy(
            F.abs(contribution).desc(), "factor"
        )
        return explanations.withColumns(
            {
                "effect": when(contribution > 0, "raises")
                .when(contribution < 0, "lowers")
                .otherwise("none"),
                "factor_rank": row_number().over(rank_window),
            }
        )


def _train_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    first_month: str,
    last_month: str,
) -> tuple[RiskModel, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    examples = materialize(
        build_risk_examples(
            warehouse.clean_amounts(), warehouse.source("price_concessions")
        )
    )
    model = RiskModel.fit(examples.filter(col("year_month") < first_month))
    OutputFolder(spark, out_dir).save_document("shortage_risk_model", asdict(model))
    return model, examples.filter(col("year_month").between(first_month, last_month))


@releases_scratch
def shortage_risk_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_month: str = FIRST_SCORED_MONTH,
    last_month: str = LAST_SCORED_MONTH,
) -> DataFrame:
    """Return each product's shortage risk and actual outcome for the given months, training only on earlier months."""
    model, holdout = _train_risk_model(
        spark, data_dir, out_dir, first_month, last_month
    )
    return model.score(holdout).select(*_KEY, "in_shortage", "risk")


@releases_scratch
def explain_shortage_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_month: str = FIRST_SCORED_MONTH,
    last_month: str = LAST_SCORED_MONTH,
) -> DataFrame:
    """Return the feature contributions for each score in `shortage_risk_scores`, ranked by magnitude."""
    model, holdout = _train_risk_model(
        spark, data_dir, out_dir, first_month, last_month
    )
    return model.explain(holdout)


def _aggregate_board_months(facts: DataFrame, concessions: DataFrame) -> DataFrame:
    """Aggregate cost and quantity by feed, generic, care board and month, excluding concession months.

    Months present in the feed but missing from a series are zero-filled for as long as the series could still have
    a baseline. Negative quantities (net returns) are clipped to 0. Months missing from the whole feed are omitted.
    """
    prepared = facts.withColumns(
        {"icb_code": trim_to_null("icb_code"), "cost": feed_cost()}
    )
    amounts = materialize(
        prepared.select(*_SERIES_KEY, "year_month", "cost", "total_quantity")
    )
    # The aggregation and all windows reuse this shuffle. Each task runs several sorts, so prevent AQE coalescing.
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = amounts.dropna(subset="icb_code").repartition(
        num_partitions, *_PRODUCT_BOARD_KEY
    )
    totals = sum_by_month(
        partitioned, *_PRODUCT_BOARD_KEY, measures=["cost", "total_quantity"]
    )
    gap_end = add_months(
        lead("month_start").over(
            Window.partitionBy(*_SERIES_KEY).orderBy("month_start")
        ),
        -1,
    )
    fill_end = least(
        gap_end,
        add_months("month_start", BASELINE_WINDOW_MONTHS - MIN_VOLUME_MONTHS + 1),
    )
    spans = totals.withColumn("until", fill_end)
    is_observed = col("pos") == 0
    filled = spans.select(
        "*", posexplode(month_sequence("month_start", "until"))
    ).select(
        "feed",
        *_PRODUCT_BOARD_KEY,
        col("col").alias("month_start"),
        when(is_observed, col("cost").cast("double")).otherwise(0).alias("cost"),
        when(is_observed, greatest(col("total_quantity").cast("double"), lit(0)))
        .otherwise(0)
        .alias("quantity"),
    )
    # Safe to broadcast: three feeds with at most 1,200 months each.
    feed_months = broadcast(
        sum_by_month(amounts, measures=["cost"])
        .select("feed", "month_start")
        .distinct()
    )
    monthly = filled.join(feed_months, ["feed", "month_start"]).withColumn(
        "year_month", format_month("month_start")
    )
    return monthly.join(
        shortage_months(concessions), ["year_month", "vmp_amp"], "left_anti"
    )


def _with_baselines(monthly: DataFrame) -> DataFrame:
    """Add rolling price and volume baselines, computed over the preceding months with non-zero volume."""
    baseline_window = (
        Window.partitionBy(*_SERIES_KEY)
        .orderBy("month_no")
        .rangeBetween(-BASELINE_WINDOW_MONTHS, -1)
    )
    price = when(
        (col("cost") > 0) & (col("quantity") > 0), col("cost") / col("quantity")
    )
    volume = nullif("quantity", lit(0))
    log_volume_stddev = greatest(
        stddev(log1p(volume)).over(baseline_window), lit(_MIN_LOG_SPREAD)
    )
    return monthly.withColumns(
        {"month_no": month_index("month_start"), "price": price}
    ).withColumns(
        {
            "price_months": count("price").over(baseline_window),
            "usual_price": percentile("price", 0.5).over(baseline_window),
            "usual_quantity": avg(volume).over(baseline_window),
            "regular": count(volume).over(baseline_window) >= MIN_VOLUME_MONTHS,
            "deviations": (log1p("quantity") - avg(log1p(volume)).over(baseline_window))
            / log_volume_stddev,
        }
    )


def compute_local_changes(facts: DataFrame, concessions: DataFrame) -> DataFrame:
    """Compare price and volume with the local baseline for each generic, care board and concession-free month.

    The baseline covers the previous six months, excluding those with a concession or zero volume. Price requires
    three baseline months and volume requires five; the current volume may be zero. Units differ between feeds, so
    each feed is compared with its own baseline and the results are weighted by baseline cost.
    """
    baselines = _with_baselines(_aggregate_board_months(facts, concessions))
    eligible = baselines.filter(
        (col("price_months") >= MIN_PRICE_MONTHS)
        & (col("regular") | col("price").isNotNull())
    )

    has_volume_baseline = col("regular")
    price = col("price")
    baseline_price = col("usual_price")
    quantity = col("quantity")
    baseline_quantity = col("usual_quantity")

    def sum_at_baseline_price(units: Column) -> Column:
        return F.sum(when(has_volume_baseline, units * baseline_price))

    z_score = try_divide(
        F.sum(when(has_volume_baseline, col("deviations"))),
        sqrt(count_if(has_volume_baseline)),
    )
    return eligible.groupBy(*_PRODUCT_BOARD_KEY, "year_month").agg(
        count("*").cast("int").alias("feeds_compared"),
        F.sum("cost").alias("cost"),
        (
            F.sum(price * quantity)
            / F.sum(when(price.isNotNull(), baseline_price * quantity))
        ).alias("price_ratio"),
        (
            sum_at_baseline_price(quantity) / sum_at_baseline_price(baseline_quantity)
        ).alias("volume_ratio"),
        # Add-one smoothing keeps the log finite during a stock-out.
        ln(
            sum_at_baseline_price(quantity + 1)
            / sum_at_baseline_price(baseline_quantity + 1)
        ).alias("volume_change"),
        z_score.alias("volume_deviations"),
    )


def with_signals(
    changes: DataFrame, price_rise: float, volume_factor: float
) -> DataFrame:
    """Add `signal` (empty if none is triggered) and `strength`, scaled so a single signal at its threshold scores 1.

    A `price_rise` or `volume_drop` suggests low stock; a `volume_surge` suggests stockpiling.
    """
    price_score = log(float(price_rise), "price_ratio")
    is_outlier = F.abs("volume_deviations") >= MIN_VOLUME_DEVIATIONS
    volume_score = when(is_outlier, col("volume_change") / log(lit(volume_factor)))
    signal_scores = {
        "price_rise": price_score,
        "volume_drop": -volume_score,
        "volume_surge": volume_score,
    }
    return changes.withColumns(
        {
            "signal": concat_ws(
                "+", *(when(score >= 1, name) for name, score in signal_scores.items())
            ),
            "strength": sum(
                when(score >= 1, score).otherwise(0.0)
                for score in signal_scores.values()
            ),
        }
    )


def backtest_signals(
    signals: DataFrame, concessions: DataFrame, lead_months: int
) -> DataFrame:
    """Compute the concession rate within `lead_months` and its `lift` over the base rate, per `signal` or `none`.

    Months too close to the end of the concession data to have a known outcome (right-censored) are excluded.
    """
    shortages = parse_or_drop(
        shortage_months(concessions), month_start=month_start("year_month")
    )
    labels = shortages.withColumn(
        "lead", explode(sequence(lit(1), lit(lead_months)))
    ).select(
        "vmp_amp",
        format_month(add_months("month_start", -col("lead"))).alias("year_month"),
        lit(1).alias("hit"),
    )
    cutoff_month = shortages.select(
        format_month(add_months(F.max("month_start"), -lead_months))
    )
    eligible = signals.filter(col("year_month") <= cutoff_month.scalar())
    outcomes = eligible.join(labels.distinct(), ["vmp_amp", "year_month"], "left")
    counts = outcomes.groupBy(
        when(col("signal") == "", "none").otherwise(col("signal")).alias("signal")
    ).agg(count("*").alias("cases"), count("hit").alias("followed_cases"))
    # The unpartitioned window is safe: there are at most six signal types.
    base_rate = safe_divide(
        *(
            F.sum(name).over(Window.partitionBy())
            for name in ("followed_cases", "cases")
        )
    )
    return counts.withColumns(
        {
            "followed_pct": percent("followed_cases", "cases"),
            "lift": safe_divide(safe_divide("followed_cases", "cases"), base_rate),
        }
    )


@releases_scratch
def local_shortage_signals(
    spark: SparkSession,
    data_dir: str,
    price_rise: float = 1.15,
    volume_factor: float = 2.0,
    with_repeats: bool = False,
) -> DataFrame:
    """Detect price and volume anomalies against local baselines, per generic, care board and concession-free month.

    Signals use only current and earlier months, so they can be backtested without look-ahead bias. `with_repeats`
    adds repeat prescriptions to the prescribing feed; their stable demand makes volume drops easier to detect.
    """
    warehouse = Warehouse(
        spark, data_dir, with_repeats=with_repeats, measures=_LOCAL_MEASURES
    )
    changes = compute_local_changes(
        warehouse.clean_facts(), warehouse.source("price_concessions")
    )
    return with_signals(changes, price_rise, volume_factor).filter(col("strength") > 0)


@releases_scratch
def signal_track_record(
    spark: SparkSession,
    data_dir: str,
    price_rise: float = 1.15,
    volume_factor: float = 2.0,
    lead_months: int = 2,
) -> DataFrame:
    """Backtest each local signal type, reporting how often a shortage followed and the lift over the base rate.

    Repeat prescriptions are included in the prescribing feed if their table exists in `data_dir`.
    """
    has_repeats = has_table(spark, data_dir, DUPLICATES_TABLE)
    warehouse = Warehouse(
        spark, data_dir, with_repeats=has_repeats, measures=_LOCAL_MEASURES
    )
    concessions = warehouse.source("price_concessions")
    signals = with_signals(
        compute_local_changes(warehouse.clean_facts(), concessions),
        price_rise,
        volume_factor,
    )
    return backtest_signals(signals, concessions, lead_months)


def build_watchlist(
    facts: DataFrame, concessions: DataFrame
) -> tuple[DataFrame, RiskModel]:
    """Return each care board's ranked products for the month after the latest facts, and the fitted risk model."""
    totals, metrics = materialize_with_metrics(
        facts.groupBy("feed", "year_month", "icb_code", "vmp_amp").agg(
            F.sum("total_quantity").alias("total_quantity"),
            F.sum("nic").alias("nic"),
            F.sum("actual_cost").alias("actual_cost"),
        ),
        latest=F.max(parse_month("year_month")),
    )
    latest_month = month_start(lit(metrics["latest"]).cast("string"))
    # Exclude dispensing from spend to avoid double-counting prescriptions.
    spend = totals.filter(col("feed").isin(EPD.name, SCMD.name) & ~is_blank("icb_code"))
    recent_spend = spend.filter(
        month_start("year_month") > add_months(latest_month, -RECENT_MONTHS)
    )
    board_costs = recent_spend.groupBy("icb_code", "vmp_amp").agg(
        F.sum("actual_cost").alias("recent_cost")
    )
    board_costs = board_costs.filter(col("recent_cost") > 0)

    watchlist_keys = board_costs.select(
        "vmp_amp", latest_month.alias("month_start")
    ).distinct()
    examples = materialize(build_risk_examples(totals, concessions, watchlist_keys))
    model = RiskModel.fit(
        examples.filter(col("year_month") <= format_month(latest_month))
    )
    risk_scores = model.score(
        examples.filter(col("year_month") == format_month(add_months(latest_month, 1)))
    )
    watchlist = board_costs.join(risk_scores, "vmp_amp").select(
        "icb_code",
        "vmp_amp",
        "year_month",
        "recent_cost",
        col("in_shortage_last_month").cast("int").alias("in_shortage_now"),
        "risk",
        (col("risk") * col("recent_cost") / RECENT_MONTHS).alias("cost_at_risk"),
    )
    rank_window = Window.partitionBy("icb_code", "in_shortage_now").orderBy(
        desc("cost_at_risk"), "vmp_amp"
    )
    return watchlist.withColumn("watch_rank", row_number().over(rank_window)), model


@releases_scratch
def shortage_watchlist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank each care board's products by next month's shortage risk multiplied by recent average monthly cost.

    Products already in shortage are ranked separately from the rest. The model is trained on all months up to the
    latest month with facts; later concessions are ignored.
    """
    warehouse = Warehouse(spark, data_dir)
    watchlist, model = build_watchlist(
        warehouse.clean_facts(), warehouse.source("price_concessions")
    )
    OutputFolder(spark, out_dir).save_document("watchlist_model", asdict(model))
    return watchlist
