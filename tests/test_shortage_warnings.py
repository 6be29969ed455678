"""Tests for shortage risk scores, their feature contributions, and local shortage signals."""

from decimal import Decimal

import numpy as np
import pytest

from rxlake import api
from rxlake.plans.shortages.early_warning import (
    RISK_FEATURES,
    compute_local_changes,
    build_risk_examples,
    with_signals,
)
from rxlake.sources.tables import create_small_df
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    get_month_start,
    rows_of,
    run_reference_query,
    collect_sorted_tuples,
    write_tables,
)

KEY = ["vmp_amp", "year_month"]
NEXT_MONTH = {
    f"{get_month_start(i):%Y%m}": f"{get_month_start(i + 1):%Y%m}" for i in range(29)
}
BASELINE_SERIES = [(100, 100), (105, 105), (95, 95)] * 2


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return (
        api.shortage_risk_scores(spark, sample_dir)
        .toPandas()
        .set_index(KEY)
        .sort_index()
    )


def get_shortage_keys(data_dir):
    return {
        (row["vmp_amp"], row["year_month"])
        for row in run_reference_query(data_dir, "shortage_months")
    }


def test_scores_every_product_active_in_previous_month(scores, sample_dir):
    facts = run_reference_query(sample_dir, "clean_facts")
    next_month_keys = {
        (row["vmp_amp"], NEXT_MONTH.get(row["year_month"], "")) for row in facts
    }
    assert list(scores.index) == sorted(
        key for key in next_month_keys if "202502" <= key[1] <= "202505"
    )
    assert set(scores.index[scores.in_shortage == 1]) == set(
        scores.index
    ) & get_shortage_keys(sample_dir)


def test_risk_scores_have_high_holdout_auc_and_are_calibrated(scores):
    positive_scores, negative_scores = (
        scores.risk[scores.in_shortage == label].to_numpy() for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.85
    assert 0.5 < scores.risk.mean() / scores.in_shortage.mean() < 2


def test_feature_contributions_reproduce_risk_score(spark, scores, sample_dir):
    explanations = (
        api.explain_shortage_risk(spark, sample_dir)
        .toPandas()
        .sort_values("factor_rank")
        .groupby(KEY)
    )
    assert (explanations.size() == len(RISK_FEATURES)).all()
    log_odds = explanations.base_log_odds.first() + explanations.contribution.sum()
    np.testing.assert_allclose(1 / (1 + np.exp(-log_odds)), scores.risk)
    assert explanations.contribution.apply(
        lambda contributions: contributions.abs().is_monotonic_decreasing
    ).all()


def test_risk_scores_have_no_leakage_from_scored_or_later_months(
    spark, awkward_dir, tmp_path
):
    def is_april_or_may(row):
        return (row["year_month"] or "").strip() in ("202504", "202505")

    def score_through_april(data_dir):
        return rows_of(
            api.shortage_risk_scores(spark, data_dir, last_month="202504").drop(
                "in_shortage"
            )
        )

    tables = make_edge_case_tables()
    tables["price_concessions"] = [
        row for row in tables["price_concessions"] if not is_april_or_may(row)
    ]
    tables["epd_lines"] = [
        row | {"actual_cost": "9999"} if is_april_or_may(row) else row
        for row in tables["epd_lines"]
    ]
    assert_same_rows(
        score_through_april(write_tables(tmp_path, **tables)),
        score_through_april(awkward_dir),
    )


def compute_signals(spark, series_by_icb, announced_shortages=()):
    """Return the signals for each ICB's monthly (cost, quantity) series, where None marks a month with no rows."""
    rows = [
        (
            "EPD",
            icb_code,
            icb_code,
            f"{get_month_start(month_index):%Y%m}",
            Decimal(0),
            *map(Decimal, measures),
        )
        for icb_code, series in series_by_icb.items()
        for month_index, measures in enumerate(series)
        if measures
    ]
    key_schema = "feed string, vmp_amp string, icb_code string, year_month string"
    facts_df = create_small_df(
        spark,
        rows,
        f"{key_schema}, nic decimal, actual_cost decimal, total_quantity decimal",
    )
    changes_df = compute_local_changes(
        facts_df,
        create_small_df(spark, announced_shortages, "year_month string, vmp string"),
    )
    signals_df = with_signals(changes_df, price_rise=1.15, volume_factor=3.0).where(
        "strength > 0"
    )
    return collect_sorted_tuples(
        signals_df.select(
            "icb_code", "year_month", "signal", "price_ratio", "volume_ratio"
        )
    )


def test_local_changes_produce_expected_signals(spark):
    series_by_icb = {
        "calm": [*BASELINE_SERIES, (104, 102)],
        "dearer": [*BASELINE_SERIES, (150, 100)],
        "dearer and scarce": [*BASELINE_SERIES, (30, 20)],
        "stockpiling": [*BASELINE_SERIES, (400, 400)],
        "already announced": [*BASELINE_SERIES, (300, 100)],
        "announced and gone": BASELINE_SERIES,
        "too new": [*BASELINE_SERIES[:2], (300, 100)],
        "erratic": [(1, 1), (900, 900)] * 3 + [(1, 1)],
        "no line": BASELINE_SERIES,
        "nothing issued": [*BASELINE_SERIES, (0, 0)],
        "returns only": [*BASELINE_SERIES, (-50, -10)],
        " ": [*BASELINE_SERIES, (150, 100)],
    }
    assert compute_signals(
        spark,
        series_by_icb,
        [("202307", "already announced"), ("202307", "announced and gone")],
    ) == [
        ("dearer", "202307", "price_rise", 1.5, 1.0),
        ("dearer and scarce", "202307", "price_rise+volume_drop", 1.5, 0.2),
        ("no line", "202307", "volume_drop", None, 0.0),
        ("nothing issued", "202307", "volume_drop", None, 0.0),
        ("returns only", "202307", "volume_drop", None, 0.0),
        ("stockpiling", "202307", "volume_surge", 1.0, 4.0),
    ]


def test_month_missing_from_entire_feed_produces_no_signal(spark):
    series_by_icb = {
        "calm": [*BASELINE_SERIES, None, (100, 100)],
        "gone afterwards": [*BASELINE_SERIES, None, None],
    }
    assert compute_signals(spark, series_by_icb) == [
        ("gone afterwards", "202308", "volume_drop", None, 0.0)
    ]


def test_price_rise_feature_is_uncapped_log_ratio(spark):
    rows = [
        (
            "EPD",
            product,
            f"{get_month_start(month_index):%Y%m}",
            Decimal(0),
            Decimal(cost),
            Decimal(1),
        )
        for product, costs in {"tripled": (1, 3), "hundredfold": (1, 100)}.items()
        for month_index, cost in enumerate(costs)
    ]
    schema = "feed string, vmp_amp string, year_month string, nic decimal, actual_cost decimal, total_quantity decimal"
    examples_df = build_risk_examples(
        create_small_df(spark, rows, schema),
        create_small_df(spark, [], "year_month string, vmp string"),
    )
    price_rises = dict(
        examples_df.where("year_month = '202303'")
        .select("vmp_amp", "epd_price_rise")
        .collect()
    )
    assert price_rises == pytest.approx(
        {"tripled": np.log(3), "hundredfold": np.log(100)}
    )


def test_volume_drops_also_predict_shortages_with_repeat_prescriptions(
    spark, sample_dir
):
    lift = dict(
        api.signal_track_record(spark, sample_dir).select("signal", "lift").collect()
    )
    assert lift["none"] < 1 and lift["volume_drop"] > 1.5 and lift["price_rise"] > 10


def test_watchlist_is_calibrated_and_ranked_by_cost_at_risk(spark, large_sample_dir):
    watchlist = (
        api.shortage_watchlist(spark, large_sample_dir)
        .toPandas()
        .sort_values("watch_rank")
    )
    products = watchlist[["vmp_amp", "in_shortage_now", "risk"]].drop_duplicates()
    mean_risk = products.groupby("in_shortage_now").risk.mean()
    assert products.vmp_amp.is_unique and mean_risk[1] > 5 * mean_risk[0]
    assert 0.5 < products.risk.mean() / products.in_shortage_now.mean() < 2
    np.testing.assert_allclose(
        watchlist.cost_at_risk, watchlist.risk * watchlist.recent_cost.astype(float) / 3
    )
    for _, ranking in watchlist.groupby(["icb_code", "in_shortage_now"]):
        assert list(ranking.watch_rank) == list(range(1, len(ranking) + 1))
        assert ranking.cost_at_risk.is_monotonic_decreasing


def test_shortage_rate_after_price_signals_far_exceeds_base_rate(spark, sample_dir):
    shortage_keys = get_shortage_keys(sample_dir)

    def compute_next_month_shortage_rate(rows):
        return np.mean(
            [
                (row["vmp_amp"], NEXT_MONTH.get(row["year_month"])) in shortage_keys
                for row in rows
            ]
        )

    facts = run_reference_query(sample_dir, "clean_facts")
    base_rate = compute_next_month_shortage_rate(
        row for row in facts if not row["generic_shortage"]
    )
    signals = rows_of(
        api.local_shortage_signals(spark, sample_dir).where("signal LIKE 'price_rise%'")
    )
    assert compute_next_month_shortage_rate(signals) > 3 * base_rate
