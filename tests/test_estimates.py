"""Tests comparing sketch estimates and clustering results with exact calculations."""

import math
import re
from collections import defaultdict

import numpy as np
import pytest

from rxlake import api
from rxlake.feeds import FEEDS
from rxlake.plans.quality.raw_feeds import (
    estimate_cardinality,
    estimate_distinct_practices,
)
from tests.plain_files import is_number
from tests.support import (
    get_month_start,
    read_rows,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_stripped_value(record, column):
    return (record[column] or "").strip()


def read_rows_with_valid_month(data_dir, table):
    records = (
        (get_stripped_value(record, "year_month"), record)
        for record in read_rows(data_dir, table)
    )
    return [
        (year_month, record)
        for year_month, record in records
        if re.fullmatch("20[0-9]{2}(0[1-9]|1[0-2])", year_month)
    ]


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_quartile_rank_error_is_within_half_a_percent(spark, data_dir):
    values_by_group = defaultdict(list)
    for feed in FEEDS:
        for year_month, record in read_rows_with_valid_month(data_dir, feed.table):
            for measure in feed.measures.values():
                if is_number(get_stripped_value(record, measure)):
                    values_by_group[feed.name, measure, year_month].append(
                        float(record[measure])
                    )

    profile = api.approx_numeric_profile(spark, data_dir).collect()
    assert len(profile) == len(values_by_group)
    for row in profile:
        values = np.array(values_by_group[row[:3]])
        count = row.value_count
        assert count == len(values)
        assert (row.min_value, row.max_value) == pytest.approx(
            (values.min(), values.max()), abs=1e-6
        )
        assert sorted(row[4:]) == list(row[4:])
        for quantile, estimate in ((0.25, row.p25), (0.5, row.median), (0.75, row.p75)):
            assert (values < estimate - 1e-6).sum() <= (quantile + 0.005) * count + 1
            assert (values <= estimate + 1e-6).sum() >= (quantile - 0.005) * count - 1


def test_estimates_cardinality_of_every_column(spark, data_dir):
    records_by_feed = {feed.name: read_rows(data_dir, feed.table) for feed in FEEDS}
    estimates = api.approx_column_cardinality(spark, data_dir).collect()
    assert len(estimates) == 61
    for row in estimates:
        values = [
            record[row.column_name]
            for record in records_by_feed[row.feed]
            if record[row.column_name]
        ]
        assert (row.filled_count, row.is_constant) == (
            len(values),
            len(set(values)) <= 1,
        )
        assert is_close_count(row.approx_distinct, len(set(values)))


def test_reach_counts_distinct_practices_per_period(spark, data_dir):
    practices_by_group = defaultdict(list)
    for year_month, record in read_rows_with_valid_month(data_dir, "epd_lines"):
        substance = get_stripped_value(record, "bnf_chemical_substance")
        practice = get_stripped_value(record, "practice_code")
        for period in (
            (year_month, year_month[:4], "ALL")
            if substance and practice not in ("", "-")
            else ()
        ):
            practices_by_group[substance, period].append(practice)
    reach = api.approx_practice_reach(spark, data_dir).collect()
    assert {row[:2]: row.line_count for row in reach} == {
        key: len(codes) for key, codes in practices_by_group.items()
    }
    assert all(
        is_close_count(row.approx_practices, len(set(practices_by_group[row[:2]])))
        for row in reach
    )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    df = spark.range(0, 300_000, numPartitions=6).selectExpr(
        "'s' AS bnf_chemical_substance",
        "string(202301 + id % 2) AS year_month",
        "string(id DIV 2) AS practice_code",
        "IF(id % 2 = 0, '', NULL) AS nothing",
    )
    assert all(
        is_close_count(row.approx_practices, 150_000)
        for row in estimate_distinct_practices(df).collect()
    )
    empty_column_stats, practice_code_stats = collect_sorted_tuples(
        estimate_cardinality(df, ["nothing", "practice_code"])
    )
    assert empty_column_stats == ("nothing", 0, 0, True) and is_close_count(
        practice_code_stats[2], 150_000
    )


def test_clusters_are_a_deterministic_k_means_solution(spark, sample_dir):
    months = [f"{get_month_start(offset):%Y%m}" for offset in range(5, 29)]
    monthly_items = defaultdict(lambda: np.zeros(24))
    for year_month, record in read_rows_with_valid_month(sample_dir, "epd_lines"):
        if (
            year_month in months
            and get_stripped_value(record, "bnf_code")
            and is_number(get_stripped_value(record, "items"))
        ):
            monthly_items[get_stripped_value(record, "bnf_code")][
                months.index(year_month)
            ] += float(record["items"])

    result = collect_sorted_tuples(api.demand_clusters(spark, sample_dir))
    codes, means, cluster_ids, distances = map(np.array, zip(*result))
    assert list(codes) == sorted(
        code
        for code, totals in monthly_items.items()
        if (totals > 0).sum() >= 18 and totals.sum() > 0
    )
    assert means == pytest.approx([monthly_items[code].mean() for code in codes])
    assert set(cluster_ids) == set(range(5))
    profiles = np.array(
        [monthly_items[code] / monthly_items[code].mean() for code in codes]
    )
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(codes)), cluster_ids]
    )
    assert (centroid_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert [
        row[2] for row in collect_sorted_tuples(api.demand_clusters(spark, sample_dir))
    ] == list(cluster_ids)


def test_clustering_is_scale_invariant(spark, tmp_path):
    demand_patterns = {
        "steady": lambda t: 10,
        "growing": lambda t: t,
        "seasonal": lambda t: round(10 + 9 * math.sin(t * math.pi / 6)),
    }
    records = [
        {
            "bnf_code": f"{name} {scale}",
            "year_month": f"{get_month_start(t):%Y%m}",
            "items": str(scale * pattern(t)),
        }
        for name, pattern in demand_patterns.items()
        for scale in (1, 7, 300)
        for t in range(29)
    ]
    assignments = api.demand_clusters(
        spark, write_tables(tmp_path, epd_lines=records)
    ).collect()
    assert len({(row.bnf_code.split()[0], row.cluster_id) for row in assignments}) == 3
    assert len({row.cluster_id for row in assignments}) == 3
