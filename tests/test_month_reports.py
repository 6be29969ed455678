"""Tests that month-filtered reports build only the dimension rows needed for the selected months."""

import re

import pytest

from rxlake import api
from rxlake.feeds import FEEDS, SCMD
from rxlake.plans.warehouse.catalog import Warehouse
from tests.small_world import (
    GENERIC_CODES,
    PRESENTATION_CODES,
    make_pca_row,
    make_scmd_row,
    make_epd_row,
    write_test_dataset,
)
from tests.support import get_physical_plan, collect_sorted_tuples, capture_write_plans

SUPERSEDED_CODES = {name: f"30000000{i}" for i, name in enumerate(GENERIC_CODES)}


def write_dataset_with_superseded_codes(data_dir, **tables) -> str:
    code_pairs = [
        (PRESENTATION_CODES[name], codes[name])
        for codes in (GENERIC_CODES, SUPERSEDED_CODES)
        for name in GENERIC_CODES
    ]
    return write_test_dataset(
        data_dir,
        code_crosswalk=[
            {"product_level": "VMP", "bnf_code": bnf, "snomed_code": snomed}
            for bnf, snomed in code_pairs
        ],
        vmp_supersessions=[
            {"vmp_prev": SUPERSEDED_CODES[name], "vmp_new": code}
            for name, code in GENERIC_CODES.items()
        ],
        **tables,
    )


def test_single_month_report_scans_only_its_month_and_feed(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    scmd_rows = [
        make_scmd_row("A", 0),
        make_scmd_row(SUPERSEDED_CODES["A"], 0),
        make_scmd_row("C", 1),
    ]
    data_dir = write_dataset_with_superseded_codes(
        tmp_path, scmd_lines=scmd_rows, epd_lines=[make_epd_row("B", 0)]
    )
    plans = capture_write_plans(spark, monkeypatch)
    report_df = api.hospital_cost_by_chapter(spark, data_dir, month="202301")
    scans = re.findall(
        r"FileScan.*_lines\.parquet.*", "".join([*plans, get_physical_plan(report_df)])
    )
    assert scans and all(
        "scmd_lines" in scan and "StringContains(year_month,202301)" in scan
        for scan in scans
    )
    assert collect_sorted_tuples(report_df) == [("Gut", 20, 1)]


@pytest.mark.parametrize("route", ["configure", "like_a_cluster"])
def test_dimension_includes_successor_code_only_if_used_in_any_month_or_feed(
    spark, tmp_path, request, route
):
    request.getfixturevalue(route)
    scmd_rows = [
        *(
            make_scmd_row(code, 0, cost)
            for code, cost in zip(SUPERSEDED_CODES.values(), (1, 2, 4, 8))
        ),
        make_scmd_row("A", 5),
    ]
    other_feed_tables = {
        "epd_lines": [make_epd_row("X", 7)],
        "pca_lines": [make_pca_row("C", 9)],
    }
    data_dir = write_dataset_with_superseded_codes(
        tmp_path, scmd_lines=scmd_rows, **other_feed_tables
    )
    assert collect_sorted_tuples(
        api.hospital_cost_by_chapter(spark, data_dir, month="202301")
    ) == [("Eye", 4, 1), ("Gut", 1, 2)]
    clean_df = Warehouse(spark, data_dir).clean_amounts([SCMD], ["202301"])
    assert collect_sorted_tuples(clean_df.select("actual_cost")) == [(1,), (2,), (4,)]


def test_facts_for_selected_months_match_filtered_full_facts(spark, sample_dir):
    months = ["202301", "202408"]
    all_facts_df = Warehouse(spark, sample_dir).clean_facts()
    selected_facts_df = Warehouse(spark, sample_dir).clean_facts(FEEDS, months)
    assert collect_sorted_tuples(selected_facts_df) == collect_sorted_tuples(
        all_facts_df.filter(all_facts_df.year_month.isin(months))
    )


def test_report_aggregates_and_materializes_only_required_measures(
    spark, sample_dir, configure, monkeypatch
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plans = capture_write_plans(spark, monkeypatch)
    api.shortage_kpis(spark, sample_dir)
    assert "sum(nic" in "".join(plans) and not re.search(
        "quantity|items|adqusage", "".join(plans)
    )
