"""Tests that local signal plans prune unused columns and avoid unnecessary shuffles."""

import re

import pytest

from rxlake import api
from tests.support import get_physical_plan, capture_write_plans


@pytest.mark.parametrize("name", ["local_shortage_signals", "signal_track_record"])
def test_reads_only_cost_and_total_quantity_measures(
    spark, awkward_dir, configure, monkeypatch, name
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plans = capture_write_plans(spark, monkeypatch)
    getattr(api, name)(spark, awkward_dir)
    scanned_columns = set(
        re.findall(
            r"(\w+):",
            ",".join(re.findall(r"ReadSchema: struct<(.*?)>", "".join(plans))),
        )
    )
    assert {
        "nic",
        "actual_cost",
        "total_quantity",
    } <= scanned_columns and not scanned_columns & {"quantity", "items", "adqusage"}


def test_aggregation_and_baselines_share_one_shuffle_by_product_and_icb(
    spark, awkward_dir, monkeypatch
):
    plans = capture_write_plans(spark, monkeypatch)
    plans.append(get_physical_plan(api.signal_track_record(spark, awkward_dir)))
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((?:feed#\d+, )?vmp_amp#\d+, icb_code#",
                "".join(plans),
            )
        )
        == 1
    )
