"""Physical plan checks on the aggregation state a task holds while ingesting a line-level table."""

from rxlake import api
from tests.support import capture_write_plans


def test_ingest_aggregates_once_before_and_once_after_shuffle(
    spark, awkward_dir, monkeypatch
):
    plans = capture_write_plans(spark, monkeypatch)
    api.ingest_epd(spark, awkward_dir)
    assert [
        plan.count("HashAggregate")
        for plan in plans
        if "partial_sum(" in plan and "bnf_code" in plan
    ] == [2]
