"""Tests that duplicate counts are exact even though only rows with candidate duplicate keys are compared."""

import pytest

from rxlake import api
from rxlake.operators import profiling
from rxlake.operators.lookup import BROADCAST_LIMIT_SETTING
from rxlake.plans.quality import derived_tables
from rxlake.sources.tables import create_small_df
from tests.support import collect_sorted_tuples, write_tables


@pytest.fixture
def compared(monkeypatch):
    """Record the row count of each DataFrame passed to `duplicate_counts` for a full comparison."""
    row_counts = []
    original_duplicate_counts = profiling.duplicate_counts
    monkeypatch.setattr(
        profiling,
        "duplicate_counts",
        lambda *args: row_counts.append(args[0].count())
        or original_duplicate_counts(*args),
    )
    return row_counts


@pytest.mark.parametrize(("limit", "suspects"), [(2**20, 6), (0, 54)])
def test_rows_with_unique_keys_skip_full_comparison(
    spark, tmp_path, configure, compared, limit, suspects
):
    configure(BROADCAST_LIMIT_SETTING, str(limit))
    rows = [{"bnf_code": str(code)} for code in range(50)]
    # Hashing skips nulls, so the last row collides with the second despite having a different key.
    rows += [rows[0], rows[0], {**rows[0], "nic": ""}, {"quantity": "1"}]
    counts_df = api.feed_duplicates(
        spark, write_tables(tmp_path, epd_lines=rows, pca_lines=[], scmd_lines=[])
    )
    assert collect_sorted_tuples(counts_df) == [
        ("EPD", 54, 2, 3, False),
        ("PCA", 0, 0, 0, True),
        ("SCMD", 0, 0, 0, True),
    ]
    assert sum(compared) == suspects


def test_quality_report_compares_only_rows_with_duplicate_keys_within_a_dataset(
    spark, compared
):
    rows = [
        *(("EPD", code, 1) for code in range(20)),
        ("EPD", 0, 1),
        ("EPD", 0, 2),
        ("PCA", 0, 1),
    ]
    facts_df = create_small_df(spark, rows, "dataset string, code int, cost int")
    counts = derived_tables._count_duplicates(
        [derived_tables._TableSpec(facts_df, ["EPD", "PCA", "SCMD"], ["code"], [])]
    )
    actual = {
        dataset: (metrics["rows"], metrics["duplicate_rows"], metrics["duplicate_keys"])
        for (dataset,), metrics in counts.items()
    }
    assert actual == {
        "EPD": (22, 1, 2),
        "PCA": (1, 0, 0),
        "SCMD": (0, 0, 0),
    } and compared == [3]
