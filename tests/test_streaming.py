"""Tests that streaming results match batch results across micro-batch boundaries, restarts and replays."""

from pathlib import Path

import pytest

from rxlake import api
from rxlake.operators.ordering import top_rows
from rxlake.sources.monthly_table import MonthlyTable
from rxlake.streaming import feed_streams
from rxlake.streaming.feed_streams import ValidatedLinesStore, append_deduplicated_lines
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    rows_of,
    run_reference_query,
    write_table,
    write_tables,
)

STREAMS = {
    "stream_ingest_epd": "epd_lines",
    "stream_shortage_monitor": "pca_lines",
    "stream_file_quality": "scmd_lines",
    "stream_drop_resent_lines": "epd_lines",
}


def remove_last_batch_commit(out_dir):
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    for offsets_dir in out_dir.rglob("offsets"):
        last_batch_id = max(
            int(path.name) for path in offsets_dir.iterdir() if path.name.isdigit()
        )
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (offsets_dir.parent / "commits" / filename).unlink(missing_ok=True)


def run_with_restart(spark, name, data_dir, out_dir):
    tables = make_edge_case_tables()
    lines = tables.pop(STREAMS[name])
    write_tables(data_dir, **tables)

    def write_input_file(file_index):
        write_table(
            data_dir / f"{STREAMS[name]}.parquet" / f"{file_index}.parquet",
            STREAMS[name],
            lines[file_index::3],
        )

    write_input_file(0)
    write_input_file(1)
    getattr(api, name)(spark, str(data_dir), out_dir, files_per_batch=1)
    remove_last_batch_commit(out_dir)
    write_input_file(2)
    return rows_of(getattr(api, name)(spark, str(data_dir), out_dir, files_per_batch=1))


@pytest.mark.parametrize("name", ["stream_ingest_epd", "stream_shortage_monitor"])
def test_stored_aggregate_counts_every_line_exactly_once(spark, tmp_path, name):
    result = run_with_restart(spark, name, tmp_path / "data", tmp_path / "out")
    assert_same_rows(result, run_reference_query(tmp_path / "data", name))


def test_shortage_monitor_handles_lookups_too_large_to_broadcast(
    spark, awkward_dir, like_a_cluster
):
    expected = run_reference_query(awkward_dir, "stream_shortage_monitor")
    assert_same_rows(rows_of(api.stream_shortage_monitor(spark, awkward_dir)), expected)


def test_every_hospital_line_is_accepted_or_quarantined_exactly_once(spark, tmp_path):
    quality_metrics = run_with_restart(
        spark, "stream_file_quality", tmp_path / "data", tmp_path / "out"
    )
    assert_same_rows(
        quality_metrics, run_reference_query(tmp_path / "data", "stream_file_quality")
    )
    store = ValidatedLinesStore(spark, f"{tmp_path}/out/SCMD_checked_lines")
    assert store.table.read().count() == sum(
        row["accepted_lines"] for row in quality_metrics
    )
    assert len(list((tmp_path / "out").rglob("offsets"))) == 1
    reason_counts_df = store.quarantine().groupBy("reason").count()
    assert dict(reason_counts_df.collect()) == {
        reason: sum(row[f"{reason}_lines"] for row in quality_metrics)
        for reason in ("bad_month", "blank_key", "bad_measure")
    }


def test_removes_duplicates_across_batches_and_restarts(spark, tmp_path):
    monthly_metrics = run_with_restart(
        spark, "stream_drop_resent_lines", tmp_path / "data", tmp_path / "out"
    )
    assert_same_rows(
        monthly_metrics,
        run_reference_query(tmp_path / "data", "stream_drop_resent_lines"),
    )
    deduplicated_df = (
        MonthlyTable(spark, f"{tmp_path}/out/EPD_distinct_lines")
        .read()
        .drop("source_file", "fingerprint")
    )
    assert (
        deduplicated_df.count()
        == deduplicated_df.distinct().count()
        == sum(row["kept_lines"] for row in monthly_metrics)
    )


def test_deduplicating_resent_batch_uses_single_shuffle(
    spark, awkward_dir, tmp_path, monkeypatch
):
    table = MonthlyTable(spark, str(tmp_path))
    lines_df = spark.read.parquet(f"{awkward_dir}/epd_lines.parquet")
    plans = []
    append_deduplicated_lines(table, lines_df)
    monkeypatch.setattr(
        table, "_write", lambda df: plans.append(get_physical_plan(df)) or {}
    )
    append_deduplicated_lines(table, lines_df)
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_deduplication_compares_only_lines_with_matching_keys(
    spark, tmp_path, monkeypatch
):
    def make_lines_df(name, *overrides):
        rows = [
            {"year_month": "202301", "source_file": f"{name}.csv", **override}
            for override in overrides
        ]
        return spark.read.parquet(
            f"{write_tables(tmp_path / name, epd_lines=rows)}/epd_lines.parquet"
        )

    def top_rows_spy(df, *args, **kwargs):
        compared_counts.append(df.filter("is_new").count())
        return top_rows(df, *args, **kwargs)

    table = MonthlyTable(spark, str(tmp_path / "table"))
    compared_counts = []
    monkeypatch.setattr(feed_streams, "top_rows", top_rows_spy)
    products = [{"bnf_code": str(code)} for code in range(40)]
    append_deduplicated_lines(
        table, make_lines_df("a", *products[:20], products[0], {"quantity": "1"})
    )
    append_deduplicated_lines(
        table, make_lines_df("b", *products[19:], {**products[2], "nic": ""})
    )
    counts_by_file = dict(table.read().groupBy("source_file").count().collect())
    assert counts_by_file == {"a.csv": 21, "b.csv": 21} and compared_counts == [4, 2]


def test_upsert_does_not_leak_scratch_tables_or_persisted_rdds(spark, tmp_path):
    def get_temp_resources():
        scratch_paths = set(
            Path(spark.conf.get("spark.checkpoint.dir")).glob("*/table-*")
        )
        return scratch_paths, set(spark.sparkContext._jsc.getPersistentRDDs())

    table = MonthlyTable(spark, str(tmp_path))
    initial_resources = get_temp_resources()
    for _ in range(2):
        table.upsert(
            spark.range(3).selectExpr("'202301' AS year_month"),
            lambda existing_df, new_df: existing_df.union(new_df),
        )
    assert table.read().count() == 6 and all(
        current <= initial
        for current, initial in zip(get_temp_resources(), initial_resources)
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_without_input_files_returns_no_rows(spark, tmp_path, name):
    write_tables(
        tmp_path, code_crosswalk=[], vmp_supersessions=[], price_concessions=[]
    )
    (tmp_path / f"{STREAMS[name]}.parquet").mkdir()
    assert getattr(api, name)(spark, str(tmp_path)).count() == 0
