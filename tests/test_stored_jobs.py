"""Tests for jobs that persist data: outputs, error handling and recovery after a failure."""

import json
import os
import re
from decimal import Decimal
from pathlib import Path

import pytest

from rxlake import api
from rxlake.errors import MissingColumnsError, MissingInputError, ReconciliationError
from rxlake.feeds import EPD, FEED_NAMES, PCA
from rxlake.plans.ingest.incremental import HospitalMeasuresTable, IncrementalAggregate
from rxlake.plans.warehouse import stages
from rxlake.plans.warehouse.catalog import Warehouse
from rxlake.plans.warehouse.stages import validate_reconciliation
from rxlake.sources import filesystem
from rxlake.sources.outputs import OutputFolder
from rxlake.sources.tables import create_small_df
from tests.awkward import make_edge_case_tables
from tests.small_world import (
    make_scmd_row,
    make_epd_row,
    make_concession_rows,
    write_test_dataset,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    rows_of,
    run_reference_query,
    collect_sorted_tuples,
    write_tables,
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def inject_write_failure(monkeypatch, module, function_name, path_substring):
    """Patch a write function to raise SimulatedJobFailure before writing to a matching path."""
    original_write = getattr(module, function_name)

    def failing_write(first_arg, path, *args):
        if path_substring in path:
            raise SimulatedJobFailure
        original_write(first_arg, path, *args)

    monkeypatch.setattr(module, function_name, failing_write)


def write_tables_except(data_dir, *excluded, **overrides):
    tables = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if name not in excluded
    }
    return write_tables(data_dir, **tables | overrides)


def list_table_versions(out_dir, table):
    return sorted((Path(out_dir) / table).iterdir())


def test_ingest_names_output_by_period_and_audits_each_file(spark, tmp_path):
    lines = [
        {
            "source_file": "SCMD_PROVISIONAL_202403.csv",
            "year_month": "202301",
            "indicative_cost": " 2 ",
        },
        {
            "source_file": "SCMD_PROVISIONAL_202403.csv",
            "year_month": "202301",
            "indicative_cost": "abc",
        },
        {
            "source_file": "SCMD_PROVISIONAL_202302.csv",
            "year_month": "202301",
            "indicative_cost": "-0.5",
        },
    ]
    aggregate_df = api.ingest_scmd(
        spark, write_tables(tmp_path, scmd_lines=lines), tmp_path / "out"
    )
    assert collect_sorted_tuples(aggregate_df) == [
        ("202301", "", "", 0, 0, 0, 0, 0, Decimal("1.5"))
    ]
    (version_dir,) = list_table_versions(tmp_path / "out", "SCMD_aggregate")
    assert {path.suffix for path in version_dir.glob("SCMD_202302_202403_agg.*")} == {
        ".parquet",
        ".csv",
    }
    output = OutputFolder(spark, tmp_path / "out")
    assert collect_sorted_tuples(
        output.read_log("file_audit").select("period", "raw_row_count")
    ) == [("202302", 1), ("202403", 2)]
    assert collect_sorted_tuples(
        output.read_log("run_ledger").select("total_input_rows", "aggregated_rows")
    ) == [(3, 1)]


@pytest.mark.parametrize("tables", [{}, {"epd_lines": []}])
def test_ingest_fails_without_input(spark, tmp_path, tables):
    with pytest.raises(MissingInputError):
        api.ingest_epd(spark, write_tables(tmp_path, **tables))


def test_missing_feed_is_skipped_only_when_optional(spark, tmp_path):
    data_dir = write_tables_except(tmp_path, "epd_lines")
    assert collect_sorted_tuples(
        api.map_primary_care(spark, data_dir, tmp_path / "out")
        .select("feed")
        .distinct()
    ) == [("PCA",)]
    output = OutputFolder(spark, tmp_path / "out")
    assert output.read_log("feed_failures").first().feed == "EPD"
    stage_metrics = output.read_log("stages").first()
    assert stage_metrics.written == output.load("PCA_facts").count()
    assert stage_metrics.quarantined == output.load("PCA_quarantine").count()
    assert api.build_product_dimension(spark, data_dir, tmp_path / "out").count() > 0
    with pytest.raises(MissingInputError, match="epd_lines"):
        api.map_secondary_care(spark, data_dir)


def test_dimension_fails_if_no_feed_has_facts(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no feed has facts"):
        api.build_product_dimension(
            spark,
            write_tables_except(tmp_path, epd_lines=[], pca_lines=[], scmd_lines=[]),
        )


@pytest.mark.parametrize(
    ("table", "column"),
    [("price_concessions", "vmp"), ("vmp_supersessions", "vmp_new")],
)
def test_clean_facts_reports_missing_column(
    spark, awkward_dir, tmp_path, table, column
):
    data_dir = write_tables_except(tmp_path, table)
    spark.read.parquet(f"{awkward_dir}/{table}.parquet").drop(column).write.parquet(
        f"{data_dir}/{table}.parquet"
    )
    with pytest.raises(MissingColumnsError, match=f"lacks required columns: {column}"):
        api.clean_facts(spark, data_dir)


def test_refresh_compresses_large_csv_exports_and_avoids_redundant_repartitioning(
    spark, tmp_path, monkeypatch
):
    lines = [
        make_epd_row(product, month_index)
        for product in "AB"
        for month_index in range(3)
    ]
    repartition_calls = []
    original_by_month = stages.by_month
    out_dir = tmp_path / "out"
    monkeypatch.setattr(
        stages,
        "by_month",
        lambda df: repartition_calls.append(df) or original_by_month(df),
    )
    api.full_refresh(spark, write_test_dataset(tmp_path, epd_lines=lines), out_dir)
    # Only the hospital facts need repartitioning by month, because they are aggregated by different keys.
    assert len(repartition_calls) == 1
    for table in ("EPD_aggregate", "EPD_facts", "EPD_clean"):
        (csv_dir,) = out_dir.glob(f"{table}/*/*.csv")
        stored_df = OutputFolder(spark, out_dir).load(table)
        csv_df = spark.read.csv(
            str(csv_dir), stored_df.schema, header=True, escape='"', enforceSchema=False
        )
        assert {part_file.suffix for part_file in csv_dir.glob("part-*")} == {
            ".gz"
        } and stored_df.count() == 6
        assert_same_rows(rows_of(csv_df.fillna("")), rows_of(stored_df.fillna("")))


def test_refresh_recomputes_when_source_changes(spark, tmp_path):
    data_dir = write_tables_except(tmp_path)
    api.full_refresh(spark, data_dir, data_dir)
    write_tables(tmp_path, pca_lines=[])
    assert_same_rows(
        rows_of(api.full_refresh(spark, data_dir, data_dir)),
        run_reference_query(data_dir, "full_refresh"),
    )


def test_refresh_uses_requested_input_when_switching_data_dirs(spark, tmp_path):
    data_dirs = {
        cost: write_test_dataset(
            tmp_path / str(cost), epd_lines=[make_epd_row("A", 0, cost=cost)]
        )
        for cost in (1, 2)
    }
    for cost in (1, 2, 1):
        stages_df = api.full_refresh(spark, data_dirs[cost], tmp_path / "out").filter(
            "feed = 'EPD' AND row_count > 0"
        )
        assert [row.nic for row in stages_df.collect()] == [cost] * 4


def test_reconciliation_fails_on_cost_mismatch(spark):
    costs = {"raw": 3, "ingested": 3, "quarantined": 1, "mapped": 2, "clean": 0}
    rows = [
        (feed, stage, cost, cost)
        for feed in FEED_NAMES
        for stage, cost in costs.items()
    ]
    balanced_df = create_small_df(
        spark, rows, "feed string, stage string, nic int, actual_cost int"
    )
    validate_reconciliation(balanced_df)
    with pytest.raises(
        ReconciliationError, match="EPD nic: raw=3, ingested=3, mapped=5, quarantined=1"
    ):
        validate_reconciliation(balanced_df.replace(2, 5))


def test_path_fingerprint_detects_same_size_overwrite_of_nested_file(spark, tmp_path):
    part_file = tmp_path / "month=1" / "part"
    part_file.parent.mkdir()
    part_file.write_text("1")
    os.utime(part_file, (0, 0))
    original_fingerprint = filesystem.path_fingerprint(spark, str(tmp_path))
    assert filesystem.path_fingerprint(spark, str(tmp_path)) == original_fingerprint
    part_file.write_text("2")
    assert filesystem.path_fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_stored_aggregate_is_invalidated_when_source_changes(spark, tmp_path, caplog):
    data_dir = write_test_dataset(tmp_path, epd_lines=[make_epd_row("A", 0, cost=1)])
    api.ingest_epd(spark, data_dir, data_dir)
    assert "EPD_aggregate" in Warehouse(spark, data_dir).aggregate(EPD).inputFiles()[0]
    write_tables(
        tmp_path,
        epd_lines=[make_epd_row("A", 0, cost=1), make_epd_row("A", 0, cost=500)],
    )
    assert api.map_primary_care(spark, data_dir, data_dir, ["EPD"]).first().nic == 501
    assert "EPD_aggregate" in caplog.text


def test_stored_clean_facts_use_partition_pruning_and_reflect_new_concessions(
    spark, tmp_path, configure
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    data_dir = write_test_dataset(
        tmp_path, epd_lines=[make_epd_row("A", 25), make_epd_row("A", 26)]
    )
    api.clean_facts(spark, data_dir, data_dir)
    report_df = api.regional_cost_and_shortage(spark, data_dir)
    assert re.search(
        r"EPD_clean.*PartitionFilters: \[month#\d+ IN \(202503,202504,202505\)\]",
        get_physical_plan(report_df),
    )
    assert report_df.select("fact_rows", "flagged_rows").first() == (1, 0)
    write_tables(tmp_path, price_concessions=make_concession_rows("A", 26))
    assert api.regional_cost_and_shortage(spark, data_dir).first().flagged_rows == 1


def test_short_codes_are_exported_in_lexicographic_order(spark, sample_dir, tmp_path):
    codes = [
        code
        for (code,) in collect_sorted_tuples(
            api.short_product_codes(spark, sample_dir, tmp_path)
        )
    ]
    part_files = sorted(tmp_path.rglob("part-*.csv"))
    assert [
        line
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    ] == codes


def test_quality_report_is_single_nested_json_document(spark, awkward_dir, tmp_path):
    api.quality_report(spark, awkward_dir, tmp_path)
    (path,) = tmp_path.rglob("quality_report.json")
    report = json.loads(path.read_text())
    assert list(report) == ["EPD", "PCA", "SCMD", "MAP", "cross_dataset"]
    assert report["PCA"]["expected_columns_missing"] == []
    assert report["PCA"]["columns_per_type"] == {
        "string": 7,
        "decimal(38,6)": 5,
        "int": 1,
    }
    assert report["PCA"]["constant_columns"] == [
        "vmp_amp_type",
        "quantity",
        "actual_cost",
    ]
    assert "202313" in report["EPD"]["columns"]["year_month"]["bad_examples"]
    assert report["MAP"]["columns"]["vmp_amp_type"]["unknown_values"] == []
    assert "99999999999999999" in report["cross_dataset"]["SCMD"]["sample_unmatched"]


def test_incremental_load_is_idempotent_and_preserves_unaffected_partitions(
    spark, tmp_path, monkeypatch
):
    source_rows = [
        ("a", "202301", "1"),
        ("b", "202302", "10"),
        ("c", "202303", "100"),
        ("c", "202302", "1000"),
    ]
    write_tables(
        tmp_path,
        pca_lines=[
            dict(zip(("source_file", "year_month", "nic"), row)) for row in source_rows
        ],
    )
    lines_df = spark.read.parquet(f"{tmp_path}/{PCA.table}.parquet")
    table_path = f"{tmp_path}/stored"

    initial_aggregate = IncrementalAggregate(spark, table_path, PCA)
    assert initial_aggregate.load(lines_df.filter("source_file < 'c'")) == 2
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        inject_write_failure(patch, filesystem, "write_text", "commits")
        IncrementalAggregate(spark, table_path, PCA).load(lines_df)

    resumed_aggregate = IncrementalAggregate(spark, table_path, PCA)
    assert (resumed_aggregate.load(lines_df), resumed_aggregate.load(lines_df)) == (
        1,
        0,
    )
    assert collect_sorted_tuples(
        resumed_aggregate.table.read().select(
            "year_month", "nic", "line_count", "first_file", "last_file"
        )
    ) == [
        ("202301", 1, 1, "a", "a"),
        ("202302", 1010, 2, "b", "c"),
        ("202303", 100, 1, "c", "c"),
    ]
    assert collect_sorted_tuples(resumed_aggregate.loaded_files()) == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]
    assert (
        resumed_aggregate.table.folders["202301"]
        == initial_aggregate.table.folders["202301"]
    )
    superseded = resumed_aggregate.table.superseded_folders()
    assert (
        len(superseded) == 3
        and initial_aggregate.table.folders["202302"][0] in superseded
    )


def test_revision_merge_is_order_independent_and_recovers_from_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    revisions_df = spark.read.parquet(f"{awkward_dir}/scmd_revisions.parquet")
    HospitalMeasuresTable(spark, str(tmp_path)).apply_revisions(
        revisions_df.filter("row_ord % 2 = 1")
    )
    HospitalMeasuresTable(spark, str(tmp_path)).store_provisional(
        spark.read.parquet(f"{awkward_dir}/scmd_lines.parquet")
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        inject_write_failure(patch, filesystem, "write_text", "commits")
        HospitalMeasuresTable(spark, str(tmp_path)).apply_revisions(revisions_df)
    measures_table = HospitalMeasuresTable(spark, str(tmp_path))
    measures_table.apply_revisions(
        revisions_df.filter("row_ord % 2 = 0 OR row_ord < 100")
    )
    assert_same_rows(
        rows_of(measures_table.current()),
        run_reference_query(awkward_dir, "merge_hospital_revisions"),
    )


def test_merge_deletes_provisional_rows_missing_from_new_snapshot(spark, tmp_path):
    def run_merge(*lines):
        data_dir = write_tables(
            tmp_path, scmd_lines=lines, scmd_revisions=[make_scmd_row("revised", 1, 7)]
        )
        merged_df = api.merge_hospital_revisions(spark, data_dir, tmp_path / "out")
        return collect_sorted_tuples(
            merged_df.select("vmp_code", "actual_cost", "status")
        )

    assert (
        len(
            run_merge(
                make_scmd_row("stays", 0, 1),
                make_scmd_row("revised", 1, 2),
                make_scmd_row("withdrawn", 2, 3),
            )
        )
        == 3
    )
    assert run_merge(make_scmd_row("stays", 0, 4)) == [
        ("revised", 7, "inserted"),
        ("stays", 4, "provisional"),
    ]


def test_merge_quarantines_lines_with_invalid_keys(spark, tmp_path):
    valid_row = {"year_month": "202301", "ods_code": "RA", "vmp_snomed_code": "1"}
    bad_month_row = valid_row | {"year_month": "202313"}
    blank_key_row = valid_row | {"ods_code": " "}
    write_tables(
        tmp_path, scmd_lines=[valid_row, bad_month_row], scmd_revisions=[blank_key_row]
    )
    assert (
        api.merge_hospital_revisions(spark, str(tmp_path), tmp_path / "out")
        .first()
        .status
        == "provisional"
    )
    rejected_df = OutputFolder(spark, tmp_path / "out").load("SCMD_rejected")
    assert collect_sorted_tuples(rejected_df.select("reason", "ods_code")) == [
        ("bad_month", "RA"),
        ("blank_key", " "),
    ]
