"""Tests common to all jobs: empty input handling, CLI invocation and physical plan checks."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from rxlake import api, cli
from rxlake.errors import MissingInputError
from rxlake.sources import scratch
from tests.support import (
    COLUMNS,
    get_physical_plan,
    run_job,
    run_reference_query,
    write_tables,
)

JOBS_REQUIRING_INPUT = {
    "ingest_epd",
    "ingest_pca",
    "ingest_scmd",
    "build_product_dimension",
    "full_refresh",
}

# Reports that list every feed, column or table even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_column_cardinality": 61,
    "cleaning_step_audit": 3,
    "column_cardinality": 61,
    "domain_check": 4,
    "feed_correlations": 3,
    "feed_duplicates": 3,
    "mapping_coverage": 1,
    "measure_sign_check": 11,
    "month_parse_check": 4,
    "numeric_profile": 11,
    "orphan_codes": 3,
    "quality_assessment": 4,
    "quality_report": 298,
    "unmapped_code_impact": 3,
    "import_source_tables": 8,
}


def test_jobs_handle_empty_tables_and_release_unused_scratch_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path, **dict.fromkeys(COLUMNS, []))

    def get_row_count_or_error(job_name):
        try:
            return len(run_job(spark, getattr(api, job_name), data_dir))
        except Exception as error:
            return (
                MissingInputError
                if isinstance(error, MissingInputError)
                else str(error)
            )

    with ThreadPoolExecutor(4) as pool:
        outcomes = dict(zip(api.__all__, pool.map(get_row_count_or_error, api.__all__)))
    assert outcomes == dict.fromkeys(
        api.__all__, 0
    ) | EMPTY_INPUT_ROW_COUNTS | dict.fromkeys(JOBS_REQUIRING_INPUT, MissingInputError)


def test_report_pushes_down_month_filter_and_prunes_columns(
    spark, sample_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plan = get_physical_plan(
        api.hospital_cost_by_chapter(spark, sample_dir, month="202401")
    )
    assert "StringContains(year_month,202401)" in plan
    scanned_columns = {
        column
        for schema in re.findall(r"ReadSchema: struct<(.*?)>", plan)
        for column in re.findall(r"(\w+):", schema)
    }
    assert "indicative_cost" in scanned_columns
    assert not scanned_columns & {
        "total_quanity_in_vmp_unit",
        "actual_cost",
        "nic",
        "icb_name",
        "vmp",
    }


@pytest.mark.parametrize(
    "name",
    ["monthly_cost_series", "rolling_features", "seasonal_decompose", "kpss_test"],
)
def test_series_jobs_shuffle_by_series_once_and_stay_in_the_jvm(
    spark, sample_dir, name
):
    plan = get_physical_plan(getattr(api, name)(spark, sample_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(feed", plan)) == 1
    assert "SinglePartition" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "regional_cost_and_shortage",
        "hierarchy_cost_rollup",
        "practice_shortage_exposure",
    ],
)
def test_jobs_do_not_force_broadcast_of_unbounded_tables(
    spark, sample_dir, like_a_cluster, name
):
    assert not re.search(
        "Broadcast|Cartesian", get_physical_plan(getattr(api, name)(spark, sample_dir))
    )


def test_care_board_geography_does_not_shuffle_by_bnf_code(spark, sample_dir):
    shuffles = re.findall(
        r"Exchange hashpartitioning\(.*",
        get_physical_plan(api.care_board_geography(spark, sample_dir)),
    )
    assert shuffles and not any("bnf_code" in shuffle for shuffle in shuffles)


@pytest.mark.parametrize("name", ["monthly_totals", "shortage_kpis"])
def test_all_months_report_scans_each_feed_once(
    spark, sample_dir, configure, monkeypatch, name
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plans = []
    original_write_and_read = scratch.write_and_read
    monkeypatch.setattr(
        scratch,
        "write_and_read",
        lambda df, path, **kwargs: plans.append(get_physical_plan(df))
        or original_write_and_read(df, path, **kwargs),
    )
    plans.append(get_physical_plan(getattr(api, name)(spark, sample_dir)))
    assert sorted(re.findall(r"(\w+)_lines\.parquet", "".join(plans))) == [
        "epd",
        "pca",
        "scmd",
    ]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    file, *_ = scratch.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.rxlake.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor can reach"):
        scratch.get_shared_folder(spark)


def test_cli_passes_options_and_saves_result(spark, sample_dir, tmp_path):
    args = [
        "top_hospital_boards",
        sample_dir,
        "--count",
        "1",
        "--months",
        "202503",
        "202504",
        "202505",
    ]
    assert cli.main([*args, "--save", f"{tmp_path}/top.csv"]) == 0
    saved_df = spark.read.csv(f"{tmp_path}/top.csv", header=True, escape='"').select(
        "measure", "icb_name"
    )
    top_boards = [
        row
        for row in run_reference_query(sample_dir, "top_hospital_boards")
        if row["board_rank"] == 1
    ]
    assert dict(saved_df.collect()) == {
        row["measure"]: row["icb_name"] for row in top_boards
    }


def test_cli_returns_nonzero_exit_code_on_failure(spark, tmp_path):
    assert (
        cli.main(["full_refresh", str(tmp_path), "--out-dir", f"{tmp_path}/out"]) == 1
    )
