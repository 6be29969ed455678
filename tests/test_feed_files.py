"""Tests for the ingestion, audit, run ledger and validation of landed feed files."""

import csv
import re
from pathlib import Path

import pytest

from rxlake import api
from rxlake.errors import ChangedInputError, MissingColumnsError
from rxlake.feeds import FEEDS, MEASURES
from rxlake.plans.ingest import jobs
from rxlake.plans.ingest.aggregate import COMMON_KEY
from rxlake.plans.ingest.delivery import _column_positions, _with_feed_columns
from rxlake.sources.csv_folder import CsvFiles
from rxlake.sources.delimited import RECORDS_PER_BLOCK
from rxlake.sources.outputs import OutputFolder
from tests.plain_files import is_number, parse_matching_files, parse_cell
from tests.support import (
    make_file_rows,
    assert_same_rows,
    write_landing_files,
    read_rows,
    rows_of,
    run_reference_query,
    collect_sorted_tuples,
    write_tables,
    capture_write_plans,
)

HOSPITAL_HEADER = (
    "YEAR_MONTH,ODS_CODE,VMP_SNOMED_CODE,TOTAL_QUANITY_IN_VMP_UNIT,INDICATIVE_COST"
)

# Synthetic files, deliberately malformed.
EDGE_CASE_FILES = {
    "a/EPD_202302.csv": '\N{BYTE ORDER MARK}"NIC",BNF_CODE,REGION_NAME\r\n\r\n'
    '1.5,0012,"a ""b"",\nc"\r\n2,NA\r\n3,x,y,z',
    "b [1]/EPD_202301 é+%.csv": 'BNF_CODE,NIC,NOTE\n0012, 4 ,4" gauze\n"",1e1,\n',
    "b [1]/EPD_202212.csv": "",
    "b [1]/EPD_tokens.csv": "NIC,ICB_CODE\n2,NULL\nn/a,None\n",
    "b [1]/EPD_latin.csv": "BNF_CODE,NIC\nné,1\n".encode("latin-1"),
    "b [1]/epd_202001.csv": "BNF_CODE,NIC\nignored,1\n",
    "199901/SCMD_PROVISIONAL_big.csv": HOSPITAL_HEADER
    + '\n202301,"R\nA",007,1,2' * (2 * RECORDS_PER_BLOCK + 5),
    "199901/SCMD_PROVISIONAL_header.csv": HOSPITAL_HEADER,
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd_files"), feed_files=make_file_rows(EDGE_CASE_FILES)
    )


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def files_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["as a table", "as real files"])
def base_dir(request, files_dir, tmp_path):
    if request.param == "as a table":
        return files_dir
    for file in read_rows(files_dir, "feed_files"):
        path = tmp_path / "landed" / file["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
    return str(tmp_path / "landed")


def parse_feed_files(data_dir):
    return [
        (feed, *file)
        for feed in FEEDS
        for file in parse_matching_files(data_dir, "feed_files", feed.file_glob, ",")
    ]


def test_ingested_aggregate_matches_reference_query(
    spark, files_dir, base_dir, tmp_path
):
    tables = {feed.table: [] for feed in FEEDS}
    for feed, _, header, records in parse_feed_files(files_dir):
        column_by_alias = {
            alias: column for column, alias in feed.header_aliases.items()
        }
        for record in records:
            tables[feed.table].append(
                {
                    column_by_alias.get(name, name.lower()): parse_cell(cell)
                    for name, cell in zip(header, record)
                }
            )
    reference_dir = write_tables(tmp_path / "lines", **tables)
    expected = [
        {"feed": feed.name}
        | {key: row.get(key, "") for key in COMMON_KEY}
        | {"product_code": row[feed.product]}
        | {name: row[name] for name in MEASURES}
        for feed in FEEDS
        for row in run_reference_query(reference_dir, f"ingest_{feed.name.lower()}")
    ]
    assert_same_rows(rows_of(api.ingest_feed_files(spark, base_dir)), expected)


def test_audit_reports_record_counts_and_schema_drift(
    spark, files_dir, base_dir, tmp_path
):
    expected = []
    for feed, path, header, records in parse_feed_files(files_dir):
        keys = (
            ["YEAR_MONTH", "ODSCode", "VMP_Code"]
            if feed.name == "SCMD"
            else [key.upper() for key in feed.keys]
        )
        target_columns, header = (
            keys + [name.upper() for name in MEASURES],
            header or [],
        )
        period_match = re.search(r"\d{4}(0[1-9]|1[0-2])", path.rpartition("/")[2])
        added = [c for c in target_columns if c not in header]
        dropped = [c for c in header if c not in target_columns]
        expected.append(
            (
                path,
                feed.name,
                period_match and period_match[0],
                len(records),
                *map("|".join, (header, added, dropped)),
            )
        )

    audit_rows = collect_sorted_tuples(
        api.feed_file_audit(spark, base_dir, tmp_path / "out")
    )
    assert [
        (path.rpartition("/landed/")[2], *rest) for path, *rest in audit_rows
    ] == sorted(expected)
    log_records = OutputFolder(spark, tmp_path / "out").read_log("file_audit").collect()
    assert (
        len(log_records) == len(expected)
        and len({record.run_id for record in log_records}) == 1
    )
    assert any(
        "INDICATIVE_COST>ACTUAL_COST" in record.columns_renamed
        for record in log_records
    )


def test_file_split_across_partitions_keeps_header_and_all_records(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "500")
    records = "".join(f"\r\n{i},202301,R{i % 2}" for i in range(200))
    (tmp_path / "SCMD_PROVISIONAL_202301.csv").write_text(
        f"\nINDICATIVE_COST,YEAR_MONTH,ODS_CODE{records}", newline=""
    )
    aggregate_df = api.ingest_feed_files(spark, str(tmp_path), feeds=["SCMD"])
    assert collect_sorted_tuples(aggregate_df.select("ods_code", "actual_cost")) == [
        ("R0", 9900),
        ("R1", 10000),
    ]
    assert api.feed_file_audit(spark, str(tmp_path)).first().raw_row_count == 200


def test_table_and_folder_readers_match_on_bare_cr_and_quoted_newlines_at_any_split_size(
    spark, tmp_path, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    records = '202301,RA,a\rb,5\r\n202301,"R\n\n""B"",\r\n"x,"c\nd",7\n\n202301,RC,4" gauze,1\n'
    files = {
        "SCMD_PROVISIONAL_1.csv": f'YEAR_MONTH,ODS_CODE,"NO\nTE",INDICATIVE_COST\n{records * 20}202301,"open\nend',
        "SCMD_PROVISIONAL_2.csv": f"{HOSPITAL_HEADER}\n{records * 5}202301,Ré".encode(
            "latin-1"
        ),
    }
    (tmp_path / "landed").mkdir()
    for file in make_file_rows(files):
        (tmp_path / "landed" / file["path"]).write_bytes(file["content"])
    table_dir = write_tables(tmp_path / "table", feed_files=make_file_rows(files))
    for base_dir, split_bytes in (
        (table_dir, 2**20),
        (f"{tmp_path}/landed", 2**20),
        (f"{tmp_path}/landed", 100),
    ):
        configure("spark.sql.files.maxPartitionBytes", str(split_bytes))
        aggregate_df = api.ingest_feed_files(spark, base_dir, feeds=["SCMD"])
        assert collect_sorted_tuples(
            aggregate_df.select("ods_code", "actual_cost")
        ) == [
            ('R\n\n"B",\r\nx', 140),
            ("RA", 100),
            ("RC", 20),
            ("open\nend", 0),
        ]


def test_ingest_scans_files_once_without_python_workers(
    spark, odd_dir, tmp_path, configure, monkeypatch
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    (tmp_path / "SCMD_PROVISIONAL_1.csv").write_text(
        f'{HOSPITAL_HEADER}\n202301,"R,""A""",007,1,2'
    )
    (tmp_path / "SCMD_PROVISIONAL_2.csv").write_text(
        "ODS_CODE,YEAR_MONTH\r\nRB,202302\r\n", newline=""
    )
    plans = capture_write_plans(spark, monkeypatch)
    for base_dir in (odd_dir, str(tmp_path)):
        api.ingest_feed_files(spark, base_dir, feeds=["SCMD"])
    assert re.findall(
        r"feed_files\.parquet|FileScan (?:text|csv|binaryFile)", "".join(plans)
    ) == [
        "feed_files.parquet",
        "FileScan text",
    ]

    (tmp_path / "SCMD_PROVISIONAL_breaks.csv").write_text(
        EDGE_CASE_FILES["199901/SCMD_PROVISIONAL_big.csv"]
    )
    api.ingest_feed_files(spark, str(tmp_path), feeds=["SCMD"])
    (csv_rescan,) = re.findall(r"FileScan csv.*", "".join(plans))
    assert re.findall(r"PROVISIONAL_(\w+)", csv_rescan) == ["breaks"]
    assert not re.search("Python|InArrow|InPandas", "".join(plans))


def test_table_and_folder_readers_match_on_repeated_headers_quotes_and_line_endings(
    spark, tmp_path
):
    header = "INDICATIVE_COST,ODS_CODE"
    multiline_record = '4,"two\r\nlines"\r\n'
    bodies = [
        f"1,RA\n{header}\n2,RA",
        '1,"""Big"" Trust"\r\n2,"""A"""\n',
        '1,"4" gauze\r\n\r\n2\r\n#3,\\\n,\n4,\r\n',
    ]
    files = {
        f"SCMD_PROVISIONAL_{i}{len(prefix)}.csv": f"\N{BYTE ORDER MARK}\r\n\n{header}\r\n{prefix}{body}"
        for i, body in enumerate(bodies)
        for prefix in ("", multiline_record)
    }
    table_dir = write_tables(tmp_path / "table", feed_files=make_file_rows(files))
    landing_dir = write_landing_files(tmp_path / "landed", files)
    assert collect_sorted_tuples(
        api.ingest_feed_files(spark, landing_dir)
    ) == collect_sorted_tuples(api.ingest_feed_files(spark, table_dir))
    assert [
        row[3] for row in collect_sorted_tuples(api.feed_file_audit(spark, landing_dir))
    ] == [3, 4, 2, 3, 5, 6]


def test_header_change_during_ingest_raises_and_writes_no_aggregate(
    spark, tmp_path, monkeypatch
):
    file_name = "SCMD_PROVISIONAL_202301.csv"
    original_read_lines = CsvFiles.read_lines

    def overwrite_then_read(*args):
        write_landing_files(
            tmp_path / "landed", {file_name: "INDICATIVE_COST,YEAR_MONTH\n5,202301\n"}
        )
        return original_read_lines(*args)

    landing_dir = write_landing_files(
        tmp_path / "landed", {file_name: "YEAR_MONTH,INDICATIVE_COST\n202301,5\n"}
    )
    monkeypatch.setattr(CsvFiles, "read_lines", overwrite_then_read)
    with pytest.raises(ChangedInputError, match=file_name):
        api.ingest_feed_files(spark, landing_dir, tmp_path / "out", feeds=["SCMD"])
    assert not (tmp_path / "out" / "SCMD_aggregate").exists()
    retry_df = api.ingest_feed_files(
        spark, landing_dir, tmp_path / "out", feeds=["SCMD"]
    )
    assert collect_sorted_tuples(retry_df.select("year_month", "actual_cost")) == [
        ("202301", 5)
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_scan_codegen_stays_within_jit_method_size_limit(
    spark, tmp_path, configure, capsys, feed
):
    """The JVM does not JIT-compile methods over 8,000 bytes; interpreting them doubles the processing time per file."""
    configure("spark.sql.adaptive.enabled", "false")
    landing_dir = write_landing_files(
        tmp_path / "landed", {"lines.csv": ",".join(feed.columns).upper()}
    )
    lines_df = CsvFiles(spark, [f"file:{landing_dir}/lines.csv"]).read_lines(
        *_column_positions(feed)
    )
    jobs.sum_by_key(
        feed, _with_feed_columns(lines_df, feed), ["path", "marks"]
    ).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_column_check_reports_missing_columns_and_type_counts(
    spark, files_dir, base_dir
):
    expected = []
    for feed, path, header, records in parse_feed_files(files_dir):
        present = {
            name.replace("REGIONAL_OFFICE", "REGION") if feed.name == "EPD" else name
            for name in header or []
        }
        required = {
            name.upper().replace("REGIONAL_OFFICE", "REGION")
            for name in feed.required_columns
        }
        missing = sorted(required - present)
        column_values = [
            [record[i] for record in records if (parse_cell(record[i]) or "").strip()]
            for i in range(len(header or []))
        ]
        column_types = [
            "empty" if not cells else "number" if all(map(is_number, cells)) else "text"
            for cells in column_values
        ]
        type_counts = map(column_types.count, ("number", "text", "empty"))
        expected.append((path, feed.name, "|".join(missing), not missing, *type_counts))
    actual = collect_sorted_tuples(api.required_columns_check(spark, base_dir))
    assert [
        (path.rpartition("/landed/")[2], *rest) for path, *rest in actual
    ] == sorted(expected)


def test_strict_check_error_lists_missing_columns(spark, odd_dir):
    with pytest.raises(
        MissingColumnsError, match=r"a/EPD_202302.csv lacks ACTUAL_COST\|ADQUSAGE"
    ):
        api.required_columns_check(spark, odd_dir, strict=True)


def test_strict_check_counts_all_invalid_files_and_rejects_empty_files(spark, tmp_path):
    for i in range(11):
        (tmp_path / f"EPD_{i}.csv").touch()
    (tmp_path / "SCMD_PROVISIONAL_1.csv").write_text(
        HOSPITAL_HEADER.replace("ODS_CODE", "TRUST")
    )
    with pytest.raises(
        MissingColumnsError,
        match=r"^12 files lack required columns \(.*NIC, ODS_CODE.*The first 10",
    ):
        api.required_columns_check(spark, str(tmp_path), strict=True)


def test_ledger_retains_previous_runs_and_reports_feed_without_files(
    spark, odd_dir, tmp_path
):
    api.ingest_run_ledger(spark, odd_dir, tmp_path, feeds=["scmd"])
    epd_entry, scmd_entry = sorted(
        api.ingest_run_ledger(spark, odd_dir, tmp_path).collect(),
        key=lambda row: row.feed,
    )

    assert epd_entry[1:7] == ("EPD", "202212", "202302", 5, 7, 4)
    assert scmd_entry[1:7] == (
        "SCMD",
        "000000",
        "000000",
        2,
        2 * RECORDS_PER_BLOCK + 5,
        1,
    )
    assert "EPD_202212_202302_agg" in epd_entry.parquet_output
    assert spark.read.parquet(epd_entry.parquet_output).count() == 4
    part_files = Path(epd_entry.csv_output).glob("*.csv")
    exported_rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines(keepends=True))
    ]
    assert {row["region_name"] for row in exported_rows} == {'a "b",\nc', "", "y"}

    output = OutputFolder(spark, tmp_path)
    assert collect_sorted_tuples(output.read_log("run_ledger").select("feed")) == [
        ("EPD",),
        ("SCMD",),
        ("SCMD",),
    ]
    assert (
        spark.read.csv(
            f"{tmp_path}/logs/run_ledger.csv", header=True, recursiveFileLookup=True
        ).count()
        == 3
    )
    assert collect_sorted_tuples(output.read_log("feed_failures").select("feed")) == [
        ("PCA",)
    ]


def test_feed_failure_does_not_stop_other_feeds(spark, odd_dir, monkeypatch):
    original_conform = jobs.conform

    def fail_for_epd(df, feed, *args):
        if feed.name == "EPD":
            raise RuntimeError("broken on purpose")
        return original_conform(df, feed, *args)

    monkeypatch.setattr(jobs, "conform", fail_for_epd)
    assert collect_sorted_tuples(
        api.ingest_feed_files(spark, odd_dir).select("feed")
    ) == [("SCMD",)]
    with pytest.raises(RuntimeError, match="broken on purpose"):
        api.ingest_feed_files(spark, odd_dir, feeds=["EPD"])
