"""Tests for reading lookup files: CSVs with varying delimiters and header spellings, and Excel workbooks."""

import re

import pytest

from rxlake import api
from rxlake.plans.lookups.files import CODE_HEADERS, DETAIL_ALIASES, SNAPSHOT_GLOB
from rxlake.sources.delimited import RECORDS_PER_BLOCK
from rxlake.sources.outputs import OutputFolder
from tests.plain_files import parse_matching_files, parse_cell
from tests.support import make_file_rows, collect_sorted_tuples, write_tables
from tests.workbooks import make_text_row, make_workbook

CODE = "0" * 14

VALID_WORKBOOK = make_workbook(
    make_text_row("SNOMED", "Level", "BNF Code", "SNOMED Code", "bnf code")
    + '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="D2"><v>35908211000001104</v></c></row>'
    + '<row r="3"><c r="A3"><v>1</v></c><c r="B3" t="s"><v>1</v></c><c r="C3"/></row>'
    + '<row r="7"><c r="C7" t="inlineStr"><is><t> 012 </t></is></c><c r="E7"><v>9</v></c></row>',
    "<si><r><t>v</t></r><r><t>MP</t></r><rPh><t>hint</t></rPh></si><si><t/></si>",
)

# Synthetic test files, deliberately malformed.
EDGE_CASE_FILES = {
    "tie.csv": "a|b;c\n1|2;3\n",
    "quotes.csv": '\n\r\nName\t name \tN/A\r\n"x\ty\r\n""z"""\tNA\r\n \r\n"a"b\t4" x\t\t\tsurplus',
    "long.csv": "n;text\n"
    + "".join(f'{n};"line\n{n}"\n\n' for n in range(RECORDS_PER_BLOCK + 3)),
    "wide.csv": "a,b\n1,2".encode("utf-16"),
    "mark.csv": "\N{BYTE ORDER MARK}\n",
    "trusts_a.csv": "ODS Code|ICB code|Organisation Code|icb-code\nx||NA|y\nx|Q1|NA|y\nx|NULL\nx|Q2| NA",
    "trusts_b.csv": "ODSCode,Name\nRA,x\n",
    "bnf_code_current_202401_version_88.csv": f"a,b,Chapter\n{CODE}1,{CODE}1,x\n {CODE}2,{CODE}2\n"
    f"{CODE}1,{CODE}3,y\n1\nNA",
    "bnf_code_current_202402_version_88.csv": f"a\n{CODE}1\n{CODE}2\n3\n4\nNA",
    "bnf_code_current_x_version_88.csv": f"BNF 15,Pres Code,Chapter Name,BNF_CHAPTER\n1,{CODE}22,left,right\n2, ,a,b",
    "bnf_code_current_202403_version_88.csv": "Period,bnf15\n,5",
    "good.xlsx": VALID_WORKBOOK,
    "~$good.xlsx": VALID_WORKBOOK,
    "cut.xlsx": VALID_WORKBOOK[:200],
    "torn.xlsx": make_workbook(
        make_text_row("Level", "BNF", "SNOMED")
        + make_text_row("VMP", "1", "2")
        + "<row>"
    ),
    "lacking.xlsx": make_workbook(
        make_text_row("Level", "BNF") + make_text_row("VMP", "1")
    ),
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd_lookups"),
        lookup_files=make_file_rows(EDGE_CASE_FILES),
    )


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def files_dir(request):
    return request.getfixturevalue(request.param)


def to_upper_snake_case(name):
    return "_".join(re.findall("[A-Za-z0-9]+", name)).upper()


def to_lower_alphanumeric(name):
    return "".join(re.findall("[a-z0-9]", name.lower()))


def find_column_index(names, candidates):
    return next((names.index(name) for name in candidates if name in names), None)


def detect_code_column(header, records):
    if header is None:
        return "unreadable", None, None
    if (
        code_index := find_column_index(
            [to_lower_alphanumeric(name) for name in header], CODE_HEADERS
        )
    ) is not None:
        return "alias", code_index, None
    matches = (
        [cell for cell in cells if re.fullmatch("[0-9]{15}", cell.strip())]
        for cells in zip(*records)
    )
    match_rates = [len(codes) / len(records) for codes in matches]
    best_rate = max(match_rates, default=0)
    return (
        ("content", match_rates.index(best_rate), best_rate)
        if best_rate >= 0.6
        else ("none", None, None)
    )


def read_skipped_files(spark, out_dir):
    return dict(
        OutputFolder(spark, out_dir)
        .read_log("skipped_files")
        .select("path", "problem")
        .collect()
    )


def test_read_lookup_csv_preserves_cell_values(spark, files_dir):
    expected = [
        (path, record_no, column_no, name, parse_cell(cell))
        for path, header, records in sorted(
            parse_matching_files(files_dir, "lookup_files", "*.csv")
        )
        for record_no, record in enumerate(records, 1)
        for column_no, (name, cell) in enumerate(zip(header, record), 1)
    ]
    assert collect_sorted_tuples(api.read_lookup_csv(spark, files_dir)) == expected


def test_headers_are_normalized_to_three_styles(spark, files_dir):
    expected = [
        (
            path,
            column_no,
            name,
            to_upper_snake_case(name),
            "_".join(re.findall(r"[^\s_/\\:()\[\]]+", name.lower())),
            to_lower_alphanumeric(name),
            [to_upper_snake_case(other) for other in header].count(
                to_upper_snake_case(name)
            )
            > 1,
        )
        for path, header, _ in sorted(
            parse_matching_files(files_dir, "lookup_files", "*.csv")
        )
        for column_no, name in enumerate(header or [], 1)
    ]
    assert (
        collect_sorted_tuples(api.normalize_file_headers(spark, files_dir)) == expected
    )


def test_code_column_is_detected_by_alias_or_content(spark, files_dir):
    expected = []
    for path, header, records in sorted(
        parse_matching_files(files_dir, "lookup_files", SNAPSHOT_GLOB)
    ):
        detection_method, code_index, match_rate = detect_code_column(header, records)
        expected.append(
            (
                path,
                detection_method,
                *(
                    (None, None)
                    if code_index is None
                    else (code_index + 1, header[code_index])
                ),
                match_rate,
            )
        )
    assert collect_sorted_tuples(api.detect_code_column(spark, files_dir)) == expected


def test_snapshots_load_with_canonical_column_names(spark, files_dir):
    expected = {}
    for path, header, records in parse_matching_files(
        files_dir, "lookup_files", SNAPSHOT_GLOB
    ):
        _, code_index, _ = detect_code_column(header, records)
        month_match = re.search(r"bnf_code_current_(\d{6})", path)
        for record in records if code_index is not None else []:
            details = []
            for name, aliases in DETAIL_ALIASES.items():
                cells = [
                    parse_cell(cell)
                    for h, cell in zip(header, record)
                    if to_lower_alphanumeric(h)
                    in (to_lower_alphanumeric(name), *aliases)
                ]
                details.append(
                    cells[0]
                    if cells
                    else (
                        month_match[1] if month_match and name == "year_month" else None
                    )
                )
            if code := (parse_cell(record[code_index]) or "").strip():
                expected.setdefault((path, code.rjust(15, "0")), details)
    assert collect_sorted_tuples(api.load_hierarchy_files(spark, files_dir)) == [
        (*key, *expected[key]) for key in sorted(expected)
    ]


def test_load_trust_files_keeps_first_raw_record_per_trust(spark, files_dir):
    expected = {}
    for path, header, records in parse_matching_files(
        files_dir, "lookup_files", "trusts_*.csv"
    ):
        names = [to_upper_snake_case(name) for name in header or []]
        trust_index = find_column_index(
            names, ["ORGANISATION_CODE", "ODSCODE", "ODS_CODE"]
        )
        icb_index = find_column_index(
            names, ["HIGH_LEVEL_HEALTH_GEOGRAPHY", "ICB_CODE"]
        )
        for record_no, record in enumerate(
            [] if None in (trust_index, icb_index) else records, 1
        ):
            expected.setdefault(
                (path, record[trust_index]), (record[icb_index], record_no)
            )
    assert collect_sorted_tuples(api.load_trust_files(spark, files_dir)) == [
        (*key, *expected[key]) for key in sorted(expected)
    ]


def test_invalid_csv_files_are_logged_as_skipped(spark, odd_dir, tmp_path):
    for job in (api.read_lookup_csv, api.load_trust_files, api.load_hierarchy_files):
        job(spark, odd_dir, tmp_path)
    assert read_skipped_files(spark, tmp_path) == {
        "wide.csv": "not UTF-8",
        "mark.csv": "empty",
        "trusts_b.csv": "no HIGH_LEVEL_HEALTH_GEOGRAPHY column",
        "bnf_code_current_202402_version_88.csv": "no code column",
    }


def test_workbook_cell_text_is_preserved_and_invalid_workbooks_are_logged(
    spark, odd_dir, tmp_path
):
    assert collect_sorted_tuples(
        api.load_crosswalk_workbooks(spark, odd_dir, tmp_path)
    ) == [
        ("good.xlsx", 2, "vMP", None, "35908211000001104"),
        ("good.xlsx", 7, None, " 012 ", None),
    ]
    assert {
        path: reason.partition(":")[0]
        for path, reason in read_skipped_files(spark, tmp_path).items()
    } == {
        "~$good.xlsx": "lock file",
        "cut.xlsx": "not a valid workbook",
        "torn.xlsx": "not a valid workbook",
        "lacking.xlsx": "no SNOMED_CODE column",
    }


def test_loads_all_rows_of_large_workbook_from_directory(spark, tmp_path):
    rows = [("VMP", f"{i:015d}", str(10**16 + i)) for i in range(4500)]
    sheet_xml = "".join(
        make_text_row(*row)
        for row in [("VMP / VMPP/ AMP / AMPP", "BNF", "SNOMED"), *rows]
    )
    (tmp_path / "release.xlsx").write_bytes(make_workbook(sheet_xml))
    loaded_df = api.load_crosswalk_workbooks(spark, str(tmp_path)).drop("path")
    assert collect_sorted_tuples(loaded_df) == [
        (sheet_row, *row) for sheet_row, row in enumerate(rows, 2)
    ]
