"""End-to-end tests from raw files in a landing directory to reports."""

from rxlake import api
from rxlake.sources.outputs import OutputFolder
from tests.support import (
    make_file_rows,
    write_landing_files,
    make_timestamp,
    collect_sorted_tuples,
    write_tables,
)
from tests.workbooks import make_text_row, make_workbook

GENERIC = "35908211000001104"
OLD_CODE = "300000001"
PRESENTATION = "0101010C0AAAAAA"


def make_workbook_from_rows(*rows) -> bytes:
    return make_workbook("".join(make_text_row(*row) for row in rows))


# Synthetic test data.
LANDING_FILES = {
    "EPD_202503.csv": "YEAR_MONTH,REGIONAL_OFFICE_NAME,ICB_CODE,PRACTICE_CODE,BNF_CODE,ITEMS,ACTUAL_COST\n"
    f"202503,North,QA,A1,{PRESENTATION},2,10\n202504,South,QB,B1,{PRESENTATION},3,20\n",
    "SCMD_PROVISIONAL_202503.csv": "YEAR_MONTH,ODS_CODE,VMP_SNOMED_CODE,INDICATIVE_COST\n"
    f"202503,RA,{OLD_CODE},100\n202504,RB,{GENERIC},5\n",
    "trusts_202401.csv": "Organisation Code,ICB Code\nRA,QB\n",
    "trusts_202501.csv": "Organisation Code;ICB Code\nRA;QA\n",
    "fallback_trusts_1.csv": "ODS Code,ICB Code\nRA,QB\nRB,QB\n",
    "bnf_code_current_202503_version_88.csv": f"Chapter,Presentation Code\nGut,{PRESENTATION[1:]}\n",
    "mapping 20250301.xlsx": make_workbook_from_rows(
        ("Level", "BNF Code", "SNOMED Code"),
        ("VMP", PRESENTATION, GENERIC),
        ("VMPP", PRESENTATION, OLD_CODE),
    ),
    "replaced.xlsx": make_workbook_from_rows(
        ("VMPPrev", "VMPNew"), (OLD_CODE, "1"), (OLD_CODE, GENERIC)
    ),
    "concessions.xlsx": make_workbook_from_rows(
        ("YearMonth", "VMP", "Price_Concession"), ("202503", GENERIC, "9.5")
    ),
}


def test_imported_files_produce_reports_and_can_be_reimported(spark, tmp_path):
    landing_dir = write_landing_files(tmp_path / "landed", LANDING_FILES)
    data_dir = str(tmp_path / "data")
    assert dict(api.import_source_tables(spark, landing_dir, data_dir).collect()) == {
        "epd_lines": 2,
        "pca_lines": 0,
        "scmd_lines": 2,
        "bnf_hierarchy": 1,
        "trust_register": 4,
        "code_crosswalk": 2,
        "vmp_supersessions": 2,
        "price_concessions": 1,
    }
    assert collect_sorted_tuples(api.regional_cost_and_shortage(spark, data_dir)) == [
        ("North", 110, 2, 2, 100.0, 1, 1),
        ("South", 25, 2, 0, 0.0, 2, 2),
    ]
    exposure_df = api.practice_shortage_exposure(spark, data_dir)
    assert collect_sorted_tuples(
        exposure_df.select("practice_code", "shortage_items")
    ) == [("A1", 2), ("B1", 0)]

    new_files = {
        "EPD_202504.csv": "YEAR_MONTH\n202504\n",
        "EPD_latin.csv": "YEAR_MONTH\né\n".encode("latin-1"),
        "trusts_empty.csv": "",
        "loose.xlsx": make_workbook_from_rows(
            ("dm+d SNOMED id", "Full BNF"), ("42", "0202")
        ),
    }
    write_landing_files(tmp_path / "landed", new_files)
    reimport_counts = dict(
        api.import_source_tables(
            spark, landing_dir, data_dir, loose_headers=True
        ).collect()
    )
    epd_df = spark.read.parquet(f"{data_dir}/epd_lines.parquet")
    assert (
        reimport_counts["code_crosswalk"]
        == reimport_counts["epd_lines"]
        == epd_df.count()
        == 3
    )
    assert (
        api.resolve_snomed_codes(spark, data_dir)
        .filter("snomed_code = '42'")
        .first()
        .bnf_code
        == "0202"
    )
    skipped_files = OutputFolder(spark, data_dir).read_log("skipped_files").collect()
    assert {(file.path.rpartition("/")[2], file.problem) for file in skipped_files} >= {
        ("EPD_latin.csv", "not UTF-8"),
        ("trusts_empty.csv", "empty"),
    }


def test_mapping_files_are_resolved_with_lenient_header_matching(spark, tmp_path):
    files = {
        "a/old.csv": "Product code;BNF\n1;from old\n2;from old\n3;only here\n",
        "a/new.CSV": "BNF name,Old SNOMED,BNF Code,SNOMED Code (VMP),BNF Code\n"
        "x,9, 01.0 ,1,y\nx,9,second,1,y\nx,9,NA,2,y\n",
        "a/tied.XLSX": make_workbook_from_rows(
            ("SCTID", "BNFCode"), ("2", "loses"), ("4", "n/a"), ("nan", "04")
        ),
        "b/tied.xlsx": make_workbook_from_rows(("dm/d product", "bnf"), ("2.0", "02")),
        "b/~$tied.xlsx": "lock",
        "b/broken.xlsx": "not a workbook",
        "b/trusts.csv": "ODS Code,BNF\nRA,1\n",
        "b/empty.csv": "",
        "b/notes.txt": "SNOMED,BNF\n5,05\n",
    }
    file_rows = [
        file | {"modified_at": make_timestamp(1 if "old" in file["path"] else 2)}
        for file in make_file_rows(files)
    ]
    assert collect_sorted_tuples(
        api.resolve_mapping_files(
            spark, write_tables(tmp_path, lookup_files=file_rows), tmp_path
        )
    ) == [
        ("1", "01", "a/new.CSV", "snomed_code_vmp", "bnf_code"),
        ("2", "02", "b/tied.xlsx", "dm_d_product", "bnf"),
        ("3", "only here", "a/old.csv", "product_code", "bnf"),
    ]
    skipped_df = OutputFolder(spark, tmp_path).read_log("skipped_files").select("path")
    assert collect_sorted_tuples(skipped_df) == [
        ("b/broken.xlsx",),
        ("b/empty.csv",),
        ("b/trusts.csv",),
        ("b/~$tied.xlsx",),
    ]
