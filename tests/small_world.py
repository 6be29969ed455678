"""A synthetic dataset small enough to calculate every report by hand.

Generics A and B share a substance and C has a different one; all three are in the BNF hierarchy. X is unclassified.
"""

from tests.support import get_month_start, write_tables

GENERIC_CODES = {name: f"1000000000000000{index}" for index, name in enumerate("ABCX")}
PRESENTATION_CODES = {name: f"0101010000{name * 5}" for name in GENERIC_CODES}
GENERIC_NAME_BY_CODE = {code: name for name, code in GENERIC_CODES.items()}
REGIONS = {"QA": "North", "QB": "South"}


def year_month(month_offset: int) -> str:
    return f"{get_month_start(month_offset):%Y%m}"


def make_epd_row(
    product: str, month_offset: int, items=1, cost=10, icb_code="QA", **overrides
) -> dict:
    return {
        "year_month": year_month(month_offset),
        "regional_office_name": REGIONS.get(icb_code),
        "icb_name": f"Board {icb_code}",
        "icb_code": icb_code,
        "bnf_code": PRESENTATION_CODES.get(product, product),
        "source_file": f"EPD_{year_month(month_offset)}.csv",
        **dict.fromkeys(("items", "total_quantity"), str(items)),
        **dict.fromkeys(("nic", "actual_cost"), str(cost)),
    } | overrides


def make_pca_row(
    product: str, month_offset: int, items=1, cost=10, icb_code="QA"
) -> dict:
    return make_epd_row(
        product,
        month_offset,
        items,
        cost,
        icb_code,
        bnf_presentation_code=PRESENTATION_CODES[product],
    )


def make_scmd_row(product: str, month_offset: int, cost=10, trust_code="RA") -> dict:
    code = GENERIC_CODES.get(product, product)
    return {
        "year_month": year_month(month_offset),
        "ods_code": trust_code,
        "vmp_snomed_code": code,
        "indicative_cost": str(cost),
    }


def make_concession_rows(product: str, *month_offsets: int) -> list[dict]:
    return [
        {
            "year_month": year_month(offset),
            "vmp": GENERIC_CODES[product],
            "price_concession": "9",
        }
        for offset in month_offsets
    ]


def write_test_dataset(data_dir, **tables) -> str:
    lookup_tables = {
        "code_crosswalk": [
            {
                "product_level": "VMP",
                "bnf_code": PRESENTATION_CODES[name],
                "snomed_code": code,
            }
            for name, code in GENERIC_CODES.items()
        ],
        "bnf_hierarchy": [
            {
                "source_file": "bnf_code_current_202301_version_88.csv",
                "bnf_chapter": chapter,
                "bnf_chemical_substance_code": substance,
                "bnf_presentation": f"{name} tablets",
                "bnf_presentation_code": PRESENTATION_CODES[name],
            }
            for name, chapter, substance in (
                ("A", "Gut", "s1"),
                ("B", "Gut", "s1"),
                ("C", "Eye", "s2"),
            )
        ],
        "trust_register": [
            {
                "source_list": "primary",
                "organisation_code": f"R{letter}",
                "high_level_health_geography": f"Q{letter}",
            }
            for letter in "AB"
        ],
    }
    empty_tables = dict.fromkeys(
        (
            "epd_lines",
            "pca_lines",
            "scmd_lines",
            "vmp_supersessions",
            "price_concessions",
        ),
        [],
    )
    return write_tables(data_dir, **empty_tables | lookup_tables | tables)
