"""Definitions of the three monthly medicine feeds and their mappings to the common schema.

EPD covers primary care prescribing, PCA covers pharmacy dispensing and SCMD covers medicines issued by hospitals.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

GEOGRAPHY_COLUMNS = ("region_name", "region_code", "icb_name", "icb_code")
MEASURES = ("quantity", "items", "total_quantity", "adqusage", "nic", "actual_cost")
COST_COLUMNS = ("nic", "actual_cost")

FACT_KEY = ("year_month", *GEOGRAPHY_COLUMNS, "vmp_amp", "vmp_amp_type")
FACT_MEASURES = ("quantity", "items", "total_quantity", "nic", "actual_cost")


@dataclass(frozen=True, eq=False)
class Feed:
    """Schema and column mappings for a feed.

    `keys` and `measures` map common schema names to source columns. `product` is the key that identifies the
    medicine; `cost` and `volume` are the default reporting measures. `line_key` is the expected unique key of a
    raw record. `header_aliases` maps columns to alternative file headers, and `audit_names` overrides the default
    uppercase key names in schema-drift audits.
    """

    name: str
    table: str
    file_glob: str
    columns: tuple[str, ...]
    keys: Mapping[str, str]
    measures: Mapping[str, str]
    product: str
    cost: str
    volume: str
    line_key: tuple[str, ...]
    header_aliases: Mapping[str, str] = field(default_factory=dict)
    audit_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def required_columns(self) -> tuple[str, ...]:
        """Source columns required for ingestion."""
        return (*self.keys.values(), *self.measures.values())

    def headers_of(self, column: str) -> tuple[str, ...]:
        """Return the accepted file headers for `column`, in order of preference."""
        alias = self.header_aliases.get(column)
        return (column.upper(), alias) if alias else (column.upper(),)


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


EPD = Feed(
    name="EPD",
    table="epd_lines",
    file_glob="EPD_*.csv",
    columns=(
        "year_month",
        "regional_office_name",
        "regional_office_code",
        "icb_name",
        "icb_code",
        "pco_name",
        "pco_code",
        "practice_name",
        "practice_code",
        "address_1",
        "address_2",
        "address_3",
        "address_4",
        "postcode",
        "bnf_chemical_substance",
        "chemical_substance_bnf_descr",
        "bnf_code",
        "bnf_description",
        "bnf_chapter_plus_code",
        "quantity",
        "items",
        "total_quantity",
        "adqusage",
        "nic",
        "actual_cost",
        "unidentified",
    ),
    keys={
        "year_month": "year_month",
        "region_name": "regional_office_name",
        "region_code": "regional_office_code",
        **_identity_mapping("icb_name", "icb_code", "bnf_code"),
    },
    measures=_identity_mapping(*MEASURES),
    product="bnf_code",
    cost="actual_cost",
    volume="quantity",
    line_key=("year_month", "practice_code", "bnf_code", "quantity"),
    header_aliases={
        "regional_office_name": "REGION_NAME",
        "regional_office_code": "REGION_CODE",
    },
)

PCA = Feed(
    name="PCA",
    table="pca_lines",
    file_glob="PCA_*.csv",
    columns=(
        "year_month",
        "region_name",
        "region_code",
        "icb_name",
        "icb_code",
        "dispenser_account_type",
        "bnf_presentation_code",
        "bnf_presentation_name",
        "snomed_code",
        "supplier_name",
        "unit_of_measure",
        "generic_bnf_equivalent_code",
        "generic_bnf_equivalent_name",
        "bnf_chemical_substance_code",
        "bnf_chemical_substance",
        "bnf_paragraph_code",
        "bnf_paragraph",
        "bnf_section_code",
        "bnf_section",
        "bnf_chapter_code",
        "bnf_chapter",
        "prep_class",
        "prescribed_prep_class",
        "items",
        "total_quantity",
        "nic",
        "pharmacy_advanced_service",
    ),
    keys={
        **_identity_mapping("year_month", *GEOGRAPHY_COLUMNS),
        "bnf_code": "bnf_presentation_code",
    },
    measures=_identity_mapping("items", "total_quantity", "nic"),
    product="bnf_code",
    cost="nic",
    volume="items",
    line_key=(
        "year_month",
        "icb_code",
        "dispenser_account_type",
        "bnf_presentation_code",
        "supplier_name",
    ),
)

SCMD = Feed(
    name="SCMD",
    table="scmd_lines",
    file_glob="SCMD_PROVISIONAL_*.csv",
    # The misspelling "quanity" matches the publisher's column name.
    columns=(
        "year_month",
        "ods_code",
        "vmp_snomed_code",
        "vmp_product_name",
        "unit_of_measure_identifier",
        "unit_of_measure_name",
        "total_quanity_in_vmp_unit",
        "indicative_cost",
    ),
    keys={**_identity_mapping("year_month", "ods_code"), "vmp_code": "vmp_snomed_code"},
    measures={
        "total_quantity": "total_quanity_in_vmp_unit",
        "actual_cost": "indicative_cost",
    },
    product="vmp_code",
    cost="actual_cost",
    volume="total_quantity",
    line_key=("year_month", "ods_code", "vmp_snomed_code"),
    audit_names={"ods_code": "ODSCode", "vmp_code": "VMP_Code"},
)

FEEDS = (EPD, PCA, SCMD)
PRIMARY_CARE_FEEDS = (EPD, PCA)
FEED_NAMES = tuple(feed.name for feed in FEEDS)
FEED_ROWS = tuple((name,) for name in FEED_NAMES)


def get_feed(name: str) -> Feed:
    """Look up a feed by name (case-insensitive)."""
    for feed in FEEDS:
        if feed.name == name.upper():
            return feed
    raise ValueError(f"unknown feed {name!r}; choose from {', '.join(FEED_NAMES)}")


def get_feeds(names: Iterable[str]) -> tuple[Feed, ...]:
    """Look up feeds by name, dropping duplicates."""
    return tuple(dict.fromkeys(get_feed(name) for name in names))
