"""Map all feeds to the month, care board and product grain, and enrich products with the therapeutic hierarchy.

Primary care is mapped from presentation to product; hospital data is mapped from trust to board. The crosswalk is
joined to aggregates rather than raw lines, so even a hot key has only one row per month and location.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rxlake.feeds import FACT_KEY, FACT_MEASURES, GEOGRAPHY_COLUMNS
from rxlake.functions.text import matches_glob, trim_to_null, or_empty, pad_code, strip
from rxlake.operators.lookup import Lookup
from rxlake.operators.ordering import first_per_key
from rxlake.plans.ingest.aggregate import select_keys_and_measures
from rxlake.plans.lookups.crosswalk import GENERIC
from rxlake.plans.lookups.files import SNAPSHOT_GLOB

PRODUCT_KEY = ("vmp_amp", "vmp_amp_type")
LEVELS = (
    "bnf_chapter",
    "bnf_section",
    "bnf_paragraph",
    "bnf_subparagraph",
    "bnf_chemical_substance",
)

_DETAIL_COLUMNS = (
    "bnf_presentation",
    "year_month",
    *(name for level in LEVELS for name in (level, f"{level}_code")),
)
DIMENSION_COLUMNS = (
    *PRODUCT_KEY,
    "bnf_code",
    "bnf_presentation_code",
    *_DETAIL_COLUMNS,
    "product_code",
)
_INTERMEDIATE_COLUMNS = (
    "product_code",
    "bnf_code",
    "bnf_presentation_code",
    "year_month",
)


def _sum_facts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(
            F.sum(name).alias(name)
            for name in [name for name in df.columns if name in FACT_MEASURES]
        )
    )


def _join_products(aggregate: DataFrame, products: DataFrame, how: str) -> DataFrame:
    lookup = products.select(
        col("bnf_code").alias("presentation"), "vmp_amp", "vmp_amp_type"
    )
    return aggregate.join(lookup, strip("bnf_code") == col("presentation"), how).drop(
        "presentation"
    )


def with_products(aggregate: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join to the resolved `products` on the trimmed `bnf_code`, adding `vmp_amp` and `vmp_amp_type`."""
    return _join_products(aggregate, products, "inner")


def filter_mappable_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the lines that `with_products` would keep. Only the codes are looked up, to avoid shuffling the lines."""
    code_lookup = Lookup.measure(products.select("bnf_code"), ["bnf_code"])
    return code_lookup.attach(
        lines.withColumn("bnf_code", strip("bnf_code")), "left_semi"
    )


def get_unmatched_product_rows(aggregate: DataFrame, products: DataFrame) -> DataFrame:
    """Return the rows that `with_products` drops, unchanged."""
    return _join_products(aggregate, products, "left_anti")


def aggregate_primary_care_facts(
    aggregate: DataFrame, products: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Roll up a prescribing or dispensing aggregate from presentations to products.

    The result is partitioned by the keys in `partition_cols`, if given, without an additional shuffle.
    """
    mapped_df = with_products(aggregate, products)
    totals = _sum_facts(
        mapped_df.repartition(*partition_cols) if partition_cols else mapped_df,
        FACT_KEY,
    )
    return select_keys_and_measures(totals, FACT_KEY, FACT_MEASURES)


def boards_by_trust(register: DataFrame) -> DataFrame:
    """Return the first `icb_code` for each `ods_code`, preferring the primary list over the fallback list.

    A trust on the primary list with no board still counts as matched, with an empty `icb_code`.
    """
    trusts = register.filter(
        col("source_list").isin("primary", "fallback")
    ).withColumns(
        {
            "ods_code": or_empty("organisation_code"),
            "icb_code": or_empty("high_level_health_geography"),
        }
    )
    return first_per_key(
        trusts,
        ["ods_code"],
        col("source_list") != "primary",
        "row_ord",
        keep=["icb_code"],
    )


def board_geography(prescribing: DataFrame) -> DataFrame:
    """Return the name and region of each `icb_code` from its earliest month in the mapped prescribing rows."""
    attribute_cols = ["region_name", "region_code", "icb_name"]
    geography = prescribing.select("year_month", *GEOGRAPHY_COLUMNS).distinct()
    return first_per_key(
        geography, ["icb_code"], "year_month", *attribute_cols, keep=attribute_cols
    )


def with_boards(aggregate: DataFrame, boards: DataFrame) -> DataFrame:
    """Inner join hospital rows to `boards`, adding `icb_code` and the generic's `vmp_amp` and `vmp_amp_type`."""
    joined_df = aggregate.join(boards, "ods_code")
    return joined_df.withColumns(
        {"vmp_amp": col("vmp_code"), "vmp_amp_type": lit(GENERIC)}
    )


def get_unmatched_trust_rows(aggregate: DataFrame, boards: DataFrame) -> DataFrame:
    """Return the rows that `with_boards` drops, unchanged."""
    return aggregate.join(boards, "ods_code", "left_anti").select(*aggregate.columns)


def aggregate_secondary_care_facts(
    aggregate: DataFrame, boards: DataFrame, geography: DataFrame
) -> DataFrame:
    """Roll up the hospital aggregate from trusts to boards. Boards missing from `geography` get null names."""
    totals = _sum_facts(
        with_boards(aggregate, boards),
        ["year_month", "icb_code", "vmp_amp", "vmp_amp_type"],
    )
    return select_keys_and_measures(
        totals.join(geography, "icb_code", "left"), FACT_KEY, FACT_MEASURES
    )


def get_latest_snapshot(hierarchy: DataFrame) -> DataFrame:
    """Return the latest snapshot by file name, keeping the first row for each padded presentation code."""
    latest_file = hierarchy.filter(matches_glob("source_file", SNAPSHOT_GLOB)).select(
        F.max("source_file")
    )
    snapshot = hierarchy.filter(col("source_file") == latest_file.scalar()).withColumn(
        "bnf_presentation_code", pad_code(trim_to_null("bnf_presentation_code"))
    )
    return first_per_key(
        snapshot.dropna(subset="bnf_presentation_code"),
        ["bnf_presentation_code"],
        "row_ord",
        keep=_DETAIL_COLUMNS,
    )


def enrich_products(
    codes: DataFrame, presentations: DataFrame, hierarchy: DataFrame, *extra_cols: str
) -> DataFrame:
    """Left join the distinct products in `codes` to their `bnf_code` and hierarchy details, keeping `extra_cols`."""
    products = (
        codes.select(*PRODUCT_KEY, *extra_cols)
        .distinct()
        .join(
            presentations.select(col("snomed_code").alias("vmp_amp"), "bnf_code"),
            "vmp_amp",
            "left",
        )
    )
    join_condition = pad_code("bnf_code") == col("bnf_presentation_code")
    enriched_df = products.join(get_latest_snapshot(hierarchy), join_condition, "left")
    return enriched_df.withColumn("product_code", col("bnf_presentation")).select(
        *DIMENSION_COLUMNS, *extra_cols
    )


def split_missing(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split enriched products into the dimension and the products that have no presentation code."""
    return products.filter(col("bnf_code").isNotNull()), products.filter(
        col("bnf_code").isNull()
    )


def filter_unclassified(dimension: DataFrame) -> DataFrame:
    """Return the rows without a therapeutic chapter."""
    return dimension.filter(col("bnf_chapter").isNull() | (col("bnf_chapter") == ""))


def filter_classified(dimension: DataFrame) -> DataFrame:
    """Return the rows with a therapeutic chapter."""
    return dimension.filter(col("bnf_chapter") != "")


def drop_intermediate_columns(dimension: DataFrame) -> DataFrame:
    """Drop the columns that are only needed to build the dimension."""
    return dimension.drop(*_INTERMEDIATE_COLUMNS)


def with_attributes(
    df: DataFrame, dimension: DataFrame, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Join dimension columns on `vmp_amp` only. A code listed under both product types does not duplicate rows."""
    return df.join(dimension.select("vmp_amp", *attributes).distinct(), "vmp_amp", how)
