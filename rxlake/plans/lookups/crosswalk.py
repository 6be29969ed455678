"""Resolve presentation codes (BNF) and product codes (SNOMED), and track medicines across code changes.

All releases are deduplicated to one row per code, so fact tables need a single join rather than one per release.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    lit,
    max_by,
    min_by,
    row_number,
    split,
    upper,
    when,
)

from rxlake.functions.months import release_date
from rxlake.functions.text import (
    NULL_CODES,
    clean_code,
    trim_to_null,
    null_if_token,
    strip,
)
from rxlake.operators.frames import parse_or_drop, require_columns
from rxlake.operators.graph import connected_components, follow_chains
from rxlake.operators.lookup import Lookup
from rxlake.operators.ordering import first_per_key, last_per_key
from rxlake.sources.scratch import releases_scratch

GENERIC, BRANDED = "VMP", "AMP"


def release_ranks(crosswalk: DataFrame) -> DataFrame:
    """Return one row per release, with newest-first ranks by file name date, modification time and file name."""

    def rank_descending(*order_cols: str) -> Column:
        return row_number().over(
            Window.orderBy(
                *(desc_nulls_last(name) for name in (*order_cols, "source_file"))
            )
        )

    releases = crosswalk.groupBy("source_file").agg(
        release_date("source_file").alias("release_date"),
        F.max("file_modified_at").alias("modified_at"),
        count("*").alias("row_count"),
    )
    return releases.withColumns(
        {
            "rank_by_date": rank_descending("release_date"),
            "rank_by_time": rank_descending("modified_at"),
            "rank_by_name": rank_descending(),
        }
    )


def select_preferred_products(crosswalk: DataFrame) -> DataFrame:
    """Select one product per release and presentation: generic first, then the lexicographically smallest code.

    A generic product without a code still takes precedence over a branded one, leaving `vmp_amp` null.
    """
    candidates = crosswalk.withColumns(
        {
            "vmp_amp": null_if_token("snomed_code", NULL_CODES),
            "vmp_amp_type": upper(strip("product_level")),
        }
    ).filter(
        ~col("bnf_code").isin(*NULL_CODES) & col("vmp_amp_type").isin(GENERIC, BRANDED)
    )
    priority = [col("vmp_amp_type") != GENERIC, col("vmp_amp").isNull(), "vmp_amp"]
    return first_per_key(
        candidates,
        ["source_file", "bnf_code"],
        *priority,
        keep=["vmp_amp", "vmp_amp_type"],
    )


def products_by_presentation(crosswalk: DataFrame) -> DataFrame:
    """Map each `bnf_code` to its latest non-null preferred product code, ordering releases by file name date."""
    preferred = (
        select_preferred_products(crosswalk)
        .filter(col("vmp_amp").isNotNull())
        .withColumn("released", release_date("source_file"))
    )
    return last_per_key(
        preferred,
        ["bnf_code"],
        "released",
        "source_file",
        keep=["vmp_amp", "vmp_amp_type", "source_file"],
    )


def presentations_by_product(crosswalk: DataFrame) -> DataFrame:
    """Map each `snomed_code` to the `bnf_code` in its first row of the most recently modified release containing it."""
    pairs = parse_or_drop(
        crosswalk,
        snomed_code=clean_code("snomed_code"),
        bnf_code=clean_code("bnf_code"),
    )
    order_cols = ["file_modified_at", "source_file", -col("row_ord")]
    return last_per_key(
        pairs, ["snomed_code"], *order_cols, keep=["bnf_code", "source_file"]
    )


def find_mapping_intervals(crosswalk: DataFrame) -> DataFrame:
    """Return the intervals of consecutive releases in which each presentation mapped to the same product."""
    ranks = release_ranks(crosswalk).select(
        "source_file", col("rank_by_date").alias("age")
    )
    mapping_cols = ["bnf_code", "vmp_amp", "vmp_amp_type"]
    preferred = (
        select_preferred_products(crosswalk)
        .filter(col("vmp_amp").isNotNull())
        .join(ranks, "source_file")
    )
    # Gaps and islands: a code has at most one row per release, so `age` minus row number is constant within an island.
    islands = preferred.withColumn(
        "run",
        col("age")
        - row_number().over(Window.partitionBy(*mapping_cols).orderBy("age")),
    )
    return (
        islands.groupBy(*mapping_cols, "run")
        .agg(
            max_by("source_file", "age").alias("first_release"),
            min_by("source_file", "age").alias("last_release"),
            count("*").cast("int").alias("release_count"),
            (F.min("age") == 1).alias("is_current"),
        )
        .select(
            "bnf_code",
            "first_release",
            "last_release",
            "vmp_amp",
            "vmp_amp_type",
            "release_count",
            "is_current",
        )
    )


def rank_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the crosswalk releases newest first by each of release date, modification time and file name."""
    return release_ranks(spark.read.parquet(f"{data_dir}/code_crosswalk.parquet"))


def release_priority_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the preferred product for each presentation code within every crosswalk release."""
    return select_preferred_products(
        spark.read.parquet(f"{data_dir}/code_crosswalk.parquet")
    )


def resolve_bnf_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve presentation codes to products, falling back to older releases when newer ones have no mapping."""
    return products_by_presentation(
        spark.read.parquet(f"{data_dir}/code_crosswalk.parquet")
    )


def resolve_snomed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve product codes of every level back to presentation codes."""
    return presentations_by_product(
        spark.read.parquet(f"{data_dir}/code_crosswalk.parquet")
    )


def crosswalk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each presentation code's product mapping history across releases, flagging current mappings."""
    return find_mapping_intervals(
        spark.read.parquet(f"{data_dir}/code_crosswalk.parquet")
    )


def get_supersession_links(supersessions: DataFrame) -> DataFrame:
    """Map each trimmed `vmp_prev` to the `vmp_new` in its last row where both codes are non-blank."""
    require_columns(
        supersessions, ("row_ord", "vmp_prev", "vmp_new"), "the supersession list"
    )
    pairs = supersessions.select(
        *(trim_to_null(name).alias(name) for name in ("vmp_prev", "vmp_new")), "row_ord"
    )
    return last_per_key(pairs.dropna(), ["vmp_prev"], "row_ord", keep=["vmp_new"])


def resolve_current_codes(supersessions: DataFrame) -> DataFrame:
    """Return each superseded code's direct successor and final code (null if its chain leads to a cycle)."""
    return follow_chains(
        get_supersession_links(supersessions).toDF("source", "target")
    ).select(
        col("source").alias("vmp_prev"),
        col("target").alias("next_code"),
        col("end").alias("final_code"),
        col("hops").cast("int").alias("hops"),
        when(col("end").isNull(), "cycle").otherwise("resolved").alias("status"),
    )


def build_code_families(crosswalk: DataFrame, supersessions: DataFrame) -> DataFrame:
    """Return every linked code with the ID and size of its family (connected component).

    The family ID is the smallest SNOMED code in the component.
    """

    def make_node_id(system: str, code_col: str) -> Column:
        return concat(lit(f"{system}:"), clean_code(code_col))

    crosswalk_edges = parse_or_drop(
        crosswalk,
        a=make_node_id("BNF", "bnf_code"),
        b=make_node_id("SNOMED", "snomed_code"),
    )
    supersession_edges = parse_or_drop(
        supersessions,
        a=make_node_id("SNOMED", "vmp_prev"),
        b=make_node_id("SNOMED", "vmp_new"),
    )
    node_parts = split("node", ":", 2)
    members = connected_components(
        crosswalk_edges.select("a", "b").union(supersession_edges.select("a", "b"))
    ).select(
        node_parts[0].alias("code_system"), node_parts[1].alias("code"), "component"
    )
    is_snomed = col("code_system") == "SNOMED"
    families = members.groupBy("component").agg(
        F.min(when(is_snomed, col("code"))).alias("family_id"),
        count_if(~is_snomed).alias("bnf_codes"),
        count_if(is_snomed).alias("snomed_codes"),
    )
    return Lookup.measure(families, ["component"]).attach(members).drop("component")


@releases_scratch
def supersession_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every superseded product code to its current code, and flag chains that lead to a cycle."""
    return resolve_current_codes(
        spark.read.parquet(f"{data_dir}/vmp_supersessions.parquet")
    )


@releases_scratch
def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the presentation and product codes connected by any crosswalk release or supersession."""
    crosswalk = spark.read.parquet(f"{data_dir}/code_crosswalk.parquet")
    supersessions = spark.read.parquet(f"{data_dir}/vmp_supersessions.parquet")
    return build_code_families(crosswalk, supersessions)
