"""The five cleaning steps that prepare facts for analysis.

1. Exclude hospital products that are missing from the crosswalk, as they are not medicines.
2. Remap legacy short product codes to their successor.
3. Keep generics only.
4. Flag the months in which a generic had a price concession, which indicates a shortage.
5. Drop products without a therapeutic chapter.

The order matters: exclusion uses the original code, while flagging and classification use the remapped code. The
steps flag rows instead of filtering them, so that the clean facts and all their audits share one definition.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
)

from rxlake.feeds import FACT_KEY, FACT_MEASURES, SCMD, Feed
from rxlake.functions.numbers import null_to_zero, percent
from rxlake.functions.text import trim_to_null, strip
from rxlake.operators.frames import require_columns
from rxlake.plans.lookups.crosswalk import GENERIC, get_supersession_links
from rxlake.plans.warehouse.mapping import PRODUCT_KEY, filter_unclassified

CLEAN_COLUMNS = ("feed", *FACT_KEY, *FACT_MEASURES, "generic_shortage")

# Minimum length of a product code in the current scheme.
CURRENT_CODE_LENGTH = 11


def shortage_months(concessions: DataFrame) -> DataFrame:
    """Return the distinct trimmed (`year_month`, `vmp_amp`) pairs that have a price concession."""
    require_columns(concessions, ("year_month", "vmp"), "the price concession list")
    keys_df = concessions.select(trim_to_null("year_month"), trim_to_null("vmp")).toDF(
        "year_month", "vmp_amp"
    )
    return keys_df.dropna().distinct()


def replace_superseded(df: DataFrame, supersessions: DataFrame) -> DataFrame:
    """Remap each short `vmp_amp` to its direct successor, if any, and add the `short_code` and `remapped` flags."""
    links = get_supersession_links(supersessions).filter(
        length("vmp_prev") < CURRENT_CODE_LENGTH
    )
    return df.join(links.toDF("vmp_amp", "successor"), "vmp_amp", "left").select(
        *(name for name in df.columns if name != "vmp_amp"),
        (length("vmp_amp") < CURRENT_CODE_LENGTH).alias("short_code"),
        col("successor").isNotNull().alias("remapped"),
        coalesce("successor", "vmp_amp").alias("vmp_amp"),
    )


def with_successors(products: DataFrame, supersessions: DataFrame) -> DataFrame:
    """Return the products and their successors, with `in_use` true only for those present in `products`."""
    remapped_df = replace_superseded(
        products.withColumn("delivered", col("vmp_amp")), supersessions
    )
    exploded_df = remapped_df.withColumn(
        "vmp_amp", explode(array("delivered", "vmp_amp"))
    )
    return exploded_df.groupBy(*PRODUCT_KEY).agg(
        bool_or(col("vmp_amp") == col("delivered")).alias("in_use")
    )


def flag_shortages(df: DataFrame, concessions: DataFrame) -> DataFrame:
    """Add `generic_shortage`: 1 where the row's `year_month` and `vmp_amp` have a price concession, else 0."""
    shortages = shortage_months(concessions).withColumn("generic_shortage", lit(1))
    flagged_df = df.join(shortages, ["year_month", "vmp_amp"], "left")
    return flagged_df.withColumn("generic_shortage", null_to_zero("generic_shortage"))


def flag_unresolved(
    df: DataFrame, presentations: DataFrame, flag_col: str
) -> DataFrame:
    """Add the column named by `flag_col`, true where the crosswalk cannot resolve the row's trimmed `vmp_amp`."""
    lookup = presentations.select("snomed_code", col("bnf_code").alias("resolved_to"))
    return (
        df.join(lookup, strip("vmp_amp") == col("snomed_code"), "left")
        .withColumn(flag_col, col("resolved_to").isNull())
        .drop("snomed_code", "resolved_to")
    )


def union_and_flag_excluded(
    feed_dfs: Mapping[Feed, DataFrame], presentations: DataFrame
) -> DataFrame:
    """Union the feeds, trim `vmp_amp`, and add `feed` and the `excluded` flag from step 1."""

    def with_excluded_flag(feed: Feed) -> DataFrame:
        if feed is SCMD:
            return flag_unresolved(feed_dfs[feed], presentations, "excluded")
        return feed_dfs[feed].select("*", lit(False).alias("excluded"))

    labeled_dfs = [
        with_excluded_flag(feed).select(lit(feed.name).alias("feed"), "*")
        for feed in feed_dfs
    ]
    return reduce(DataFrame.unionByName, labeled_dfs).withColumn(
        "vmp_amp", strip("vmp_amp")
    )


def with_product_cleaning_flags(
    feed_dfs: Mapping[Feed, DataFrame],
    presentations: DataFrame,
    supersessions: DataFrame,
    dimension: DataFrame,
) -> DataFrame:
    """Apply the cleaning steps that do not depend on the month. The inputs only need the product key columns.

    Adds `excluded` (fails step 1), `generic` (passes steps 1-3) and `kept` (passes all five steps).
    """
    remapped_df = replace_superseded(
        union_and_flag_excluded(feed_dfs, presentations), supersessions
    )
    unclassified_df = (
        filter_unclassified(dimension)
        .select("vmp_amp")
        .distinct()
        .select("vmp_amp", lit(True).alias("no_chapter"))
    )
    is_generic = ~col("excluded") & (col("vmp_amp_type") == GENERIC)
    return (
        remapped_df.join(unclassified_df, "vmp_amp", "left")
        .withColumns(
            {"generic": is_generic, "kept": is_generic & col("no_chapter").isNull()}
        )
        .drop("no_chapter")
    )


def with_fact_cleaning_flags(
    facts: Mapping[Feed, DataFrame],
    presentations: DataFrame,
    supersessions: DataFrame,
    concessions: DataFrame,
    dimension: DataFrame,
) -> DataFrame:
    """Apply `with_product_cleaning_flags` to all fact rows, then trim `year_month` and flag shortages."""
    flagged_df = with_product_cleaning_flags(
        facts, presentations, supersessions, dimension
    )
    return flag_shortages(
        flagged_df.withColumn("year_month", strip("year_month")), concessions
    )


def select_clean_facts(flagged_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the clean facts. Rows are not re-aggregated, so a remapped code can duplicate its successor's key."""
    require_columns(flagged_df, CLEAN_COLUMNS, "the fact table")
    return flagged_df.filter(col("kept")).select(*CLEAN_COLUMNS, *extra_cols)


def step_count_exprs() -> list[Column]:
    """Return aggregate expressions over flagged facts that count the rows each step read, changed or removed."""
    shortage_count = count_if(col("generic") & (col("generic_shortage") == 1))
    generic_count = count_if("generic")
    return [
        count("*").alias("rows_in"),
        count_if("excluded").alias("excluded_rows"),
        count_if(col("short_code") & ~col("excluded")).alias("short_code_rows"),
        count_if(col("remapped") & ~col("excluded")).alias("remapped_rows"),
        count_if(~col("generic") & ~col("excluded")).alias("non_generic_rows"),
        generic_count.alias("generic_rows"),
        shortage_count.alias("flagged_rows"),
        percent(shortage_count, generic_count).alias("flagged_pct"),
        count_if(col("generic") & ~col("kept")).alias("unclassified_rows"),
        count_if("kept").alias("rows_out"),
    ]
