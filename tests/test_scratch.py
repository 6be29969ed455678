"""Tests that scratch tables are retained while referenced and that cleanup never deletes other data."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from rxlake.operators.lookup import Lookup
from rxlake.session import map_concurrently
from rxlake.sources.outputs import OutputFolder
from rxlake.sources.scratch import ScratchScope, materialize, releases_scratch
from tests.support import get_physical_plan


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_job_retains_result_dependencies_until_enclosing_scope_exits(spark):
    tables = {}

    @releases_scratch
    def job(input_df):
        first_df, subquery_df, unused_df = map_concurrently(
            spark, lambda count: materialize(spark.range(count)), [3, 5, 7]
        )
        second_df = materialize(first_df.union(input_df))
        saved_df = OutputFolder(spark).save("saved", unused_df, csv=False).rows
        tables.update(
            first=first_df,
            in_subquery=subquery_df,
            unused=unused_df,
            second=second_df,
            saved=saved_df,
            given=input_df,
        )
        return second_df.select(col("id") + subquery_df.select(F.max("id")).scalar())

    def get_existing_table_names():
        return {name for name, df in tables.items() if get_table_dir(df).exists()}

    input_df = materialize(spark.range(1))
    with ScratchScope():
        result_df = job(input_df)
        assert get_existing_table_names() == {"second", "in_subquery", "saved", "given"}
        assert sorted(value for (value,) in result_df.collect()) == [4, 4, 5, 6]
    assert get_existing_table_names() == {"saved", "given"}


def test_scope_releases_all_tables_on_failure(spark):
    with pytest.raises(Exception, match="on purpose"), ScratchScope() as scope:
        df = materialize(spark.range(1))
        materialize(df.select(raise_error("on purpose").cast("int").alias("never")))
    assert not scope.tables and not get_table_dir(df).exists()


def test_scope_retains_only_latest_iteration_table(spark):
    with ScratchScope() as scope:
        df = spark.range(1)
        for _ in range(3):
            df = materialize(df.withColumn("id", col("id") + 1))
            scope.keep_only(df)
        assert len(scope.tables) == 1 and df.first().id == 3


def test_result_with_opaque_lineage_retains_all_scratch_tables(spark):
    rdd_backed_df = releases_scratch(
        lambda: materialize(spark.range(2)).rdd.toDF("id long")
    )()
    assert rdd_backed_df.count() == 2


@pytest.mark.parametrize(
    "size, strategy", [(2**20, "ShuffledHashJoin"), (2**40, "SortMergeJoin")]
)
def test_lookup_exceeding_task_memory_uses_sort_merge_join(
    spark, like_a_cluster, size, strategy
):
    assert strategy in get_physical_plan(
        Lookup(spark.range(5), ["id"], size, common_keys=False).attach(
            spark.range(9), "inner"
        )
    )
