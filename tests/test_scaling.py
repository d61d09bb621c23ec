"""Check that physical plans scale to large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import settings
from tillbook.models.segments import category_profiles
from tillbook.operators import cleaning, reports
from tillbook.operators.changes import upsert_latest
from tillbook.operators.enrichment import enrich_sales, product_totals
from tillbook.operators.joins import anti_join_history, join_null_safe
from tillbook.operators.ordering import (
    SLICE_COLUMN,
    assign_range_slices,
    repartition_by_slice,
)
from tillbook.plans import chain, franchises, quality, revenue

# Disable automatic broadcasts and lower the AQE thresholds so test data triggers skew join handling.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "16",
}


def get_final_plan(df):
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def get_shuffle_row_counts(df, key):
    """Execute ``df`` and return the row count of each shuffle partitioned only by ``key``."""
    df.toArrow()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    counts = []
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            if set(re.findall(r"(\w+)#", node.outputPartitioning().toString())) == {
                key
            }:
                counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return counts


@pytest.fixture
def lopsided_sales(spark):
    """Return skewed sales where one product has a third of the rows and one store another third."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS sale_id",
        "string(if(id % 3 = 0, 0, id % 500)) AS store_id",
        "string(if(id % 3 = 1, 0, id % 500)) AS product_id",
        "1d AS quantity",
        "'2026-01-01' AS sale_date",
        "double(id) AS amount",
    )


def test_small_dimensions_are_broadcast_and_sales_are_shuffled_once(spark, small_dir):
    plan = get_final_plan(chain.sales_lines(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.count("Exchange hashpartitioning") == 1


def test_large_dimensions_use_skew_joins(spark, lopsided_sales):
    ids = spark.range(500)
    stores = ids.selectExpr("string(id) AS store_id", "'Alton' AS city")
    products = ids.selectExpr("string(id) AS product_id", "1d AS price")
    with settings(spark, LARGE_SCALE_CONF):
        lines = enrich_sales(cleaning.clean_sales(lopsided_sales), stores, products)
        assert get_final_plan(lines).count("SortMergeJoin(skew=true)") == 2
        assert reports.city_revenue(lines).first().rev == 90_000


def test_join_to_own_aggregate_uses_skew_join(spark, lopsided_sales):
    with settings(spark, LARGE_SCALE_CONF):
        totals = lopsided_sales.groupBy("product_id").count()
        assert "skew=true" in get_final_plan(
            join_null_safe(lopsided_sales, totals, ["product_id"])
        )


def test_sales_are_preaggregated_before_joining_large_catalog(spark, lopsided_sales):
    stores = spark.range(500).selectExpr("string(id) AS store_id")
    products = spark.range(500).selectExpr(
        "string(id) product_id", "'Tools' category", "1d price"
    )
    with settings(spark, LARGE_SCALE_CONF):
        totals = product_totals(
            cleaning.clean_sales(lopsided_sales), stores, products, "category"
        )
        assert max(get_shuffle_row_counts(totals, "product_id")) <= 500
        profiles = category_profiles(lopsided_sales, products)
        assert max(get_shuffle_row_counts(profiles, "product_id")) <= 1500


def test_upsert_distributes_hot_key_duplicates_across_partitions(spark):
    target = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 < 2, id % 3, id) AS key", "bigint(NULL) AS version"
    )
    changes = spark.range(1, 3).selectExpr("id AS key", "1L AS version")
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, LARGE_SCALE_CONF | no_aqe_conf):
        merged = upsert_latest(target, changes, ["key"], ["version"])
        partition_sizes = [
            count
            for _, count in merged.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_001 and max(partition_sizes) < 15_000


def test_hot_key_is_split_across_range_slices(lopsided_sales):
    sliced = repartition_by_slice(
        assign_range_slices(lopsided_sales, ["store_id", "amount"])
    )
    partition_stats = sliced.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_distinct(SLICE_COLUMN)
    )
    assert all(
        n_rows < 90_000 / 5 and n_slices == 1
        for _, n_rows, n_slices in partition_stats.collect()
    )


def test_small_batch_anti_join_does_not_shuffle_history(spark, lopsided_sales):
    batch = spark.range(10).selectExpr("md5(string(-id)) AS sale_id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        new_sales = anti_join_history(batch, lopsided_sales, ["sale_id"])
        assert "SortMergeJoin" not in get_final_plan(new_sales)
        assert new_sales.count() == 9


def test_top_n_avoids_global_sort(spark, small_dir):
    plan = get_final_plan(revenue.top_seven_products(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query", [revenue.top_products_per_store, quality.store_audit_sample]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, query):
    plan = get_final_plan(query(spark, small_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        outliers_plan = get_final_plan(quality.flag_amount_outliers(spark, small_dir))
        gaps_plan = get_final_plan(quality.store_reporting_gaps(spark, small_dir))
    assert "GreaterThan(amount,500000.0)" in outliers_plan
    assert "ReadSchema: struct<store_id:string,sale_date:string>" in gaps_plan


def test_large_file_is_parsed_in_parallel_without_python_udfs(spark, awkward_dir):
    records = franchises.csv_scan_sales(spark, awkward_dir)
    tasks_per_file = (
        records.select("file_id", F.spark_partition_id())
        .distinct()
        .groupBy("file_id")
        .count()
    )
    assert tasks_per_file.agg(F.max("count")).first()[0] > 1
    assert "Python" not in get_final_plan(records)
