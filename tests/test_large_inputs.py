"""Large-input code paths return the same results with less shuffling and memory use."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    run_reference_query,
    parse_timestamp,
    rows,
    settings,
    write_retail_tables,
)
from tillbook.models.histograms import product_histograms
from tillbook.operators import cleaning, grouping
from tillbook.plans import chain, estimates, incremental, quality, revenue


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Parquet, in write order."""
    dfs, original_write = [], DataFrameWriter.parquet

    def capture_write(writer, *args, **options):
        dfs.append(writer._df)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return dfs


@pytest.fixture
def large_catalogue(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


def test_backfill_does_not_shuffle_full_rows(spark, small_dir, written):
    restated = incremental.catalog_change_backfill(spark, small_dir)
    assert_same_rows(
        restated, run_reference_query(small_dir, "catalog_change_backfill")
    )
    write_plans = [get_executed_plan(df) for df in written if "month" in df.columns]
    assert [plan.count("Exchange hashpartitioning") for plan in write_plans] == [1, 0]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 500)


def max_repartition_tasks(dfs, key="sale_id"):
    """Return the largest partition count of any explicit repartition by ``key`` in ``dfs``."""
    pattern = rf"Exchange hashpartitioning\({key}#.*, (\d+)\), REPARTITION_BY_NUM"
    return max(
        (int(n) for df in dfs for n in re.findall(pattern, get_executed_plan(df))),
        default=0,
    )


def test_receipt_aggregation_bounds_partition_size(
    spark, small_dir, written, small_tasks, large_catalogue
):
    result = revenue.receipt_value_percentiles(spark, small_dir)
    assert_same_rows(
        result, run_reference_query(small_dir, "receipt_value_percentiles")
    )
    assert "SortMergeJoin" not in get_executed_plan(written[0])
    assert max_repartition_tasks(written[1:], r"region#\d+, sale_id") > 20


def test_hot_key_is_preaggregated_before_repartitioning(spark, small_tasks):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, id, NULL) AS key", "1 AS n")
    preaggregated = grouping.preaggregate_hot_keys(
        df, ["key"], grouping.estimate_partitions(df)
    )
    expected = [(None, 6000), *((key, 1) for key in range(0, 9000, 3))]
    assert_same_rows(preaggregated, expected)
    assert_same_rows(grouping.sums_by(df, ["key"]), expected)


def test_baselines_are_fitted_on_counts_partitioned_by_product(
    spark, small_dir, written, monkeypatch
):
    expected = rows(estimates.score_unusual_sales(spark, small_dir))
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 500)
    assert_same_rows(estimates.score_unusual_sales(spark, small_dir), expected)
    baselines = [df for df in written if "price_norm" in df.columns]
    assert max_repartition_tasks(baselines, "product_id") > 20
    assert not any(
        re.search(r"Exchange.*\n.*partial_percentile", get_executed_plan(df))
        for df in baselines
    )


def test_deduplication_bounds_partition_size(spark, small_dir, small_tasks):
    deduplicated = quality.drop_duplicate_rows(spark, small_dir)
    assert (
        get_executed_plan(deduplicated).count("Exchange") == 1
        and max_repartition_tasks([deduplicated]) > 10
    )
    assert_same_rows(
        deduplicated, run_reference_query(small_dir, "drop_duplicate_rows")
    )


def test_repartitioned_deduplication_normalizes_signed_zeros_and_missing_values(
    spark, small_tasks
):
    values = "array(0d, double('-0.0'), double('NaN'), NULL)"
    df = spark.range(300, numPartitions=1).selectExpr(
        "id", f"explode({values}) AS value"
    )
    expected = [(row_id, value, 2) for row_id in range(300) for value in (0.0, None)]
    assert_same_rows(cleaning.deduplicate_with_counts(df), expected)


def test_seeded_shuffle_scales_partitions_with_row_count(spark, small_dir, monkeypatch):
    expected = rows(quality.seeded_shuffle(spark, small_dir))
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 500)
    shuffled = quality.seeded_shuffle(spark, small_dir)
    assert_same_rows(shuffled, expected)
    partition_sizes = shuffled.groupBy(F.spark_partition_id()).agg(F.count("position"))
    assert max(count for _, count in partition_sizes.collect()) < 650


def test_amount_quantiles_use_shuffled_hash_join_for_category_lookup(
    spark, small_dir, large_catalogue
):
    plan = get_executed_plan(estimates.approx_amount_quantiles(spark, small_dir))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_revenue_cube_aggregates_and_flags_receipts_in_one_shuffle(
    spark, small_dir, small_tasks
):
    cube = revenue.revenue_cube(spark, small_dir)
    window_input_plan = get_executed_plan(cube).rpartition("Window")[2]
    post_shuffle_plan, shuffle, _ = window_input_plan.partition("REPARTITION_BY_NUM")
    assert (
        shuffle
        and "HashAggregate" in post_shuffle_plan
        and post_shuffle_plan.count("Exchange") == 1
    )
    assert_same_rows(cube, run_reference_query(small_dir, "revenue_cube"))


def test_store_day_anomalies_bounds_partition_size(spark, small_dir, small_tasks):
    result = quality.store_day_anomalies(spark, small_dir)
    assert max_repartition_tasks([result]) > 10
    assert_same_rows(result, run_reference_query(small_dir, "store_day_anomalies"))


def test_upload_drift_bounds_partition_size(spark, small_dir, small_tasks):
    result = quality.upload_drift(spark, small_dir)
    assert max_repartition_tasks([result]) > 10
    assert_same_rows(result, run_reference_query(small_dir, "upload_drift"))


def test_quantity_imputation_bounds_partition_size(
    spark, small_dir, written, monkeypatch
):
    expected = rows(estimates.impute_missing_quantity(spark, small_dir))
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 500)
    assert_same_rows(estimates.impute_missing_quantity(spark, small_dir), expected)
    assert (
        min(
            max_repartition_tasks(written), max_repartition_tasks(written, "product_id")
        )
        > 10
    )


def test_initial_ledger_load_bounds_partition_size(
    spark, small_dir, written, small_tasks
):
    restated = incremental.late_day_restatement(spark, small_dir)
    assert_same_rows(restated, run_reference_query(small_dir, "late_day_restatement"))
    assert max_repartition_tasks(written[:1]) > 10


SKEWED_ROW_COUNT = 6000


@pytest.fixture
def busy_dir(tmp_path):
    """Write synthetic sales skewed to March 20, each appearing twice in both the extract and the feed."""
    sales = 2 * [
        (
            f"r{n}",
            f"s{n % 3}",
            f"p{n % 500}",
            n % 7,
            f"2026-03-{min(n % 40 + 1, 20):02d}",
            n,
        )
        for n in range(SKEWED_ROW_COUNT // 2)
    ]
    feed = [(n, parse_timestamp("2026-07-01"), *sale) for n, sale in enumerate(sales)]
    return write_retail_tables(tmp_path, raw_sales=sales, sales_feed=feed)


def hashed_rows_per_task(df):
    """Return the average ``busy_dir`` rows per task times the number of hash aggregates in that stage."""
    stage_plan = (
        get_executed_plan(df).partition("REPARTITION_BY_NUM")[0].split("Exchange")[-2]
    )
    return (
        SKEWED_ROW_COUNT
        * stage_plan.count("HashAggregate")
        / max_repartition_tasks([df])
    )


def test_many_small_input_partitions_yield_bounded_shuffle_partitions(
    spark, small_tasks
):
    deduplicated = cleaning.deduplicate_with_counts(
        spark.range(6000, numPartitions=20).selectExpr("hex(id) key")
    )
    partition_sizes = (
        deduplicated.groupBy(F.spark_partition_id()).agg(F.sum("copies")).collect()
    )
    assert sum(count for _, count in partition_sizes) == 6000
    assert max(count for _, count in partition_sizes) <= grouping.ROWS_PER_TASK


def test_repartitioned_histograms_are_shuffled_once(spark, busy_dir, small_tasks):
    sales = chain.table(spark, busy_dir, "raw_sales")
    histograms = product_histograms(sales, {"price": F.log1p("amount")})
    assert (
        get_executed_plan(
            histograms.groupBy("product_id").agg(F.median("price"))
        ).count("Exchange")
        == 1
    )


def test_anomaly_partition_size_accounts_for_daily_aggregation(
    spark, busy_dir, small_tasks
):
    result = quality.store_day_anomalies(spark, busy_dir)
    assert 0 < hashed_rows_per_task(result) <= grouping.ROWS_PER_TASK
    assert_same_rows(result, run_reference_query(busy_dir, "store_day_anomalies"))


def test_drift_partition_size_accounts_for_class_aggregation(
    spark, busy_dir, written, small_tasks
):
    result = quality.upload_drift(spark, busy_dir)
    for df in (written[0], result):
        assert 0 < hashed_rows_per_task(df) <= grouping.ROWS_PER_TASK
    assert_same_rows(result, run_reference_query(busy_dir, "upload_drift"))
