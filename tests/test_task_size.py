"""Jobs that sort or hash full sales rows limit the amount of data per task."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedStop,
    assert_same_rows,
    run_reference_query,
    rows,
    settings,
    write_retail_tables,
)
from tillbook.jobs.backfill import BackfilledSales
from tillbook.operators import task_size
from tillbook.plans import incremental

SALES_ROW_COUNT = 24_000


@pytest.fixture
def tiny_tasks(spark, monkeypatch):
    """Lower size thresholds so test tables count as large, and set too few shuffle partitions."""
    monkeypatch.setattr(task_size, "LINES_PER_TASK", 2_000)
    monkeypatch.setattr(task_size, "BYTES_PER_TASK", 64 * 2**10)
    conf_overrides = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def sales(spark):
    """Generate skewed sales, with one product in a third of the rows."""
    return spark.range(SALES_ROW_COUNT, numPartitions=16).selectExpr(
        "md5(string(id)) AS sale_id",
        "'s1' AS store_id",
        "string(if(id % 3 = 0, 0, id % 1000)) AS product_id",
        "1L AS quantity",
        "date'2026-01-01' AS sale_date",
        "double(id) AS amount",
    )


@pytest.fixture
def products(spark):
    return spark.range(1000).selectExpr(
        "string(id) AS product_id",
        "md5(string(id)) AS product_name",
        "'Tea' category",
        "1d price",
    )


@pytest.fixture
def stores(spark):
    return spark.sql(
        "SELECT 's1' store_id, 'Corner' store_name, 'Alton' city, 'North' region"
    )


@pytest.fixture
def lopsided_dir(tmp_path, sales, stores, products):
    raw_sales = rows(sales.withColumn("sale_date", F.col("sale_date").cast("string")))
    return write_retail_tables(
        tmp_path, raw_sales=raw_sales, stores=rows(stores), products=rows(products)
    )


def max_rows_written_per_task(df):
    task_ids = df.select(
        F.regexp_extract(F.input_file_name(), r"/part-(\d+)-", 1).alias("task")
    )
    return max(count for _, count in task_ids.groupBy("task").count().collect())


def test_backfill_limits_rows_sorted_per_task(
    spark, tmp_path, tiny_tasks, sales, stores, products
):
    backfill = BackfilledSales(spark, str(tmp_path))
    backfill.load(sales, stores, products)
    change = {"update_id": 1, "is_deleted": False, "price": 2.0}
    updates = products.withColumns(
        {name: F.lit(value) for name, value in change.items()}
    )
    backfill.apply(updates.withColumn("changed_at", F.timestamp_seconds(F.lit(0))))
    for version in (0, 1):
        max_task_rows = max_rows_written_per_task(backfill.table.written_in(version))
        assert max_task_rows <= 1.5 * task_size.LINES_PER_TASK
    assert rows(backfill.restatement().groupBy().sum()) == [
        (SALES_ROW_COUNT, SALES_ROW_COUNT, SALES_ROW_COUNT, 2 * SALES_ROW_COUNT)
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", [incremental.catalog_change_backfill])
def test_task_splitting_handles_null_keys_duplicate_ids_and_empty_tables(
    spark, request, monkeypatch, tiny_tasks, query, folder
):
    monkeypatch.setattr(task_size, "LINES_PER_TASK", 200)
    data_dir = request.getfixturevalue(folder)
    force_split_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    }
    with settings(spark, force_split_conf):
        assert_same_rows(
            query(spark, data_dir), run_reference_query(data_dir, query.__name__)
        )


def test_bounded_tasks_never_increases_task_size_and_restores_conf_on_failure(spark):
    user_conf = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
    }
    with settings(spark, user_conf):
        original_conf = spark.conf.getAll
        with pytest.raises(SimulatedStop), task_size.bounded_tasks(
            spark, line_count=10
        ):
            bounded_conf = spark.conf.getAll
            raise SimulatedStop
        assert spark.conf.getAll == original_conf
    assert (
        bounded_conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"]
        == "50"
    )
    assert bounded_conf["spark.sql.files.maxPartitionBytes"] == str(2**20)
    assert bounded_conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(
        16 * 2**20
    )
