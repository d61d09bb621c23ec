"""Streaming results are independent of batch boundaries, input order and restarts."""

import os
import random

import pytest
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    run_duckdb_query,
    parse_timestamp,
    rows,
    write_retail_tables,
)
from tillbook import schemas
from tillbook.errors import ConfigurationError
from tillbook.jobs.reporting import query_value
from tillbook.plans import chain, streams
from tillbook.streaming.base import STATE_STORE_CONFIG, read_stream
from tillbook.streaming.dedup import LATENESS_METRICS, BoundedDedupStream
from tillbook.streaming.sales import SalesTableStream


def make_upload(message_id, received_at, sale_id="t1", sale_date="2026-07-01"):
    return (
        message_id,
        parse_timestamp(received_at),
        sale_id,
        "s1",
        "p1",
        1,
        sale_date,
        10,
    )


def test_running_stream_deduplicates_resent_rows(spark, tmp_path):
    data_dir = write_retail_tables(
        tmp_path,
        sales_feed=[make_upload(1, "2026-07-01"), make_upload(2, "2026-07-01")],
    )
    add_parquet_file(
        tmp_path,
        "sales_feed",
        [make_upload(3, "2029-07-01"), make_upload(4, "2020-01-01", "t2")],
    )
    feed = read_stream(
        spark, chain.table_path(data_dir, "sales_feed"), schemas.SALES_FEED, 1
    )
    job = SalesTableStream(spark, str(tmp_path / "output"), interval="100 milliseconds")
    query = job.start(feed, *chain.read_tables(spark, data_dir, "stores", "products"))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [2, 2]
    assert query_value(spark, job.table_path, "SELECT count(*) FROM retail_sales") == 2
    assert "rocksdbPutCount" in query.recentProgress[0].stateOperators[0].customMetrics
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_CONFIG)


def test_resume_from_checkpoint_fails_when_output_is_missing(spark, tmp_path):
    data_dir = write_retail_tables(
        tmp_path / "input", sales_feed=[make_upload(1, "2026-07-01")]
    )
    streams.stream_sales_load(spark, data_dir, str(tmp_path))
    (tmp_path / "retail_sales").rename(tmp_path / "elsewhere")
    with pytest.raises(ConfigurationError, match="checkpoint"):
        streams.stream_sales_load(spark, data_dir, str(tmp_path))


def test_late_row_in_old_file_merges_sessions_across_months(spark, tmp_path):
    uploads = [make_upload(1, "2026-06-30 23:40"), make_upload(2, "2026-07-01 00:40")]
    data_dir = write_retail_tables(tmp_path, sales_feed=uploads)
    output_dir = str(tmp_path / "output")
    assert streams.stream_upload_sessions(spark, data_dir, output_dir).count() == 2
    add_parquet_file(tmp_path, "sales_feed", [make_upload(3, "2026-07-01 00:10")])
    for file in (tmp_path / "sales_feed.parquet").iterdir():
        os.utime(file, (0, 0))
    sessions = streams.stream_upload_sessions(spark, data_dir, output_dir)
    assert rows(sessions) == [("s1", uploads[0][1], uploads[1][1], 3)]


def test_bounded_dedup_evicts_old_state_without_emitting_duplicates(spark, tmp_path):
    data_dir = write_retail_tables(tmp_path)
    job = BoundedDedupStream(spark, str(tmp_path / "output"))

    def run_batch(*uploads):
        add_parquet_file(tmp_path, "sales_feed", uploads)
        query = job.start(chain.stream(spark, data_dir, "sales_feed"), lateness_days=3)
        query.awaitTermination()
        dropped_count = (
            query.recentProgress[0].observedMetrics[LATENESS_METRICS].dropped
        )
        return dropped_count, query.lastProgress.stateOperators[0].numRowsTotal

    assert run_batch(
        make_upload(1, "2026-07-01 00:00"), make_upload(2, "2026-07-01 09:00")
    ) == (0, 1)
    assert run_batch(
        make_upload(3, "2026-07-04 23:59"), make_upload(4, "2026-07-04", "t2")
    ) == (0, 2)
    assert run_batch(make_upload(5, "2026-08-01", "t3", "2026-08-01")) == (0, 1)
    assert run_batch(
        make_upload(6, "2026-08-02"), make_upload(7, "2026-08-02", "never seen")
    ) == (2, 1)
    assert sorted(rows(job.result().select("sale_id"))) == [("t1",), ("t2",), ("t3",)]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_bounded_dedup_emits_each_on_time_row_once(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_sql = """
        SELECT DISTINCT sale_id, store_id, product_id, if(quantity < 0, 0, quantity), day, amount
        FROM {{uploads}} WHERE day IS NULL OR received_at::DATE - day <= 30"""
    assert_same_rows(
        streams.stream_bounded_dedup(spark, data_dir),
        run_duckdb_query(data_dir, expected_sql),
    )
