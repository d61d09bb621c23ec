"""Stored tables end the same however their changes are batched, repeated or interrupted."""

import pytest
from pyspark.sql import functions as F

from tests import example
from tests.support import (
    assert_same_rows,
    parse_date,
    run_reference_query,
    run_duckdb_query,
    create_df,
    parse_timestamp,
    rows,
    run_with_restarts,
)
from tillbook import schemas
from tillbook.jobs.backfill import BackfilledSales
from tillbook.jobs.daily_load import DailyLoad
from tillbook.jobs.restatement import DailyStoreTotals
from tillbook.jobs.upserts import CorrectedSales, ProductCatalog
from tillbook.operators.changes import split_into_day_batches
from tillbook.operators.cleaning import clean_sales
from tillbook.plans import chain, incremental

NOON = parse_timestamp("2026-07-01 12:00")


@pytest.mark.parametrize(
    "query",
    [
        incremental.incremental_daily_load,
        incremental.sales_upsert,
        incremental.catalog_upsert,
        incremental.late_day_restatement,
    ],
)
def test_a_job_stopped_after_any_write_ends_the_same(
    spark, awkward_dir, tmp_path, query
):
    results = []

    def run():
        results.append(query(spark, awkward_dir, str(tmp_path)))

    assert run_with_restarts(run, tmp_path) >= 2
    # A second run repeats every change of the first, and is stopped while doing so.
    assert run_with_restarts(run, tmp_path) >= 2
    for result in results:
        assert_same_rows(result, run_reference_query(awkward_dir, query.__name__))


def test_daily_loads_equal_one_cleaning_of_everything(spark, awkward_dir, tmp_path):
    sales, feed = chain.read_tables(spark, awkward_dir, "raw_sales", "sales_feed")
    load = DailyLoad(spark, str(tmp_path))
    load.ledger.load_extract(sales)
    run_with_restarts(lambda: load.load_days(feed), tmp_path)
    assert_same_rows(
        load.audit(), run_reference_query(awkward_dir, "incremental_daily_load")
    )
    everything = sales.unionByName(feed.select(*schemas.SALE_COLUMNS))
    assert_same_rows(load.ledger.cleaned_sales(), clean_sales(everything))


@pytest.mark.parametrize("cut", ["days out of order", "days in parts"])
def test_the_daily_audit_is_the_same_however_uploads_are_cut(
    spark, awkward_dir, tmp_path, cut
):
    sales, feed = chain.read_tables(spark, awkward_dir, "raw_sales", "sales_feed")
    batches = {
        "days out of order": split_into_day_batches(feed, "received_at", 3)[::-1],
        "days in parts": [
            feed.filter(F.col("message_id") % 2 == part) for part in (1, 0, 1)
        ],
    }
    load = DailyLoad(spark, str(tmp_path))
    load.ledger.load_extract(sales)
    for uploads in batches[cut]:
        load.load_days(uploads)
        assert all(min(counts) >= 0 for _, *counts in rows(load.audit()))
    assert_same_rows(
        load.audit(), run_reference_query(awkward_dir, "incremental_daily_load")
    )
    everything = sales.unionByName(feed.select(*schemas.SALE_COLUMNS))
    assert_same_rows(load.ledger.cleaned_sales(), clean_sales(everything))


def test_corrections_can_come_in_any_order_and_twice(spark, awkward_dir, tmp_path):
    sales, feed = chain.read_tables(spark, awkward_dir, "raw_sales", "sales_feed")
    stored = CorrectedSales(spark, str(tmp_path), fold_every=3)
    stored.load_extract(sales)
    for part in (2, 0, 1, 2):
        stored.merge(feed.filter(F.col("message_id") % 3 == part))
    assert_same_rows(stored.current(), run_reference_query(awkward_dir, "sales_upsert"))
    assert stored.pending.folder_count() == 1
    keyless = (
        "SELECT message_id FROM sales_feed WHERE sale_id IS NULL OR product_id IS NULL"
    )
    assert_same_rows(
        stored.quarantine.read().select("message_id"),
        run_duckdb_query(awkward_dir, keyless),
    )


def test_a_merge_writes_only_its_rows_and_a_fold_only_their_months(spark, tmp_path):
    wrong = ("t1", "s", "p", 1, "2026-01-05", 1)
    other = ("t2", "s", "p", 1, "2026-02-05", 1)
    right = ("t1", "s", "p", None, "2026-03-05", 1)
    stored = CorrectedSales(spark, str(tmp_path))
    stored.load_extract(create_df(spark, [wrong, wrong, other], schemas.SALES))
    stored.merge(create_df(spark, [(7, NOON, *right)], schemas.SALES_FEED))
    assert_same_rows(stored.current(), [(*right, 7), (*other, None)])
    assert (stored.rows.version(), stored.pending.read().count()) == (0, 1)
    assert run_with_restarts(stored.fold, tmp_path) == 4
    assert_same_rows(stored.current(), [(*right, 7), (*other, None)])
    assert (stored.rows.written_in(1).count(), stored.pending.read().count()) == (1, 0)


@pytest.mark.parametrize("fold_every", [1, 30])
def test_an_older_change_does_not_revive_a_deleted_product(spark, tmp_path, fold_every):
    delete = (1, NOON, "p1", None, None, None, True)
    older = (2, parse_timestamp("2026-06-01"), "p1", "Back again", None, 1, False)
    stored = ProductCatalog(spark, str(tmp_path), fold_every)
    stored.load_extract(create_df(spark, example.PRODUCTS[:2], schemas.PRODUCTS))
    for change in (delete, older):
        stored.merge(create_df(spark, [change], schemas.PRODUCT_UPDATES))
    assert rows(stored.current()) == [(*example.PRODUCTS[1], None)]


def test_catalogue_changes_reach_stored_sales_in_any_order_and_once(
    spark, awkward_dir, tmp_path
):
    sales, stores, products = chain.read_tables(
        spark, awkward_dir, "raw_sales", "stores", "products"
    )
    updates = chain.table(spark, awkward_dir, "product_updates")
    stored = BackfilledSales(spark, str(tmp_path))
    stored.load(clean_sales(sales), stores, products)
    assert (
        run_with_restarts(
            lambda: stored.apply(updates.filter("update_id % 2 = 1")), tmp_path
        )
        == 2
    )
    stored.apply(updates.filter("update_id % 2 = 0"))
    version = stored.table.version()
    stored.apply(updates)
    assert stored.table.version() == version
    assert_same_rows(
        stored.restatement(),
        run_reference_query(awkward_dir, "catalog_change_backfill"),
    )


def test_a_late_sale_restates_its_day_once(spark, tmp_path):
    stores = create_df(spark, example.STORES, schemas.STORES)
    products = create_df(spark, example.PRODUCTS, schemas.PRODUCTS)
    book = DailyStoreTotals(spark, str(tmp_path), stores, products)
    book.load_extract(create_df(spark, example.SALES, schemas.SALES))
    uploads = [
        (1, NOON, *example.SALES[0]),
        (2, NOON, "t11", "s1", "p1", 1, "2026-03-01", 10),
    ]
    run_with_restarts(
        lambda: book.apply(create_df(spark, uploads, schemas.SALES_FEED)), tmp_path
    )
    assert rows(book.restated(parse_date("2026-03-10"))) == [
        ("s1", parse_date("2026-03-01"), 2, 3, 50, 60)
    ]
    assert rows(book.totals.written_in(1)) == [
        ("s1", parse_date("2026-03-01"), 3, 6, 6000, 1)
    ]
    assert rows(book.current().agg(F.sum("transactions"))) == [(12,)]
    assert book.totals.written_in(book.totals.version()).isEmpty()
