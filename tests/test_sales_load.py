"""End-to-end tests for the sales load and its output tables."""

import csv
import json
from dataclasses import replace

import pytest

from tests import example
from tests.support import (
    assert_same_rows,
    run_reference_query,
    rows,
    write_retail_tables,
)
from tillbook import cli, errors, schemas
from tillbook.operators.validation import has_unparseable_date, repair_sales
from tillbook.plans import franchises
from tillbook.sources.tables import read_table


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_retail_tables(
        tmp_path_factory.mktemp("example"),
        raw_sales=example.SALES,
        products=example.PRODUCTS,
        stores=example.STORES,
    )


def test_csv_load_quarantines_bad_input_or_fails_in_strict_mode(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(errors.MissingInputError, match="sales_0.csv"):
        franchises.csv_sales_etl(spark, awkward_dir, str(tmp_path), strict=True)
    assert list(tmp_path.iterdir()) == []

    franchises.csv_sales_etl(spark, awkward_dir, str(tmp_path))
    for table_name, query in [
        ("file_statuses", "csv_file_check"),
        ("rejected_records", "csv_rejects"),
    ]:
        actual = read_table(spark, str(tmp_path / table_name)).drop("file_name")
        assert_same_rows(actual, run_reference_query(awkward_dir, query))
    extras = read_table(spark, str(tmp_path / "retail_sales")).selectExpr(
        "inline(sales_extras)"
    )
    assert {("note", "a=b;c"), ("till", "2")} <= set(rows(extras))


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_delivery_with_missing_source_preserves_existing_table(
    spark, command, tmp_path
):
    def load_delivery(name, **tables):
        (tmp_path / name).mkdir()
        for source, records in tables.items():
            with (tmp_path / name / f"{source}.csv").open("w", newline="") as file:
                csv.writer(file).writerows([schemas.SOURCES[source].names, *records])
        return command(
            "load-deliveries", "--folder", tmp_path / name, "--output", tmp_path / "out"
        )

    assert (
        load_delivery(
            "whole", sales=example.SALES, products=example.PRODUCTS, stores=[]
        )
        == 0
    )
    input_error_code = cli.EXIT_STATUS[errors.InputError]
    assert (
        load_delivery("no lists", sales=example.SALES[:1])
        == load_delivery("nothing")
        == input_error_code
    )
    assert read_table(spark, str(tmp_path / "out" / "retail_sales")).count() == 11


def test_missing_sources_are_reported_or_fail_in_strict_mode(
    spark, empty_dir, tmp_path
):
    with pytest.raises(errors.MissingInputError, match="sales"):
        franchises.csv_sales_etl(spark, empty_dir, str(tmp_path), strict=True)
    assert list(tmp_path.iterdir()) == []
    franchises.csv_sales_etl(spark, empty_dir, str(tmp_path))
    statuses = read_table(spark, str(tmp_path / "file_statuses")).select(
        "source", "status"
    )
    assert dict(rows(statuses)) == dict.fromkeys(schemas.SOURCES, "missing")
