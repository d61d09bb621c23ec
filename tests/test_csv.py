"""Test reading CSV files from disk. All malformed files are synthetic test data."""

import csv
import random

import pytest

from tests import awkward
from tests.support import assert_same_rows, create_df, rows, settings
from tillbook import errors, schemas
from tillbook.operators import deliveries
from tillbook.sources.delivery_folder import read_delivery_folder

HEADER = "product_id,product_name,category,price\n"


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(content):
        path = tmp_path / "products.csv"
        if content is not None:
            path.write_bytes(content.encode())
        return str(path)

    return write_csv


def test_reports_status_for_every_csv_file_in_folder(spark, tmp_path):
    franchise_dir = tmp_path / "in 100%" / "F 1+é"
    franchise_dir.mkdir(parents=True)
    (franchise_dir / "Products_1.CSV").write_text(HEADER)
    (franchise_dir / "sales 100%.csv").write_text("")
    (franchise_dir / "notes.csv").write_text("to do\ncall\n")
    statuses_df = deliveries.file_statuses(
        read_delivery_folder(spark, str(franchise_dir.parent))
    )
    assert_same_rows(
        statuses_df.select("source", "file_name", "status", "records"),
        [
            ("products", "F 1+é/Products_1.CSV", "ok", 0),
            ("sales", "F 1+é/sales 100%.csv", "empty", 0),
            (None, "F 1+é/notes.csv", "unassigned", 1),
        ],
    )
    with pytest.raises(errors.UnassignedInputError, match="notes.csv"):
        deliveries.require_valid_files(statuses_df.filter("source IS NULL"))


def test_files_split_across_partitions_match_whole_file_parsing(spark, tmp_path):
    delivery_rows = [
        (file_id, source, f"{source}_{file_id}.csv", None, content)
        for file_id, source, _, _, content in awkward.generate_tables()["csv_files"]
        if content is not None
    ]
    for _, _, file_name, _, content in delivery_rows:
        (tmp_path / file_name).write_bytes(content.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        actual_df = read_delivery_folder(spark, str(tmp_path))
    expected_df = deliveries.split_records(
        create_df(spark, delivery_rows, schemas.DELIVERIES)
    )
    columns = ["file_name", "source", "header", "record_no", "fields", "reason"]
    assert_same_rows(
        *(df.filter("record_no > 0").select(columns) for df in (actual_df, expected_df))
    )
