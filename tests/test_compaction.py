import math

import pytest

from tests import awkward
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    run_reference_query,
    rows,
    run_with_restarts,
    write_retail_tables,
)
from tillbook.errors import ConfigurationError, ConsistencyError
from tillbook.jobs.compaction import compact, summarize_months
from tillbook.plans import chain, streams
from tillbook.sources.sales_table import monthly_sales_table


def test_compaction_preserves_rows_and_stream_can_resume(spark, tmp_path):
    tables = awkward.generate_tables()
    input_dir = tmp_path / "input"
    output_dir = tmp_path / "output"
    data_dir = write_retail_tables(
        input_dir, stores=tables["stores"], products=tables["products"]
    )
    table = monthly_sales_table(spark, f"{output_dir}/retail_sales")

    def load_batch(batch_index):
        add_parquet_file(input_dir, "sales_feed", tables["sales_feed"][batch_index::3])
        streams.stream_sales_load(spark, data_dir, str(output_dir))

    def check_and_compact():
        assert_same_rows(
            table.read(), run_reference_query(data_dir, "stream_sales_load")
        )
        return compact(table, max_file_rows=20)

    load_batch(0)
    load_batch(1)
    assert run_with_restarts(check_and_compact, output_dir) == 2
    partition_stats = rows(
        summarize_months(table).select("transactions", "n_files", "max_file_lines")
    )
    assert all(
        n_files < 2 * math.ceil(n_rows / 20) and max_rows <= 20
        for n_rows, n_files, max_rows in partition_stats
    )
    assert max(n_rows for n_rows, _, _ in partition_stats) > 40

    compacted_files = set(table.read().inputFiles())
    assert (
        check_and_compact() == set()
        and set(table.read().inputFiles()) == compacted_files
    )
    load_batch(2)
    assert set() < check_and_compact() < table.months()


def test_compaction_does_not_commit_when_rows_are_lost(
    spark, awkward_dir, tmp_path, monkeypatch
):
    table = monthly_sales_table(spark, str(tmp_path))
    version = table.append(chain.sales_lines(spark, awkward_dir))
    original_written_in = table.written_in
    monkeypatch.setattr(
        table, "written_in", lambda staged: original_written_in(staged).offset(1)
    )
    with pytest.raises(ConsistencyError):
        compact(table, max_file_rows=100)
    assert table.version() == version


def test_compaction_rejects_schema_with_missing_columns(spark, awkward_dir, tmp_path):
    extended_table = monthly_sales_table(spark, str(tmp_path), "till int")
    extended_table.append(
        chain.sales_lines(spark, awkward_dir).selectExpr("*", "1 AS till")
    )
    with pytest.raises(ConfigurationError):
        compact(monthly_sales_table(spark, str(tmp_path)), max_file_rows=100)
    assert compact(extended_table, max_file_rows=100)
