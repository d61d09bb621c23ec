"""The reporting job. Its only input is the stored sales table."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.columns import quote_identifier
from tillbook.operators import reports
from tillbook.operators.totals import totals_with_min_max_by, totals_by
from tillbook.session import run_concurrently
from tillbook.sources.sales_table import read_sales_table
from tillbook.sources.tables import replace_table, replace_tables
from tillbook.sources.workspace import create_temp_dir

SALES_TABLE = "retail_sales"


def publish_reports(
    spark: SparkSession, table_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite all standard reports under ``output_dir`` and return them by name."""
    lines = read_sales_table(spark, table_path)
    by_location, by_product = _build_summaries(lines, "region", *reports.STORE_DAY)
    builders = {
        "store_daily_revenue": partial(reports.store_daily_revenue, by_location),
        "headline_figures": partial(reports.headline_figures, by_location, by_product),
        "dashboard_series": partial(reports.dashboard_series, by_location, by_product),
        "city_revenue": partial(reports.city_revenue, by_location),
        "known_city_revenue": partial(reports.known_city_revenue, by_location),
        "region_revenue_share": partial(reports.region_revenue_share, by_location),
        "daily_trend": partial(reports.daily_trend, by_location),
        "top_three_products": partial(reports.best_selling_products, by_product),
        "top_seven_products": partial(reports.best_selling_names, by_product),
        "revenue_stats": partial(reports.revenue_stats, by_product),
    }

    def publish(name: str) -> DataFrame:
        return replace_table(builders[name](), f"{output_dir}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(spark, [partial(publish, name) for name in builders]),
        )
    )


def publish_dashboard(
    spark: SparkSession, table_path: str, output_dir: str
) -> DataFrame:
    """Overwrite only the dashboard series under ``output_dir`` and return them."""
    summaries = _build_summaries(
        read_sales_table(spark, table_path), "region", "city", "sale_date"
    )
    return replace_table(
        reports.dashboard_series(*summaries), f"{output_dir}/dashboard_series"
    )


def _build_summaries(
    lines: DataFrame, *location_keys: str
) -> tuple[DataFrame, DataFrame]:
    """Pre-aggregate the sales lines into two small tables so reports do not rescan them."""
    summaries = replace_tables(
        {
            "by_place": totals_by(lines, *location_keys),
            "by_product": totals_with_min_max_by(lines, "product_name", "category"),
        },
        create_temp_dir(lines.sparkSession, "summaries"),
    )
    return summaries["by_place"], summaries["by_product"]


def query_table(
    spark: SparkSession,
    table_path: str,
    statement: str,
    table_name: str = SALES_TABLE,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL query against the stored table, exposed as ``table_name``.

    ``parameters`` are bound to ``:name`` markers. The statement runs as a subquery, so anything
    other than a query is a syntax error and the table name does not leak into the session.
    """
    view_name = f"stored_{uuid.uuid4().hex}"
    query = statement.strip().removesuffix(";")
    read_sales_table(spark, table_path).createTempView(view_name)
    try:
        return spark.sql(
            f"WITH {quote_identifier(table_name)} AS (TABLE {view_name}) (\n{query}\n)",
            parameters,
        )
    finally:
        spark.catalog.dropTempView(view_name)


def query_value(
    spark: SparkSession,
    table_path: str,
    statement: str,
    table_name: str = SALES_TABLE,
    parameters: Mapping[str, object] | None = None,
) -> object:
    """Return the first value of ``query_table``'s first row, or None if the result is empty."""
    row = query_table(spark, table_path, statement, table_name, parameters).first()
    return None if row is None else row[0]
