import pytest
from pyspark.sql import functions as F

from tests import example
from tests.support import create_df, rows
from tillbook import schemas
from tillbook.errors import ConsistencyError
from tillbook.jobs import star_schema
from tillbook.operators.cleaning import clean_sales
from tillbook.sources.monthly_table import MonthlyTable
from tillbook.sources.tables import read_table


@pytest.fixture
def publish(spark, tmp_path):
    """Return a function that publishes one sale with the given stores and returns their keys."""

    def run(store_rows):
        sales = clean_sales(create_df(spark, example.SALES[:1], schemas.SALES))
        products = create_df(spark, example.PRODUCTS[:1], schemas.PRODUCTS)
        stores = create_df(spark, store_rows, schemas.STORES)
        star_schema.publish_star_schema(sales, stores, products, str(tmp_path))
        store_dimension = read_table(spark, f"{tmp_path}/store_dimension")
        return dict(rows(store_dimension.select("store_id", "store_key")))

    return run


def test_surrogate_keys_are_stable_and_unique_when_all_hashes_collide(
    publish, monkeypatch
):
    monkeypatch.setattr(star_schema, "random_key", lambda attempt, _: F.lit(attempt))
    assert publish(example.STORES[:2]) == {"s1": 0, "s2": 1}
    assert publish([("s0", None, None, None)]) == {"s0": 2, "s1": 0}


def test_corrupt_key_mapping_fails_before_publishing(spark, publish, tmp_path):
    key_mapping = MonthlyTable(spark, f"{tmp_path}/store_keys", "id string, key bigint")
    key_mapping.append(create_df(spark, [("s1", 1), ("s1", 2)], key_mapping.schema))
    with pytest.raises(ConsistencyError, match="store"):
        publish(example.STORES)
    assert not (tmp_path / star_schema.FACT_TABLE).exists()
