import math
from collections import Counter

import pytest

from tests.support import assert_same_rows, run_duckdb_query, create_df, rows, settings
from tillbook import schemas
from tillbook.operators import sampling
from tillbook.plans import chain, quality

ALTERNATE_SPARK_CONF = {"spark.sql.shuffle.partitions": "3"}


@pytest.fixture
def sales(spark, awkward_dir):
    return chain.table(spark, awkward_dir, "raw_sales")


def test_seeded_shuffle_is_a_deterministic_permutation(spark, sales, awkward_dir):
    shuffled = sorted(rows(sampling.seeded_shuffle(sales)))
    assert [row[0] for row in shuffled] == list(range(1, len(shuffled) + 1))
    assert_same_rows(
        [row[1:] for row in shuffled], run_duckdb_query(awkward_dir, "FROM {{sales}}")
    )
    with settings(spark, ALTERNATE_SPARK_CONF):
        assert sorted(rows(sampling.seeded_shuffle(sales.repartition(5)))) == shuffled
    assert sorted(rows(sampling.seeded_shuffle(sales, seed=43))) != shuffled


def test_seeded_shuffle_order_is_uncorrelated_with_values(spark, small_dir):
    shuffled = quality.seeded_shuffle(spark, small_dir).toArrow().to_pandas()
    for column in ("sale_id", "amount"):
        assert abs(shuffled["position"].corr(shuffled[column].rank())) < 0.05


def test_seeded_shuffle_positions_duplicates_independently(spark):
    df = spark.range(600_000).selectExpr("if(id % 2 = 0, -1, id) AS value")
    shuffled = sampling.seeded_shuffle(df).toArrow().sort_by("position")
    assert shuffled["position"].to_pylist() == list(range(1, 600_001))
    is_hot_key = shuffled["value"].to_numpy() == -1
    assert is_hot_key.sum() == 300_000
    assert (
        is_hot_key[1:-1] & ~is_hot_key[:-2] & ~is_hot_key[2:]
    ).sum() == pytest.approx(300_000 / 4, rel=0.02)


def test_samples_up_to_twenty_distinct_rows_per_store(spark, awkward_dir, sales):
    duplicates = create_df(spark, [("t", "tiny", "p", 1, None, 1)] * 30, schemas.SALES)
    population = set(
        rows(run_duckdb_query(awkward_dir, "FROM {{sales}}")) + rows(duplicates)
    )
    store_sizes = Counter(row[1] for row in population)
    sample = rows(sampling.sample_per_store(sales.union(duplicates)))
    assert len(set(sample)) == len(sample)
    assert all(
        row[:6] in population and row[6] == store_sizes[row[1]] for row in sample
    )
    assert Counter(row[1] for row in sample) == {
        store: min(n, 20) for store, n in store_sizes.items()
    }
    with settings(spark, ALTERNATE_SPARK_CONF):
        assert_same_rows(
            sampling.sample_per_store(duplicates.union(sales).repartition(5)), sample
        )


def test_sample_is_not_biased_by_sale_id_order(spark, medium_dir):
    population = run_duckdb_query(
        medium_dir, "SELECT DISTINCT * FROM {{sales}}"
    ).to_pandas()
    population["rank"] = population.groupby("store_id", dropna=False)["sale_id"].rank(
        na_option="bottom"
    )
    sample = (
        quality.store_audit_sample(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .merge(population)
    )
    percentile_ranks = (sample["rank"] - 0.5) / sample["store_rows"]
    assert abs(percentile_ranks.mean() - 0.5) < 1 / math.sqrt(len(sample))


def test_dirty_extract_order_is_deterministic_per_seed(spark, sales):
    extract = rows(sampling.build_dirty_extract(sales))
    with settings(spark, ALTERNATE_SPARK_CONF):
        assert rows(sampling.build_dirty_extract(sales.repartition(5))) == extract
    reseeded = rows(sampling.build_dirty_extract(sales, seed=1))
    assert reseeded != extract
    assert_same_rows(reseeded, extract)
