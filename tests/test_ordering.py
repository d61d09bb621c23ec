import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df
from tillbook.operators import ordering


@pytest.mark.parametrize("groups", [[], ["name"]])
def test_running_totals_and_row_numbers_continue_across_range_slices(spark, groups):
    rng = random.Random(2)
    names = [None, "", "hot", "hot", "hot", "rare"]
    records = [(rng.choice(names), key, rng.randint(-5, 5)) for key in range(2000)]
    df = create_df(
        spark, rng.sample(records, 2000), "name string, key int, value bigint"
    )
    order_by = [F.desc("key")]

    sliced = ordering.assign_range_slices(df, [*groups, *order_by])
    assert (
        sliced.filter("name = 'hot'").select(ordering.SLICE_COLUMN).distinct().count()
        > 2
    )
    totals = ordering.running_totals(
        sliced, order_by, {"total": F.col("value")}, groups
    )
    numbered = ordering.add_row_numbers(totals, order_by, "number", groups)

    expected = []
    for name in set(names) if groups else [None]:
        group_rows = [
            record for record in reversed(records) if not groups or record[0] == name
        ]
        sums = itertools.accumulate(value for _, _, value in group_rows)
        expected += [
            (*row, total, n) for n, (row, total) in enumerate(zip(group_rows, sums), 1)
        ]
    assert_same_rows(numbered, expected)
