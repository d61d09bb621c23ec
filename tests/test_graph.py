import itertools
import random

from tests.support import assert_same_rows, create_df
from tillbook.operators.graph import connected_components


def test_long_paths_stars_and_cycles_each_form_one_component(spark):
    rng = random.Random(8)
    shuffled_nodes = rng.sample(range(1000, 1400), 400)
    edges = [
        *itertools.pairwise(range(300)),
        *itertools.pairwise(shuffled_nodes),
        *((2999, leaf) for leaf in range(2000, 2500)),
        *[(3000, 3001), (3001, 3002), (3002, 3000), (3001, 3000), (4000, 4000)],
    ]
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in range(1001, 1400)),
        *((node, 2000) for node in [*range(2001, 2500), 2999]),
        *[(3001, 3000), (3002, 3000)],
    ]
    assert_same_rows(
        connected_components(create_df(spark, edges, "a int, b int")), expected
    )
