import random

import numpy as np

from tests.llm.graphs import label_components
from tests.llm.samples import table, collect_sorted
from textmatrix.llm import union_find


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(2000, 3000), 1000)
    edges = [
        *zip(range(1000), range(1, 1001)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((5000, leaf) for leaf in range(4500, 5500)),
        *((rng.randint(-900, -1), rng.randint(-900, -1)) for _ in range(500)),
        *[(-(2**63), 2**63 - 1)] * 2,
    ]
    components_df = union_find.connected_components(
        table(spark, [*edges, (None, 7)], "a long, b long")
    )
    assert sorted(collect_sorted(components_df)) == sorted(
        label_components(edges).items()
    )


def test_large_component_stays_balanced_across_partitions():
    nodes, n_partitions = np.arange(100_000), 50
    forest = union_find._build_forest(nodes, np.zeros_like(nodes), n_partitions)
    assert np.bincount(forest["parent_part"]).max() < 1.2 * len(nodes) / n_partitions
