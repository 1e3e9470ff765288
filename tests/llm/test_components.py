"""Tests for connected components against a set-merging reference implementation."""

import random

from tests.support import make_df, collect_sorted_rows
from tillwatch.llm.components import connected_components


def test_components_match_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(200)]
    edges += [(999, node) for node in range(500, 800)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    degenerate_edges = [(5000, 5000), (None, 3), (4, None), edges[0], edges[0][::-1]]
    result_df = connected_components(
        make_df(spark, "a int, b int", *edges, *degenerate_edges)
    )
    assert collect_sorted_rows(result_df) == sorted(
        (n, min(members)) for n, members in components.items() if n != min(members)
    )
