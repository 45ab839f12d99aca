import random
from collections import Counter

from tapledger.operators.graphs import find_bipartite_core, find_connected_components
from tests.support.compare import to_tuples
from tests.support.frames import make_stored_df


def brute_force_core(
    edges: set[tuple], min_left_degree: int, min_right_degree: int
) -> set[tuple]:
    """Compute the core of a bipartite graph by brute force."""
    while True:
        left_degrees, right_degrees = Counter(a for a, _ in edges), Counter(
            b for _, b in edges
        )
        remaining = {
            (a, b)
            for a, b in edges
            if left_degrees[a] >= min_left_degree
            and right_degrees[b] >= min_right_degree
        }
        if remaining == edges:
            return remaining
        edges = remaining


def test_connected_components_of_long_shuffled_chain_star_and_cycle(spark):
    chain = list(range(100, 300))
    random.Random(1).shuffle(chain)
    star = [(50, leaf) for leaf in range(10, 60)]
    edges = [*zip(chain, chain[1:]), *star, *star, (1, 2), (2, 3), (3, 1), (7, 7)]
    expected = [
        (node, min(component))
        for component in (range(1, 4), range(10, 60), range(100, 300))
        for node in component[1:]
    ]
    assert (
        to_tuples(
            find_connected_components(
                make_stored_df(spark, edges, "one int, other int")
            )
        )
        == expected
    )


def test_connected_components_of_empty_graph(spark):
    assert find_connected_components(
        make_stored_df(spark, [], "one int, other int")
    ).isEmpty()


def test_bipartite_core_of_random_graph_with_overlapping_node_ids(spark, tiny_tasks):
    rng = random.Random(2)
    edges = {
        (rng.randrange(150), rng.choice([0, rng.randrange(100)])) for _ in range(900)
    }
    core_df = find_bipartite_core(
        make_stored_df(spark, edges, "left int, right bigint"), {"left": 3, "right": 4}
    )
    assert 0 < len(brute_force_core(edges, 3, 4)) < len(edges)
    assert to_tuples(core_df, "left", "right") == sorted(brute_force_core(edges, 3, 4))


def test_bipartite_core_iteratively_prunes_dangling_path(spark):
    core_edges = {(left, right) for left in (0, 1) for right in (0, 1)}
    path_edges = {(node, node + offset) for node in range(2, 8) for offset in (-1, 0)}
    assert brute_force_core(core_edges | path_edges, 2, 2) == core_edges
    core_df = find_bipartite_core(
        make_stored_df(spark, core_edges | path_edges, "left int, right int"),
        {"left": 2, "right": 2},
    )
    assert to_tuples(core_df, "left", "right") == sorted(core_edges)
