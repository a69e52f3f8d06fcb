from collections import defaultdict
from itertools import pairwise
from random import Random

from tillguard.operators.components import connected_components
from tillguard.session import create_small_df


def test_finds_connected_components_across_partitions(spark, as_if_huge, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 3)
    chain = range(300)
    star = range(1_000, 1_200)
    ring = range(-20, -10)
    edges = [
        *pairwise(chain),
        *((star[-1], node) for node in star),
        *pairwise([*ring, ring[0]]),
    ]
    edges += [(5_000, 5_000), *edges[:30]]
    Random(6).shuffle(edges)

    members = defaultdict(list)
    edges_df = create_small_df(spark, edges, "a bigint, b bigint").repartition(3)
    for node, component in connected_components(edges_df).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [
        list(ring),
        list(chain),
        list(star),
        [5_000],
    ]
