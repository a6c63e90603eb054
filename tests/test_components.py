"""Connected components against union-find, on long chains, hubs and random graphs."""

import random

from cohortkit.operators.components import connected_components


def _expected(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {(x, find(x)) for x in list(root)}


def _run(spark, links):
    df = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_long_chain_hub_and_random_links(spark):
    rng = random.Random(1)
    order = list(range(1000, 1300))
    rng.shuffle(order)
    links = list(zip(order, order[1:]))
    links += [(5000, i) for i in range(2000, 2200)]
    links += [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    links += [(7, None), (None, None), (9000, 9000), (2000, 5000)]
    assert _run(spark, links) == _expected(links)


def test_no_links(spark):
    assert _run(spark, []) == set()
