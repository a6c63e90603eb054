"""The longest chain in each cluster against a search from every member."""

import random
from collections import defaultdict

import pytest

from cohortkit.operators import chains
from cohortkit.operators.audit import identity_chains


def _links(rows):
    held, holders = defaultdict(set), defaultdict(set)
    for node, *values in rows:
        for kind, value in enumerate(values):
            if node not in (None, "NA") and value not in (None, "NA"):
                held[node].add((kind, value))
                holders[kind, value].add(node)
    return held, {n: {m for i in items for m in holders[i]} - {n} for n, items in held.items()}


def _distances(near, start):
    far, queue = {start: 0}, [start]
    for node in queue:
        for other in near[node] - far.keys():
            far[other] = far[node] + 1
            queue.append(other)
    return far


def _expected(rows):
    """(cluster, size, length, first, last) by searching from every id."""
    _, near = _links(rows)
    best = {}
    for node in near:
        far = _distances(near, node)
        if len(far) > 1:
            length = max(far.values())
            end = min(n for n, d in far.items() if d == length)
            best[min(far)] = min(best.get(min(far), (0,)), (-length, node, end, len(far)))
    return {(c, size, -length, first, last) for c, (length, first, last, size) in best.items()}


def _check(spark, rows):
    found = identity_chains(spark.createDataFrame(rows, "id string, a string, b string, c string"), "id", ["a", "b", "c"]).collect()
    assert {tuple(r)[:5] for r in found} == _expected(rows) and len(found) == len({r.cluster_id for r in found})
    held, _ = _links(rows)
    for r in found:
        assert (r.chain[0], r.chain[-1], len(r.chain), len(r.documents)) == (r.first_id, r.last_id, r.chain_length + 1, r.chain_length)
        for one, other, value in zip(r.chain, r.chain[1:], r.documents):
            assert value in {v for _, v in held[one] & held[other]}


@pytest.mark.parametrize("sources", [2, 64])
def test_chain_star_ring_copies_and_random_links(spark, monkeypatch, sources):
    """Two sources per pass need several passes, 64 only one."""
    monkeypatch.setattr(chains, "FIRST_SOURCES", sources)
    rng = random.Random(5)
    names = rng.sample(range(100, 1000), 60)
    rows = [(f"p{names[i]}", f"c{i}", f"c{i + 1}" if i % 2 else None, "NA") for i in range(9)]
    rows += [(f"p{names[i]}", f"c{i + 1}", f"c{i}", None) for i in range(9)]
    rows += [(f"s{i}", "hub", None, f"arm{i % 9}") for i in range(30)] + [(f"t{i}", None, None, f"arm{i}") for i in range(9)]
    rows += [(f"r{i}", f"r{i}", None, None) for i in range(9)] + [(f"r{i}", f"r{(i + 1) % 9}", None, None) for i in range(9)]
    rows += [(f"x{rng.randrange(25)}", str(rng.randrange(20)), None, str(rng.randrange(20))) for _ in range(30)]
    rows += [("twin2", "t", None, None), ("twin1", "t", None, None), ("twin3", "t", None, None), ("twin1", "t", None, None)]
    rows += [("alone", "only", "only", "only"), (None, "t", "t", "t"), ("NA", "t", "t", "t")]
    _check(spark, rows)


def test_no_links(spark):
    _check(spark, [("a", "1", "2", None), ("b", "2", "1", None)])
    _check(spark, [])
